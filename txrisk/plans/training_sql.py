"""DuckDB equivalents of the training queries that don't depend on a fitted model."""

from txrisk.plans.intake_sql import (
    FLOAT_FEATURES,
    VALID_HISTORY,
    VALID_TRANSFERS,
    build_features_sql,
)

BUILD_TRAINING_SET = f"SELECT line_pos, is_fraud::INTEGER AS label, {FLOAT_FEATURES} FROM ({build_features_sql(VALID_HISTORY)})"

CLASS_WEIGHTS = f"""
SELECT *, sum(train_rows) OVER () / (2 * train_rows) AS forest_weight,
       coalesce(sum(train_rows) FILTER (label = 0) OVER (), 0) / train_rows AS boosting_weight
FROM (
    SELECT is_fraud::INTEGER AS label, count(*) - round(count(*) / 5)::BIGINT AS train_rows
    FROM ({VALID_HISTORY}) GROUP BY is_fraud
)
"""

FEATURE_DRIFT = f"""
WITH training AS (
    UNPIVOT (SELECT {FLOAT_FEATURES} FROM ({build_features_sql(VALID_HISTORY)})) ON COLUMNS(*) INTO NAME feature_name VALUE x
), live AS (
    UNPIVOT (
        SELECT timezone('UTC', received_at)::DATE AS live_day, {FLOAT_FEATURES} FROM ({build_features_sql(VALID_TRANSFERS)})
    ) ON COLUMNS(* EXCLUDE live_day) INTO NAME feature_name VALUE x
), ranked AS (
    SELECT *, sum(is_live) OVER up_to AS live_rank, sum(1 - is_live) OVER up_to AS training_rank,
           sum(is_live) OVER whole AS live_size, sum(1 - is_live) OVER whole AS training_size,
           min(x) FILTER (is_live = 0) OVER whole AS lowest, max(x) FILTER (is_live = 0) OVER whole AS highest
    FROM (
        SELECT *, 1 AS is_live FROM live
        UNION ALL BY NAME SELECT *, 0 AS is_live FROM training, (SELECT DISTINCT live_day FROM live)
    )
    WINDOW whole AS (PARTITION BY live_day, feature_name), up_to AS (PARTITION BY live_day, feature_name ORDER BY x)
)
SELECT live_day, feature_name, max(training_size)::BIGINT AS training_rows, max(live_size)::BIGINT AS live_rows,
       min(x) FILTER (is_live = 0 AND 2 * training_rank >= training_size) AS training_median,
       min(x) FILTER (is_live = 1 AND 2 * live_rank >= live_size) AS live_median,
       max(abs(live_rank / live_size - training_rank / nullif(training_size, 0))) AS ks_distance,
       sum(is_live * (x < lowest OR x > highest)::INTEGER)::BIGINT AS outside_rows
FROM ranked GROUP BY live_day, feature_name
"""
