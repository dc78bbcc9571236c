"""Training set preparation: features and labels, the train/test split and class weights."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    shiftright,
    struct,
    timestamp_micros,
    translate,
    when,
    xxhash64,
)

from txrisk.functions.numbers import total
from txrisk.functions.times import HOUR, epoch_micros
from txrisk.operators.cleaning import clean, standardize, validate
from txrisk.operators.features import FEATURES, featurize
from txrisk.operators.ordering import number_rows
from txrisk.session import materialize, materialize_with_metrics
from txrisk.sources.history import parse_lines

logger = logging.getLogger(__name__)

LABELS = (0, 1)
SEED = 42
TEST_FRACTION = 0.2
# Number of leading hash bits used to bucket rows for counting.
_RANGE_BITS = 12


@dataclass(frozen=True)
class TrainingSet:
    """The training ``rows`` (``line_pos``, ``label`` and the features) and the counts of skipped lines."""

    rows: DataFrame
    malformed_lines: int
    invalid_lines: int


def validate_history(
    lines_df: DataFrame, step_origin: datetime | None = None
) -> DataFrame:
    """Parse history lines into the live feed's transfer schema, with ``is_malformed`` and ``is_valid`` flags.

    History lines have no event time, so the rate feature is 0 by default. If ``step_origin`` is given, the event
    time is derived as ``step`` hours after it.
    """
    event_micros = (
        lit(None)
        if step_origin is None
        else col("step") * HOUR + epoch_micros(step_origin)
    )
    transfers_df = parse_lines(lines_df).withColumns(
        {
            "seq": col("line_pos"),
            "tx_type": translate("tx_type", " ", "_"),
            "event_time": timestamp_micros(event_micros.cast("long")),
        }
    )
    return validate(transfers_df.drop("csv_line")).withColumn(
        "is_valid", col("is_valid") & ~col("is_malformed")
    )


def training_set(
    lines_df: DataFrame, step_origin: datetime | None = None
) -> TrainingSet:
    """Clean and featurize the CSV history with the same code as live scoring."""
    validated_df, skipped_counts = materialize_with_metrics(
        validate_history(lines_df, step_origin),
        malformed_lines=count_if("is_malformed"),
        invalid_lines=count_if(~col("is_malformed") & ~col("is_valid")),
    )
    logger.info(
        "Skipped %(malformed_lines)d malformed and %(invalid_lines)d invalid history lines",
        skipped_counts,
    )
    return TrainingSet(
        training_rows(standardize(validated_df.where("is_valid"))), **skipped_counts
    )


def training_rows(transfers_df: DataFrame) -> DataFrame:
    """Build training rows from cleaned transfers of any source. Unlabelled ones only contribute to sender history."""
    labelled_df = featurize(transfers_df).dropna(subset="is_fraud")
    return labelled_df.select(
        col("seq").alias("line_pos"),
        col("is_fraud").cast("int").alias("label"),
        *FEATURES,
    )


def feedback_rows(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build fraud examples from logged transfers whose alerts were confirmed by a graph scan.

    Features are computed over all logged transfers, with event times set to null to match the history.
    """
    untimed_df = transactions.withColumn("event_time", lit(None).cast("timestamp"))
    confirmed_ids_df = alerts.where(col("graph_pattern").isNotNull()).select(
        "transaction_id"
    )
    features_df = featurize(clean(untimed_df), order=["created_at", "transaction_id"])
    return features_df.join(confirmed_ids_df, "transaction_id", "left_semi").select(
        lit(1).alias("label"), *FEATURES
    )


def count_rows_by_label(rows: DataFrame) -> dict[int, int]:
    return dict(
        zip(
            LABELS,
            rows.agg(*[count_if(col("label") == label) for label in LABELS]).first(),
        )
    )


def stratified_split(
    rows: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``: ``test`` for exactly ``test_fraction`` of each label (rounded), ``train`` for the rest.

    The rows with the lowest hashes form the test set. Hashes are counted per bucket, and only the keys in the bucket
    containing a class's cutoff are ranked, which avoids shuffling the full rows.
    """
    rows = materialize(rows)
    row_hash = xxhash64(lit(seed), "line_pos")
    is_test = lit(False)
    for cutoff in _find_test_cutoffs(
        rows.select("label", row_hash.alias("draw"), "line_pos"), test_fraction
    ):
        is_within_cutoff = (row_hash < cutoff.draw) | (
            (row_hash == cutoff.draw) & (col("line_pos") <= cutoff.line_pos)
        )
        is_test |= (col("label") == cutoff.label) & is_within_cutoff
    return rows.withColumn("split_name", when(is_test, "test").otherwise("train"))


def _find_test_cutoffs(keys_df: DataFrame, test_fraction: float) -> list[Row]:
    """Return the last test row, ordered by ``draw`` and ``line_pos``, for each label that has test rows."""
    keys_df = keys_df.withColumn("range", shiftright("draw", 64 - _RANGE_BITS))
    bucket_counts = (
        keys_df.where(col("label").isin(*LABELS))
        .groupBy("label", "range")
        .count()
        .collect()
    )
    cutoff_rank = lit(None).cast("long")
    max_bucket_size = 0
    for label in LABELS:
        buckets = sorted(
            (bucket, size)
            for bucket_label, bucket, size in bucket_counts
            if bucket_label == label
        )
        rank = int(sum(size for _, size in buckets) * test_fraction + 0.5)
        for bucket, size in buckets:
            if 0 < rank <= size:
                cutoff_rank = when(
                    (col("label") == label) & (col("range") == bucket), rank
                ).otherwise(cutoff_rank)
                max_bucket_size = max(max_bucket_size, size)
            rank -= size
    candidates_df = keys_df.withColumn("wanted", cutoff_rank).where(
        col("wanted").isNotNull()
    )
    return (
        number_rows(
            candidates_df, ["draw", "line_pos"], "rank", ["label"], max_bucket_size
        )
        .where("rank = wanted")
        .collect()
    )


def split_history(lines_df: DataFrame) -> DataFrame:
    """Build the training set from history lines and apply the default stratified split."""
    return stratified_split(training_set(lines_df).rows)


def part(split_df: DataFrame, name: str) -> DataFrame:
    """Return the ``train`` or ``test`` rows of a split."""
    return split_df.where(col("split_name") == name)


def compute_class_weights(train_df: DataFrame) -> DataFrame:
    """Compute per-label weights that give both classes the same total weight in each classifier."""
    label = col("label")
    class_count = col("train_rows")
    class_counts_df = train_df.groupBy(label).agg(count("*").alias("train_rows"))
    totals_df = class_counts_df.agg(
        collect_list(struct(label, class_count)).alias("classes"),
        total(class_count).alias("all_rows"),
        total(when(label == 0, class_count)).alias("negatives"),
    )
    return totals_df.select("*", inline("classes")).select(
        label,
        class_count,
        (col("all_rows") / (2 * class_count)).alias("forest_weight"),
        (col("negatives") / class_count).alias("boosting_weight"),
    )
