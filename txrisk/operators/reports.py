"""Monitoring reports over the transaction log, the alert table and the scan log.

Time windows filter on ``created_at``, end at ``as_of`` (default: now) and are inclusive at both ends.
The aggregate reports accept either raw rows or pre-aggregated tallies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, desc, greatest, lit, when

from txrisk.functions.numbers import total
from txrisk.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    resolve_time,
    is_within_window,
)
from txrisk.operators.ordering import number_rows, top_n_with_rank
from txrisk.operators.tallies import (
    SCORES,
    alert_tallies,
    mean_score,
    transaction_tallies,
)
from txrisk.schemas import ALERTS
from txrisk.session import materialize

CHART_HOURS = 6
RECENT_ALERTS_LIMIT = 20
CONFIRMED_ALERTS_LIMIT = 50

RECENT_COLUMNS = tuple(name for name in ALERTS.names if name != "is_fraud_label")
CONFIRMED_COLUMNS = (
    "transaction_id",
    "sender_id",
    "receiver_id",
    "amount",
    "confidence",
    "fraud_pattern",
    "graph_pattern",
    "created_at",
)


def summary_stats(
    transactions: DataFrame, alerts: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return a single row with totals, the alert rate, and activity in the last hour and minute."""
    as_of = resolve_time(as_of)

    def sum_in_window(count_col: str, duration: int) -> Column:
        return total(
            when(is_within_window("created_at", duration, as_of), col(count_col))
        )

    tx_counts = transaction_tallies(transactions).select(
        "created_at", col("rows").alias("logged")
    )
    alert_counts = alert_tallies(alerts).select(
        "created_at", col("rows").alias("alerted")
    )
    return tx_counts.unionByName(alert_counts, allowMissingColumns=True).agg(
        total("logged").alias("total_transactions"),
        total("alerted").alias("total_alerts"),
        bround(total("alerted") * 100.0 / greatest(total("logged"), lit(1)), 3).alias(
            "fraud_rate_pct"
        ),
        sum_in_window("alerted", HOUR).alias("alerts_last_hour"),
        sum_in_window("alerted", MINUTE).alias("alerts_last_minute"),
        sum_in_window("logged", MINUTE).alias("tx_per_minute"),
    )


def pattern_breakdown(alerts: DataFrame) -> DataFrame:
    """Return the alert count, mean confidence and total amount per labelled pattern, ranked by frequency."""
    pattern_stats = (
        alert_tallies(alerts)
        .groupBy("pattern")
        .agg(
            F.sum("rows").alias("alert_count"),
            mean_score("confidence").alias("avg_confidence"),
            F.sum("amount_sum").alias("total_amount"),
        )
    )
    # Patterns are free text from the feed, so their cardinality is unbounded.
    pattern_stats = materialize(pattern_stats.withColumn("rarity", -col("alert_count")))
    return number_rows(pattern_stats, ["rarity", "pattern"], "list_rank").select(
        "pattern",
        col("list_rank").cast("int"),
        "alert_count",
        "avg_confidence",
        "total_amount",
    )


def volume_over_time(
    transactions: DataFrame, as_of: datetime | None = None, hours: float = CHART_HOURS
) -> DataFrame:
    """Count transactions per minute, omitting minutes with no transactions."""
    return _count_per_minute(
        transaction_tallies(transactions), as_of, hours, "tx_count"
    )


def alerts_over_time(
    alerts: DataFrame, as_of: datetime | None = None, hours: float = CHART_HOURS
) -> DataFrame:
    """Count alerts per minute, omitting minutes with no alerts."""
    return _count_per_minute(alert_tallies(alerts), as_of, hours, "alert_count")


def alert_timeline(
    transactions: DataFrame,
    alerts: DataFrame,
    as_of: datetime | None = None,
    hours: float = CHART_HOURS,
) -> DataFrame:
    """Return transaction and alert counts for each minute that has transactions."""
    as_of = resolve_time(as_of)
    tx_counts = volume_over_time(transactions, as_of, hours)
    alert_counts = alerts_over_time(alerts, as_of, hours)
    return tx_counts.join(alert_counts, "bucket", "left").fillna(0, ["alert_count"])


def model_performance(alerts: DataFrame) -> DataFrame:
    """Return a single row with mean scores and counts of true positives, false positives and unlabelled alerts."""
    return alert_tallies(alerts).agg(
        *[mean_score(score).alias(f"avg_{score}") for score in SCORES],
        *[
            F.sum(name).alias(name)
            for name in ("iso_flags", "true_positives", "false_positives", "unlabeled")
        ],
        total("rows").alias("total"),
    )


def recent_alerts(alerts: DataFrame, limit: int = RECENT_ALERTS_LIMIT) -> DataFrame:
    """Return the latest alerts with their scores and reasons."""
    return _newest(alerts.select(*RECENT_COLUMNS), limit)


def confirmed_alerts(
    alerts: DataFrame, limit: int = CONFIRMED_ALERTS_LIMIT
) -> DataFrame:
    """Return the latest alerts confirmed by a graph scan."""
    return _newest(
        alerts.where(col("graph_pattern").isNotNull()).select(*CONFIRMED_COLUMNS), limit
    )


def last_scan(scan_log: DataFrame) -> DataFrame:
    """Return the most recent scan, or an empty DataFrame if there is none."""
    return scan_log.orderBy(desc("scanned_at"), desc("scan_id")).limit(1)


def _count_per_minute(
    tallies: DataFrame, as_of: datetime | None, hours: float, output_col: str
) -> DataFrame:
    in_window = tallies.where(
        is_within_window("created_at", hours * HOUR, resolve_time(as_of))
    )
    return in_window.groupBy(floor_time("created_at", MINUTE).alias("bucket")).agg(
        F.sum("rows").alias(output_col)
    )


def _newest(alerts: DataFrame, limit: int) -> DataFrame:
    return top_n_with_rank(
        alerts, limit, [desc("created_at"), "transaction_id"], "list_rank"
    )
