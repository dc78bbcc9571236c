"""Monitoring queries over the stored transaction log, alerts and scans."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.dashboard import publish_dashboard
from txrisk.operators import alerts, audit, reports
from txrisk.operators.dashboard import flatten_snapshot
from txrisk.plans.inputs import STORES_AS_OF, read, get_store_locations
from txrisk.session import new_scratch_path


def summary_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = STORES_AS_OF
) -> DataFrame:
    """Compute totals, the alert rate, and activity counts for the last hour and minute."""
    return reports.summary_stats(
        read(spark, data_dir, "tx_log"), read(spark, data_dir, "fraud_alerts"), as_of
    )


def pattern_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts by labelled fraud pattern."""
    return reports.pattern_breakdown(read(spark, data_dir, "fraud_alerts"))


def alerts_over_time(
    spark: SparkSession, data_dir: str, as_of: datetime = STORES_AS_OF
) -> DataFrame:
    """Count alerts per minute over the last six hours."""
    return reports.alerts_over_time(read(spark, data_dir, "fraud_alerts"), as_of)


def volume_over_time(
    spark: SparkSession, data_dir: str, as_of: datetime = STORES_AS_OF
) -> DataFrame:
    """Count transactions per minute over the last six hours."""
    return reports.volume_over_time(read(spark, data_dir, "tx_log"), as_of)


def alert_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = STORES_AS_OF
) -> DataFrame:
    """Join per-minute transaction and alert counts over the last six hours."""
    return reports.alert_timeline(
        read(spark, data_dir, "tx_log"), read(spark, data_dir, "fraud_alerts"), as_of
    )


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean model scores and counts of true positive, false positive and unlabelled alerts."""
    return reports.model_performance(read(spark, data_dir, "fraud_alerts"))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent alerts."""
    return reports.recent_alerts(read(spark, data_dir, "fraud_alerts"))


def confirmed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent alerts confirmed by a graph scan."""
    return reports.confirmed_alerts(read(spark, data_dir, "fraud_alerts"))


def last_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finding counts from the most recent scan."""
    return reports.last_scan(read(spark, data_dir, "scan_log"))


def alert_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all alerts for display to analysts."""
    return alerts.format_alerts_for_display(read(spark, data_dir, "fraud_alerts"))


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = STORES_AS_OF
) -> DataFrame:
    """Publish the dashboard snapshot and return it flattened to one row per field value."""
    locations = get_store_locations(data_dir, "tx_log", "fraud_alerts", "scan_log")
    return flatten_snapshot(
        publish_dashboard(spark, new_scratch_path(spark, "stores"), as_of, **locations)
    )


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the transaction log, graph edges and alerts."""
    return audit.reconcile(
        *[
            read(spark, data_dir, table)
            for table in ("tx_log", "sent_edges", "fraud_alerts")
        ]
    )


def audit_topic_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate offsets and offset gaps for each topic partition."""
    return audit.audit_deliveries(read(spark, data_dir, "topic_messages"))
