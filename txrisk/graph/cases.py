"""Group related alerts into cases, so that an analyst reviews each ring or burst only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    first,
    unix_micros,
)

from txrisk.functions.numbers import round_to_cents
from txrisk.functions.times import HOUR
from txrisk.graph.components import connected_components
from txrisk.operators.joins import skew_aware_join
from txrisk.operators.ordering import with_trailing_aggregates
from txrisk.session import materialize


def group_into_cases(alerts: DataFrame, max_gap_hours: float = 1.0) -> DataFrame:
    """Return each alert's ``transaction_id`` with its case's aggregates. ``case_id`` is the smallest id in the case.

    Two alerts are linked if they share an account, as sender or receiver, and were created at most
    ``max_gap_hours`` apart. A case is a connected component of the resulting graph. Linking each alert to
    the previous alert of each of its accounts yields the same components, so a high-volume account adds
    only one edge per alert and never has to be excluded.
    """
    exploded_accounts = explode(
        array_distinct(array("sender_id", "receiver_id"))
    ).alias("account_id")
    account_alerts = with_trailing_aggregates(
        alerts.select(
            exploded_accounts,
            unix_micros("created_at").alias("time"),
            col("transaction_id").alias("src"),
        ),
        key=["account_id"],
        order=["time", "src"],
        size=1,
        inputs=[],
        dst=first("src"),
        previous_time=first("time"),
    )
    edges = account_alerts.where(
        col("time") - col("previous_time") <= round(max_gap_hours * HOUR)
    )
    components = connected_components(edges).withColumnRenamed(
        "vertex", "transaction_id"
    )
    case_alerts = materialize(
        alerts.select(
            "transaction_id",
            "sender_id",
            "receiver_id",
            "amount",
            "graph_pattern",
            "created_at",
        )
        .join(components, "transaction_id", "left")
        .withColumn("component", coalesce("component", "transaction_id"))
    )

    account_counts = (
        case_alerts.select("component", exploded_accounts)
        .distinct()
        .groupBy("component")
        .count()
    )
    cases = case_alerts.groupBy("component").agg(
        F.min("transaction_id").alias("case_id"),
        count("*").alias("case_alerts"),
        count("graph_pattern").alias("case_confirmed"),
        round_to_cents(F.sum("amount")).alias("case_amount"),
        F.min("created_at").alias("opened_at"),
        F.max("created_at").alias("last_alert_at"),
    )
    cases = cases.join(account_counts, "component")
    return skew_aware_join(
        case_alerts.select("transaction_id", "component"), cases, ["component"]
    ).select(
        "transaction_id",
        "case_id",
        "case_alerts",
        "case_confirmed",
        col("count").alias("case_accounts"),
        "case_amount",
        "opened_at",
        "last_alert_at",
    )
