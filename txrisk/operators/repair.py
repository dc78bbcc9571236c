"""Restore consistency between the log, graph and alert stores after failed writes and redeliveries.

A transaction's *master* record is its log row, falling back to its first edge and then its alert. It is
*flagged* if it has an alert or a flagged edge. After a repair it has one log row, one edge with that flag and,
if flagged, one alert, all with the master record's amount. Other fields of existing rows are unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from txrisk import schemas
from txrisk.functions.times import JSON_TIMESTAMP_OPTIONS, timestamp_literal
from txrisk.operators.joins import skew_aware_join
from txrisk.operators.ordering import number_rows
from txrisk.session import materialize, materialize_with_metrics

_ID_COLUMN = "transaction_id"
# Stores in order of precedence, each with its schema and the sort column that determines an ID's first row.
_STORE_SPECS = {
    "log": (schemas.TRANSACTIONS, "created_at"),
    "edges": (schemas.EDGES, "edge_id"),
    "alerts": (schemas.ALERTS, "created_at"),
}


@dataclass(frozen=True)
class RepairPlan:
    """The repaired contents of the three stores, and a log of the ``changes`` in the ``schemas.REPAIRS`` schema."""

    transactions: DataFrame
    edges: DataFrame
    alerts: DataFrame
    changes: DataFrame


def plan_repair(
    transactions: DataFrame, edges: DataFrame, alerts: DataFrame, repaired_at: datetime
) -> RepairPlan:
    """Compute the repaired stores and their change log.

    A single shuffle selects each ID's first row from every store, with partial aggregation reducing hot IDs.
    Inserted rows take the master record's accounts, event time and type, and are created at ``repaired_at``.
    Inserted edges get IDs above the current maximum, and inserted alerts have no scores.
    """
    store_rows = [
        df.select(_ID_COLUMN, struct(*_STORE_SPECS[store][0].names).alias(store))
        for store, df in zip(_STORE_SPECS, (transactions, edges, alerts))
    ]
    store_rows = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), store_rows
    )
    first_rows = [
        min_by(store, struct(isnull(store), f"{store}.{_STORE_SPECS[store][1]}", store))
        for store in _STORE_SPECS
    ]
    has_duplicates = greatest(*map(count, _STORE_SPECS)) > 1
    is_flagged = bool_or(isnotnull("alerts") | col("edges.is_fraud").eqNullSafe(True))
    merged_df = (
        store_rows.groupBy(_ID_COLUMN)
        .agg(*first_rows, has_duplicates, is_flagged)
        .toDF(_ID_COLUMN, *_STORE_SPECS, "is_repeated", "flagged")
    )
    merged_df, metrics = materialize_with_metrics(
        merged_df, unlinked=count_if(isnull("edges"))
    )

    max_edge_id = (
        (edges.agg(F.max("edge_id")).first()[0] or 0) if metrics["unlinked"] else 0
    )
    missing_edges_df = number_rows(
        merged_df.where("edges IS NULL"), [_ID_COLUMN], "number"
    )
    merged_df = missing_edges_df.unionByName(
        merged_df.where("edges IS NOT NULL"), allowMissingColumns=True
    )
    repaired_df = materialize(
        merged_df.withColumns(
            _build_repaired_rows(
                col("number") + max_edge_id, timestamp_literal(repaired_at)
            )
        )
    )
    repaired_stores = [
        repaired_df.dropna(subset=f"new_{store}").select(f"new_{store}.*")
        for store in _STORE_SPECS
    ]
    return RepairPlan(
        *repaired_stores,
        _changes(repaired_df, store_rows).withColumn(
            "repaired_at", timestamp_literal(repaired_at)
        ),
    )


def _build_repaired_rows(new_edge_id: Column, repaired_at: Column) -> dict[str, Column]:
    def select_from_master(*values: Column | str) -> Column:
        log_value, edge_value, alert_value = (
            col(value) if isinstance(value, str) else value for value in values
        )
        return (
            when(isnotnull("log"), log_value)
            .when(isnotnull("edges"), edge_value)
            .otherwise(alert_value)
        )

    sender = select_from_master("log.sender_id", "edges.src", "alerts.sender_id")
    receiver = select_from_master("log.receiver_id", "edges.dst", "alerts.receiver_id")
    overrides = {
        "amount": select_from_master(*[f"{store}.amount" for store in _STORE_SPECS]),
        "is_fraud": col("flagged"),
    }
    insert_values = {
        _ID_COLUMN: col(_ID_COLUMN),
        "event_time": select_from_master(
            *[f"{store}.event_time" for store in _STORE_SPECS]
        ),
        "tx_type": select_from_master("log.tx_type", "edges.tx_type", lit("unknown")),
        "created_at": repaired_at,
        "edge_id": new_edge_id,
        "iso_flag": lit(0),
    } | {"sender_id": sender, "src": sender, "receiver_id": receiver, "dst": receiver}

    def build_store_row(store: str) -> Column:
        fields = []
        for field in _STORE_SPECS[store][0]:
            insert_value = insert_values.get(field.name, lit(None)).cast(field.dataType)
            base_value = when(isnull(store), insert_value).otherwise(
                col(store)[field.name]
            )
            fields.append(overrides.get(field.name, base_value).alias(field.name))
        return when(col("flagged") | lit(store != "alerts"), struct(*fields))

    return {f"new_{store}": build_store_row(store) for store in _STORE_SPECS} | {
        "master_store": select_from_master(*map(lit, _STORE_SPECS))
    }


def _changes(repaired_df: DataFrame, store_rows: DataFrame) -> DataFrame:
    survivors_df = repaired_df.where("is_repeated")
    duplicates_df = materialize(
        skew_aware_join(
            store_rows, survivors_df.select(_ID_COLUMN, "master_store"), [_ID_COLUMN]
        )
    )

    def build_store_changes(store: str) -> DataFrame:
        old_row = col(store)
        new_row = col(f"new_{store}")
        columns = [_ID_COLUMN, "master_store", store]
        removed_df = (
            duplicates_df.dropna(subset=store)
            .select(*columns)
            .exceptAll(survivors_df.select(*columns))
        )
        changes_df = (
            repaired_df.where(~old_row.eqNullSafe(new_row))
            .select(*columns, new_row)
            .unionByName(removed_df, allowMissingColumns=True)
        )
        change_type = (
            when(old_row.isNull(), "added")
            .when(new_row.isNull(), "removed")
            .otherwise("changed")
        )
        json_columns = [
            to_json(row, JSON_TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"})
            for row in (old_row, new_row)
        ]
        return changes_df.select(
            _ID_COLUMN, "master_store", lit(store), change_type, *json_columns
        )

    return reduce(DataFrame.union, map(build_store_changes, _STORE_SPECS)).toDF(
        *schemas.REPAIRS.names[:-1]
    )
