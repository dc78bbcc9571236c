"""Test data builders and helpers for comparing results against DuckDB. All rows built here are synthetic."""

from __future__ import annotations

import io
import itertools
import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk import schemas
from txrisk.graph.edges import DETECTOR_COLUMNS, TransferGraph
from txrisk.plans.inputs import TABLE_SCHEMAS
from txrisk.sources.tables import Table

NOON = datetime(2025, 3, 7, 12, tzinfo=timezone.utc)


def parametrize_query(
    query: Callable[..., DataFrame], tables: str = "sample", **query_kwargs: Any
) -> pytest.MarkDecorator:
    """Mark a test so its ``result`` fixture runs ``query`` on the ``sample``, ``awkward`` or ``empty`` tables."""
    return pytest.mark.runs(query, tables, **query_kwargs)


def before_noon(**duration: float) -> datetime:
    return NOON - timedelta(**duration)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, Any]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_write(
    table_name: str, at_call: int = 1, after_writing: bool = False
) -> Iterator[None]:
    """Fail one append to the named table, simulating a job crash just before or after the write."""
    original_append = Table.append
    call_counter = itertools.count(1)

    def flaky_append(
        table: Table, rows: DataFrame, batch: str | None = None, **options: Any
    ) -> None:
        should_fail = table.path.endswith(table_name) and next(call_counter) == at_call
        if after_writing or not should_fail:
            original_append(table, rows, batch, **options)
        if should_fail:
            raise OSError("made-up failure")

    with mock.patch.object(Table, "append", flaky_append):
        yield


@contextmanager
def watching_checkpoints(
    spark: SparkSession, observe: Callable[[DataFrame, DataFrame], Any]
) -> Iterator[list]:
    """Record the result of ``observe(df, checkpointed_df)`` for every DataFrame that is checkpointed."""
    dataframe_class = type(spark.range(1))
    observations = []
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        observations.append(observe(df, checkpointed_df))
        return checkpointed_df

    with mock.patch.object(dataframe_class, "checkpoint", checkpoint_spy):
        yield observations


def track_checkpoint_sizes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    return watching_checkpoints(
        spark, lambda _, checkpointed_df: checkpointed_df.count()
    )


def make_df(
    spark: SparkSession, schema: StructType | str, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from ``records``, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def collect_dicts(df: DataFrame, *order: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, sorted by the ``order`` columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in order]
    )


def column(df: DataFrame, name: str, *order: str) -> list:
    return [row[name] for row in collect_dicts(df, *(order or [name]))]


def collect_tuples(df: DataFrame, *columns: str, by: str | None = None) -> list[tuple]:
    """Collect rows as tuples of the given columns (all by default), optionally sorted on ``by``."""
    return [
        tuple(row[name] for name in columns or row)
        for row in collect_dicts(df, *([by] if by else []))
    ]


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_scan_metrics(df: DataFrame) -> tuple[int, int]:
    """Run ``df`` with adaptive query execution disabled and return the file and row counts of its Parquet scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return tuple(
        sum(scan.metrics().apply(name).value() for scan in scans)
        for name in ("numFiles", "numOutputRows")
    )


def transfer(seq: int, **changes: Any) -> dict:
    """Build a valid raw transfer record."""
    return {
        "seq": seq,
        "transaction_id": f"t{seq:03d}",
        "event_time": str(1_741_000_000 + 60 * (seq % 1000)),
        "tx_type": "transfer",
        "amount": 100.0,
        "sender_id": "A",
        "receiver_id": "B",
        "sender_balance_before": 500.0,
        "sender_balance_after": 400.0,
        "receiver_balance_before": 0.0,
        "receiver_balance_after": 100.0,
        "received_at": NOON + timedelta(seconds=seq % 1000),
    } | changes


def make_message(seq: int, value: str | None = "", **changes: Any) -> dict:
    """Build a topic message with ``value`` as its payload, defaulting to a valid JSON transfer."""
    payload = transfer(seq, **changes)
    metadata = {name: payload.pop(name) for name in ("seq", "received_at")} | {
        "kafka_partition": 0,
        "kafka_offset": seq,
    }
    payload["type"], payload["timestamp"] = payload.pop("tx_type"), payload.pop(
        "event_time"
    )
    return metadata | {"msg_value": json.dumps(payload) if value == "" else value}


def make_edge(
    edge_id: int, src: str, dst: str, amount: float = 100.0, **changes: Any
) -> dict:
    """Build an edge record with an event time one hour before ``NOON``."""
    return {
        "edge_id": edge_id,
        "transaction_id": f"t{edge_id:03d}",
        "src": src,
        "dst": dst,
        "amount": float(amount),
        "event_time": before_noon(hours=1),
        "tx_type": "transfer",
        "is_fraud": False,
    } | changes


def parse_edges(pairs: str, **changes: Any) -> list[dict]:
    """Parse source-destination pairs such as ``"AB BC CA"`` into edge records."""
    return [
        make_edge(edge_id, src, dst, **changes)
        for edge_id, (src, dst) in enumerate(pairs.split())
    ]


def make_graph(spark: SparkSession, edges: Iterable[dict]) -> TransferGraph:
    return TransferGraph.snapshot(
        make_df(spark, schemas.EDGES, edges),
        (*DETECTOR_COLUMNS, "edge_id", "fraud_pattern"),
    )


def alert(transaction_id: str, **changes: Any) -> dict:
    """Build an alert record created at ``NOON``. The shared columns also make it usable as a transaction record."""
    return {
        "transaction_id": transaction_id,
        "tx_type": "transfer",
        "sender_id": "A",
        "receiver_id": "B",
        "amount": 100.0,
        "iso_flag": 0,
        "created_at": NOON,
    } | changes


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a tolerance because summation order can vary."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return sorted(
        table.to_pylist(),
        key=lambda row: [(row[f.name] is None, row[f.name]) for f in sort_fields],
    )


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
