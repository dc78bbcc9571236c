"""Read input tables from a data directory and stage scratch copies as stores, topics and CSV files."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txrisk import schemas
from txrisk.session import run_concurrently, new_scratch_path
from txrisk.sources.history import write_numbered_lines
from txrisk.sources.stores import Stores
from txrisk.sources.tables import Table
from txrisk.streaming.replay import stage_in_batches

TABLE_SCHEMAS = {
    "raw_transactions": schemas.RAW_TRANSACTIONS,
    "model_votes": schemas.MODEL_VOTES,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "history_lines": schemas.HISTORY_LINES,
    "tx_log": schemas.TRANSACTIONS,
    "fraud_alerts": schemas.ALERTS,
    "sent_edges": schemas.EDGES,
    "accounts": schemas.ACCOUNTS,
    "pattern_marks": schemas.PATTERN_MARKS,
    "scan_log": schemas.SCAN_LOG,
}

# Export timestamps of the stored tables and the topic. Queries use these as the current time.
STORES_AS_OF = datetime(2025, 3, 7, 12, tzinfo=timezone.utc)
TOPIC_AS_OF = datetime(2025, 3, 12, 12, tzinfo=timezone.utc)

REPLAY_BATCHES = 3

# Maps each table to the store it was exported from.
_STORE_NAME_BY_TABLE = {
    "tx_log": "transactions",
    "fraud_alerts": "alerts",
    "sent_edges": "edges",
    "accounts": "accounts",
    "scan_log": "scan_log",
}
_ARRIVAL_ORDER = {
    "raw_transactions": ["seq"],
    "topic_messages": ["seq"],
    "tx_log": ["created_at", "transaction_id"],
    "fraud_alerts": ["created_at", "transaction_id"],
    "sent_edges": ["edge_id"],
    "scan_log": ["scanned_at", "scan_id"],
}
_IMPORT = "import"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(_path(data_dir, table))


def get_store_locations(data_dir: str, *tables: str) -> dict[str, str]:
    """Return the ``locations`` mapping that lets a job read ``tables`` in place, for read-only use."""
    return {_STORE_NAME_BY_TABLE[table]: _path(data_dir, table) for table in tables}


def import_stores(spark: SparkSession, data_dir: str, *tables: str) -> Stores:
    """Create scratch stores seeded with copies of ``tables``."""
    stores = Stores(spark, new_scratch_path(spark, "stores"))
    copy_tasks = [
        partial(_get_store(stores, table).append, read(spark, data_dir, table), _IMPORT)
        for table in tables
    ]
    run_concurrently(spark, *copy_tasks)
    return stores


def read_with_new_flag(store: Table) -> DataFrame:
    """Read a store created by :func:`import_stores`, flagging rows added after the import with ``is_new``."""
    return (
        store.read_with_batch()
        .withColumn("is_new", col("batch") != _IMPORT)
        .drop("batch")
    )


def replayed(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batches: int = REPLAY_BATCHES,
    path: str | None = None,
) -> Table:
    """Stage ``table`` in a directory for streaming replay in arrival order."""
    path = path or new_scratch_path(spark, "replay")
    return stage_in_batches(
        read(spark, data_dir, table), _ARRIVAL_ORDER[table], path, batches
    )


def create_replay_topic(spark: SparkSession, data_dir: str) -> str:
    """Create a file-backed topic that replays the stored messages and return its path."""
    return replayed(spark, data_dir, "topic_messages").path


def create_replay_stores(
    spark: SparkSession, data_dir: str, *tables: str, batches: int = REPLAY_BATCHES
) -> Stores:
    """Create scratch stores that replay ``tables`` in micro-batches when read as streams."""
    stores = Stores(spark, new_scratch_path(spark, "stores"))
    replay_tasks = [
        partial(
            replayed, spark, data_dir, table, batches, _get_store(stores, table).path
        )
        for table in tables
    ]
    run_concurrently(spark, *replay_tasks)
    return stores


def export_history_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the stored history lines as numbered CSV files and return the output path."""
    path = new_scratch_path(spark, "history")
    write_numbered_lines(read(spark, data_dir, "history_lines"), path)
    return path


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _get_store(stores: Stores, table: str) -> Table:
    return getattr(stores, _STORE_NAME_BY_TABLE[table])
