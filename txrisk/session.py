"""Spark session helpers, size settings, and the shared directory for intermediate results."""

from __future__ import annotations

import math
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

SLICE_ROWS_CONF = "spark.txrisk.sliceRows"
HOT_KEY_ROWS_CONF = "spark.txrisk.hotKeyRows"
BROADCAST_BYTES_CONF = "spark.txrisk.broadcastBytes"
PARTITION_ROWS_CONF = "spark.txrisk.partitionRows"
BUCKET_ROWS_CONF = "spark.txrisk.bucketRows"
GROUP_ROWS_CONF = "spark.txrisk.groupRows"
LISTED_KEYS_CONF = "spark.txrisk.listedKeys"
LISTED_BYTES_CONF = "spark.txrisk.listedBytes"

_DEFAULTS = {
    # Minimum average rows per slice when splitting ordered groups.
    SLICE_ROWS_CONF: 10_000,
    # Row count at which a join key is treated as skewed and spread across tasks.
    HOT_KEY_ROWS_CONF: 50_000,
    # Maximum measured size, in bytes, of a key list that can be broadcast.
    BROADCAST_BYTES_CONF: 32 * 1024 * 1024,
    # Target rows per partition or file when sizing from a row count.
    PARTITION_ROWS_CONF: 20_000,
    # Minimum average rows per hash bucket when writing to a keyed table.
    BUCKET_ROWS_CONF: 250_000,
    # Rows per Parquet row group in a keyed table. A point lookup reads one group; this fills a 256 KB Bloom filter.
    GROUP_ROWS_CONF: 50_000,
    # Maximum number of lookup keys pushed down to Parquet as an IN filter regardless of table size.
    LISTED_KEYS_CONF: 1_000,
    # For larger tables, the pushdown limit is LISTED_KEYS_CONF keys per this many bytes of table data.
    LISTED_BYTES_CONF: 64 * 1024 * 1024,
}

_CHECKPOINT_SCOPE: ContextVar[CheckpointScope | None] = ContextVar(
    "checkpoint_scope", default=None
)


def build_session(
    master: str | None = None, config: dict[str, Any] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``config`` overrides them."""
    default_config = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    builder = SparkSession.builder.appName("txrisk").config(
        map=default_config | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_setting(spark: SparkSession, name: str) -> int:
    """Read one of the library's size settings from the session."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for ``row_count`` rows, capped at the session's shuffle partition count."""
    return max(
        1,
        min(
            get_shuffle_partitions(spark),
            math.ceil(row_count / get_size_setting(spark, PARTITION_ROWS_CONF)),
        ),
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="txrisk-")
    if posixpath.normpath(urlsplit(shared_dir).path) not in (
        sc.getCheckpointDir() or ""
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/txrisk/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it can be reused and survives executor loss."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    scope = _CHECKPOINT_SCOPE.get()
    return scope.own(checkpointed_df) if scope else checkpointed_df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the values of the aggregate ``metrics``.

    An ``Observation`` would avoid the second pass, but once a session has used one, Spark 4.1 can no
    longer serialize a fitted random forest for its tasks.
    """
    checkpointed_df = materialize(df)
    return checkpointed_df, dict(
        zip(metrics, checkpointed_df.agg(*metrics.values()).collect()[0])
    )


class CheckpointScope:
    """Track the checkpoints of an iterative job so that they can be deleted as soon as they are no longer needed.

    This keeps disk usage independent of the iteration count and of garbage collection. When used as a context
    manager, it also deletes any remaining checkpoints on exit.
    """

    def __init__(self) -> None:
        self._made: dict[str, SparkSession] = {}

    def __enter__(self) -> CheckpointScope:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release_all_but()

    def materialize(self, df: DataFrame) -> DataFrame:
        return self.own(materialize(df))

    def own(self, checkpointed_df: DataFrame) -> DataFrame:
        """Register a newly materialized DataFrame for cleanup by this scope."""
        (checkpoint_dir,) = _get_checkpoint_dirs(checkpointed_df)
        self._made[checkpoint_dir] = checkpointed_df.sparkSession
        return checkpointed_df

    def hand_over(
        self, checkpointed_df: DataFrame, target_scope: CheckpointScope
    ) -> DataFrame:
        """Transfer ownership of a checkpoint to ``target_scope`` so that it can outlive this scope."""
        (checkpoint_dir,) = _get_checkpoint_dirs(checkpointed_df)
        target_scope._made[checkpoint_dir] = self._made.pop(checkpoint_dir)
        return checkpointed_df

    def release_all_but(self, *retained_dfs: DataFrame) -> None:
        """Delete this scope's checkpoints, except those that any of ``retained_dfs`` depends on."""
        for checkpoint_dir in set(self._made).difference(
            *map(_get_checkpoint_dirs, retained_dfs)
        ):
            spark = self._made.pop(checkpoint_dir)
            path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def checkpoint_scope() -> Iterator[CheckpointScope]:
    """On exit, delete everything materialized in the block, including in nested calls and :func:`run_concurrently`.

    Work in other threads is not affected.
    """
    with CheckpointScope() as scope:
        token = _CHECKPOINT_SCOPE.set(scope)
        try:
            yield scope
        finally:
            _CHECKPOINT_SCOPE.reset(token)


def _get_checkpoint_dirs(df: DataFrame) -> set[str]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    rdds = [
        leaf.rdd()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRDD"
    ]
    return {
        rdd.getCheckpointFile().get()
        for rdd in rdds
        if rdd.getCheckpointFile().isDefined()
    }


def as_table(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Like :func:`materialize`, but write compressed Parquet, which suits large rows and column pruning.

    Parquet buffers many rows in memory, so set ``rows_per_file`` when rows are megabytes in size.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty.

    ``createDataFrame`` is avoided because it would make ``spark`` the thread's active session.
    """
    return create_single_row_df(spark).limit(0).to(schema.toNullable())


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Return a single-row DataFrame of column expressions that need no input data."""
    return spark.range(1, numPartitions=1).select(*columns)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark`` so that it is planned with that session's configuration."""
    return create_empty_df(spark, df.schema).union(df)


def clone_session(spark: SparkSession, overrides: dict[str, Any]) -> SparkSession:
    """Return a new session with the current configuration of ``spark`` plus ``overrides``; ``spark`` is unchanged."""
    new_session = spark.newSession()
    inherited_config = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    # Disable artifact isolation so that the new session shares the class loader and reuses compiled code.
    for name, value in (
        inherited_config | {"spark.sql.artifact.isolation.enabled": False} | overrides
    ).items():
        new_session.conf.set(name, value)
    return new_session


def create_iteration_session(
    spark: SparkSession, row_count: int, max_partitions: float = math.inf
) -> SparkSession:
    """Return a cloned session tuned for iterating over about ``row_count`` rows; ``spark`` is unchanged.

    Every shuffle uses the same partition count, capped at ``max_partitions``. Data then stays co-partitioned
    across iterations and checkpoints. AQE is disabled because it would break this partitioning.
    """
    num_partitions = min(estimate_num_partitions(spark, row_count), max_partitions)
    overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        # Every iteration is checkpointed, so its shuffle files can be deleted without waiting for garbage collection.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    }
    return clone_session(spark, overrides)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
