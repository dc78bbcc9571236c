"""Tests for table file layout and compaction."""

from contextlib import contextmanager
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, column, get_query_plan, session_settings
from txrisk.schemas import LONG, TEXT, TIME, build_schema
from txrisk.session import BUCKET_ROWS_CONF, GROUP_ROWS_CONF
from txrisk.sources.keys import LookupKeys
from txrisk.sources.tables import Table


def test_compacted_file_is_split_into_row_groups_for_parallel_reads(spark, tmp_path):
    table, compacted = (
        Table(spark, str(tmp_path / name), build_schema(id=LONG))
        for name in ("table", "copy")
    )
    table.append(spark.range(1000), "first")
    with session_settings(spark, {GROUP_ROWS_CONF: 100}):
        table.compact_into(compacted)
    assert [
        pq.read_metadata(path).num_row_groups
        for path in (tmp_path / "copy").rglob("part-*.parquet")
    ] == [10]
    assert column(compacted.read(), "id") == [*range(1000)]


def test_already_bucketed_batch_is_compacted_without_shuffle(spark, tmp_path):
    table, compacted, rebucketed = (
        Table(spark, str(tmp_path / name), build_schema(id=LONG), key="id")
        for name in "abc"
    )
    with mock.patch.object(
        DataFrameWriter, "save", autospec=True, side_effect=DataFrameWriter.save
    ) as save:
        table.append(spark.range(1000), "import")
        table.compact_into(compacted)
        with session_settings(spark, {BUCKET_ROWS_CONF: 50}):
            compacted.compact_into(rebucketed)
    assert [
        "Exchange" in get_query_plan(call.args[0]._df) for call in save.call_args_list
    ] == [True, False, True]
    assert [len(target.read().inputFiles()) for target in (compacted, rebucketed)] == [
        1,
        16,
    ]
    assert (
        column(compacted.read("import"), "id")
        == column(rebucketed.find(LookupKeys.of(compacted.read())), "id")
        == [*range(1000)]
    )
    (path,) = (tmp_path / "b").rglob("part-*.parquet")
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"


@contextmanager
def collected_plans(spark):
    """Capture the query plan of every DataFrame collected to the driver inside the block."""
    df_class, plans = type(spark.range(1)), []
    original_collect = df_class.collect

    def collect_spy(df):
        plans.append(get_query_plan(df))
        return original_collect(df)

    with mock.patch.object(df_class, "collect", collect_spy):
        yield plans


def test_compaction_sizes_all_writes_from_parquet_footers(spark, tmp_path):
    schema = build_schema(id=TEXT, time=TIME)
    table, compacted = (
        Table(spark, str(tmp_path / name), schema, dated_by="time", key="id")
        for name in "ab"
    )
    # Includes duplicate ids, null ids and null times. The batches only fill 16 buckets per day once merged.
    df = spark.range(200).selectExpr(
        "string(nullif(id % 90, 0)) id", "timestamp_seconds(nullif(id % 2, 0)) time"
    )
    for name in ("run-1", "run-2", "run-3", "import"):
        table.append(df, name)
    table.append(df.limit(0), "other-1")
    with session_settings(spark, {BUCKET_ROWS_CONF: 10}), collected_plans(
        spark
    ) as plans:
        table.compact_into(compacted)
    assert ["PushedAggregation: [COUNT(*)]" in plan for plan in plans] == [True]
    assert compacted.batches() == ["0", "import", "other-1", "run-3"]
    assert [
        len(compacted.read(name).inputFiles()) > 2 for name in compacted.batches()
    ] == [True, False, False, False]
    assert_same_rows(compacted.read(), table.read())


def test_greatest_uses_aggregate_pushdown_unless_column_has_nulls(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "table"), build_schema(key=TEXT, id=LONG), key="key"
    )
    assert table.greatest("id") is None
    table.append(spark.range(0).selectExpr("'a' AS key", "id"))
    assert table.greatest("id") is None
    for ids_df in (spark.range(500, 1000), spark.range(-5, 500)):
        table.append(ids_df.selectExpr("string(id % 7) AS key", "id"))
    with collected_plans(spark) as plans:
        assert table.greatest("id") == 999
    assert "PushedAggregation: [MAX(id)]" in plans[-1] and not any(
        "PushedAggregation: []" in plan for plan in plans
    )
    table.append(spark.range(3).selectExpr("'a' AS key", "CAST(null AS long) AS id"))
    assert table.greatest("id") == 999
