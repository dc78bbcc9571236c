"""Test store writes for batches that are too large for a single task."""

from pyspark.sql.functions import lit

from tests.support import column, make_df, get_query_plan, session_settings, transfer
from txrisk import session
from txrisk.operators.cleaning import clean
from txrisk.operators.ordering import number_rows
from txrisk.schemas import RAW_TRANSACTIONS, TEXT, build_schema
from txrisk.sources import keys, stores
from txrisk.sources.tables import Table


def test_large_bucket_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keys, "_ROWS_PER_WRITER", 100)
    table = Table(spark, str(tmp_path / "table"), build_schema(key=TEXT), key="key")
    df = spark.range(800).selectExpr("string(id) AS key")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}
    ):
        table.append(df)
    assert len(table.read().inputFiles()) > 1
    assert sorted(map(int, column(table.find(keys.LookupKeys.of(df)), "key"))) == list(
        range(800)
    )


def test_large_batch_is_deduplicated_only_once(spark, tmp_path, monkeypatch):
    plans = []
    target_stores = stores.Stores(spark, str(tmp_path))

    def number_rows_spy(edges_df, *args, **kwargs):
        plans.append(get_query_plan(edges_df))
        return number_rows(edges_df, *args, **kwargs)

    monkeypatch.setattr(stores, "number_rows", number_rows_spy)
    transfers_df = clean(
        make_df(spark, RAW_TRANSACTIONS, map(transfer, range(1, 9)))
    ).withColumn("flagged", lit(False))
    with session_settings(spark, {session.SLICE_ROWS_CONF: 3}):
        target_stores.add_edges(
            session.materialize(
                target_stores.with_holders(
                    transfers_df, stores.get_lookup_keys(transfers_df)
                )
            )
        )
    assert len(plans) == 1 and "Aggregate" not in plans[0]
    assert column(target_stores.edges.read(), "edge_id", "edge_id") == list(range(1, 9))
