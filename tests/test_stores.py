import json
import re
import shutil
from dataclasses import replace
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, md5

from tests.support import (
    NOON,
    before_noon,
    alert,
    assert_same_rows,
    column,
    make_edge,
    failing_write,
    make_df,
    get_query_plan,
    collect_dicts,
    parametrize_query,
    get_scan_metrics,
    session_settings,
    transfer,
    collect_tuples,
    watching_checkpoints,
)
from txrisk import schemas
from txrisk.functions.times import DAY
from txrisk.jobs.export import AuditExport, build_id_range_predicates, build_audit_ddl
from txrisk.jobs.repair import repair_stores
from txrisk.operators.alerts import with_decision, with_alert_flag
from txrisk.operators.cleaning import clean
from txrisk.session import (
    BROADCAST_BYTES_CONF,
    BUCKET_ROWS_CONF,
    GROUP_ROWS_CONF,
    LISTED_BYTES_CONF,
    LISTED_KEYS_CONF,
    materialize,
)
from txrisk.sources.keys import LookupKeys
from txrisk.sources.stores import Stores, get_lookup_keys
from txrisk.sources.tables import Table, UpsertTable


@pytest.fixture
def stores(spark, tmp_path):
    return Stores(spark, str(tmp_path))


def make_decisions_df(spark, transfers):
    votes = {"rf_score": lit(0.912345), "xgb_score": lit(0.1), "iso_flag": lit(False)}
    scored_df = clean(make_df(spark, schemas.RAW_TRANSACTIONS, transfers)).withColumns(
        votes
    )
    return with_alert_flag(with_decision(scored_df), "label")


def make_marks_df(spark, *entries):
    return make_df(
        spark,
        schemas.PATTERN_MARKS,
        [dict(zip(schemas.PATTERN_MARKS.names, entry)) for entry in entries],
    )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), schemas.build_schema(id=schemas.LONG))
    with pytest.raises(PySparkException, match="lost"):
        table.append(
            spark.range(10).selectExpr("if(id < 9, id, raise_error('lost')) AS id"),
            "one",
        )
    assert list(tmp_path.iterdir()) == []
    for size in (3, 5):
        table.append(spark.range(size), "one")
    snapshot_df = table.read()
    table.append(spark.range(1), "two")
    assert (column(snapshot_df, "id"), column(table.read(), "id")) == (
        [0, 1, 2],
        [0, 0, 1, 2],
    )


def test_first_write_wins_in_every_store(spark, stores):
    first_batch = [
        transfer(1, transaction_id="x", amount=-1.0),
        transfer(2, transaction_id="x"),
        transfer(3, transaction_id="x", amount=3.0, is_fraud=True),
    ]
    second_batch = [
        transfer(0, transaction_id="x", amount=4.0, is_fraud=True),
        transfer(1, transaction_id="X", sender_id=""),
    ]
    for transfers_df in (
        make_decisions_df(spark, first_batch),
        make_decisions_df(spark, second_batch),
    ):
        stores.add_transactions(transfers_df)
        stores.add_accounts(transfers_df)
        stores.add_edges(transfers_df)
        stores.add_alerts(transfers_df.where("flagged"))
    assert column(stores.transactions.read(), "amount") == [100, 100]
    assert column(stores.accounts.read(), "account_id") == ["", "A", "B"]
    assert collect_tuples(
        stores.read_edges(), "transaction_id", "is_fraud", by="edge_id"
    ) == [("x", False), ("X", False)]
    assert collect_tuples(
        stores.read_alerts(), "amount", "rf_score", "is_fraud_label"
    ) == [(3, 0.9123, 1)]


def ids(spark, *bounds):
    return spark.range(*bounds).select(md5(col("id").cast("string")).alias("id"))


@pytest.fixture(scope="module")
def long_lived(spark, tmp_path_factory):
    """Create a table of 16,000 ids in 16 buckets, followed by two small appends."""
    table = Table(
        spark,
        str(tmp_path_factory.mktemp("keyed")),
        schemas.build_schema(id=schemas.TEXT),
        key="id",
    )
    with session_settings(spark, {BUCKET_ROWS_CONF: 500}):
        for bounds in ((0, 16_000), (16_000, 16_100), (16_100, 16_200)):
            table.append(ids(spark, *bounds))
    return table


def test_lookup_prunes_buckets_and_avoids_shuffle(spark, long_lived):
    with session_settings(spark, {LISTED_KEYS_CONF: 0}):
        matched_df = long_lived.find(LookupKeys.of(ids(spark, 1)))
    assert (
        get_scan_metrics(long_lived.read())[0] == 16 + 2
        and get_scan_metrics(matched_df)[0] == 1 + 2
        and matched_df.count() == 1
    )
    assert "dynamicpruning" in get_query_plan(
        matched_df
    ) and "hashpartitioning" not in get_query_plan(matched_df)
    assert {
        path.name.partition("=")[0] for path in Path(long_lived.path).iterdir()
    } == {"batch"}


def test_bloom_filters_skip_all_rows_for_new_ids(spark, long_lived):
    assert get_scan_metrics(long_lived.find(LookupKeys.of(ids(spark, -300, 0)))) == (
        16 + 2,
        0,
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {LISTED_KEYS_CONF: 0}, {BROADCAST_BYTES_CONF: 0}],
    ids=["list", "broadcast", "shuffle"],
)
def test_append_new_deduplicates_against_full_history(
    spark, long_lived, tmp_path, limits
):
    table = replace(
        long_lived, path=str(shutil.copytree(long_lived.path, tmp_path / "copy"))
    )
    # The last of these synthetic ids is invalid UTF-8.
    edge_case_ids_df = spark.sql(
        r"SELECT explode(array('', 'it\'s $' || '{x}', string(X'ff00'))) AS id"
    )
    with session_settings(spark, limits):
        for batch_name in ("first", "again"):
            table.append_new(
                ids(spark, -50, 16_200, 50).union(edge_case_ids_df), batch_name
            )
    assert (table.read("first").count(), table.read("again").count()) == (1 + 3, 0)


@pytest.fixture(scope="module")
def compacted(spark, tmp_path_factory):
    """Create a table of 160,000 ids in 16 buckets with 700-row row groups, followed by one small append."""
    table = Table(
        spark,
        str(tmp_path_factory.mktemp("compacted")),
        schemas.build_schema(id=schemas.TEXT),
        key="id",
    )
    with session_settings(spark, {BUCKET_ROWS_CONF: 5_000, GROUP_ROWS_CONF: 700}):
        for bounds in ((0, 160_000), (160_000, 160_010)):
            table.append(ids(spark, *bounds))
    return table


def test_large_lookup_skips_most_non_matching_row_groups(spark, compacted):
    existing_ids_df = ids(spark, 0, 160_001, 16_000)
    lookup_keys = LookupKeys.of(ids(spark, -8_000, 0).union(existing_ids_df))
    assert get_scan_metrics(compacted.find(lookup_keys))[1] == 160_010
    with session_settings(spark, {LISTED_BYTES_CONF: 100_000}):
        matched_df = compacted.find(lookup_keys)
    extra_rows_scanned = get_scan_metrics(matched_df)[1] - (10 * 700 + 10)
    assert (
        extra_rows_scanned < 160_000 / 10
        and "hashpartitioning" not in get_query_plan(matched_df)
    )
    assert_same_rows(matched_df, existing_ids_df)


def test_long_key_list_prunes_buckets_and_is_not_pushed_down_to_small_files(
    spark, compacted
):
    with session_settings(spark, {LISTED_KEYS_CONF: 1, LISTED_BYTES_CONF: 1_000_000}):
        files_scanned, rows_scanned = get_scan_metrics(
            compacted.find(LookupKeys.of(ids(spark, -2, 0)))
        )
    assert files_scanned <= 2 + 1 and rows_scanned == 10


@pytest.mark.parametrize(
    "limits",
    [{}, {LISTED_KEYS_CONF: 1, LISTED_BYTES_CONF: 1}],
    ids=["short list", "long list"],
)
def test_invalid_utf8_id_is_deduplicated(spark, tmp_path, limits):
    table = Table(spark, str(tmp_path), schemas.build_schema(id=schemas.TEXT), key="id")
    with session_settings(spark, limits):
        for batch_name in ("first", "again"):
            # The invalid id is synthetic. The batch's other id is new, so no other key causes its row group to be read.
            table.append_new(
                spark.sql(
                    f"SELECT explode(array('{batch_name}', string(X'ff00'))) AS id"
                ),
                batch_name,
            )
    assert (table.read("first").count(), column(table.read("again"), "id")) == (
        2,
        ["again"],
    )


def test_compaction_adds_buckets_to_unbucketed_table(spark, tmp_path):
    source, target = (
        Table(
            spark, str(tmp_path / name), schemas.build_schema(id=schemas.TEXT), key="id"
        )
        for name in "ab"
    )
    for batch_id in range(3):
        ids(spark, 10 * batch_id, 10 * batch_id + 10).write.parquet(
            f"{source.path}/batch=run-{batch_id}"
        )
    source.compact_into(target)
    target.append_new(ids(spark, 32), "next")
    assert all("key_bucket=" in file for file in target.read().inputFiles())
    assert_same_rows(target.read(), ids(spark, 32))


def test_compaction_drops_old_versions_of_upserted_rows(spark, tmp_path):
    schema = schemas.build_schema(id=schemas.LONG, value=schemas.INT)
    source, target = (
        UpsertTable(spark, str(tmp_path / name), schema, ["id"])
        for name in ("table", "copy")
    )
    for version in range(9):
        source.upsert(
            spark.range(2 if version else 3).withColumn("value", lit(version)), version
        )
    source.compact_into(target)
    assert len(target.read().inputFiles()) == 2
    for table in (source, target):
        assert collect_tuples(table.read(), by="id") == [(0, 8), (1, 8), (2, 0)]
        assert collect_tuples(
            table.look_up(LookupKeys.of(spark.range(1, 4)), version=8), by="id"
        ) == [(1, 7), (2, 0)]


@pytest.mark.parametrize(
    "limits",
    [{}, {BROADCAST_BYTES_CONF: 0}, {LISTED_KEYS_CONF: 1, LISTED_BYTES_CONF: 1}],
    ids=["small batch", "large batch", "large stores"],
)
def test_single_lookup_deduplicates_stores_with_different_existing_keys(
    spark, stores, limits
):
    stores.transactions.append(make_df(spark, schemas.TRANSACTIONS, [alert("t001")]))
    stores.edges.append(make_df(spark, schemas.EDGES, [make_edge(2, "A", "B")]))
    stores.alerts.append(make_df(spark, schemas.ALERTS, [alert("t003")]))
    stores.accounts.append(
        make_df(spark, schemas.ACCOUNTS, [{"account_id": "A"}, {"account_id": "t002"}])
    )
    transfers_df = make_decisions_df(
        spark, [transfer(seq, receiver_id="t001", is_fraud=True) for seq in (1, 2, 3)]
    )
    with session_settings(spark, limits):
        transfers_df = materialize(
            stores.with_holders(transfers_df, get_lookup_keys(transfers_df))
        )
    with mock.patch.object(LookupKeys, "found_in", side_effect=AssertionError):
        for add_to_store in (
            stores.add_transactions,
            stores.add_edges,
            stores.add_alerts,
            stores.add_accounts,
        ):
            add_to_store(transfers_df, "new")
    tables = stores.transactions, stores.edges, stores.alerts, stores.accounts
    added_keys = [column(table.read("new"), table.key) for table in tables]
    assert added_keys == [
        ["t002", "t003"],
        ["t001", "t003"],
        ["t001", "t002"],
        ["t001"],
    ]


@pytest.mark.parametrize(
    "limit, stored", [(200, 1), (0, 2)], ids=["few known", "many known"]
)
def test_reading_large_batch_after_lookup_avoids_shuffle(spark, stores, limit, stored):
    stores.transactions.append(make_df(spark, schemas.TRANSACTIONS, [alert("t001")]))
    stores.accounts.append(make_df(spark, schemas.ACCOUNTS, [{"account_id": "A"}]))
    transfers_df = make_decisions_df(spark, [transfer(seq) for seq in (1, 2)])
    with session_settings(spark, {BROADCAST_BYTES_CONF: limit}), watching_checkpoints(
        spark, lambda *_: None
    ) as checkpoints:
        lookup_keys = get_lookup_keys(transfers_df)
        enriched_df = stores.with_holders(transfers_df, lookup_keys)
    assert (
        not lookup_keys.is_small
        and len(checkpoints) == stored
        and "hashpartitioning" not in get_query_plan(enriched_df, "simple")
    )
    lookup_results = collect_tuples(
        enriched_df, "held_by", "sender_known", "receiver_known", by="seq"
    )
    assert lookup_results == [(["transactions"], True, False), (None, True, False)]


def test_edge_id_sequence_continues_without_reading_stored_edges(spark, stores):
    stores.edges.append(make_df(spark, schemas.EDGES, [make_edge(41, "A", "B")]))
    stores.add_edges(make_decisions_df(spark, [transfer(1), transfer(2)]))
    fail_if_called = mock.Mock(side_effect=AssertionError)
    with mock.patch.multiple(Table, read=fail_if_called, greatest=fail_if_called):
        stores.add_edges(make_decisions_df(spark, [transfer(3)]))
    assert column(stores.edges.read(), "edge_id") == [41, 42, 43, 44]


def test_read_around_late_row_prunes_intermediate_day_partitions(
    spark, stores, tmp_path
):
    transactions_df = make_df(
        spark,
        schemas.TRANSACTIONS,
        [alert(str(days), created_at=before_noon(days=days)) for days in range(9)],
    )
    stores.transactions.append(transactions_df)
    # Corrupt one day's files so the test fails if that partition is read.
    for file in tmp_path.glob("transactions/*/day=2025-03-03/part-*"):
        file.write_bytes(bytes(file.stat().st_size))
    times_df = make_df(
        spark, "time timestamp", [{"time": before_noon(days=7)}, {"time": NOON}, {}]
    )
    assert column(
        stores.transactions.read_around(times_df, DAY, DAY), "transaction_id"
    ) == list("01678")


def test_alert_json_is_nested_and_includes_null_fields(spark, stores, tmp_path):
    stores.alert_file.append(
        make_decisions_df(spark, [transfer(1, event_time="1.000001")])
    )
    (record,) = [
        json.loads(line)
        for file in tmp_path.rglob("part-*.json")
        for line in file.read_text().splitlines()
    ]
    assert record["prediction"]["model_votes"] == {
        "random_forest": 0.9123,
        "xgboost": 0.1,
        "isolation_forest": False,
    }
    assert (record["timestamp"], record["fraud_pattern"], record["test_mode"]) == (
        "1970-01-01T00:00:01.000001Z",
        None,
        True,
    )


def test_alert_keeps_first_confirmation(spark, stores):
    stores.alerts.append(
        make_df(
            spark,
            schemas.ALERTS,
            [*map(alert, "abd"), alert("c", graph_pattern="burst")],
        )
    )
    conflicting_marks = [(5, "a", "burst"), (5, "a", "ring"), (6, "a", "cycle")]
    stores.confirm_alerts(
        make_marks_df(spark, *conflicting_marks, (5, "b", "hub"), (5, "c", "cycle"))
    )
    stores.confirm_alerts(
        make_marks_df(
            spark,
            (1, "a", "cycle"),
            (7, "b", "burst"),
            (7, "d", "Cycle"),
            (7, "unknown", "ring"),
        )
    )
    confirmations = collect_tuples(
        stores.read_alerts(), "graph_pattern", "confirmed_by_scan", by="transaction_id"
    )
    assert confirmations == [("ring", 5), ("burst", 7), ("burst", None), (None, None)]


def test_latest_mark_overwrites_edge_pattern(spark, stores, as_if_large):
    duplicate_edges = [
        make_edge(edge_id, "A", "B", transaction_id="x", graph_pattern="old")
        for edge_id in range(6)
    ]
    stores.edges.append(
        make_df(
            spark,
            schemas.EDGES,
            [*duplicate_edges, make_edge(9, "A", "B", graph_pattern="old")],
        )
    )
    stores.mark_edges(make_marks_df(spark, (2, "x", None)))
    stores.mark_edges(make_marks_df(spark, (1, "x", "ring"), (3, "unknown", "ring")))
    edges = collect_dicts(stores.read_edges(), "edge_id")
    assert [(row["is_fraud"], row["graph_pattern"]) for row in edges] == [
        (True, None)
    ] * 6 + [(False, "old")]


def test_repair_logs_changes_and_is_atomic_and_idempotent(spark, tmp_path):
    source_dir, first_run_dir, second_run_dir = (
        str(tmp_path / name) for name in ("old", "once", "twice")
    )
    stores = Stores(spark, source_dir)
    stores.transactions.append(
        make_df(spark, schemas.TRANSACTIONS, [alert("t001"), alert("t009")])
    )
    duplicate_edge = make_edge(2, "A", "B", transaction_id="t001", is_fraud=True)
    stores.edges.append(
        make_df(
            spark,
            schemas.EDGES,
            [make_edge(1, "A", "B", 7), duplicate_edge, make_edge(9, "A", "B")],
        )
    )
    stores.alerts.append(
        make_df(spark, schemas.ALERTS, [alert("lost", confidence=0.9)])
    )
    stores.confirm_alerts(make_marks_df(spark, (1, "lost", "ring")))
    with failing_write("repairs", after_writing=True), pytest.raises(OSError):
        repair_stores(spark, source_dir, first_run_dir, NOON)
    assert [path.name for path in tmp_path.iterdir()] == ["old"]

    repaired = repair_stores(spark, source_dir, first_run_dir, NOON)
    repaired_twice = repair_stores(spark, first_run_dir, second_run_dir)
    changes = {
        (row["transaction_id"], row["store"], row["change"]): row
        for row in collect_dicts(repaired.repairs.read())
    }
    assert sorted(changes) == [
        ("lost", "edges", "added"),
        ("lost", "log", "added"),
        ("t001", "alerts", "added"),
        ("t001", "edges", "changed"),
        ("t001", "edges", "removed"),
    ]
    before, after = (
        json.loads(changes["t001", "edges", "changed"][name])
        for name in ("old_row", "new_row")
    )
    assert before["amount"] == 7 and after == before | {"amount": 100, "is_fraud": True}
    assert collect_tuples(
        repaired.edges.read(), "edge_id", "is_fraud", by="edge_id"
    ) == [(1, True), (9, False), (10, True)]
    assert column(repaired_twice.read_alerts(), "graph_pattern", "transaction_id") == [
        "ring",
        None,
    ]
    for name in ("transactions", "edges", "alerts", "repairs"):
        assert_same_rows(
            getattr(repaired_twice, name).read(), getattr(repaired, name).read()
        )


def test_export_rejects_rows_that_violate_target_schema(spark, tmp_path):
    transactions = [
        alert("fine", amount=0.125),
        alert("fine", amount=0.125),
        alert("huge", sender_balance_after=1e16),
    ]
    transactions += [
        alert("twice"),
        alert("twice", created_at=before_noon(days=1)),
        alert("nobody", sender_id=None),
        alert("unsure"),
    ]
    alerts = [
        alert("fine", iso_flag=2),
        alert("huge"),
        alert("unsure", confidence=float("nan")),
    ]
    export = AuditExport(spark, str(tmp_path))
    for _ in range(2):
        export.add(
            make_df(spark, schemas.TRANSACTIONS, transactions),
            make_df(spark, schemas.ALERTS, alerts),
        )
    assert list(map(str, column(export.transactions.read(), "amount"))) == [
        "0.13",
        "100.00",
    ]
    assert column(export.alerts.read(), "iso_flag") == [True]
    rejection_reasons = dict(
        collect_tuples(export.refused_transactions.read(), "transaction_id", "refusal")
    )
    assert rejection_reasons == {
        "huge": "overflow",
        "nobody": "missing_sender_id",
        "twice": "duplicate",
    }
    assert export.refused_transactions.read().count() == 3
    assert column(export.refused_alerts.read(), "refusal", "transaction_id") == [
        "orphan",
        "overflow",
    ]


def test_audit_ddl_declares_exported_columns_and_foreign_key():
    transactions_ddl, alerts_ddl = build_audit_ddl().split("CREATE TABLE ")[1:]
    assert (
        "amount DECIMAL(18,2) NOT NULL" in transactions_ddl
        and "event_time TIMESTAMP WITH TIME ZONE," in transactions_ddl
    )
    assert (
        "confidence DECIMAL(5,4)," in alerts_ddl
        and "REFERENCES transactions (transaction_id)" in alerts_ddl
    )
    assert len(duckdb.extract_statements(build_audit_ddl())) == 4


def test_every_id_matches_exactly_one_range_predicate(spark):
    alerts_df = make_df(
        spark, schemas.ALERTS, map(alert, ["", "0", "1", "9f", "A", "e", "f", "Ç"])
    )
    match_count = sum(
        expr(predicate).cast("int") for predicate in build_id_range_predicates()
    )
    assert set(column(alerts_df.withColumn("matches", match_count), "matches")) == {1}
