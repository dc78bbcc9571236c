"""Streaming jobs must match the batch operators, including after a failure in the middle of a batch.

The corrupt messages and failures in these tests are synthetic.
"""

import json
import os
import random
from functools import partial
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.support import (
    NOON,
    before_noon,
    alert,
    column,
    make_edge,
    parse_edges,
    failing_write,
    make_df,
    make_message,
    collect_dicts,
    session_settings,
    collect_tuples,
)
from txrisk import schemas
from txrisk.jobs.compaction import compact_stores
from txrisk.operators.cleaning import clean
from txrisk.operators.features import (
    featurize,
    build_history_state,
    with_history_features,
)
from txrisk.session import (
    PARTITION_ROWS_CONF,
    checkpoint_scope,
    materialize,
    run_concurrently,
    get_shared_dir,
)
from txrisk.sources.messages import decode_messages
from txrisk.sources.stores import Stores
from txrisk.sources.tables import Table
from txrisk.streaming.counters import MinuteMetrics
from txrisk.streaming.graph_watch import BurstWatch, CycleWatch, ScanWatch
from txrisk.streaming.replay import record_stream_deliveries, stage_replay
from txrisk.streaming.topic_tools import TopicArchive, TopicMonitor


def raises_injected_failure():
    return pytest.raises((StreamingQueryException, OSError), match="made-up failure")


def crash_and_resume(job, table_name, after_writing=True):
    """Run ``job``, inject a failure at its second write to the table, and rerun it."""
    with failing_write(table_name, 2, after_writing), raises_injected_failure():
        job()
    return job()


def stage_topic(spark, tmp_path, messages, per_batch):
    messages_df = make_df(spark, schemas.TOPIC_MESSAGES, messages)
    return stage_replay(messages_df, ["seq"], str(tmp_path / "topic"), per_batch).path


def make_stores_with_edges(spark, tmp_path, edges, per_batch):
    stores = Stores(spark, str(tmp_path))
    stage_replay(
        make_df(spark, schemas.EDGES, edges), ["edge_id"], stores.edges.path, per_batch
    )
    return stores


def list_checkpoint_dirs(spark):
    get_shared_dir(spark)
    return set(Path(urlsplit(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*"))


def test_checkpoint_scope_deletes_only_its_own_checkpoints_on_failure(spark):
    outer_df = materialize(spark.range(3))
    dirs_before = list_checkpoint_dirs(spark)
    with raises_injected_failure(), checkpoint_scope():
        scoped_dfs = run_concurrently(
            spark, *[partial(materialize, outer_df.union(outer_df))] * 2
        )
        assert len(list_checkpoint_dirs(spark) - dirs_before) == len(scoped_dfs)
        raise OSError("made-up failure")
    assert list_checkpoint_dirs(spark) <= dirs_before and outer_df.count() == 3


def test_replay_delivers_full_batches_in_order(spark, tmp_path, as_if_large):
    df = spark.range(0, 210, 3).repartition(4)
    source = stage_replay(df, ["id"], str(tmp_path / "replay"), rows_per_batch=23)
    received = crash_and_resume(
        lambda: record_stream_deliveries(source, str(tmp_path / "received")), "received"
    )
    assert column(received.read(), "batch_no", "id") == [1] * 23 + [2] * 23 + [
        3
    ] * 23 + [4]


@pytest.mark.parametrize("step", [0, -1], ids=["equal", "falling"])
def test_replay_is_staged_in_one_write_and_ignores_modification_times(
    spark, tmp_path, step
):
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write:
        source = stage_replay(
            spark.range(10), ["id"], str(tmp_path / "replay"), rows_per_batch=3
        )
    for index, file in enumerate(sorted(tmp_path.glob("replay/**/*.parquet"))):
        os.utime(file, (1e9 + step * index,) * 2)
    received = []

    def process_batch(batch_df, batch_id):
        received.append(column(batch_df, "id"))
        # Corrupt the processed files to verify that no later trigger rereads this batch.
        for file in tmp_path.glob(
            f"replay/batch=*{batch_id}/opens_batch=false/*.parquet"
        ):
            file.write_bytes(bytes(file.stat().st_size))

    writer = (
        source.read_stream()
        .writeStream.foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert received == [[0, 1, 2], [3, 4, 5], [6, 7, 8], [9]] and write.call_count == 1


def test_every_message_is_archived_or_quarantined(spark, tmp_path):
    messages = [
        make_message(1),
        make_message(2, None),
        make_message(3, '{"a":\n1}'),
        make_message(4, "[]"),
    ]
    topic = stage_topic(spark, tmp_path, messages, per_batch=2)
    archive = TopicArchive(spark, str(tmp_path / "archive"))
    crash_and_resume(lambda: archive.run(topic), "lines")
    assert [
        (row["seq"], row["transaction_id"])
        for row in collect_dicts(archive.read(), "seq")
    ] == [(1, "t001"), (3, None)]
    assert column(archive.quarantine.read(), "seq") == [2, 4]


def test_monitor_accumulates_counts_across_batches(spark, tmp_path):
    messages = [
        make_message(1, "{"),
        make_message(2, "{"),
        make_message(3, amount=None, is_fraud=True),
    ]
    messages += [make_message(4, amount=1234.5), make_message(5), make_message(6)]
    topic = stage_topic(spark, tmp_path, messages, per_batch=2)
    monitor = TopicMonitor(spark, str(tmp_path / "monitor"))
    batch_counts = {}

    def handler(batch_df, batch_name):
        batch_counts[batch_name] = batch_df.count()

    crash_and_resume(
        lambda: monitor.run(topic, every=2, handler=handler, drain=True), "totals"
    )
    assert [
        (row["feed_position"], row["display_line"])
        for row in collect_dicts(monitor.feed.read(), "seq")
    ] == [
        (1, "fraud | A -> B | ? | unknown"),
        (2, "normal | A -> B | $1,234.50"),
        (4, "normal | A -> B | $100.00"),
    ]
    assert (tuple(monitor.report().first()), list(batch_counts.values())) == (
        (4, 1, 25.0),
        [0, 2, 2],
    )


def test_minute_metrics_drop_rows_beyond_max_lateness(spark, tmp_path):
    stores = Stores(spark, str(tmp_path))
    metrics = MinuteMetrics(spark, str(tmp_path))
    for hours_late in ([0], [0], [0.5, 3]):
        rows = [
            alert(str(hours), created_at=before_noon(hours=hours))
            for hours in hours_late
        ]
        stores.transactions.append(make_df(spark, schemas.TRANSACTIONS, rows))
        stores.alerts.append(make_df(spark, schemas.ALERTS, rows))
        metrics.run(max_lateness="1 hour", drain=True)
    assert collect_tuples(metrics.counts.read(), by="bucket") == [
        (before_noon(hours=0.5), 1, 1),
        (NOON, 2, 2),
    ]


def test_burst_watch_list_adds_and_removes_senders(spark, tmp_path):
    minutes_ago = [("leaves", 60), ("leaves", 59), ("late", 1), ("timeless", None)]
    minutes_ago += [("leaves", 5), ("late", 11), ("late", 12), ("timeless", 1)]
    edges = [
        make_edge(n, src, "B", event_time=age and before_noon(minutes=age))
        for n, (src, age) in enumerate(minutes_ago)
    ]
    edges.append(
        make_edge(
            8, "timeless", "B", transaction_id="t003", event_time=before_noon(minutes=1)
        )
    )
    watch = BurstWatch(
        spark,
        make_stores_with_edges(spark, tmp_path, edges, per_batch=4).root,
        threshold=2,
    )
    with failing_write("watch_list", at_call=2), raises_injected_failure():
        watch.run(drain=True)
    assert column(watch.read(), "account_id") == ["leaves"]
    watch.run(drain=True)
    assert collect_tuples(watch.read()) == [("late", before_noon(minutes=1), 2, 200)]


def test_late_arriving_edge_closes_cycle(spark, tmp_path):
    edges = [
        make_edge(1, "A", "B", event_time=before_noon(days=9)),
        make_edge(2, "B", "A"),
    ]
    edges.append(make_edge(3, "B", "A", event_time=before_noon(days=9, hours=23)))
    watch = CycleWatch(
        spark, make_stores_with_edges(spark, tmp_path, edges, per_batch=2).root
    )
    crash_and_resume(lambda: watch.run(drain=True), "counted_edges")
    assert collect_tuples(watch.closures.read()) == [(3, "t003", 1, 2, 200)]


def test_each_batch_is_scanned_and_logged_once(spark, tmp_path):
    stores = make_stores_with_edges(
        spark, tmp_path, parse_edges("AB BC CD DE EA", is_fraud=True), per_batch=4
    )
    stores.alerts.append(make_df(spark, schemas.ALERTS, [alert("t000"), alert("t004")]))
    communities = make_df(
        spark,
        schemas.COMMUNITIES,
        [{"account_id": name, "community_id": "all"} for name in "ABCDE"],
    )
    crash_and_resume(
        lambda: ScanWatch(spark, stores.root, NOON, communities).run(drain=True),
        "scan_log",
    )
    assert [
        tuple(row.values())[:3]
        for row in collect_dicts(stores.scan_log.read(), "scan_id")
    ] == [(1, 0, 1), (2, 1, 1)]
    assert column(stores.read_alerts(), "graph_pattern", "transaction_id") == [
        "ring",
        "cycle",
    ]


def test_replay_batches_are_split_into_row_groups_for_parallel_reads(spark, tmp_path):
    with session_settings(spark, {PARTITION_ROWS_CONF: 100}):
        replay = stage_replay(spark.range(1000), ["id"], str(tmp_path / "replay"), 500)
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")]
    assert (
        max(
            footer.row_group(group).num_rows
            for footer in footers
            for group in range(footer.num_row_groups)
        )
        == 100
    )
    assert [column(replay.read(name), "id") for name in replay.batches()] == [
        [*range(500)],
        [*range(500, 1000)],
    ]
