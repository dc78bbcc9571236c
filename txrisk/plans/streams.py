"""Queries that replay stored tables through the streaming jobs and return the job output."""

from __future__ import annotations

import math
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from txrisk.graph.edges import deduplicate_edges
from txrisk.graph.scan import LOGGED_COUNTS, listed_transactions
from txrisk.jobs import compaction
from txrisk.jobs.dashboard import latest_snapshot
from txrisk.jobs.end_to_end import run_end_to_end
from txrisk.models.bundle import ModelSettings
from txrisk.operators.dashboard import flatten_snapshot
from txrisk.operators.rules import Rules
from txrisk.plans import inputs
from txrisk.plans.graph import load_agent_membership
from txrisk.plans.inputs import (
    STORES_AS_OF,
    TOPIC_AS_OF,
    import_stores,
    read,
    create_replay_stores,
    create_replay_topic,
)
from txrisk.plans.intake import sender_history_state
from txrisk.plans.training import fit_models
from txrisk.schemas import RUN_COUNTS
from txrisk.session import new_scratch_path
from txrisk.sources.messages import decode_messages
from txrisk.sources.stores import Stores
from txrisk.sources.tables import Table
from txrisk.sources.topics import open_topic
from txrisk.streaming.consumer import (
    ALL_STORES,
    Feed,
    consume,
    model_scores,
    run_report,
    score_to_alert_file,
)
from txrisk.streaming.counters import FeedQuality, MinuteMetrics
from txrisk.streaming.dashboard import refresh_dashboard
from txrisk.streaming.graph_watch import BurstWatch, CycleWatch, ScanWatch
from txrisk.streaming.history import SENDER_FEATURES, stream_sender_features
from txrisk.streaming.replay import record_stream_deliveries
from txrisk.streaming.topic_tools import TopicArchive, TopicMonitor, publish_history


def replay_as_stream(
    spark: SparkSession, data_dir: str, num_batches: int = 8
) -> DataFrame:
    """Replay the raw transactions as a stream and return the rows received, with their batch numbers."""
    replay = inputs.replayed(spark, data_dir, "raw_transactions", num_batches)
    received_df = record_stream_deliveries(
        replay, new_scratch_path(spark, "received")
    ).read()
    return received_df.select(
        "seq", "batch_no", "transaction_id", "sender_id", "event_time", "received_at"
    )


def stream_sender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four sender history features on a stream."""
    output_table = Table(spark, new_scratch_path(spark, "features"), SENDER_FEATURES)
    stream_sender_features(
        inputs.replayed(spark, data_dir, "raw_transactions").read_stream(),
        output_table,
        drain=True,
    )
    return output_table.read()


def stream_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender history features on the topic stream, with initial state from the archived transfers."""
    output_table = Table(spark, new_scratch_path(spark, "features"), SENDER_FEATURES)
    messages_df = decode_messages(
        open_topic(spark, create_replay_topic(spark, data_dir)).read_stream()
    )
    stream_sender_features(
        messages_df, output_table, sender_history_state(spark, data_dir), drain=True
    )
    return output_table.read()


def publish_history_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV history to a topic over a few seconds and return the decoded messages."""
    topic_path = new_scratch_path(spark, "topic")
    rows_per_second = max(
        1,
        math.ceil(
            read(spark, data_dir, "history_lines").count() / inputs.REPLAY_BATCHES
        ),
    )
    csv_path = inputs.export_history_csv(spark, data_dir)
    work_path = new_scratch_path(spark, "publisher")
    publish_history(
        spark,
        csv_path,
        topic_path,
        work_path,
        rows_per_second,
        interval_seconds=1,
        numbered=True,
    )
    published_df = decode_messages(open_topic(spark, topic_path).table.read())
    return published_df.select(
        "transaction_id", "msg_key", "msg_value", "tx_type", "amount", "is_fraud"
    )


def archive_topic_to_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic into a JSON Lines archive and return the archived records."""
    archive = TopicArchive(spark, new_scratch_path(spark, "archive"))
    archive.run(create_replay_topic(spark, data_dir))
    return archive.read()


def monitor_topic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor feed: all messages labelled as fraud, plus every hundredth message."""
    monitor = TopicMonitor(spark, new_scratch_path(spark, "monitor"))
    monitor.run(create_replay_topic(spark, data_dir), drain=True)
    return monitor.feed.read()


def stream_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per hour by validation outcome: valid, corrupt or the reject reason."""
    quality_monitor = FeedQuality(spark, new_scratch_path(spark, "quality"))
    quality_monitor.run(create_replay_topic(spark, data_dir), drain=True)
    return quality_monitor.counts.read()


def stream_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules triggered by each live message. Requires neither labels nor models."""
    stores = import_stores(spark, data_dir)
    consume(
        spark,
        create_replay_topic(spark, data_dir),
        stores.root,
        sinks=(),
        rules=Rules(),
        drain=True,
    )
    return stores.rule_hits.read()


def stream_score_to_alert_file(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return each valid message's model scores and the number of lines written for it to the alert file."""
    stores = import_stores(spark, data_dir)
    topic_path = create_replay_topic(spark, data_dir)
    model_path = _train_and_save_models(spark, data_dir, settings)
    score_to_alert_file(spark, topic_path, model_path, stores.root, drain=True)
    return _join_alert_line_counts(stores.scores.read(), stores, "seq").select(
        "seq",
        "transaction_id",
        col("is_fraud").alias("is_fraud_label"),
        "sender_tx_count",
        "rf_score",
        "xgb_score",
        "iso_flag",
        "alert_lines",
    )


def stream_score_to_stores(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Consume the topic into empty stores and return each logged transaction joined to its edge and alert."""
    stores = import_stores(spark, data_dir)
    consume(
        spark,
        create_replay_topic(spark, data_dir),
        stores.root,
        _train_and_save_models(spark, data_dir, settings),
        drain=True,
    )
    transactions_df = stores.transactions.read().select(
        "transaction_id",
        "sender_id",
        "receiver_id",
        "amount",
        "tx_type",
        "kafka_offset",
        "created_at",
    )
    edge_stats_df = (
        stores.edges.read()
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("edge_count"),
            min_by("is_fraud", "edge_id").alias("edge_flag"),
        )
    )
    return _join_alerts(
        transactions_df.join(edge_stats_df, "transaction_id", "left"),
        stores,
        "confidence",
        "reason",
    )


def stream_consumer_feed(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return each valid message's model scores, its line in the consumer's live feed and the final run counts."""
    stores = import_stores(spark, data_dir)
    alert_path = new_scratch_path(spark, "alerts")
    topic_path = create_replay_topic(spark, data_dir)
    model_path = _train_and_save_models(spark, data_dir, settings)
    sinks = (*ALL_STORES, model_scores)
    consume(
        spark,
        topic_path,
        stores.root,
        model_path,
        sinks=sinks,
        feed=Feed(),
        drain=True,
        alert_lines=alert_path,
    )
    run_counts = run_report(stores).select(*RUN_COUNTS.names).first().asDict()
    return (
        stores.scores.read()
        .join(stores.feed.read().drop("feed_position"), "seq", "left")
        .select(
            "seq",
            "feed_position",
            col("is_fraud").alias("is_fraud_label"),
            "rf_score",
            "xgb_score",
            "iso_flag",
            "kind",
            "display_line",
            *[
                lit(count).cast("long").alias(name)
                for name, count in run_counts.items()
            ],
        )
    )


def compact_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic in label mode, compacting midway and at the end, and summarize each stored record."""
    stores = import_stores(spark, data_dir, "tx_log", "sent_edges", "fraud_alerts")
    stores.confirm_alerts(read(spark, data_dir, "pattern_marks"))
    backlog = inputs.replayed(spark, data_dir, "topic_messages", batches=4)
    topic_table = open_topic(spark, new_scratch_path(spark, "topic")).table
    batch_names = backlog.batches()
    for batch_group in (
        batch_names[: len(batch_names) // 2],
        batch_names[len(batch_names) // 2 :],
    ):
        for batch_name in batch_group:
            topic_table.append(backlog.read(batch_name), batch_name)
            consume(
                spark, topic_table.path, stores.root, alert_source="label", drain=True
            )
        stores = compaction.compact_stores(
            spark, stores.root, new_scratch_path(spark, "stores")
        )

    record_id = col("transaction_id").alias("record_id")
    dfs_by_store = {
        "log": stores.transactions.read().select(record_id, "amount"),
        "edges": stores.edges.read().select(record_id, "amount"),
        "alerts": stores.read_alerts().select(record_id, "amount", "graph_pattern"),
        "alert_file": stores.alert_file.read().select(record_id, "amount"),
        "quarantine": stores.quarantine.read().select(
            col("seq").cast("string").alias("record_id")
        ),
    }
    tagged_dfs = [
        df.withColumn("store_name", lit(store_name))
        for store_name, df in dfs_by_store.items()
    ]
    records_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    return records_df.groupBy("store_name", "record_id").agg(
        F.count("*").alias("row_count"),
        F.sum("amount").alias("total_amount"),
        F.max("graph_pattern").alias("graph_pattern"),
        lit(run_report(stores).first().processed).cast("long").alias("processed"),
    )


def stream_labels_to_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into existing stores in label mode and return each logged transaction."""
    stores = import_stores(spark, data_dir, "tx_log", "sent_edges", "fraud_alerts")
    consume(
        spark,
        create_replay_topic(spark, data_dir),
        stores.root,
        alert_source="label",
        drain=True,
    )
    tx_log_df = inputs.read_with_new_flag(stores.transactions)
    transactions_df = tx_log_df.select(
        "transaction_id", "amount", "tx_type", "created_at", "is_new"
    )
    edge_flags_df = deduplicate_edges(
        stores.edges.read(), ["transaction_id", "is_fraud"]
    ).toDF("transaction_id", "edge_flag")
    joined_df = _join_alerts(
        transactions_df.join(edge_flags_df, "transaction_id", "left"), stores
    )
    return _join_alert_line_counts(joined_df, stores, "transaction_id")


def stream_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and alerts per minute as they are appended to the stores."""
    metrics = MinuteMetrics(
        spark, create_replay_stores(spark, data_dir, "tx_log", "fraud_alerts").root
    )
    metrics.run(drain=True)
    return metrics.counts.read()


def stream_dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = STORES_AS_OF
) -> DataFrame:
    """Refresh the dashboard as the stores are replayed and return the latest snapshot, flattened."""
    stores = create_replay_stores(spark, data_dir, "tx_log", "fraud_alerts", "scan_log")
    refresh_dashboard(spark, stores.root, as_of=as_of, drain=True)
    return flatten_snapshot(latest_snapshot(stores))


def stream_burst_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the senders on the burst watchlist after all edges have been processed."""
    burst_watch = BurstWatch(
        spark, create_replay_stores(spark, data_dir, "sent_edges").root
    )
    burst_watch.run(drain=True)
    return burst_watch.read()


def stream_cycle_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges whose arrival closed a transfer cycle spanning less than 24 hours."""
    cycle_watch = CycleWatch(
        spark, create_replay_stores(spark, data_dir, "sent_edges").root
    )
    cycle_watch.run(drain=True)
    return cycle_watch.closures.read()


def stream_graph_scan(
    spark: SparkSession, data_dir: str, as_of: datetime = STORES_AS_OF
) -> DataFrame:
    """Rescan the graph as edges arrive and return the latest findings with confirmed alert and scan log counts."""
    stores = create_replay_stores(spark, data_dir, "sent_edges", batches=2)
    stores.alerts.append(read(spark, data_dir, "fraud_alerts"))
    scan_watch = ScanWatch(
        spark, stores.root, as_of, load_agent_membership(spark, data_dir)
    )
    scan_watch.run(drain=True)

    last_scan = scan_watch.last_scan()
    finding_keys = ["pattern", "finding_rank"]
    findings_df = stores.findings.read(last_scan)
    confirmed_counts_df = (
        listed_transactions(findings_df)
        .join(
            stores.read_alerts().dropna(subset="graph_pattern"),
            "transaction_id",
            "left_semi",
        )
        .groupBy(*finding_keys)
        .agg(F.count("*").alias("confirmed_alerts"))
    )
    count_columns = [
        col(column).alias(pattern) for pattern, column in LOGGED_COUNTS.items()
    ]
    logged_counts_df = stores.scan_log.read(last_scan).unpivot(
        [], count_columns, "pattern", "logged_count"
    )
    return (
        findings_df.join(confirmed_counts_df, finding_keys, "left")
        .fillna(0, ["confirmed_alerts"])
        .join(logged_counts_df, "pattern")
    )


def detect_fraud_end_to_end(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = TOPIC_AS_OF,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run training, topic consumption, graph scanning and reporting on new stores and return their final state."""
    csv_path = inputs.export_history_csv(spark, data_dir)
    topic_path = create_replay_topic(spark, data_dir)
    model_path = new_scratch_path(spark, "models")
    store_path = new_scratch_path(spark, "stores")
    return run_end_to_end(
        spark,
        csv_path,
        topic_path,
        model_path,
        store_path,
        as_of,
        settings,
        numbered=True,
    )


def _train_and_save_models(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> str:
    model_path = new_scratch_path(spark, "models")
    fit_models(spark, data_dir, settings).save(spark, model_path)
    return model_path


def _join_alerts(df: DataFrame, stores: Stores, *alert_columns: str) -> DataFrame:
    alerts_df = stores.alerts.read().select(
        "transaction_id", lit(True).alias("has_alert"), *alert_columns
    )
    return df.join(alerts_df, "transaction_id", "left").fillna(False, ["has_alert"])


def _join_alert_line_counts(df: DataFrame, stores: Stores, join_key: str) -> DataFrame:
    line_counts_df = (
        stores.alert_file.read()
        .groupBy(join_key)
        .agg(F.count("*").alias("alert_lines"))
    )
    return df.join(line_counts_df, join_key, "left").fillna(0, ["alert_lines"])
