"""Utility jobs for publishing the history to a topic, archiving the topic and monitoring it."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.numbers import percent, total
from txrisk.operators.feeds import label_prevalence, labelled_feed
from txrisk.operators.ordering import number_rows
from txrisk.schemas import (
    BALANCES,
    DOUBLE,
    FLAG,
    HISTORY_LINES,
    INT,
    LONG,
    TEXT,
    TOPIC_MESSAGES,
    build_schema,
)
from txrisk.session import materialize, run_concurrently
from txrisk.sources import history
from txrisk.sources.files import HadoopFileSystem
from txrisk.sources.messages import decode_messages, encode_messages, with_archive_line
from txrisk.sources.tables import Table
from txrisk.sources.topics import open_topic
from txrisk.streaming.replay import write_batched_table
from txrisk.streaming.runner import MicroBatch, run_stream

logger = logging.getLogger(__name__)

_PUBLISHED_COLUMNS = (
    "transaction_id",
    "step",
    "tx_type",
    "amount",
    "sender_id",
    "receiver_id",
    *BALANCES,
    "is_fraud",
    "is_flagged_fraud",
    "feed_source",
)
_OUTBOX_SCHEMA = build_schema(seq=LONG, msg_key=TEXT, msg_value=TEXT, is_fraud=FLAG)
_MESSAGE_COUNTS_SCHEMA = build_schema(total_rows=LONG, fraud_rows=LONG)
_FEED_SCHEMA = build_schema(
    seq=LONG,
    feed_position=LONG,
    kind=TEXT,
    pattern=TEXT,
    sender_id=TEXT,
    receiver_id=TEXT,
    amount=DOUBLE,
    display_line=TEXT,
)


def publish_history(
    spark: SparkSession,
    csv_path: str,
    topic: str,
    work_path: str,
    messages_per_second: float = 50,
    *,
    interval_seconds: float = 10,
    skip: int = 0,
    numbered: bool = False,
) -> dict[str, int]:
    """Publish the well-formed lines of the CSV history in file order, with rate limiting.

    Sends one batch every ``interval_seconds``, averaging at most ``messages_per_second``.
    Rerunning with the same ``work_path`` resumes after the last batch sent. Returns the counts
    of sent messages, fraud messages and malformed lines.
    """
    target_topic = open_topic(spark, topic)
    batch_size = max(1, int(messages_per_second * interval_seconds))
    sent_table = Table(spark, f"{work_path}/sent", _MESSAGE_COUNTS_SCHEMA)
    malformed_table = Table(spark, f"{work_path}/malformed", HISTORY_LINES)
    outbox_table = Table(spark, f"{work_path}/outbox", _OUTBOX_SCHEMA)
    if not HadoopFileSystem(spark).exists(outbox_table.path):
        lines_df = history.read_lines(spark, csv_path, numbered)
        parsed_df = materialize(
            history.parse_lines(
                history.slice_lines(lines_df, skip) if skip else lines_df
            )
        )
        malformed_table.append(parsed_df.where("is_malformed"), "all")
        messages_df = encode_messages(
            history.filter_well_formed(parsed_df), _PUBLISHED_COLUMNS
        ).withColumnRenamed("line_pos", "seq")
        write_batched_table(
            messages_df.select(*_OUTBOX_SCHEMA.names),
            ["seq"],
            outbox_table.path,
            batch_size,
        )

    publisher_id = uuid.uuid5(uuid.NAMESPACE_URL, work_path)
    next_send_time = time.monotonic()
    for batch_name in filterfalse(sent_table.has, outbox_table.batches()):
        time.sleep(max(next_send_time - time.monotonic(), 0))
        next_send_time = time.monotonic() + batch_size / messages_per_second
        target_topic.publish(
            outbox_table.read(batch_name), f"{publisher_id}-{batch_name}"
        )
        sent_table.append(label_prevalence(outbox_table.read(batch_name)), batch_name)

    totals = _aggregate_message_counts(sent_table.read()).first()
    report = {
        "sent": totals.total_rows,
        "fraud": totals.fraud_rows,
        "malformed": malformed_table.read().count(),
    }
    logger.info("Published the history: %s", report)
    return report


class TopicArchive:
    """Archive each decodable message as a JSON line with its topic position, and quarantine the rest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.lines = Table(
            spark, f"{path}/lines", build_schema(value=TEXT), file_format="text"
        )
        self.quarantine = Table(spark, f"{path}/quarantine", TOPIC_MESSAGES)

    def run(self, topic: str, drain: bool = True) -> StreamingQuery:
        """Archive the topic, starting from its earliest unread message."""

        def process_batch(batch: MicroBatch) -> None:
            json_line = col("json_line")
            run_concurrently(
                self.spark,
                lambda: self.lines.append(
                    batch.rows.select(json_line.alias("value")).dropna(), batch.name
                ),
                lambda: self.quarantine.append(
                    batch.rows.where(json_line.isNull()), batch.name
                ),
            )

        messages_df = open_topic(self.spark, topic).read_stream()
        return run_stream(
            with_archive_line(messages_df), process_batch, self.path, drain=drain
        )

    def read(self) -> DataFrame:
        """Return each archived ``json_line`` with the topic position and transaction ID parsed from it."""
        index_schema = build_schema(
            _seq=LONG, _kafka_partition=INT, _kafka_offset=LONG, transaction_id=TEXT
        )
        lines_df = (
            self.lines.read()
            .select(from_json("value", index_schema).alias("index"), "value")
            .select("index.*", "value")
        )
        return lines_df.toDF(
            "seq", "kafka_partition", "kafka_offset", "transaction_id", "json_line"
        )


class TopicMonitor:
    """Maintain a ``feed`` table of all fraud-labelled messages and a fixed-interval sample of the rest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.feed = Table(spark, f"{path}/feed", _FEED_SCHEMA)
        self._totals = Table(spark, f"{path}/totals", _MESSAGE_COUNTS_SCHEMA)

    def run(
        self,
        topic: str,
        every: int = 100,
        handler: Callable[[DataFrame, str], None] | None = None,
        drain: bool = False,
    ) -> StreamingQuery:
        """Monitor the topic, updating the feed and running totals for each micro-batch.

        If provided, ``handler`` is called with each batch's decoded, numbered messages and the
        batch name. The messages DataFrame is only valid until the handler returns.
        """

        def process_batch(batch: MicroBatch) -> None:
            previous_totals_df = (
                self._totals.read(batch.previous)
                if batch.previous
                else self._totals.read().limit(0)
            )
            global_position = (
                col("feed_position")
                + previous_totals_df.agg(total("total_rows")).scalar()
            )
            messages_df = number_rows(batch.rows, ["seq"], "feed_position").withColumn(
                "feed_position", global_position
            )
            running_totals_df = _aggregate_message_counts(
                previous_totals_df.unionByName(
                    label_prevalence(batch.rows).drop("fraud_pct")
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.feed.append(labelled_feed(messages_df, every), batch.name),
                lambda: self._totals.append(running_totals_df, batch.name),
            )
            if handler is not None:
                handler(messages_df, batch.name)

        decoded_df = decode_messages(open_topic(self.spark, topic).read_stream())
        query = run_stream(
            decoded_df.where(~col("is_corrupt")).drop("msg_value"),
            process_batch,
            self.path,
            drain=drain,
        )
        if drain:
            logger.info("Drained the topic: %s", self.report().first().asDict())
        return query

    def report(self) -> DataFrame:
        """Return one row with the cumulative message count, fraud count and fraud percentage."""
        return _aggregate_message_counts(self._totals.read(self._totals.last_batch()))


def _aggregate_message_counts(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.agg(
        *[total(col_name).alias(col_name) for col_name in _MESSAGE_COUNTS_SCHEMA.names]
    )
    return totals_df.withColumn(
        "fraud_pct", percent(col("fraud_rows"), col("total_rows"))
    )
