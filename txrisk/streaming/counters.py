"""Live counts: streaming aggregates whose changed rows are upserted into a table after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.times import HOUR, floor_time
from txrisk.schemas import LONG, TEXT, TIME, build_schema
from txrisk.sources.messages import decode_and_validate_messages
from txrisk.sources.stores import Stores
from txrisk.sources.tables import Table, UpsertTable
from txrisk.sources.topics import open_topic
from txrisk.streaming.runner import MicroBatch, run_stream


class MinuteMetrics:
    """Transaction and alert counts per minute of ``created_at``, updated as rows are appended to the stores."""

    def __init__(self, spark: SparkSession, store_path: str, **locations: str) -> None:
        self._stores = Stores(spark, store_path, **locations)
        self._path = self._stores.work_folder("minute_metrics")
        schema = build_schema(bucket=TIME, tx_count=LONG, alert_count=LONG)
        self.counts = UpsertTable(spark, f"{self._path}/counts", schema, ["bucket"])

    def run(
        self,
        max_lateness: str | None = None,
        interval_seconds: float = 2,
        drain: bool = False,
    ) -> StreamingQuery:
        """Start the aggregation. The state is one row per minute, and by default late rows are never dropped.

        A ``max_lateness`` such as ``"1 day"`` sets a watermark that evicts older minutes and drops their late rows.
        """

        def read_events(table: Table, is_alert: bool) -> DataFrame:
            stream = table.read_stream().select(
                "created_at", lit(is_alert).alias("is_alert")
            )
            return (
                stream.withWatermark("created_at", max_lateness)
                if max_lateness
                else stream
            )

        counts = (
            read_events(self._stores.transactions, False)
            .unionByName(read_events(self._stores.alerts, True))
            .groupBy(window("created_at", "1 minute"))
            .agg(
                count_if(~col("is_alert")).alias("tx_count"),
                count_if("is_alert").alias("alert_count"),
            )
            .withColumn("bucket", col("window.start"))
        )
        return _start_upsert_stream(
            counts, self.counts, self._path, interval_seconds, drain
        )


class FeedQuality:
    """Message counts per hour and outcome: ``valid``, ``corrupt``, or the validation rule that failed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        schema = build_schema(hour_start=TIME, outcome=TEXT, message_count=LONG)
        self.counts = UpsertTable(
            spark, f"{path}/counts", schema, ["hour_start", "outcome"]
        )

    def run(
        self, topic: str, interval_seconds: float = 3, drain: bool = False
    ) -> StreamingQuery:
        messages = decode_and_validate_messages(
            open_topic(self._spark, topic).read_stream()
        )
        counts = messages.groupBy(
            floor_time("received_at", HOUR).alias("hour_start"),
            coalesce("reject_reason", lit("valid")).alias("outcome"),
        ).agg(count("*").alias("message_count"))
        return _start_upsert_stream(
            counts, self.counts, self._path, interval_seconds, drain
        )


def _start_upsert_stream(
    counts: DataFrame,
    table: UpsertTable,
    path: str,
    interval_seconds: float,
    drain: bool,
) -> StreamingQuery:
    def upsert_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows, batch.number)

    return run_stream(
        counts, upsert_batch, path, interval_seconds, drain, output_mode="update"
    )
