"""Queries that read, validate and featurize incoming transfers."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from txrisk.functions.structs import with_pushdown_barrier
from txrisk.functions.times import epoch_seconds, parse_event_time
from txrisk.models import dataset
from txrisk.operators import cleaning, features, feeds
from txrisk.plans.inputs import read
from txrisk.schemas import BALANCES, HISTORY_LINES, RAW_TRANSACTIONS, TEXT, build_schema
from txrisk.session import materialize_with_metrics, new_scratch_path
from txrisk.sources import history, messages
from txrisk.sources.tables import Table

logger = logging.getLogger(__name__)


def clean_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid incoming transfers, cleaned and with all columns retained for downstream steps."""
    return cleaning.clean(read(spark, data_dir, "raw_transactions"))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer's first failed validation rule, if any, and quarantine the full rejected records."""
    validated_df = cleaning.validate(read(spark, data_dir, "raw_transactions"))
    quarantine = Table(
        spark,
        new_scratch_path(spark, "quarantine"),
        build_schema(RAW_TRANSACTIONS, reject_reason=TEXT),
    )
    quarantine.append(validated_df.where(~col("is_valid")))
    logger.info("Rejected transfers are in %s", quarantine.path)
    return validated_df.select("seq", "transaction_id", "is_valid", "reject_reason")


def validation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected transfers, with a breakdown by rejection reason."""
    return cleaning.validation_stats(
        cleaning.validate(read(spark, data_dir, "raw_transactions"))
    )


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each transfer's event time into a timestamp and epoch seconds."""
    return (
        read(spark, data_dir, "raw_transactions")
        .select("seq", parse_event_time(col("event_time")).alias("event_time"))
        .withColumn("event_epoch", epoch_seconds("event_time"))
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid transfers with typed and encoded columns."""
    return clean_transfers(spark, data_dir).select(
        "seq",
        "transaction_id",
        "sender_id",
        "receiver_id",
        "event_time",
        "feed_source",
        "tx_type",
        "type_encoded",
        "amount",
        "amount_norm",
        *[col(name).alias(name.replace("balance", "bal")) for name in BALANCES],
        "is_fraud",
        "fraud_pattern",
        "kafka_partition",
        "kafka_offset",
    )


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten features that depend only on the transfer itself."""
    return features.with_transfer_features(clean_transfers(spark, data_dir)).select(
        "seq", *features.TRANSFER_FEATURES
    )


def sender_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four rolling features over the sender's previous ten transfers."""
    features_df = features.with_history_features(clean_transfers(spark, data_dir))
    return features_df.select("seq", "sender_id", *features.HISTORY_FEATURES)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the model input vector for each valid transfer and expand it into one column per feature."""
    vector_df = features.with_feature_vector(
        features.featurize(clean_transfers(spark, data_dir)), finite=False
    )
    array_df = vector_df.withColumn(
        "values", with_pushdown_barrier(vector_to_array(col("features"), "float32"))
    )
    feature_cols = [
        col("values")[index].alias(name) for index, name in enumerate(features.FEATURES)
    ]
    return array_df.select("seq", "transaction_id", *feature_cols)


def sender_history_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's last ten transfers, used to warm-start live scoring."""
    return features.build_history_state(clean_transfers(spark, data_dir))


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud label rate in the live feed, the loaded history and the training set."""
    lines_df = read(spark, data_dir, "history_lines")
    datasets = {
        "feed": read(spark, data_dir, "raw_transactions"),
        "history": history.filter_well_formed(history.parse_lines(lines_df)),
        "training": dataset.validate_history(lines_df).where("is_valid"),
    }
    prevalence_dfs = [
        feeds.label_prevalence(df).select(lit(name).alias("dataset"), "*")
        for name, df in datasets.items()
    ]
    return reduce(DataFrame.unionByName, prevalence_dfs)


def feed_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's cumulative fraud rate at every 1,000th message and at the final message."""
    return feeds.feed_progress(read(spark, data_dir, "raw_transactions"))


def read_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV history into typed columns and quarantine malformed lines with their line positions."""
    lines_df = history.parse_lines(read(spark, data_dir, "history_lines"))
    parsed_df, metrics = materialize_with_metrics(
        lines_df, malformed=count_if("is_malformed")
    )
    quarantine = Table(spark, new_scratch_path(spark, "malformed"), HISTORY_LINES)
    quarantine.append(parsed_df.where("is_malformed"))
    logger.info(
        "Skipped %d malformed lines; they are in %s",
        metrics["malformed"],
        quarantine.path,
    )
    return history.filter_well_formed(parsed_df)


def resume_history_feed(
    spark: SparkSession, data_dir: str, skip: int = 100, limit: int = 100_000
) -> DataFrame:
    """Read a slice of the CSV history, for restarts and quick training runs."""
    lines_df = history.slice_lines(read(spark, data_dir, "history_lines"), skip, limit)
    return history.filter_well_formed(history.parse_lines(lines_df)).select(
        "line_pos",
        "row_no",
        "step",
        "tx_type",
        "amount",
        "sender_id",
        "receiver_id",
        "is_fraud",
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the transfers as keyed JSON messages."""
    return messages.encode_messages(read(spark, data_dir, "raw_transactions")).select(
        "seq", "msg_key", "msg_value"
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize topic messages into typed transfers, flagging unparseable messages with ``is_corrupt``."""
    decoded_df = messages.decode_messages(read(spark, data_dir, "topic_messages"))
    return decoded_df.select(
        "seq",
        "kafka_partition",
        "kafka_offset",
        "is_corrupt",
        *messages.MESSAGE_COLUMNS,
    )
