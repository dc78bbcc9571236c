"""The JSON Lines alert file consumed by case management systems, with one line per flagged delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from txrisk.operators.alerts import with_rounded_scores
from txrisk.schemas import DOUBLE, FLAG, INT, LONG, TEXT, TIME, build_schema
from txrisk.sources.tables import Table

ALERT_LINE_SCHEMA = build_schema(
    _seq=LONG,
    transaction_id=TEXT,
    timestamp=TIME,
    sender_id=TEXT,
    receiver_id=TEXT,
    amount=DOUBLE,
    source=TEXT,
    is_fraud_label=FLAG,
    fraud_pattern=TEXT,
    test_mode=FLAG,
    alert_source=TEXT,
    _kafka_partition=INT,
    _kafka_offset=LONG,
    prediction=build_schema(
        is_fraud_predicted=FLAG,
        confidence=DOUBLE,
        reason=TEXT,
        model_votes=build_schema(
            random_forest=DOUBLE, xgboost=DOUBLE, isolation_forest=FLAG
        ),
    ),
)

# Mappings from internal column names to JSON field names, where they differ.
_JSON_FIELD_NAMES = {
    "event_time": "timestamp",
    "feed_source": "source",
    "seq": "_seq",
    "kafka_partition": "_kafka_partition",
    "kafka_offset": "_kafka_offset",
}
_VOTE_FIELD_NAMES = {
    "rf_score": "random_forest",
    "xgb_score": "xgboost",
    "iso_flag": "isolation_forest",
}


class AlertFile:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, ALERT_LINE_SCHEMA, file_format="json")

    def append(
        self, flagged: DataFrame, batch: str | None = None, size: int | None = None
    ) -> None:
        votes = struct(
            *[col(column).alias(field) for column, field in _VOTE_FIELD_NAMES.items()]
        )
        alerts_df = with_rounded_scores(flagged).withColumns(
            {
                "is_fraud_label": col("is_fraud"),
                "test_mode": col("alert_source") == "label",
                "prediction": struct(
                    "is_fraud_predicted",
                    "confidence",
                    "reason",
                    votes.alias("model_votes"),
                ),
            }
        )
        self.table.append(
            alerts_df.withColumnsRenamed(_JSON_FIELD_NAMES), batch, size=size
        )

    def read(self) -> DataFrame:
        """Read the alerts, flattening nested structs and restoring the internal column names."""
        flattened_df = (
            self.table.read().select("*", "prediction.*").select("*", "model_votes.*")
        )
        field_to_column = {
            field: column
            for column, field in (_JSON_FIELD_NAMES | _VOTE_FIELD_NAMES).items()
        }
        return flattened_df.drop("prediction", "model_votes").withColumnsRenamed(
            field_to_column
        )
