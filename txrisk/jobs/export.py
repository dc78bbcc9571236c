"""Export the transaction log and alerts using the typed schema of a relational audit database."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from txrisk.operators import audit
from txrisk.schemas import ALERTS, TEXT, TIME, TRANSACTIONS, build_schema
from txrisk.session import materialize, run_concurrently
from txrisk.sources.keys import exclude_existing_keys
from txrisk.sources.tables import Table

_SQL_TYPES = {TEXT: "VARCHAR", TIME: "TIMESTAMP WITH TIME ZONE"}


def build_id_range_predicates() -> list[str]:
    """Return SQL predicates that partition transaction ids by their first hex digit, for parallel JDBC reads."""
    bounds = [f"'{digit:x}'" for digit in range(1, 16)]
    inner_ranges = [
        f"transaction_id >= {low} AND transaction_id < {high}"
        for low, high in pairwise(bounds)
    ]
    return [
        f"transaction_id < {bounds[0]}",
        *inner_ranges,
        f"transaction_id >= {bounds[-1]}",
    ]


def build_audit_ddl() -> str:
    """Return standard SQL DDL for the two audit tables, including the constraints that the export validates."""

    def build_table_ddl(name: str, schema: StructType, *constraints: str) -> str:
        columns = [
            f"{field.name} {_SQL_TYPES.get(field.dataType, field.dataType.simpleString().upper())}"
            + (" NOT NULL" if field.name in audit.REQUIRED_COLUMNS else "")
            for field in schema
        ]
        lines = ",\n    ".join([*columns, "PRIMARY KEY (transaction_id)", *constraints])
        return f"CREATE TABLE {name} (\n    {lines}\n);\nCREATE INDEX {name}_by_time ON {name} (created_at);\n"

    foreign_key = (
        "FOREIGN KEY (transaction_id) REFERENCES transactions (transaction_id)"
    )
    return build_table_ddl("transactions", audit.TYPED_TRANSACTIONS) + build_table_ddl(
        "fraud_alerts", audit.TYPED_ALERTS, foreign_key
    )


class AuditExport:
    """The typed audit tables under one directory, each with a quarantine table for rejected rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.transactions = Table(
            spark,
            f"{path}/transactions",
            audit.TYPED_TRANSACTIONS,
            key="transaction_id",
        )
        self.alerts = Table(
            spark, f"{path}/fraud_alerts", audit.TYPED_ALERTS, key="transaction_id"
        )
        self.refused_transactions = Table(
            spark,
            f"{path}/refused_transactions",
            build_schema(TRANSACTIONS, refusal=TEXT),
        )
        self.refused_alerts = Table(
            spark, f"{path}/refused_alerts", build_schema(ALERTS, refusal=TEXT)
        )

    def add(self, transactions: DataFrame, alerts: DataFrame) -> None:
        """Export new rows. Transactions are written first, so an alert is never visible without its transaction."""
        self._add(
            audit.validate_transactions(transactions),
            self.transactions,
            self.refused_transactions,
        )
        self._add(
            audit.validate_alerts(alerts, self.transactions.read()),
            self.alerts,
            self.refused_alerts,
        )

    def copy_to_database(
        self, url: str, properties: dict[str, str] | None = None
    ) -> None:
        """Insert the rows missing from the JDBC tables. Create the tables first using :func:`build_audit_ddl`."""
        # List the alert files first to exclude alerts whose transactions are exported while this runs.
        alerts = self.alerts.read()
        transactions = self.transactions.read()
        for table_name, df in (
            ("transactions", transactions),
            ("fraud_alerts", alerts),
        ):
            existing = self.spark.read.jdbc(
                url,
                table_name,
                predicates=build_id_range_predicates(),
                properties=properties,
            )
            missing = exclude_existing_keys(df, "transaction_id", existing)
            materialize(missing).write.jdbc(url, table_name, "append", properties)

    def _add(self, validated: DataFrame, target: Table, quarantine: Table) -> None:
        validated = materialize(validated)
        rejected = validated.where(col("refusal").isNotNull()).select(
            *quarantine.schema.names
        )
        run_concurrently(
            self.spark,
            lambda: target.append_new(audit.cast_valid_rows(validated, target.schema)),
            lambda: quarantine.append(rejected.subtract(quarantine.read())),
        )
