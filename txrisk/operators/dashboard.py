"""Build the monitoring dashboard's eight reports as a single JSON document or a long-format table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct
from pyspark.sql.types import ArrayType, StructField, StructType

from txrisk.functions.times import resolve_time
from txrisk.operators import reports
from txrisk.operators.ordering import top_n_per_key
from txrisk.operators.tallies import alert_tallies, merge_tallies, transaction_tallies
from txrisk.schemas import ALERTS, DOUBLE, INT, LONG, SCAN_LOG, TEXT, TIME, build_schema
from txrisk.session import create_single_row_df

_VALUE_COLUMNS = {"number_value": DOUBLE, "text_value": TEXT, "time_value": TIME}


def _alert_list_schema(columns: tuple[str, ...]) -> StructType:
    return build_schema(
        list_rank=INT, **{name: ALERTS[name].dataType for name in columns}
    )


_SECTION_SCHEMAS = {
    "stats": build_schema(
        total_transactions=LONG,
        total_alerts=LONG,
        fraud_rate_pct=DOUBLE,
        alerts_last_hour=LONG,
        alerts_last_minute=LONG,
        tx_per_minute=LONG,
    ),
    "alerts": _alert_list_schema(reports.RECENT_COLUMNS),
    "volume": build_schema(bucket=TIME, tx_count=LONG),
    "alert_volume": build_schema(bucket=TIME, alert_count=LONG),
    "patterns": build_schema(
        pattern=TEXT,
        list_rank=INT,
        alert_count=LONG,
        avg_confidence=DOUBLE,
        total_amount=DOUBLE,
    ),
    "model": build_schema(
        avg_rf_score=DOUBLE,
        avg_xgb_score=DOUBLE,
        avg_confidence=DOUBLE,
        iso_flags=LONG,
        true_positives=LONG,
        false_positives=LONG,
        unlabeled=LONG,
        total=LONG,
    ),
    "scan": SCAN_LOG,
    "graph_confirmed": _alert_list_schema(reports.CONFIRMED_COLUMNS),
}

SNAPSHOT_SCHEMA = build_schema(
    **{name: ArrayType(row_schema) for name, row_schema in _SECTION_SCHEMAS.items()}
)


@dataclass(frozen=True)
class DashboardInputs:
    """Report inputs: transaction and alert aggregates, and candidate rows for the three list reports."""

    transactions: DataFrame
    alerts: DataFrame
    recent: DataFrame
    confirmed: DataFrame
    scans: DataFrame

    @classmethod
    def of(
        cls,
        transactions: DataFrame,
        alerts: DataFrame,
        confirmations: DataFrame,
        scan_log: DataFrame,
    ) -> DashboardInputs:
        """Build the inputs from tables or streams. Confirmations contain the full alert, so no join is needed."""
        all_alerts_df = alerts.unionByName(confirmations, allowMissingColumns=True)
        return cls(
            transactions=transaction_tallies(transactions),
            alerts=alert_tallies(alerts),
            recent=all_alerts_df.select(*reports.RECENT_COLUMNS),
            confirmed=all_alerts_df.dropna(subset="graph_pattern").select(
                *reports.CONFIRMED_COLUMNS
            ),
            scans=scan_log,
        )

    def condensed(self, as_of: datetime) -> DashboardInputs:
        """Compact the inputs to what the reports need at ``as_of``, or any whole number of seconds later."""
        # A confirmed alert appears twice, so deduplicate and keep the confirmed version.
        candidates_df = reports.recent_alerts(
            self.recent, 2 * reports.RECENT_ALERTS_LIMIT
        )
        deduplicated_df = top_n_per_key(
            candidates_df, ["transaction_id"], [col("graph_pattern").isNull()], 1
        )
        return DashboardInputs(
            transactions=merge_tallies(self.transactions, get_chart_start(as_of)),
            alerts=merge_tallies(self.alerts, get_chart_start(as_of)),
            recent=reports.recent_alerts(deduplicated_df).drop("list_rank"),
            confirmed=reports.confirmed_alerts(self.confirmed).drop("list_rank"),
            scans=reports.last_scan(self.scans),
        )


def get_chart_start(as_of: datetime) -> datetime:
    """Return the start of the chart window. The reports need only totals for earlier data."""
    return as_of - timedelta(hours=reports.CHART_HOURS)


def snapshot(inputs: DashboardInputs, as_of: datetime | None = None) -> DataFrame:
    """Build a single-row snapshot from condensed ``inputs``, with one array column of report rows per section."""
    as_of = resolve_time(as_of)
    sections = {
        "stats": reports.summary_stats(inputs.transactions, inputs.alerts, as_of),
        "alerts": reports.recent_alerts(inputs.recent),
        "volume": reports.volume_over_time(inputs.transactions, as_of),
        "alert_volume": reports.alerts_over_time(inputs.alerts, as_of),
        "patterns": reports.pattern_breakdown(inputs.alerts),
        "model": reports.model_performance(inputs.alerts),
        "scan": reports.last_scan(inputs.scans),
        "graph_confirmed": reports.confirmed_alerts(inputs.confirmed),
    }
    return create_single_row_df(
        inputs.scans.sparkSession,
        *[
            _collect_as_array(report_df).alias(name)
            for name, report_df in sections.items()
        ],
    )


def flatten_snapshot(snapshot_df: DataFrame) -> DataFrame:
    """Unpivot a snapshot to one row per section, report row and field, with each value in the column for its type.

    All sections are flattened in a single pass over the snapshot.
    """

    def build_field_sql(section_name: str, field: StructField) -> str:
        value_type = field.dataType if field.dataType in (TEXT, TIME) else DOUBLE
        field_ref = f"entry.{field.name}"
        values_sql = ", ".join(
            f"CAST({field_ref if data_type == value_type else 'NULL'} AS {data_type.simpleString()}) AS {name}"
            for name, data_type in _VALUE_COLUMNS.items()
        )
        return f"struct('{section_name}' AS section, place + 1 AS row_no, '{field.name}' AS field_name, {values_sql})"

    def build_section_sql(section: StructField) -> str:
        fields_sql = ", ".join(
            build_field_sql(section.name, field)
            for field in section.dataType.elementType
        )
        return (
            f"flatten(transform({section.name}, (entry, place) -> array({fields_sql})))"
        )

    return snapshot_df.selectExpr(
        f"inline(flatten(array_compact(array({', '.join(map(build_section_sql, snapshot_df.schema))}))))"
    )


def _collect_as_array(report_df: DataFrame) -> Column:
    sort_columns = [
        name for name in ("list_rank", "bucket") if name in report_df.columns
    ]
    entries = collect_list(
        struct(*sort_columns, struct(*report_df.columns).alias("row"))
    )
    return report_df.agg(sort_array(entries)["row"]).scalar()
