"""The stores written by scoring and scanning, as tables under one root directory.

Stored rows are immutable. Alert confirmations and edge marks are kept in separate tables and are
joined in at read time. A store is created on its first write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
)

from txrisk import schemas
from txrisk.functions.structs import explode_variants
from txrisk.graph.edges import (
    distinct_accounts,
    build_edge_records,
    get_latest_marks,
    with_marks,
)
from txrisk.operators.alerts import (
    build_alert_records,
    find_new_confirmations,
    with_confirmations,
)
from txrisk.operators.dashboard import SNAPSHOT_SCHEMA
from txrisk.operators.joins import skew_aware_join
from txrisk.operators.ordering import first_per_key, number_rows
from txrisk.operators.rules import RULE_HITS_SCHEMA
from txrisk.session import SLICE_ROWS_CONF, materialize, get_size_setting
from txrisk.sources.alert_file import AlertFile
from txrisk.sources.keys import LookupKeys
from txrisk.sources.tables import Table

_ID_COLUMN = "transaction_id"
# Added by ``with_holders`` to list the stores that already contain a transfer. Its metadata holds the batch size.
_HELD_BY_COLUMN = "held_by"
_PARTIES = ("sender", "receiver")
_PARTY_ID_COLUMNS = [f"{party}_id" for party in _PARTIES]
KEYS_PER_TRANSFER = 1 + len(_PARTIES)


class Stores:
    """The pipeline's tables. Every write takes an optional ``batch`` name, which makes it idempotent.

    ``locations`` overrides the paths of stores outside the root, as in ``edges="..."``. A read-only
    store may be any Parquet dataset with the store's columns.
    """

    def __init__(self, spark: SparkSession, root: str, **locations: str) -> None:
        def path(store: str) -> str:
            return locations.pop(store, f"{root}/{store}")

        self.spark, self.root = spark, root
        self._last_edge_id: int | None = None
        self.transactions = Table(
            spark,
            path("transactions"),
            schemas.TRANSACTIONS,
            dated_by="created_at",
            key=_ID_COLUMN,
        )
        self.accounts = Table(
            spark, path("accounts"), schemas.ACCOUNTS, key="account_id"
        )
        self.edges = Table(spark, path("edges"), schemas.EDGES, key=_ID_COLUMN)
        self.edge_marks = Table(spark, path("edge_marks"), schemas.PATTERN_MARKS)
        self.alerts = Table(
            spark, path("alerts"), schemas.ALERTS, dated_by="created_at", key=_ID_COLUMN
        )
        self.confirmations = Table(
            spark, path("confirmations"), schemas.CONFIRMATIONS, key=_ID_COLUMN
        )
        self.alert_file = AlertFile(spark, path("alert_lines"))
        self.quarantine = Table(spark, path("quarantine"), schemas.QUARANTINED_MESSAGES)
        self.scores = Table(spark, path("scores"), schemas.SCORED_DELIVERIES)
        self.rule_hits = Table(spark, path("rule_hits"), RULE_HITS_SCHEMA)
        self.feed = Table(spark, path("feed"), schemas.FEED_LINES)
        self.run_counts = Table(spark, path("run_counts"), schemas.RUN_COUNTS)
        self.communities = Table(spark, path("communities"), schemas.COMMUNITIES)
        self.findings = Table(spark, path("findings"), schemas.FINDINGS)
        self.scan_log = Table(spark, path("scan_log"), schemas.SCAN_LOG)
        self.repairs = Table(spark, path("repairs"), schemas.REPAIRS)
        self.dashboards = Table(
            spark, path("dashboards"), SNAPSHOT_SCHEMA, file_format="json"
        )
        if locations:
            raise ValueError(f"There are no such stores: {', '.join(locations)}")

    def work_folder(self, job: str) -> str:
        """Return the directory for a streaming job's checkpoint and job-specific tables."""
        return f"{self.root}/jobs/{job}"

    def tables(self) -> list[Table]:
        return [
            *[value for value in vars(self).values() if isinstance(value, Table)],
            self.alert_file.table,
        ]

    def with_holders(self, transfers: DataFrame, lookup_keys: LookupKeys) -> DataFrame:
        """Check in one pass which stores already contain ``transfers``, using keys from :func:`get_lookup_keys`.

        Adds ``held_by``, ``sender_known`` and ``receiver_known``. The result can then be written once to each
        store without further lookups. The stores need not be consistent with each other. Each is queried only
        for its own key type, since other keys would cause unnecessary bucket reads.
        """
        size = lookup_keys.size // KEYS_PER_TRANSFER
        id_keys = lookup_keys.narrowed_to(transfers.select(_ID_COLUMN), size)
        party_keys = lookup_keys.narrowed_to(
            transfers.select(explode(array(*_PARTY_ID_COLUMNS))),
            lookup_keys.size - size,
        )
        matches = [
            getattr(self, name).find(id_keys).select(_ID_COLUMN, lit(name))
            for name in ("transactions", "edges", "alerts")
        ]
        matches.append(
            self.accounts.find(party_keys).select("account_id", lit("accounts"))
        )
        matches = reduce(DataFrame.union, matches).toDF("key", "store")
        stores_by_key = materialize(
            matches.groupBy("key").agg(collect_set("store").alias("stores"))
        )
        known_ids = stores_by_key.where("stores != array('accounts')")
        known_accounts = stores_by_key.where(
            "array_contains(stores, 'accounts')"
        ).select("key", lit(True))
        can_broadcast_ids, can_broadcast_accounts = map(
            lookup_keys.can_broadcast, (known_ids, known_accounts)
        )
        lookups = [(known_ids.toDF(_ID_COLUMN, _HELD_BY_COLUMN), can_broadcast_ids)]
        lookups += [
            (
                known_accounts.toDF(f"{party}_id", f"{party}_known"),
                can_broadcast_accounts,
            )
            for party in _PARTIES
        ]

        enriched = transfers
        for lookup_df, can_broadcast in lookups:
            join_keys = lookup_df.columns[:1]
            # Count keys on the original transfers; counting on the joined result would recompute the earlier joins.
            key_counts = None if can_broadcast else transfers.groupBy(join_keys).count()
            enriched = (
                enriched.join(broadcast(lookup_df), join_keys, "left")
                if can_broadcast
                else skew_aware_join(enriched, lookup_df, join_keys, "left", key_counts)
            )
        enriched = enriched.withColumns(
            {f"{party}_known": isnotnull(f"{party}_known") for party in _PARTIES}
        )
        # Feature computation reads the transfers several times, so materialize to avoid repeating a shuffle.
        enriched = (
            enriched
            if can_broadcast_ids and can_broadcast_accounts
            else materialize(enriched)
        )
        return enriched.withMetadata(_HELD_BY_COLUMN, {"size": size})

    def add_transactions(self, transfers: DataFrame, batch: str | None = None) -> None:
        """Append the first delivery of each valid transfer that is not yet in the transaction log."""
        records = _filter_missing_from_store(
            transfers, "transactions"
        ).withColumnRenamed("received_at", "created_at")
        records = first_per_key(
            records.select("seq", *schemas.TRANSACTIONS.names), [_ID_COLUMN], "seq"
        )
        _add(self.transactions, records, transfers, batch)

    def add_accounts(self, transfers: DataFrame, batch: str | None = None) -> None:
        """Insert the senders and receivers that are not yet in the accounts table."""
        if _HELD_BY_COLUMN in transfers.columns:
            parties = explode_variants(
                {"account_id": col(f"{name}_id"), "known": col(f"{name}_known")}
                for name in _PARTIES
            )
            accounts = transfers.select(parties).where("NOT known").distinct()
        else:
            accounts = distinct_accounts(transfers)
        _add(
            self.accounts,
            accounts.selectExpr("*", "null AS opening_balance", "null AS agent_id"),
            transfers,
            batch,
        )

    def add_edges(
        self,
        transfers: DataFrame,
        batch: str | None = None,
        fraud_ids: DataFrame | None = None,
    ) -> None:
        """Add an edge for each valid transfer that has none, with IDs following those of the stored edges.

        The maximum stored ``edge_id`` is read only on the first call, since the table has a single writer.
        """
        if self.edges.has(batch):
            return
        if self._last_edge_id is None:
            self._last_edge_id = self.edges.greatest("edge_id") or 0
        edges = build_edge_records(
            _filter_missing_from_store(transfers, "edges"), fraud_ids
        )
        size = get_lookup_size(transfers)
        # Row numbering reads a large batch several times, so materialize to avoid repeating the deduplication.
        if size is None or size > get_size_setting(self.spark, SLICE_ROWS_CONF):
            edges = materialize(edges)
        if size is None:
            size = edges.count()
        edges = number_rows(edges, ["seq"], "edge_id", longest=size)
        edges = edges.withColumns(
            {"edge_id": col("edge_id") + self._last_edge_id, "graph_pattern": lit(None)}
        )
        self._last_edge_id += size
        _add(self.edges, edges, transfers, batch)

    def add_alerts(self, flagged: DataFrame, batch: str | None = None) -> None:
        """Store the first flagged delivery of each transfer that has no alert."""
        _add(
            self.alerts,
            first_per_key(
                build_alert_records(_filter_missing_from_store(flagged, "alerts")),
                [_ID_COLUMN],
                "seq",
            ),
            flagged,
            batch,
        )

    def confirm_alerts(self, marks: DataFrame, batch: str | None = None) -> None:
        """Confirm the alerts referenced by ``marks``. Only an alert's first confirmation is kept."""
        self.confirmations.append_new(
            find_new_confirmations(self.alerts.read(), marks), batch
        )

    def mark_edges(self, marks: DataFrame, batch: str | None = None) -> None:
        """Flag the stored edges referenced by ``marks`` and overwrite their pattern."""
        stored_ids = self.edges.read().select(_ID_COLUMN).distinct()
        self.edge_marks.append(
            get_latest_marks(marks).join(stored_ids, _ID_COLUMN, "left_semi"), batch
        )

    def read_alerts(self) -> DataFrame:
        """Return the alerts joined with their confirmations, including ``confirmed_by_scan``."""
        return with_confirmations(self.alerts.read(), self.confirmations.read())

    def read_edges(self) -> DataFrame:
        """Return the edges with their marks applied, including ``was_marked``."""
        return self.marked(self.edges.read())

    def marked(self, edges: DataFrame) -> DataFrame:
        """Apply the stored marks to ``edges``."""
        if self.edge_marks.last_batch() is None:
            return edges.withColumn("was_marked", lit(False))
        return with_marks(edges, self.edge_marks.read())


def get_lookup_keys(transfers: DataFrame) -> LookupKeys:
    """Return the transaction, sender and receiver IDs of ``transfers`` as lookup keys."""
    return LookupKeys.of(
        transfers.select(explode(array(_ID_COLUMN, *_PARTY_ID_COLUMNS)))
    )


def get_lookup_size(transfers: DataFrame) -> int | None:
    """Return the batch size recorded by ``with_holders``, or ``None`` if ``transfers`` did not come from it."""
    return (
        transfers.schema[_HELD_BY_COLUMN].metadata["size"]
        if _HELD_BY_COLUMN in transfers.columns
        else None
    )


def _filter_missing_from_store(transfers: DataFrame, store: str) -> DataFrame:
    if _HELD_BY_COLUMN not in transfers.columns:
        return transfers
    return transfers.where(~array_contains(_HELD_BY_COLUMN, store).eqNullSafe(True))


def _add(
    table: Table, rows: DataFrame, transfers: DataFrame, batch: str | None
) -> None:
    """Append ``rows`` derived from ``transfers``, checking for existing keys unless ``with_holders`` already did."""
    if (size := get_lookup_size(transfers)) is None:
        table.append_new(rows, batch)
    else:
        table.append(rows, batch, size=size)
