"""Repair job: write a consistent copy of the transaction log, graph and alerts, with an audit trail of changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from txrisk.functions.times import resolve_time
from txrisk.jobs.compaction import copying_stores
from txrisk.operators.audit import reconcile
from txrisk.operators.repair import plan_repair
from txrisk.session import run_concurrently
from txrisk.sources.stores import Stores
from txrisk.sources.tables import COMPACTED_BATCH


def repair_stores(
    spark: SparkSession,
    store_path: str,
    target_path: str,
    repaired_at: datetime | None = None,
    **locations: str,
) -> Stores:
    """Write the repaired stores to the new root ``target_path`` and return them.

    As with compaction, stop the jobs, run the repair, and restart them on the new root. The source root is
    never modified, and the new root is published only after its stores have been read back and reconciled, so
    an interrupted repair is safe to rerun. Every inserted, updated and deleted row is recorded in ``repairs``.

    Let the consumer finish any interrupted batch first. Otherwise the batch's missing alerts are backfilled
    here without scores, and they are never replaced because the first write wins.
    """
    source = Stores(spark, store_path, **locations)
    rewritten_tables = ("transactions", "edges", "alerts", "confirmations")
    with copying_stores(
        spark, store_path, target_path, rewritten_tables, **locations
    ) as target:
        plan = plan_repair(
            source.transactions.read(),
            source.edges.read(),
            source.alerts.read(),
            resolve_time(repaired_at),
        )
        amounts = plan.alerts.select("transaction_id", "amount")
        confirmations = (
            source.confirmations.read().drop("amount").join(amounts, "transaction_id")
        )
        run_concurrently(
            spark,
            lambda: target.transactions.append(plan.transactions, COMPACTED_BATCH),
            lambda: target.edges.append(plan.edges, COMPACTED_BATCH),
            lambda: target.alerts.append(plan.alerts, COMPACTED_BATCH),
            lambda: target.confirmations.append(confirmations, COMPACTED_BATCH),
            lambda: target.repairs.append(plan.changes),
        )
        if mismatch := reconcile(
            target.transactions.read(), target.edges.read(), target.alerts.read()
        ).first():
            raise RuntimeError(f"The repaired stores still disagree: {mismatch}")
    return Stores(spark, target_path)
