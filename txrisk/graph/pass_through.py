"""Pass-through metrics for detecting money mules: how much of its inflow an account forwards, and how quickly.

Payments are matched to receipts in FIFO order, without iterating over a ledger. Receipts, and the spending they
cover, are mapped to consecutive intervals of cumulative cents. The overlap of a receipt and a payment is the
amount held between their two timestamps. Every step is a running sum or maximum, which spreads a hot account
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from txrisk.functions.structs import alias_columns, explode_variants
from txrisk.functions.times import SECOND
from txrisk.graph.edges import TransferGraph
from txrisk.operators.ordering import with_preceding_aggregates, with_running_totals
from txrisk.session import materialize

COLUMNS = ("edge_id", "src", "dst", "amount", "event_time")

_ACCOUNT_KEY = ["account_id"]
_EVENT_ORDER = ["time", "edge_id"]


def compute_pass_through(graph: TransferGraph) -> DataFrame:
    """Compute the amounts received and forwarded, and the hold times, for each account that received funds.

    Edges are ordered by ``event_time``, then ``edge_id``; self-transfers and edges with a null time are excluded.
    Amounts are rounded to cents and then summed exactly; an amount of 1e34 or more raises an error. The mean hold
    time is weighted by amount, and the median is the shortest hold time that covers half of the forwarded amount.
    Both are null if nothing was forwarded.
    """
    ledger = _build_ledger_entries(graph.edges)
    received = (
        ledger.groupBy(*_ACCOUNT_KEY)
        .agg(F.max("received").alias("received"))
        .where("received > 0")
    )
    holds = materialize(
        _match_receipts_to_payments(ledger)
        .groupBy(*_ACCOUNT_KEY, "hold")
        .agg(F.sum("cents").alias("cents"))
    )
    forwarded = holds.groupBy(*_ACCOUNT_KEY).agg(F.sum("cents").alias("forwarded"))
    holds = with_running_totals(holds, _ACCOUNT_KEY, ["hold"], within=col("cents"))
    holds = graph.busy.join(holds, forwarded, _ACCOUNT_KEY, "hold")

    cents = col("cents").cast("double")
    hold_seconds = col("hold") / SECOND
    hold_stats = alias_columns(
        mean_hold_seconds=F.sum(cents * hold_seconds) / F.sum(cents),
        median_hold_seconds=F.min(
            when(2 * col("within") >= col("forwarded"), hold_seconds)
        ),
    )
    received_cents = col("received").cast("double")
    forwarded_cents = zeroifnull("forwarded").cast("double")
    return received.join(
        holds.groupBy(*_ACCOUNT_KEY, "forwarded").agg(*hold_stats), _ACCOUNT_KEY, "left"
    ).select(
        *_ACCOUNT_KEY,
        *alias_columns(
            received_amount=received_cents / 100,
            forwarded_amount=forwarded_cents / 100,
            forwarded_share=forwarded_cents / received_cents,
        ),
        "mean_hold_seconds",
        "median_hold_seconds",
    )


def _build_ledger_entries(edges: DataFrame) -> DataFrame:
    """Split each edge into a debit and a credit, with running ``received`` and ``spent`` totals per account."""
    endpoints = explode_variants(
        {"account_id": col(endpoint), "spends": lit(endpoint == "src")}
        for endpoint in ("src", "dst")
    )
    cents = (
        (col("amount").cast("decimal(36,2)") * 100).cast("decimal(38,0)").alias("cents")
    )
    entries = edges.where("src != dst AND event_time IS NOT NULL")
    entries = entries.select(
        endpoints, unix_micros("event_time").alias("time"), "edge_id", cents
    ).where("cents > 0")
    sums = {
        "received": expr("if(spends, null, cents)"),
        "spent": expr("if(spends, cents, null)"),
    }
    return materialize(with_running_totals(entries, _ACCOUNT_KEY, _EVENT_ORDER, **sums))


def _match_receipts_to_payments(ledger: DataFrame) -> DataFrame:
    """Return the ``cents`` matched between each receipt and payment, with the ``hold`` time in microseconds."""
    cents = col("cents")
    spent = col("spent")
    deficit = col("spent") - col("received")
    # Uncovered spending is never charged to later receipts, so its total is the running maximum of the deficit.
    payments = with_preceding_aggregates(
        ledger.where("spends"), _ACCOUNT_KEY, _EVENT_ORDER, {}, {"uncovered": deficit}
    )
    prior_uncovered = greatest("uncovered", lit(0))
    payments = payments.withColumns(
        {
            "start": spent - cents - prior_uncovered,
            "end": spent - greatest(prior_uncovered, deficit),
        }
    )
    receipts = ledger.where("NOT spends").selectExpr(
        "*", "received - cents AS start", "received AS end"
    )
    columns = [*_ACCOUNT_KEY, "start", "spends", struct("end", "time").alias("stretch")]
    intervals = materialize(
        payments.where("end > start").select(*columns).union(receipts.select(*columns))
    )

    interval_cols = {
        "receipt": expr("if(spends, null, stretch)"),
        "payment": expr("if(spends, stretch, null)"),
    }
    filled = with_preceding_aggregates(
        intervals, _ACCOUNT_KEY, ["start", "spends"], {}, interval_cols
    )
    filled = filled.withColumns(
        {name: coalesce(current, name) for name, current in interval_cols.items()}
    )
    return filled.where("payment.end > start").selectExpr(
        *_ACCOUNT_KEY,
        "payment.time - receipt.time AS hold",
        "least(receipt.end, payment.end) - start AS cents",
    )
