"""Small synthetic edge-case tables with frequently repeated ids and amounts, nulls, and boundary timestamps."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import before_noon, alert, make_edge, make_message, transfer
from txrisk.plans.inputs import TABLE_SCHEMAS
from txrisk.schemas import BALANCES, TX_TYPES

_ACCOUNT_IDS = [
    "payout",
    "",
    " ",
    "\0",
    "￿",
    "😀",
    *[f"a{number}" for number in range(54)],
]
_ACCOUNT_WINDOW_SIZE = 6
_PATTERNS = [None, None, "cycle", "ring", "burst", "hub", "", "unknown", "Ring"]
_AMOUNTS = [0.0, 10.0, 10.0, 10.0, 25.5, 99.99]
_SCORES = [
    0.0,
    0.00005,
    0.15,
    0.29999,
    0.3,
    0.35,
    0.49996,
    0.5,
    0.565,
    0.625,
    0.95,
    1.0,
]
_BOUNDARY_AGES = [-5, 0, 0, 59, 60, 300, 659, 660, 3600, 21_600, 86_399, 86_400, 90_000]


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for table, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(table, []), to_arrow_schema(schema)),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice
    tx_ids = [f"t{number}" for number in range(400)]
    positions = rng.sample(range(-(2**40), 2**40), 1000)

    def random_timestamp():
        return before_noon(
            seconds=pick(_BOUNDARY_AGES), microseconds=pick([0, 0, 1, -1])
        )

    def random_account_pair() -> tuple[str, str]:
        sender_idx = 0 if rng.random() < 0.12 else rng.randrange(len(_ACCOUNT_IDS))
        receiver_idx = (
            sender_idx
            - sender_idx % _ACCOUNT_WINDOW_SIZE
            + rng.randrange(_ACCOUNT_WINDOW_SIZE)
        )
        return _ACCOUNT_IDS[sender_idx], (
            _ACCOUNT_IDS[receiver_idx] if rng.random() < 0.6 else "merchant"
        )

    def random_payment() -> dict:
        balances = {
            name: pick([0.0, -1.0, -3.0, 10.0, 500.0] * 20 + [None, 1e18])
            for name in BALANCES
        }
        values = {
            "amount": pick(_AMOUNTS),
            "tx_type": pick(TX_TYPES),
            "fraud_pattern": pick(_PATTERNS),
        }
        return (
            dict(zip(("sender_id", "receiver_id"), random_account_pair()))
            | balances
            | values
        )

    def random_event() -> dict:
        invalid_fields = pick(
            [{}] * 15
            + [
                {"amount": -1.0},
                {"tx_type": "x"},
                {"transaction_id": None},
                {"event_time": None},
            ]
        )
        values = {
            "transaction_id": pick(tx_ids),
            "is_fraud": pick([True, False, False, None]),
        }
        return (
            random_payment()
            | values
            | {
                "event_time": random_timestamp().isoformat(),
                "received_at": random_timestamp(),
            }
            | invalid_fields
        )

    def random_csv_line() -> str:
        tx_type = pick(["CASH OUT", "DEBIT", "x"])
        amount = pick([*_AMOUNTS, -1])
        return pick(
            [
                f"1,{tx_type},{amount},{pick(['A', 'B', ''])},-1,0,,1,2,{pick([0, 0, 1, 2])},0"
            ]
            * 9
            + ["", "x"]
        )

    def random_prediction() -> dict:
        scores = {
            name: pick([*_SCORES, None])
            for name in ("confidence", "rf_score", "xgb_score")
        }
        return scores | {"iso_flag": pick([0, 1]), "is_fraud_label": pick([0, 1, None])}

    def random_edge(edge_id: int) -> dict:
        src, dst = random_account_pair()
        sent_at = (
            before_noon(seconds=pick([0, 300, 659, 659.5, 660]))
            if src == "payout"
            else pick([random_timestamp()] * 30 + [None])
        )
        labels = {
            "is_fraud": rng.random() < 0.33,
            "fraud_pattern": pick(_PATTERNS),
            "graph_pattern": pick(_PATTERNS),
        }
        return make_edge(
            edge_id,
            src,
            dst,
            pick(_AMOUNTS),
            transaction_id=pick(tx_ids),
            event_time=sent_at,
            **labels,
        )

    return {
        "raw_transactions": [transfer(seq, **random_event()) for seq in positions],
        "model_votes": [
            {
                "seq": seq,
                "rf_score": pick(_SCORES),
                "xgb_score": pick(_SCORES),
                "iso_flag": rng.random() < 0.3,
            }
            for seq in [*positions[50:], 2**41]
        ],
        "topic_messages": [
            make_message(seq, pick([""] * 20 + [None]), **random_event())
            for seq in range(300)
        ],
        "history_lines": [
            {"line_pos": position, "csv_line": random_csv_line()}
            for position in positions[:400]
        ],
        "tx_log": [
            alert(tx_id, created_at=random_timestamp(), **random_payment())
            for tx_id in rng.sample(tx_ids, 250)
        ],
        "fraud_alerts": [
            alert(
                tx_id,
                created_at=random_timestamp(),
                graph_pattern=pick([None, pick(_PATTERNS)]),
                **random_payment(),
                **random_prediction(),
            )
            for tx_id in rng.sample(tx_ids, 200)
        ],
        "sent_edges": [random_edge(edge_id) for edge_id in positions[:330]],
        "accounts": [
            {
                "account_id": account_id,
                "opening_balance": pick([5.005, None]),
                "agent_id": index // _ACCOUNT_WINDOW_SIZE,
            }
            | pick([{}] * 6 + [{"agent_id": None}, {"account_id": f"unused{index}"}])
            for index, account_id in enumerate(_ACCOUNT_IDS)
        ],
        "pattern_marks": [
            {
                "scan_id": rng.randrange(3),
                "transaction_id": pick(tx_ids),
                "graph_pattern": pick(_PATTERNS),
            }
            for _ in range(600)
        ],
        "scan_log": [
            dict.fromkeys(TABLE_SCHEMAS["scan_log"].names, 1)
            | {"scan_id": scan_id, "scanned_at": random_timestamp()}
            for scan_id in positions[:40]
        ],
    }
