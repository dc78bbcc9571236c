from decimal import Decimal
from math import ceil

from pyspark.sql.functions import col

from tests.support import (
    before_noon,
    alert,
    assert_same_rows,
    column,
    make_df,
    collect_dicts,
    parametrize_query,
    collect_tuples,
)
from txrisk.operators import alerts
from txrisk.operators.balances import compute_running_balances
from txrisk.operators.scenarios import inject_patterns
from txrisk.schemas import ACCOUNTS, ALERTS, BALANCES, MODEL_VOTES, TRANSACTIONS


def test_ensemble_applies_threshold_before_rounding(spark):
    all_models_reason = "RandomForest(0.62) + XGBoost(1.00) + IsolationForest(anomaly)"
    cases = {
        (0.5, 0.1, False): (True, 0.5, "RandomForest(0.50)"),
        (0.49996, 0.1, False): (False, 0.5, "none"),
        (0.1, 0.3, True): (True, 0.3, "IsolationForest(anomaly)"),
        (0.1, 0.2, True): (False, 0.3, "none"),
        (0.625, 1.0, True): (True, 1.0, all_models_reason),
        (None, None, None): (False, None, None),
    }
    votes = make_df(
        spark,
        MODEL_VOTES,
        [dict(zip(MODEL_VOTES.names, (seq, *vote))) for seq, vote in enumerate(cases)],
    )
    decisions = collect_dicts(alerts.with_decision(votes), "seq")
    assert [
        (row["is_fraud_predicted"], row["confidence"], row["reason"])
        for row in decisions
    ] == list(cases.values())


def test_alerts_are_formatted_for_display(spark):
    alert_rows = [
        alert(
            "1",
            confidence=0.565,
            amount=1234.125,
            sender_id="Ç1234567890",
            fraud_pattern="ring",
        ),
        alert("2", confidence=0.8, amount=0.0, fraud_pattern=""),
        alert("3", amount=1e15),
    ]
    assert collect_tuples(
        alerts.format_alerts_for_display(make_df(spark, ALERTS, alert_rows)),
        by="transaction_id",
    ) == [
        ("1", "Ç123456789...", "$1,234.13", "57%", "medium", "RING"),
        ("2", "A...", "$0.00", "80%", "high", "UNKNOWN"),
        ("3", "A...", "$1,000,000,000,000,000.00", "0%", "low", "UNKNOWN"),
    ]


def test_running_balances_handle_cash_ins_and_self_transfers(spark, as_if_large):
    transactions = [
        alert("b", amount=30.0),
        alert("a", amount=0.005, tx_type="cash_in"),
        alert("c", receiver_id="A"),
        alert(
            "0",
            amount=5.0,
            sender_id="B",
            tx_type="cash_in",
            created_at=before_noon(seconds=-1),
        ),
    ]
    accounts = make_df(
        spark,
        ACCOUNTS,
        [{"account_id": "A", "opening_balance": 10.0}, {"account_id": "unused"}],
    )
    result = collect_dicts(
        compute_running_balances(make_df(spark, TRANSACTIONS, transactions), accounts),
        "transaction_id",
    )
    expected = [
        "30 35 30 35",
        "10 10.01 0 0",
        "10.01 -19.99 0 30",
        "-19.99 -19.99 -19.99 -19.99",
    ]
    assert [[row[name] for name in BALANCES] for row in result] == [
        list(map(Decimal, row.split())) for row in expected
    ]


def test_decimal_overflow_makes_subsequent_balances_null(spark):
    transactions = [
        alert("a", amount=1e25, receiver_id="A"),
        alert("b", amount=1e25),
        alert("c", sender_id="B", receiver_id="C"),
        alert("d", sender_id="rich", receiver_id="C"),
    ]
    accounts = make_df(
        spark, ACCOUNTS, [{"account_id": "rich", "opening_balance": 1e300}]
    )
    result = compute_running_balances(
        make_df(spark, TRANSACTIONS, transactions), accounts
    )
    expected = [
        (0, 0, 0, 0),
        (0, None, 0, None),
        (None, None, 0, 100),
        (None, None, 100, 200),
    ]
    assert collect_tuples(result, *BALANCES, by="transaction_id") == expected


def test_pattern_injection_is_deterministic_and_preserves_original_rows(
    spark, as_if_large
):
    transactions = make_df(
        spark,
        TRANSACTIONS,
        [
            alert(src + dst, sender_id=src, receiver_id=dst)
            for src, dst in ("AB", "CD", "EF")
        ],
    )
    combined = inject_patterns(transactions)
    assert combined.count() == 3 + 3 + 12 + 20
    assert_same_rows(
        combined.where(col("hop").isNull()).select(*transactions.columns), transactions
    )
    assert_same_rows(inject_patterns(transactions.repartition(2)), combined)
    assert inject_patterns(transactions.where(col("sender_id") != "A")).count() == 2
