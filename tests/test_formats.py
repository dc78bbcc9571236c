"""Tests for the CSV history and JSON message formats. All malformed lines and messages are synthetic."""

import json

from tests.support import (
    NOON,
    assert_same_rows,
    column,
    make_df,
    make_message,
    collect_dicts,
    session_settings,
    collect_tuples,
)
from txrisk.plans import inputs, intake
from txrisk.schemas import (
    HISTORY_LINES,
    MONEY_COLUMNS,
    RAW_TRANSACTIONS,
    TOPIC_MESSAGES,
)
from txrisk.sources import history
from txrisk.sources.messages import decode_messages, encode_messages, with_archive_line

CSV_HEADER = (
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,"
    "nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
)
CSV_LINE = "1,PAYMENT,9.5,C1,10,0.5,M1,0,9.5,0,0"


def make_lines_df(spark, lines):
    return make_df(
        spark,
        HISTORY_LINES,
        [{"line_pos": 7 * index, "csv_line": line} for index, line in enumerate(lines)],
    )


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        TOPIC_MESSAGES,
        [
            make_message(seq) | {"msg_value": payload}
            for seq, payload in enumerate(payloads)
        ],
    )


def test_parses_valid_edge_case_lines(spark):
    lines = [
        '"+2","CASH OUT","1e2","C ""x"", y", 5. ,.5,,-1,0, 7 ,-0,extra',
        CSV_LINE + "," * 30_000,
        CSV_LINE.replace("C1", " C\\1 "),
    ]
    quoted, wide, padded = collect_dicts(
        history.filter_well_formed(history.parse_lines(make_lines_df(spark, lines))),
        "line_pos",
    )
    assert (quoted["step"], quoted["tx_type"], quoted["sender_id"]) == (
        2,
        "cash out",
        'C "x", y',
    )
    assert [quoted[name] for name in MONEY_COLUMNS] == [100, 5, 0.5, -1, 0]
    assert (quoted["receiver_id"], quoted["is_fraud"], quoted["is_flagged_fraud"]) == (
        "",
        True,
        False,
    )
    assert (wide["transaction_id"], padded["sender_id"]) == ("7", " C\\1 ")


def test_flags_malformed_lines(spark):
    lines = [
        "",
        CSV_HEADER,
        CSV_LINE.replace(",", ";"),
        CSV_LINE[:-2],
        CSV_LINE[:-1],
        "1.0" + CSV_LINE[1:],
        "2147483648" + CSV_LINE[1:],
    ]
    lines += [
        CSV_LINE.replace("10", number)
        for number in ("NaN", "1e999", "0x10", "1d", '"1,0"', "", "\t1")
    ]
    assert column(history.parse_lines(make_lines_df(spark, lines)), "is_malformed") == [
        True
    ] * len(lines)


def test_preserves_line_order_across_files_and_splits(spark, tmp_path, as_if_large):
    lines = [f"{step}{CSV_LINE[1:]}" for step in range(60)]
    (tmp_path / "a.csv").write_text("\r\n".join([CSV_HEADER, *lines[:20]]))
    (tmp_path / "b.csv").write_text("\n".join(lines[20:]) + "\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        rows = collect_dicts(history.read_lines(spark, str(tmp_path)), "line_pos")
    assert [(row["line_pos"], row["csv_line"]) for row in rows] == list(
        enumerate(lines, 2)
    )


def test_numbered_lines_round_trip(spark, tmp_path):
    lines_df = make_lines_df(spark, [CSV_LINE, "", 'Ç,"\r', CSV_LINE])
    history.write_numbered_lines(lines_df, str(tmp_path / "csv"))
    assert_same_rows(
        history.read_lines(spark, str(tmp_path / "csv"), numbered=True), lines_df
    )


def test_consecutive_slices_cover_each_valid_line_once(spark):
    lines_df = make_lines_df(spark, [CSV_LINE, "", "broken", CSV_LINE, CSV_LINE])
    assert column(history.slice_lines(lines_df, 0, 2), "line_pos") == [0, 14]
    assert column(history.slice_lines(lines_df, 2), "line_pos") == [21, 28]


def test_message_must_be_single_strict_json_object(spark):
    corrupt = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        '[{"type": "debit"}]',
        "{'type': 'debit'}",
        '{"type": "deb',
    ]
    corrupt += [
        '{"type": "debit"} x',
        '{"type": "debit"}{}',
        '{"type": "debit"},{}',
        '{"type": "debit"}]}',
    ]
    corrupt += [
        '{"amount": NaN}',
        '{"amount": 01}',
        '{"type": "debit",}',
        '{"type": "a\nb"}',
        '{"memo": "\\q"}',
    ]
    valid = ["{}", ' {\n"type": "debit"\r\n} ', '{"type": "a", "type": "b"}']
    rows = collect_dicts(
        decode_messages(make_messages_df(spark, corrupt + valid)), "seq"
    )
    assert [row["is_corrupt"] for row in rows] == [True] * len(corrupt) + [False] * len(
        valid
    )
    assert [row["tx_type"] for row in rows] == [None] * len(corrupt) + [
        None,
        "debit",
        "b",
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    payloads = [
        '{"amount": " 1.5e1 ", "timestamp": 1741348800.25, "is_fraud": true, "sender_id": 12, "Type": "debit"}',
        '{"amount": {"units": 1}, "timestamp": [], "is_fraud": "true", "sender_id": [1,"a"], "x": {"type": "debit"}}',
        '{"amount": 1e999, "timestamp": "1741348800", "is_fraud": 1, "sender_id": " A "}',
    ]
    decoded = decode_messages(make_messages_df(spark, payloads))
    assert column(decoded, "amount", "seq") == [15, None, None]
    assert column(decoded, "event_time", "seq") == [
        NOON.replace(microsecond=250_000),
        None,
        NOON,
    ]
    assert column(decoded, "is_fraud", "seq") == [True, None, None]
    assert column(decoded, "sender_id", "seq") == ["12", '[1,"a"]', " A "]
    assert column(decoded, "tx_type", "seq") == [None] * 3


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    values = [
        "1.50",
        "1e3",
        "12345678901234567890.123",
        "-0",
        "1e999",
        '[1.50,"2.50",{"a\\"1":-1E+2}]',
    ]
    payloads = [
        f'{{"x": "7 \\" 8", "transaction_id" : {value}, "source": "1.50", "amount": 2.50}}'
        for value in values
    ]
    decoded = collect_dicts(decode_messages(make_messages_df(spark, payloads)), "seq")
    assert [row["transaction_id"] for row in decoded] == values
    assert {(row["feed_source"], row["amount"]) for row in decoded} == {("1.50", 2.5)}


def test_nested_duplicate_key_nulls_only_its_field(spark):
    payloads = [
        '{"transaction_id":"a","amount":5,"is_fraud":{"x":1,"x":2},"timestamp":1741348800}',
        '{"timestamp":{"y":[{"x":1,"x":2}],"is_fraud":false},"is_fraud":true,"transaction_id":"b","amount":5}',
    ]
    decoded = decode_messages(make_messages_df(spark, payloads))
    assert collect_tuples(
        decoded,
        "is_corrupt",
        "transaction_id",
        "amount",
        "is_fraud",
        "event_time",
        by="seq",
    ) == [
        (False, "a", 5, None, NOON),
        (False, "b", 5, True, None),
    ]


def test_encoded_messages_match_source_rows(spark, data_dir):
    non_finite_strings = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
    source_rows = collect_dicts(inputs.read(spark, data_dir, "raw_transactions"), "seq")
    for row, encoded in zip(
        source_rows,
        collect_dicts(intake.encode_messages(spark, data_dir), "seq"),
        strict=True,
    ):
        expected = {
            name: row[name] for name in ("transaction_id", "sender_id", "receiver_id")
        }
        expected |= {name: row[name] for name in ("is_fraud", "fraud_pattern")}
        expected |= {
            name: non_finite_strings.get(str(row[name]), row[name])
            for name in MONEY_COLUMNS
        }
        expected |= {
            "timestamp": row["event_time"],
            "type": row["tx_type"],
            "source": row["feed_source"],
        }
        assert json.loads(encoded["msg_value"]) == expected
        assert encoded["msg_key"] == (row["sender_id"] or None)


def test_archive_line_preserves_full_payload(spark):
    payloads = ['{\r\n "a": {"b": [1.50, null]},\t"c": "x\\ny } "\n}\n', " { } ", "[1]"]
    nested, empty, corrupt = column(
        with_archive_line(make_messages_df(spark, payloads)), "json_line", "seq"
    )
    assert json.loads(nested) == json.loads(payloads[0]) | {
        "_seq": 0,
        "_kafka_partition": 0,
        "_kafka_offset": 0,
    }
    assert "1.50" in nested and len(nested.splitlines()) == 1
    assert json.loads(empty) == {"_seq": 1, "_kafka_partition": 0, "_kafka_offset": 1}
    assert corrupt is None
