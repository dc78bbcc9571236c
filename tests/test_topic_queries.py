"""Tests for topic queries whose exact output depends on text formatting or on the models."""

import json

from tests.support import collect_dicts, run_sql, parametrize_query, collect_tuples
from txrisk.plans import intake_sql, streams


def load_valid_messages(data_dir):
    statement = f"FROM ({intake_sql.DECODE_MESSAGES}) WHERE {intake_sql.REJECT_REASON} IS NULL ORDER BY seq"
    return run_sql(statement, data_dir).to_pandas()


@parametrize_query(streams.publish_history_to_topic)
def test_every_well_formed_line_is_published_once(result, data_dir):
    lines = run_sql(
        f"FROM ({intake_sql.READ_HISTORY_CSV}) ORDER BY transaction_id", data_dir
    ).drop(["line_pos"])
    expected = lines.rename_columns(
        {"tx_type": "type", "feed_source": "source"}
    ).to_pylist()
    published = collect_dicts(result, "transaction_id")
    assert [json.loads(row["msg_value"]) for row in published] == expected
    assert [row["msg_key"] for row in published] == [
        line["sender_id"] or None for line in expected
    ]


@parametrize_query(streams.archive_topic_to_jsonl)
def test_archive_preserves_full_payload_of_every_decodable_message(result, data_dir):
    decodable_sql = f"FROM topic_messages SEMI JOIN (FROM ({intake_sql.DECODE_MESSAGES}) WHERE NOT is_corrupt) USING (seq)"
    expected = [
        json.loads(row["msg_value"])
        | {f"_{name}": row[name] for name in ("seq", "kafka_partition", "kafka_offset")}
        for row in run_sql(f"{decodable_sql} ORDER BY seq", data_dir).to_pylist()
    ]
    archived = collect_dicts(result, "seq")
    assert [json.loads(row["json_line"]) for row in archived] == expected


@parametrize_query(streams.monitor_topic_feed)
def test_feed_shows_fraud_and_every_hundredth_message(result, data_dir):
    decoded = run_sql(
        f"FROM ({intake_sql.DECODE_MESSAGES}) WHERE NOT is_corrupt ORDER BY seq",
        data_dir,
    ).to_pylist()
    expected = [
        (row["seq"], position)
        for position, row in enumerate(decoded, 1)
        if row["is_fraud"] or position % 100 == 0
    ]
    assert collect_tuples(result, "seq", "feed_position", by="seq") == expected
