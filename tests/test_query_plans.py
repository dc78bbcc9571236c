"""Check physical plans for performance problems that would not show up on small datasets."""

import re
from types import SimpleNamespace
from unittest import mock

import pytest

from tests.support import assert_same_rows, get_query_plan, session_settings
from txrisk import session
from txrisk.operators import ordering
from txrisk.operators.cleaning import clean
from txrisk.operators.features import featurize
from txrisk.plans import inputs, intake, reports
from txrisk.sources import history, messages


def test_queries_avoid_cross_joins_and_per_row_or_stateful_python_udfs(
    results, plan_steps
):
    slow_operator_pattern = "CartesianProduct|NestedLoopJoin|BatchEvalPython|WithState"
    assert [step for step in plan_steps if re.search(slow_operator_pattern, step)] == []
    assert "Exchange" in plan_steps or not results


def test_time_filter_is_pushed_down_to_scan(spark, data_dir):
    plan = get_query_plan(reports.volume_over_time(spark, data_dir))
    assert (
        "GreaterThanOrEqual(created_at" in plan
        and "ReadSchema: struct<created_at:timestamp>" in plan
    )


def test_per_sender_limit_is_applied_before_shuffle(spark, data_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(intake.sender_history_state(spark, data_dir)),
    )


def test_filters_do_not_duplicate_parse_expressions(spark, data_dir):
    decoded_df = messages.decode_messages(
        inputs.read(spark, data_dir, "topic_messages")
    )
    parsed_df = history.filter_well_formed(
        history.parse_lines(inputs.read(spark, data_dir, "history_lines"))
    )
    # Every message goes through the first parser. The two later steps re-parse only non-standard messages.
    parse_counts = [
        line.count("from_json(")
        for line in get_query_plan(clean(decoded_df)).splitlines()
        if "from_json(" in line
    ]
    assert parse_counts == [1, 3, 1] and sum(parse_counts) == get_query_plan(
        decoded_df
    ).count("from_json(")
    assert get_query_plan(parsed_df).count("from_csv(") == 1


def test_slice_boundaries_are_constant_folded(spark, data_dir):
    with session_settings(spark, {session.SLICE_ROWS_CONF: 500}):
        assert "from_json" not in get_query_plan(intake.feed_progress(spark, data_dir))


def test_dashboard_json_is_scanned_once(spark, data_dir):
    assert (
        get_query_plan(reports.dashboard_snapshot(spark, data_dir), "simple").count(
            "FileScan json"
        )
        == 1
    )


def test_only_large_batches_are_sampled_for_sender_skew(spark, data_dir):
    transfers_df = clean(inputs.read(spark, data_dir, "raw_transactions"))
    batch_size = transfers_df.count()
    with mock.patch.object(
        ordering, "_sample_cuts", side_effect=ordering._sample_cuts
    ) as sample_spy:
        with session_settings(spark, {session.SLICE_ROWS_CONF: 2 * batch_size}):
            unsliced_df = featurize(transfers_df, batch_size=batch_size)
        assert not sample_spy.called
        with session_settings(spark, {session.SLICE_ROWS_CONF: batch_size // 20}):
            sliced_df = featurize(transfers_df, batch_size=batch_size)
        assert sample_spy.called
    assert_same_rows(unsliced_df, sliced_df)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
