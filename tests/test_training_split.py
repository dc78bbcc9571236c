"""Tests that training set preparation avoids unnecessary sorting and key slicing."""

from pyspark.sql.functions import count, lit, xxhash64

from tests.support import get_query_plan, session_settings
from txrisk import session
from txrisk.models import dataset
from txrisk.operators.ordering import number_rows, with_trailing_aggregates


def test_stratified_split_ranks_only_keys_near_split_boundaries(spark, monkeypatch):
    df = spark.range(30_003).selectExpr("id AS line_pos", "int(id % 7 = 0) AS label")
    ranked_counts = []
    monkeypatch.setattr(
        dataset,
        "number_rows",
        lambda *args: ranked_counts.append(args[0].count()) or number_rows(*args),
    )
    split_rows = (
        dataset.stratified_split(df)
        .orderBy(xxhash64(lit(dataset.SEED), "line_pos"))
        .collect()
    )
    assert 0 < sum(ranked_counts) < 100
    for label in dataset.LABELS:
        split_names = [row.split_name for row in split_rows if row.label == label]
        test_size = int(len(split_names) * dataset.TEST_FRACTION + 0.5)
        assert split_names == ["test"] * test_size + ["train"] * (
            len(split_names) - test_size
        )


def test_keys_with_few_rows_are_not_sliced(spark):
    df = spark.range(6000).selectExpr("id % 2000 AS key", "id")
    with session_settings(spark, {session.SLICE_ROWS_CONF: 200}):
        counts_df = with_trailing_aggregates(
            df, ["key"], ["id"], 10, [], before=count("id")
        )
    assert "Union" not in get_query_plan(counts_df)
    assert counts_df.where("before = id DIV 2000").count() == 6000
