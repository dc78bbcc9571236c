import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.support import (
    run_corpus_sql,
    make_documents_df,
    edge_case_rows,
    sort_null_safe,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_query_plan,
    parametrize_query,
    collect_tuples,
    watching_checkpoints,
)
from txrisk.llm import queries, queries_sql
from txrisk.llm.exact_dedup import (
    MergeTree,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from txrisk.llm.rows import row_key_columns, dedup_sort_key


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def collect_dedup_results(docs, **kwargs):
    return sort_null_safe(
        collect_tuples(
            find_exact_duplicates(docs, **kwargs),
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
        )
    )


@parametrize_query(queries.exact_duplicate_groups)
def test_query_matches_reference_sql(result, data_dir):
    assert_same_rows(
        result, run_corpus_sql(queries_sql.EXACT_DUPLICATE_GROUPS, data_dir)
    )


def test_edge_case_rows_match_brute_force_dedup(spark):
    rows = [
        *edge_case_rows(),
        (1, "a  b"),
        (2, "a\x0b\r\nb"),
        (3, "a b "),
        (4, "A b"),
        (5, "a\xa0b"),
        (None, "a b"),
    ]
    assert collect_dedup_results(
        with_conflicting_columns(make_documents_df(spark, rows))
    ) == sort_null_safe(brute_force_dedup(rows))


def test_hash_collisions_do_not_merge_different_texts(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice(["hot", str(rng.randrange(150))]))
        for doc_id in rng.sample(range(10**6), 600)
    ]
    docs = make_documents_df(spark, rows).repartition(11)
    assert collect_dedup_results(
        docs, tree=MergeTree(fan_in=2, rounds=3), digest=length
    ) == sort_null_safe(brute_force_dedup(rows))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_null_safe(
        row[:3] for row in collect_tuples(deduped_df)
    ) == sort_null_safe(set(edge_case_rows()) - {(9003, "", "web")})


def test_each_merge_round_uses_one_shuffle_and_two_sort_aggregates(spark):
    keyed_df = (
        make_documents_df(spark, [(1, "a")])
        .select(*row_key_columns(), "text")
        .withColumn("claim", dedup_sort_key())
    )
    plan = get_query_plan(
        MergeTree(fan_in=2, rounds=4).merge(keyed_df, ["text"]), "simple"
    )
    assert (
        plan.count("Exchange"),
        plan.count("SortAggregate"),
        plan.count("HashAggregate"),
    ) == (4, 8, 0)
    with pytest.raises(ValueError, match="fan-in"):
        MergeTree(fan_in=1)


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    with watching_checkpoints(spark, lambda df, _: get_query_plan(df)) as plans:
        assert (
            drop_exact_duplicates(
                make_documents_df(spark, [(1, "a")]).repartition(2).where("rand() > 1")
            ).count()
            == 0
        )
    assert not re.search("Python|Pandas|Arrow", "".join(plans))
