import corpus_pipeline
from tests.llm.support import (
    run_corpus_sql,
    make_documents_df,
    edge_case_rows,
    load_texts_by_id,
    with_conflicting_columns,
)
from tests.llm.test_exact_dedup import brute_force_dedup
from tests.llm.test_packing import validate_and_group_sequences
from tests.llm.test_simhash import brute_force_near_duplicate_groups, reference_simhash
from tests.support import column, collect_dicts, parametrize_query
from txrisk.llm.queries import read
from txrisk.session import as_table
from txrisk.streaming.runner import extract_union_part, union_as_structs


def every_stage(spark, data_dir, rows=None):
    docs = read(spark, data_dir, "documents")
    if rows is not None:
        docs = with_conflicting_columns(
            make_documents_df(spark, rows).selectExpr(
                "*", "if(doc_id > 0, 'en', null) AS lang"
            )
        )
    input_columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = as_table(stage(spark, docs, data_dir))
        results[name] = docs.drop("a.b")
    return union_as_structs(**results)


@parametrize_query(every_stage)
def test_each_stage_processes_previous_stage_output(result, data_dir):
    texts = load_texts_by_id(data_dir)
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = (
        column(extract_union_part(result, name), "doc_id") for name in result.columns
    )
    labels = run_corpus_sql("FROM labels", data_dir).to_pandas()
    is_retained = labels.doc_id.isin(non_toxic_ids)
    assert (
        is_retained[labels.toxic == 0].mean() > 0.99
        and is_retained[labels.toxic == 1].mean() < 0.25
    )

    assert exact_dedup_ids == sorted(
        row[0]
        for row in brute_force_dedup(
            (doc_id, texts[doc_id]) for doc_id in non_toxic_ids
        )
        if row[3]
    )
    min_id_by_fingerprint = {
        reference_simhash(texts[doc_id]): doc_id for doc_id in reversed(exact_dedup_ids)
    }
    assert near_dedup_ids == sorted(
        {
            min(map(min_id_by_fingerprint.get, group))
            for group in brute_force_near_duplicate_groups(
                min_id_by_fingerprint
            ).values()
        }
    )
    assert (
        set(mixed_ids) < set(near_dedup_ids)
        and len(set(mixed_ids)) == len(mixed_ids) > len(near_dedup_ids) / 2
    )
    assert set(packed_ids) == set(mixed_ids) and validate_and_group_sequences(
        collect_dicts(extract_union_part(result, "best_fit_packing")), 1024
    )


@parametrize_query(every_stage, rows=edge_case_rows())
def test_all_stages_handle_edge_case_rows(result):
    row_counts = [extract_union_part(result, name).count() for name in result.columns]
    assert (
        row_counts[:3]
        == [len(edge_case_rows()), len(edge_case_rows()) - 2, len(edge_case_rows()) - 3]
        and 0 < row_counts[3] <= row_counts[4]
    )


@parametrize_query(every_stage, rows=[])
def test_all_stages_handle_empty_input(result):
    assert result.count() == 0
