from collections import Counter

import pytest

import corpus_pipeline
from shelfmark.llm.recipe import read_table
from shelfmark.operators import joins
from shelfmark.scratch import save
from shelfmark.session import session_settings
from tests.helpers import collect_sorted_rows


@pytest.fixture(scope="module")
def outputs(spark, odd_corpus):
    """Return the input and each stage's output, with broadcasts off to force large-corpus plans."""
    results = [read_table(spark, odd_corpus, "documents")]
    no_broadcasts = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with pytest.MonkeyPatch.context() as patch, no_broadcasts:
        patch.setattr(joins, "BROADCAST_ROWS", -1)
        for _, stage in corpus_pipeline.STAGES:
            results.append(save(stage(spark, results[-1], odd_corpus)))
    return results


def ids_of(docs_df) -> Counter:
    return Counter(row.doc_id for row in docs_df.select("doc_id").collect())


def test_stages_preserve_schema_and_row_values(outputs):
    for input_df, output_df in zip(outputs, outputs[1:-1]):
        assert output_df.dtypes == input_df.dtypes and set(
            collect_sorted_rows(output_df)
        ) <= set(collect_sorted_rows(input_df))


def test_quality_filter_keeps_prose_and_drops_low_quality_documents(outputs):
    retained_ids = ids_of(outputs[1])
    assert all(retained_ids[n] for n in (4, 6, 7, 8, 9, *range(100, 160)))
    assert not any(retained_ids[n] for n in range(200, 230))


def test_deduplication_keeps_one_row_per_duplicate_group(outputs):
    filtered_ids, exact_dedup_ids, near_dedup_ids = map(ids_of, outputs[1:4])
    assert [
        (filtered_ids - exact_dedup_ids)[n] for n in (6, 7, 8, 9, 11, 100, None)
    ] == [1, 1, 0, 0, 1, 0, 1]
    assert exact_dedup_ids - near_dedup_ids == Counter([9])


def test_packing_includes_every_upsampled_row(outputs):
    row_counts = Counter(collect_sorted_rows(outputs[4]))
    assert max(row_counts.values()) == 2
    assert ids_of(outputs[5].filter("piece = 0")) == ids_of(outputs[4])


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.drop_exact_duplicates, [1, 2, 6, 7, 11, None]),
        (corpus_pipeline.drop_near_duplicates, [2, 3, 7, 8, 9, 11, None]),
    ],
)
def test_deduplication_stages_accept_unfiltered_input(
    spark, odd_corpus, stage, dropped
):
    docs_df = read_table(spark, odd_corpus, "documents")
    assert ids_of(docs_df) - ids_of(stage(spark, docs_df, odd_corpus)) == Counter(
        dropped
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_quality_filter_keeps_all_documents_without_labels(
    spark, odd_corpus, empty_corpus
):
    docs_df = read_table(spark, odd_corpus, "documents")
    assert ids_of(
        corpus_pipeline.keep_good_documents(spark, docs_df, empty_corpus)
    ) == ids_of(docs_df)
