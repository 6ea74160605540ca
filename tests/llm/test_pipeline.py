"""Each pipeline stage applies its transformation and leaves all other data unchanged."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.llm.test_simhash import reference_groups, plain_simhash
from tests.support import frame, collect_sorted_rows
from weirwatch.session import save_frame


def run_pipeline_stages(spark, docs_df, data_dir) -> list:
    return [
        docs_df := save_frame(stage(spark, docs_df, data_dir))
        for _, stage in corpus_pipeline.STAGES
    ]


def ids_of(rows) -> set:
    return {doc_id for doc_id, in collect_sorted_rows(rows, "doc_id")}


def test_drops_toxic_and_duplicate_documents_and_packs_the_rest(
    spark, sample_dir, sample_texts
):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    stage_dfs = run_pipeline_stages(spark, docs_df, sample_dir)
    non_toxic_ids, known_language_ids, deduplicated_ids, packed_ids = map(
        ids_of, stage_dfs
    )
    toxic_ids, clean_ids = (
        ids_of(labels_df.filter(F.col("toxic") == label)) for label in (1, 0)
    )
    assert len(toxic_ids & non_toxic_ids) <= 0.1 * len(toxic_ids) and len(
        clean_ids - known_language_ids
    ) <= 0.02 * len(clean_ids)
    assert deduplicated_ids == set(
        reference_groups(
            {
                doc_id: plain_simhash(sample_texts[doc_id])
                for doc_id in known_language_ids
            }
        ).values()
    )
    assert non_toxic_ids >= known_language_ids > deduplicated_ids == packed_ids
    assert set(collect_sorted_rows(stage_dfs[2])) < set(collect_sorted_rows(docs_df))
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, sample_dir)
    ) == collect_sorted_rows(stage_dfs[3])


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, sample_dir):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    rows = [
        *((10**6 + index, text, "en") for index, text in enumerate(texts)),
        (None, "a text without an id"),
        (),
    ]
    extra_columns = dict.fromkeys(
        ["score", "lang_pred", "simhash", "row", "identity", "label", "ids", "a.b"],
        F.lit("mine"),
    )
    docs_df = frame(spark, DOCUMENTS_SCHEMA, rows * 2).withColumns(extra_columns)
    *filtered_dfs, packed_df = run_pipeline_stages(spark, docs_df, sample_dir)
    assert [(df.count(), df.dtypes) for df in filtered_dfs] == [
        (count, docs_df.dtypes) for count in (30, 18, 8)
    ]
    no_letter_indices = {0, 1, 2, 11}
    unseen_script_indices = {7}
    assert ids_of(filtered_dfs[0]) - ids_of(filtered_dfs[1]) == {
        10**6 + index for index in no_letter_indices | unseen_script_indices
    }
    assert set(collect_sorted_rows(filtered_dfs[-1])) < set(
        collect_sorted_rows(docs_df)
    ) and ids_of(packed_df) == ids_of(filtered_dfs[-1])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, sample_dir, stage):
    assert stage(spark, documents(spark, []), sample_dir).collect() == []
