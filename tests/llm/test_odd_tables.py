"""Test that every operator handles empty tables, all-null rows, invalid UTF-8 and column name collisions."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import assert_same_rows, frame
from weirwatch.llm.byte_bpe import ByteBpe
from weirwatch.llm.embedding_dedup import near_duplicate_vectors
from weirwatch.llm.language_id import identify_language, train_language_model
from weirwatch.llm.licenses import scan_licenses
from weirwatch.llm.packing import pack_documents
from weirwatch.llm.queries import build_packing_encoder
from weirwatch.llm.simhash import near_duplicate_groups
from weirwatch.llm.suffix_tree import score_texts, train_suffix_tree
from weirwatch.llm.token_files import read_token_files, write_token_files
from weirwatch.llm.tokens import get_tokenizer_path
from weirwatch.llm.toxicity import score_toxicity, train_toxicity
from weirwatch.llm.weighted_sampling import weighted_fingerprints
from weirwatch.session import new_work_folder

INPUT_SCHEMA = (
    f"{DOCUMENTS_SCHEMA}, toxic INT, vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
)
CONFLICTING_COLUMNS = """SCORE lang_pred simhash component_id n_tokens ids decoded licenses category sentence_ids fingerprint
row identity key range start node digest code copies content terms weight n a.b""".split()


def through_token_files(docs):
    token_dir = new_work_folder(docs.sparkSession, "tokens")
    write_token_files(docs, token_dir, build_packing_encoder())
    return read_token_files(docs.sparkSession, token_dir)


OPERATORS = {
    "simhash": near_duplicate_groups,
    "toxicity": lambda docs: score_toxicity(docs, train_toxicity(docs, docs)),
    "suffix tree": lambda docs: score_texts(
        docs, train_suffix_tree(docs, max_depth=1, min_context_count=3)
    ),
    "token files": through_token_files,
    "licences": scan_licenses,
    "byte BPE": lambda docs: ByteBpe(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    ).round_trip(docs),
    "vectors": near_duplicate_vectors,
    "packing": lambda docs: pack_documents(docs, build_packing_encoder()),
    "weighted sampling": weighted_fingerprints,
    "language": lambda docs: identify_language(docs, train_language_model(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_inputs(spark, name):
    rows = [
        (i, text, "aa", None, None, i % 2, i, [1.0, i % 3], 0)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    # Deliberately end one text with an invalid UTF-8 byte.
    corrupted_text = F.when(
        F.col("doc_id") == 3, F.lit(b"one\xff").cast("string")
    ).otherwise(F.col("text"))
    baseline_df = (
        frame(spark, INPUT_SCHEMA, rows).withColumn("text", corrupted_text).coalesce(1)
    )
    conflict_df = baseline_df.withColumns(
        {column: F.lit("mine") for column in CONFLICTING_COLUMNS}
    )
    input_dfs = [
        baseline_df,
        conflict_df,
        frame(spark, INPUT_SCHEMA, []),
        frame(spark, INPUT_SCHEMA, [()]),
    ]
    with ThreadPoolExecutor(len(input_dfs)) as pool:
        baseline_result, conflict_result, empty_result, null_result = pool.map(
            OPERATORS[name], input_dfs
        )

    result_cols = [column for column in baseline_result.columns if column != "text"]
    assert_same_rows(
        conflict_result.select(result_cols).collect(),
        expected := baseline_result.select(result_cols).collect(),
    )
    assert len(expected) == len(rows) and len(null_result.collect()) == 1
    assert (
        empty_result.collect() == [] and empty_result.dtypes == baseline_result.dtypes
    )
