"""Test code lengths against a reference PPM coder, and language identification accuracy on held-out documents."""

import base64
import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.support import frame, collect_sorted_rows
from weirwatch.llm import language_id
from weirwatch.llm.language_id import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from weirwatch.llm.queries import document_languages, build_language_model
from weirwatch.llm.sampling import in_fold

# Two synthetic languages.
SYLLABLES = {"aa": "ka ki ko ma mi", "zz": "schü tz ße ung ko"}
TRAINING_TEXTS = {
    language: [generate_text(seed, 60, syllables) for seed in range(5)]
    for language, syllables in SYLLABLES.items()
}


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def get_context_byte_pairs(content: str):
        padded = b"\xff" * order + content.encode()
        return [
            (padded[idx - order : idx], padded[idx])
            for idx in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for content in training_texts for pair in get_context_byte_pairs(content)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1

    def probability(context: bytes | None, byte: int, excluded: set) -> float:
        if context is None:
            return 1 / (256 - len(excluded))
        counts = counts_by_context[context]
        backoff_context = context[1:] if context else None
        total = sum(
            count for symbol, count in counts.items() if symbol not in excluded
        ) + len(counts)
        if byte in counts:
            return counts[byte] / total
        return (len(counts) / total if counts else 1) * probability(
            backoff_context, byte, excluded | set(counts)
        )

    return -sum(
        math.log2(probability(context, byte, set()))
        for context, byte in get_context_byte_pairs(text)
    )


def train_test_model(spark, order: int = 4):
    rows = [
        (0, text, language)
        for language, texts in TRAINING_TEXTS.items()
        for text in texts
    ]
    invalid_rows = [(1, None, "xx"), (2, "", "yy"), (3, "no label", None)]
    return train_language_model(
        frame(spark, DOCUMENTS_SCHEMA, [*rows, rows[0], *invalid_rows]), order
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        document_languages(spark, sample_dir).filter("held_out").join(docs, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.95
    )


def test_held_out_documents_are_excluded_from_training(spark):
    lang_col = F.when(in_fold(F.col("doc_id"), 4, 2), "hidden").otherwise("shown")
    assert list(
        build_language_model(
            documents(spark, ["some text"] * 40).withColumn("lang", lang_col)
        ).trees
    ) == ["shown"]


@pytest.mark.parametrize("order", [0, 4, 6])
def test_code_lengths_match_reference_across_block_boundaries(
    spark, monkeypatch, order
):
    model = train_test_model(spark, order)
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 37)
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_text(9, 80, SYLLABLES["zz"]),
        "",
    ]
    expected = [
        reference_code_length(corpus, text, order)
        for text in texts
        for corpus in TRAINING_TEXTS.values()
    ]
    assert model.code_lengths(pa.array(texts)).ravel() == pytest.approx(expected)


def test_texts_without_letters_are_undetermined_and_prediction_uses_full_text(spark):
    mostly_zz_text = (
        generate_text(1, 2000, SYLLABLES["aa"])
        + f" {generate_text(2, 1000, SYLLABLES['zz'])}" * 700
    )
    docs = documents(spark, [None, "", "12 !? 🙂", "kaki mako", mostly_zz_text])
    model = train_test_model(spark)
    actual = collect_sorted_rows(
        identify_language(docs, model), "doc_id", "lang_pred", F.round("score", 2)
    )
    assert actual == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "aa", 1),
        (4, "zz", 1),
    ]
    assert collect_sorted_rows(filter_by_language(docs, model), "doc_id") == [
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(filter_by_language(docs, model, ["aa"]), "doc_id") == [
        (3,)
    ]


def test_rejects_unseen_scripts_and_encoded_data_but_allows_foreign_quotes(spark):
    foreign_text = "это совсем другой язык"
    base64_text = base64.b64encode(random.Random(0).randbytes(300)).decode()
    texts = [
        foreign_text,
        "漢字とかなだけの文です",
        base64_text,
        f"{generate_text(8, 60, SYLLABLES['aa'])} {foreign_text}",
        "Ko",
    ]
    docs = documents(spark, texts)
    model = train_test_model(spark)
    _, languages, scores = zip(
        *collect_sorted_rows(
            identify_language(docs, model), "doc_id", "lang_pred", "score"
        )
    )
    assert set(languages) <= set(SYLLABLES) and all(
        0 <= score < 0.01 for score in scores[:3]
    )
    assert collect_sorted_rows(filter_by_language(docs, model), "doc_id") == [
        (3,),
        (4,),
    ]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = frame(spark, DOCUMENTS_SCHEMA, [(1, "same", "b"), (2, "same", "a")])
    for training_df, expected in ((docs, ("a", 0.5)), (docs.limit(0), ("und", 0))):
        assert (
            collect_sorted_rows(
                identify_language(docs, train_language_model(training_df)),
                "lang_pred",
                "score",
            )
            == [expected] * 2
        )
