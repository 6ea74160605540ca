"""Evaluate the toxicity classifier on held-out labels. The insults and their misspellings are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import frame, collect_sorted_rows
from weirwatch.llm.queries import toxicity_scores
from weirwatch.llm.sampling import in_fold
from weirwatch.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit,
    score_toxicity,
    hash_subwords,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.fixture(scope="module")
def model():
    insults = ["blockhead", "nincompoop"]
    texts = [
        generate_text(seed, 40) + (f" {insults[seed % 2]}" if seed < 40 else "")
        for seed in range(160)
    ]
    return fit(pa.array(texts), np.arange(160) < 40)


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    scored_df = toxicity_scores(spark, str(data_dir)).join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id"
    )
    confusion_matrix = {
        row[:2]: row[2]
        for row in scored_df.filter("held_out")
        .groupBy("toxic", "predicted")
        .count()
        .collect()
    }
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0)
    )
    assert confusion_matrix.get((0, 1), 0) <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label = F.when(
        in_fold(F.col("doc_id"), 4, 2), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(toxicity_scores(spark, str(data_dir)))


def test_character_ngrams_detect_unseen_misspellings(spark, model):
    suffixes = ["BLOCKHEAD!", "blockheaad", "nincompoops", "", "baloko"]
    docs_df = documents(
        spark, [f"{generate_text(900, 20)} {suffix}" for suffix in suffixes]
    )
    assert collect_sorted_rows(drop_toxic(docs_df, model), "doc_id") == [(3,), (4,)]


def test_score_is_softmax_of_mean_embedding(model):
    words = generate_text(7, 90).split() + ["blockhead", "unheard"]
    embedding_by_bucket = dict(zip(model.buckets, model.embeddings))
    subword_embeddings = [
        embedding_by_bucket.get(bucket, 0 * model.embeddings[0])
        for bucket in hash_subwords(pa.array(words))[1]
    ]
    exp_logits = np.exp(
        model.weights @ np.mean(subword_embeddings, axis=0) + model.bias
    )
    assert model.scores(pa.array([" ".join(words)]))["score"] == pytest.approx(
        [exp_logits[1] / exp_logits.sum()], rel=1e-3
    )


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 1000) * 900 + " blockhead" * 50_000]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(documents(spark, texts), model), "doc_id", "score"
        )
    ]
    assert all(0 <= score < THRESHOLD for score in scores[:-1]) and scores[-1] > 0.9
    assert scores[:-1] == [
        model.scores(pa.array([text or ""]))["score"][0] for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, None), (None, 1), (3, 7)], [(0, 0), (1, 1), (1, 1)]]
)
def test_uninformative_labels_produce_constant_model(spark, labels):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    scores = collect_sorted_rows(
        score_toxicity(
            docs_df, train_toxicity(docs_df, frame(spark, LABELS_SCHEMA, labels))
        ),
        "score",
    )
    assert (
        len(scores) == len(EDGE_CASE_TEXTS)
        and len(set(scores)) == 1
        and 0 < scores[0][0] <= 0.5
    )
