"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and reads all rows of its input tables.

``data_dir`` contains a ``<table>.parquet`` for ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic)
and ``embeddings`` (vec_id, embedding, label). Vocabulary files are loaded from ``TOKENIZER_DIR``. Queries that
train a model exclude one fold of the documents from training and flag it as ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.llm import toxicity
from weirwatch.llm.byte_bpe import ByteBpe
from weirwatch.llm.embedding_dedup import near_duplicate_vectors
from weirwatch.llm.language_id import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from weirwatch.llm.licenses import scan_licenses
from weirwatch.llm.packing import pack_documents
from weirwatch.llm.sampling import in_fold
from weirwatch.llm.simhash import near_duplicate_groups
from weirwatch.llm.suffix_tree import score_texts, train_suffix_tree
from weirwatch.llm.token_files import read_token_files, write_token_files
from weirwatch.llm.tokens import DocumentEncoder, get_tokenizer_path
from weirwatch.session import new_work_folder, repartition_if_small


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if the input files are too small to use all cores."""
    return repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def build_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled ``docs``, excluding the holdout fold."""
    labels_df = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.train_toxicity(docs, labels_df.filter(~_is_classifier_holdout()))


def build_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on ``docs``, excluding the holdout fold."""
    return train_language_model(docs.filter(~_is_classifier_holdout()))


def build_packing_encoder() -> DocumentEncoder:
    """Create an encoder with the byte-level tokenizer and end token ID used for sequence packing."""
    return DocumentEncoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=1)


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token IDs."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum ID in its near-duplicate group."""
    fingerprint = F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint")
    return near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the threshold."""
    docs = read_documents(spark, data_dir)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored_df = toxicity.score_toxicity(docs, build_toxicity_model(docs, data_dir))
    return scored_df.select(
        "doc_id", _is_classifier_holdout().alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model of the corpus and a unigram baseline."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(F.col("doc_id"), folds=5, fold=1)
    tree = train_suffix_tree(docs.filter(~is_held_out))
    train_tokens = F.lit(tree.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as seekable token files, then read back each document's offset, length and checksum."""
    output_dir = new_work_folder(spark, "tokens")
    encoder = DocumentEncoder(get_tokenizer_path("word_bpe_49k.json"), end_id=2)
    write_token_files(read_documents(spark, data_dir), output_dir, encoder)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, most restrictive license category and matched sentence IDs."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "category", "sentence_ids"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and SHA-256 digests of its token IDs and decoded bytes."""
    round_trip_df = ByteBpe(get_tokenizer_path("byte_bpe_50k.tiktoken")).round_trip(
        read_documents(spark, data_dir)
    )
    return round_trip_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label near duplicates, its group, and whether deduplication keeps it."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token ID checksum."""
    return with_piece_checksums(
        pack_documents(read_documents(spark, data_dir), build_packing_encoder())
    ).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read_documents(spark, data_dir)
    predictions_df = identify_language(docs, build_language_model(docs))
    return predictions_df.select(
        "doc_id", _is_classifier_holdout().alias("held_out"), "lang_pred", "score"
    )


def _is_classifier_holdout() -> Column:
    return in_fold(F.col("doc_id"), folds=4, fold=2)
