"""Build training sequences: filter toxic, unknown-language and near-duplicate documents, then pack the rest.

Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``, or pass this file to ``spark-submit``.
Each stage consumes the previous stage's output. All stages except the last only filter rows and
preserve any extra columns. An empty input produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from weirwatch.llm import queries
from weirwatch.llm.language_id import filter_by_language
from weirwatch.llm.packing import pack_documents
from weirwatch.llm.simhash import drop_near_duplicates
from weirwatch.llm.toxicity import drop_toxic
from weirwatch.session import build_session, save_frame


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table in ``sf_dir`` and drop documents scoring 0.3 or higher."""
    return drop_toxic(docs, queries.build_toxicity_model(docs, sf_dir))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have a probability below 0.5 for every corpus language.

    This also removes text in unseen scripts and encoded data, which no trained language model compresses.
    """
    return filter_by_language(docs, queries.build_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (4-word shingles, Hamming distance <= 4), keeping the lowest ID per connected component."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each document piece with its token IDs and their checksum."""
    return queries.with_piece_checksums(
        pack_documents(docs, queries.build_packing_encoder())
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = save_frame(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
