"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenise raw documents.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``. Each stage's output is written before the next runs.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm import mixing, personal_data, piece_codec, repetition, simhash
from fleetrisk.llm.vocabulary import load_vocabulary
from fleetrisk.session import build_session
from fleetrisk.sources.tables import TableFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, including those with null or empty text."""
    return repetition.drop_repetitive(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Identical rows are deduplicated too."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def sanitize_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it. No rows are dropped, and rows without PII are unchanged."""
    return _refresh_char_counts(personal_data.redact(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights 1, 2, 3, 1, ..., with a null source ordered last.

    Upsampled documents keep their ids. A document partly covered by a sampled block is trimmed to that part, and
    documents with no words are dropped.
    """
    return _refresh_char_counts(
        mixing.mix_sources(docs, mixing.cycled_weights(docs)).documents()
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``token_ids`` and ``n_tokens`` columns. Null or empty text yields no tokens."""
    return piece_codec.encode_documents(docs, load_vocabulary())


# Every stage processes whole texts, returns empty output for empty input, and preserves extra columns, nulls included.
STAGES = [
    ("quality", filter_quality),
    ("near_dedup", remove_near_copies),
    ("personal_data", sanitize_personal_data),
    ("mix", mix_to_weights),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written under its name in ``out_dir`` (default: a new folder in ``spark.checkpoint.dir``).
    """
    docs = TableFolder(spark, sf_dir).read("documents")
    output_folder = TableFolder.for_output(spark, out_dir)
    for name, stage in STAGES:
        docs = output_folder.write(name, stage(spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "out_dir", help="the folder in which each stage's table is stored"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
