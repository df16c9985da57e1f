"""Report jobs that run each corpus operator on the full ``documents`` or ``embeddings`` table in a data folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm import (
    language,
    licenses,
    mixing,
    personal_data,
    piece_codec,
    repetition,
    secret_scan,
    simhash,
)
from fleetrisk.llm.identifiers import DETECTORS
from fleetrisk.llm.spans import format_spans
from fleetrisk.llm.token_counts import count_tokens
from fleetrisk.llm.vector_search import quantize, top_inner_products
from fleetrisk.llm.vocabulary import load_vocabulary
from fleetrisk.sources.tables import TableFolder


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the quality filter."""
    metrics = repetition.judge_repetition(_read_documents(spark, data_dir)).drop("text")
    main_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    other_cols = [name for name in metrics.columns if name not in main_cols]
    return metrics.select(*main_cols, *other_cols).withColumn(
        "failed_rules", F.array_join("failed_rules", ",")
    )


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document and classify them as live or example, using the source as the owner."""
    scanned = secret_scan.scan_secrets(
        _read_documents(spark, data_dir, "source"), repository="doc_id", owner="source"
    )
    status_counts = _span_counts("secrets", [secret_scan.LIVE, secret_scan.EXAMPLE])
    return scanned.select(
        "doc_id", *_span_digest("secrets", secret_scan.KNOWN_KINDS), *status_counts
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    embeddings = TableFolder(spark, data_dir).read("embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights 1, 2, 3, 1, ... and report the number of words sampled from each document."""
    docs = _read_documents(spark, data_dir, "source")
    doc_sizes = docs.select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")
    )
    usage = mixing.mix_sources(
        doc_sizes, mixing.cycled_weights(docs), size="size"
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict the language of every document."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count tokens per document, using the model's pieces and scores as a unigram vocabulary."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir), load_vocabulary(model_path)
    )
    return token_counts.select("doc_id", "n_tokens")


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document with a SentencePiece model, and hash the token ids and decoded text."""
    round_trip = piece_codec.round_trip(F.col("text"), load_vocabulary(model_path))
    encoded = _read_documents(spark, data_dir).withColumn("trip", round_trip)
    return encoded.select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("trip.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII and the terms that could reveal it in each document."""
    scanned = personal_data.sanitize(_read_documents(spark, data_dir))
    digest_cols = _span_digest("pii_spans", [detector.kind for detector in DETECTORS])
    return scanned.select(
        "doc_id", *digest_cols, *_span_counts("pii_spans", [personal_data.TERM_KIND])
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document and the sentences that matched."""
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir))
    license_cols = [
        F.array_join(name, ",").alias(name)
        for name in ("licenses", "license_sentences")
    ]
    return scanned.select("doc_id", "license_status", *license_cols)


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        TableFolder(spark, data_dir)
        .read("documents")
        .select("doc_id", "text", *columns)
    )


def _filter_spans_by_kind(spans: str, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def _span_counts(spans: str, kinds: Sequence[str]) -> list[Column]:
    return [
        F.size(_filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]


def _span_digest(spans: str, pattern_kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a SHA-256 digest of the pattern-matched spans, followed by all spans as a string."""
    digest = F.sha2(format_spans(_filter_spans_by_kind(spans, pattern_kinds)), 256)
    return [
        *_span_counts(spans, pattern_kinds),
        digest.alias("base_sha256"),
        format_spans(F.col(spans)).alias("spans"),
    ]
