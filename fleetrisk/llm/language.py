"""Language identification: train on a bounded sample of labelled documents, then predict on full texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.errors import InputError
from fleetrisk.llm.batches import map_slices, to_valid_utf8
from fleetrisk.llm.rows import pack_row, unpack_row
from fleetrisk.llm.subword_model import SubwordModel, calibrate, has_letter, train
from fleetrisk.operators.ranking import get_top_n_rows
from fleetrisk.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_CALIBRATE_EVERY = 5
_SPARE_KEYS = 50
_MIN_STEPS, _STEPS_PER_LANGUAGE = 1000, 250


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 20_000,
    max_per_language: int = 1_000,
    max_characters: int = 16_000_000,
    precision: float = 0.99,
    seed: int = 42,
    label: str = "lang",
    text: str = "text",
) -> SubwordModel:
    """Train and calibrate a language classifier using only the ``text`` and ``label`` columns.

    Samples the distinct texts with the smallest hashes: up to ``max_per_language`` per language, reduced as needed to
    stay within ``max_documents``. Texts are never truncated. If a language exceeds its equal share of
    ``max_characters``, its longest texts are dropped, but at least one is kept. Every fifth text is held out to
    calibrate the scores and choose the threshold at which accepted predictions reach ``precision``.

    Rows with a null label or no letters are ignored, and texts are deduplicated per label. If no rows remain, the
    model has no labels. The result is independent of row order and partitioning.
    """
    rows = labelled_docs.select(
        F.col(label).cast("string").alias("label"), F.col(text).alias("text")
    )
    rows = rows.filter(F.col("label").isNotNull()).withColumn(
        "key", F.xxhash64(F.lit(seed), "label", "text")
    )
    keys = _sample_keys(
        rows.filter(F.col("text").rlike(r"\p{L}")),
        max_documents,
        max_per_language,
        max_characters,
    )
    sample = rows.join(F.broadcast(keys), "key").dropDuplicates(["key"])
    table = sample.select(
        "label", "key", to_valid_utf8(F.col("text")).alias("text")
    ).toArrow()
    table = table.sort_by([("label", "ascending"), ("key", "ascending")])

    texts, sample_labels = (
        np.array(table[name].to_pylist(), object) for name in ("text", "label")
    )
    labels, label_offsets, label_ids = np.unique(
        sample_labels, return_index=True, return_inverse=True
    )
    is_holdout = (
        np.arange(len(label_ids)) - label_offsets[label_ids] + 1
    ) % _CALIBRATE_EVERY == 0
    steps = max(_MIN_STEPS, _STEPS_PER_LANGUAGE * len(labels))
    model = train(texts[~is_holdout], label_ids[~is_holdout], list(labels), steps, seed)
    return calibrate(model, texts[is_holdout], label_ids[is_holdout], precision, seed)


def identify_languages(
    docs: DataFrame, model: SubwordModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag for scores below the threshold.

    Null texts and texts without letters are labelled ``und`` with score 0 and rejected, as are all texts if the model
    has no labels. All subwords are scored regardless of text length. Ties go to the first label in code point order.
    No shuffle is needed. Duplicate rows are preserved, and empty input gives empty output. Other columns, including
    nulls, pass through unless their names collide with an output column.
    """

    def predict_language(text: str) -> tuple[str, float]:
        return (
            model.predict(text)
            if model.labels and has_letter(text)
            else (UNDETERMINED, 0.0)
        )

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(predict_language, texts.to_pylist()),
            pa.struct([("label", pa.string()), ("score", pa.float64())]),
        )

    prediction = map_slices(
        to_valid_utf8(F.col(text)),
        lambda: predict_batch,
        "struct<label: string, score: double>",
    )
    scored = pack_row(docs, guess=prediction)
    score = F.col("guess.score")
    return unpack_row(
        scored,
        lang_pred=F.col("guess.label"),
        score=score,
        rejected=score < model.threshold,
    )


def _sample_keys(
    rows: DataFrame, max_documents: int, max_per_language: int, max_characters: int
) -> DataFrame:
    """Return the smallest distinct ``key`` values per label, excluding texts that overflow the character budget.

    Keys are uniformly distributed hashes, so a cutoff can be estimated from each label's count. Prefiltering on it
    leaves only about twice the quota to sort, even for heavily skewed labels.
    """
    keys = materialize(
        rows.select("label", "key", F.length("text").alias("length")).distinct()
    )
    label_counts = materialize(keys.groupBy("label").count())
    num_languages = label_counts.count()
    if num_languages > min(MAX_LANGUAGES, max_documents):
        raise InputError(
            f"there are {num_languages} labels, which is too many for languages or for the sample"
        )
    num_strata = max(num_languages, 1)
    quota = min(max_per_language, max_documents // num_strata)
    within_cutoff = F.col("key") / 2.0**64 + 0.5 <= (2 * quota + _SPARE_KEYS) / F.col(
        "count"
    )
    candidate_keys = keys.join(F.broadcast(label_counts), "label").filter(within_cutoff)
    cumulative_length = F.sum("length").over(
        Window.partitionBy("label").orderBy("length", "key")
    )
    sample = get_top_n_rows(candidate_keys, ["key"], quota, ["label"]).withColumn(
        "filled", cumulative_length
    )
    return sample.filter(
        F.col("filled") <= F.greatest("length", F.lit(max_characters // num_strata))
    ).select("key")
