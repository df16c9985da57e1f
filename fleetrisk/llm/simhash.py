"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated before the pair search, so exact duplicates do not increase its cost.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.batches import map_slices
from fleetrisk.llm.components import connected_components
from fleetrisk.llm.pigeonhole import BITS, find_hamming_pairs
from fleetrisk.llm.rows import pack_row, row_digest, unpack_row
from fleetrisk.operators.joins import salted_join
from fleetrisk.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Every occurrence of a shingle counts.
    Text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text yields 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return map_slices(
        F.coalesce(text, F.lit("")).cast("binary"),
        lambda: compute_fingerprints,
        "bigint",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. Null and blank texts
    have fingerprint 0 and are grouped like any other. Long text is not truncated. Duplicate rows and ids are preserved,
    and sharing an id does not link documents. Null ids are excluded from the minimum, so ``component_id`` is null only
    if every id in the group is null. Empty input gives empty output. Other columns are ignored, regardless of name.
    """
    fingerprint_col = fingerprint(F.col(text), shingle_words)
    members_df = docs.select(
        F.col(doc_id).alias("member"), fingerprint_col.alias("fingerprint")
    )
    # Duplicates may have identical or null ids, so salt on a generated row id that the checkpoint keeps stable.
    hashed_df = materialize(
        members_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    grouped_df = materialize(_group_fingerprints(hashed_df, max_distance))
    min_ids_df = grouped_df.groupBy("group").agg(F.min("member").alias("component_id"))
    labels_df = salted_join(grouped_df, min_ids_df, ["group"], "fingerprint").select(
        "fingerprint", "component_id"
    )
    labelled_df = salted_join(hashed_df, labels_df, ["fingerprint"], "row_id")
    return labelled_df.select(
        F.col("member").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, with all columns unchanged.

    The row with the smallest id is kept (nulls last). Ties are broken by row hash, and identical rows are
    deduplicated. ``docs`` is read twice and must be deterministic. Texts are shuffled once, by id, which avoids skew
    from duplicate text.
    """
    member_key = F.struct(
        F.col(doc_id).isNull().alias("unnamed"),
        F.col(doc_id).alias("id"),
        row_digest().alias("digest"),
    )
    fingerprint_col = fingerprint(F.col(text), shingle_words)
    hashed_df = materialize(
        docs.select(member_key.alias("member"), fingerprint_col.alias("fingerprint"))
    )
    canonical_df = (
        _group_fingerprints(hashed_df, max_distance)
        .groupBy("group")
        .agg(F.min("member").alias("member"))
    )
    distinct_rows_df = (
        pack_row(docs, member=member_key)
        .groupBy("member")
        .agg(F.first("row").alias("row"))
    )
    return unpack_row(distinct_rows_df.join(canonical_df.select("member"), "member"))


def _group_fingerprints(hashed_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``member`` and ``group`` (a representative fingerprint)."""
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    components_df = connected_components(
        find_hamming_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    group_id = F.coalesce("parent", "fingerprint").alias("group")
    return distinct_df.join(components_df, "fingerprint", "left").select(
        "fingerprint", "member", group_id
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
