"""Skew-resistant joins for data where a hot key, such as a shared login, accounts for much of one side.

Adaptive query execution (AQE) does not split a skewed partition when the other side comes directly from an
aggregation, which is the usual case here. Salts are hashes of row values, so they are deterministic on task retry.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.scratch import materialize
from fleetrisk.session import SHUFFLE_PARTITIONS_SETTING

_SALT = "_salt"
_MAX_SALTS = 1024

MAX_BROADCAST_HASHES = 2_000_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table of any size with one row per key.

    Each lookup row is replicated only for the salts its key has in ``df``, so non-skewed keys add little overhead.
    ``salt_by`` is a high-cardinality column of ``df``. ``how`` is ``inner``, ``left`` or ``right``.
    """
    salted = df.withColumn(_SALT, _salt(df, [salt_by]))
    used_salts = salted.select(*key, _SALT).distinct()
    replicated = lookup.join(
        used_salts, list(key), "left" if how == "right" else "inner"
    )
    return salted.join(replicated, [*key, _SALT], how).drop(_SALT)


def join_group_values(
    df: DataFrame, groups: DataFrame, by: Sequence[str], fixed_groups: bool = False
) -> DataFrame:
    """Join ``groups``, which has one row per group, onto ``df``. Intended for a few large groups.

    Each group's row is replicated for every salt. If ``by`` is empty, there is one group and the salt is the join key.
    Set ``fixed_groups`` when the groups are defined in code rather than by the data, making them safe to broadcast.
    """
    if by and fixed_groups:
        return df.join(F.broadcast(groups), list(by))
    replicated = groups.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(_salt_count(df) - 1)))
    )
    return (
        df.withColumn(_SALT, _salt(df, df.columns))
        .join(replicated, [*by, _SALT])
        .drop(_SALT)
    )


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str | Column],
    may_shuffle: bool = False,
) -> DataFrame:
    """Drop rows whose key is not in ``keys_df``. False positives may remain, so an exact join must follow.

    Broadcasts an 8-byte hash per key to avoid a shuffle. If there are too many keys to broadcast, ``df`` is returned
    unfiltered unless ``may_shuffle`` allows a shuffle hash join, which pays off when several shuffles follow. Each task
    then holds only its partition of the hashes, and because they are checkpointed, AQE can split skewed partitions.
    """
    hashes = materialize(keys_df.select(F.xxhash64(*key).alias("_wanted")))
    hash_matches = F.xxhash64(*key) == F.col("_wanted")
    if hashes.count() <= MAX_BROADCAST_HASHES:
        return df.join(F.broadcast(hashes), hash_matches, "left_semi")
    return (
        df.join(hashes.hint("shuffle_hash"), hash_matches, "left_semi")
        if may_shuffle
        else df
    )


def _salt(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(_salt_count(df))).cast("int")


def _salt_count(df: DataFrame) -> int:
    """Return the number of salts needed to spread a hot key across nearly all shuffle partitions."""
    num_partitions = df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)
    return (
        min(4 * int(num_partitions), _MAX_SALTS)
        if num_partitions.isdigit()
        else _MAX_SALTS
    )
