"""Exact ROC AUC and accuracy for any number of groups of predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.numbers import round_ratio

AUC_PLACES = 3


def holdout_metrics(
    predictions: DataFrame, score_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``drivers``, ``positives``, ``auc`` and ``accuracy`` per group. Only scores above 0.5 predict class 1."""
    num_drivers = F.col("positives") + F.col("negatives")
    return _concordance_counts(predictions, score_col, label_col, by).select(
        *by,
        num_drivers.alias("drivers"),
        "positives",
        auc().alias("auc"),
        (F.col("correct") / num_drivers).alias("accuracy"),
    )


def roc_auc(
    predictions: DataFrame,
    score_col: str,
    label_col: str,
    by: Sequence[str] = (),
    places: int | None = None,
) -> DataFrame:
    """Compute ``auc`` per group: the fraction of positive-negative pairs ranked correctly, with ties counting half.

    The result is null if a class is absent. If ``places`` is given, the exact fraction is rounded half to even.
    """
    auc_expr = (
        auc()
        if places is None
        else round_ratio(F.col("points"), F.col("possible_points"), places)
    )
    return _concordance_counts(predictions, score_col, label_col, by).select(
        *by, auc_expr.alias("auc")
    )


def auc() -> Column:
    """Return the AUC expression for the output of ``combine_slices``."""
    return F.try_divide(
        F.col("points").cast("double"), F.col("possible_points").cast("double")
    )


def combine_slices(
    slices: DataFrame, by: Sequence[str], order_col: str, *other_aggregates: Column
) -> DataFrame:
    """Merge the partial aggregates of consecutive score ranges, in ascending order, into one row per group.

    ``votes`` is twice the positive count. ``points`` is twice the Mann-Whitney U statistic: two per concordant pair
    and one per tie. A slice's ``points`` cover its own pairs; merging adds ``votes`` times the negatives before it.
    """
    preceding = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative = slices.withColumn(
        "negatives_below", F.zeroifnull(F.sum("negatives").over(preceding))
    )
    return cumulative.groupBy(*by).agg(
        F.sum("votes").alias("votes"),
        F.sum("negatives").alias("negatives"),
        F.sum(
            F.col("points") + _widen_count(F.col("votes")) * F.col("negatives_below")
        ).alias("points"),
        (_widen_count(F.sum("votes")) * F.sum("negatives")).alias("possible_points"),
        *other_aggregates,
    )


def _concordance_counts(
    predictions: DataFrame, score_col: str, label_col: str, by: Sequence[str]
) -> DataFrame:
    """Count concordant pairs without a cross join, aggregating by score, then by range partition, then by group.

    Each window over scores is limited to one range partition, regardless of group size or score skew.
    """
    is_positive = F.col(label_col) == 1
    positives = F.count_if(is_positive)
    negatives = F.count_if(~is_positive)
    score_counts = predictions.groupBy(*by, score_col).agg(
        positives.alias("positives"),
        (2 * positives).alias("votes"),
        negatives.alias("negatives"),
        (_widen_count(positives) * negatives).alias("points"),
        F.count_if((F.col(score_col) > 0.5) == is_positive).alias("correct"),
    )
    totals = [F.sum(name).alias(name) for name in ("positives", "correct")]
    score_counts = score_counts.repartitionByRange(*by, score_col).withColumn(
        "_range", F.spark_partition_id()
    )
    return combine_slices(
        combine_slices(score_counts, [*by, "_range"], score_col, *totals),
        by,
        "_range",
        *totals,
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal so products cannot overflow; pair counts for a few billion drivers exceed 64 bits."""
    return count.cast("decimal(16,0)")
