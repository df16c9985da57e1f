"""Bootstrap estimates of the sampling uncertainty of a hold-out AUC."""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetrisk.ml import metrics, resampling
from fleetrisk.ml.sampling import SEED

cloudpickle.register_pickle_by_value(resampling)

RESAMPLES = 400


def auc_uncertainty(
    predictions: DataFrame,
    score_col: str,
    label_col: str,
    by: Sequence[str],
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute each group's exact ``auc``, bootstrap ``std_error`` and 95% CI. Each group must have both classes."""
    resampled = resampled_aucs(predictions, score_col, label_col, by, resamples, seed)
    interval = F.percentile("auc", [0.025, 0.975])
    bootstrap_stats = resampled.groupBy(*by).agg(
        F.round(F.stddev_samp("auc"), 12).alias("std_error"),
        interval[0].alias("ci_low"),
        interval[1].alias("ci_high"),
    )
    return metrics.roc_auc(predictions, score_col, label_col, by).join(
        bootstrap_stats, list(by)
    )


def resampled_aucs(
    predictions: DataFrame,
    score_col: str,
    label_col: str,
    by: Sequence[str],
    resamples: int,
    seed: int,
) -> DataFrame:
    """Compute the ``auc`` of each group in each ``resample`` that has both classes.

    Uses the Poisson bootstrap: a driver's weight in each resample is drawn from a hash of its id, which needs no
    coordination between tasks. The predictions are sorted once, and all resamples are counted in one pass.

    Each positive is emitted twice, sorted just before and just after the negatives with the same score, and each copy
    counts the negatives preceding it. Ties therefore need no special handling and can span any number of partitions.
    """
    tie_offsets = F.when(F.col(label_col) == 1, F.lit([-1, 1])).otherwise(F.lit([0]))
    entries = predictions.select(
        *by,
        score_col,
        F.explode(tie_offsets).alias("side"),
        F.xxhash64(F.lit(seed), "driver").alias("driver_hash")
    )
    ranking = entries.repartitionByRange(*entries.columns).sortWithinPartitions(
        *entries.columns
    )
    ranking = ranking.select(
        *by,
        F.monotonically_increasing_id().alias("position"),
        (F.col("side") != 0).alias("is_vote"),
        "driver_hash"
    )
    totals_schema = StructType.fromDDL(
        "resample bigint, votes bigint, negatives bigint, points bigint"
    )
    schema = StructType(
        ranking.select(*by, "position").schema.fields + totals_schema.fields
    )
    slices = ranking.mapInArrow(
        partial(resampling.resample_slices, by=by, resamples=resamples), schema
    )
    combined = metrics.combine_slices(slices, [*by, "resample"], "position")
    return combined.select(*by, "resample", metrics.auc().alias("auc")).filter(
        F.col("auc").isNotNull()
    )
