"""Reports built from stored risk scores. These jobs do not fit any models.

``data_dir`` is either the output directory of a completed run or contains an earlier run's ``prior_`` score tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.functions.risk import OPEN_BANDS
from fleetrisk.ml.tasks import driver_labels
from fleetrisk.operators import distributions, scores
from fleetrisk.operators.accidents import accidents_since
from fleetrisk.plans.inputs import ResultReader
from fleetrisk.scratch import materialize
from fleetrisk.sources.tables import TableFolder


def overall_risk_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the three stored score tables and write each driver's combined index to ``overall_risk_index``."""
    combined_scores = scores.join_risk_scores(ResultReader(spark, data_dir).scores())
    return TableFolder.for_output(spark, out_dir).write(
        "overall_risk_index", combined_scores
    )


def risk_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drivers per accident risk band under both banding schemes."""
    return scores.compute_risk_distribution(
        ResultReader(spark, data_dir).accident_scores()
    )


def top_at_risk(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top drivers by stored accident score, among those with alarms this month."""
    reader = ResultReader(spark, data_dir)
    return scores.top_at_risk(
        reader.summary().join(reader.accident_scores(), "driver"), places
    )


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the stored accident, fatigue, speeding and overall scores."""
    return _compute_score_histograms(
        scores.build_leaderboard_scores(ResultReader(spark, data_dir).scores())
    )


def score_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate (KDE) curves that overlay the four score histograms."""
    return _compute_score_densities(
        scores.build_leaderboard_scores(ResultReader(spark, data_dir).scores())
    )


def score_backtest(
    spark: SparkSession, data_dir: str, scored_on: str = "2024-03-01"
) -> DataFrame:
    """Backtest the stored scores against driver outcomes observed after scoring, grouped by score bin."""
    reader = ResultReader(spark, data_dir)
    outcomes = driver_labels(
        reader.alarms(), accidents_since(reader.accident_times(), scored_on)
    )
    return scores.score_backtest(reader.scores(), outcomes)


def risk_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bands: tuple[str, ...] = OPEN_BANDS.labels,
    places: int = scores.LEADERBOARD_SIZE,
) -> DataFrame:
    """Write the four risk leaderboards with their histograms and KDE curves, treating missing score tables as empty.

    ``overall_leaderboard`` repeats the overall ranking with the three component scores of each index.
    """
    reader = ResultReader(spark, data_dir)
    store = TableFolder.for_output(spark, out_dir)
    return write_risk_report(
        store, reader.scores(optional=True), reader.accidents(), bands, places
    )


def write_risk_report(
    store: TableFolder,
    risk_scores: scores.RiskScores,
    accidents: DataFrame,
    bands: Sequence[str],
    places: int,
) -> DataFrame:
    """Write the ``risk_report`` tables for the given scores and return the leaderboards."""
    leaderboard_scores = materialize(
        scores.build_leaderboard_scores(risk_scores, bands)
    )
    tables = {
        "risk_report": scores.build_risk_leaderboards(
            leaderboard_scores, accidents, places
        ),
        "overall_leaderboard": scores.overall_leaderboard(risk_scores, places),
        "score_histograms": _compute_score_histograms(leaderboard_scores),
        "score_densities": _compute_score_densities(leaderboard_scores),
    }
    return store.write_all(tables)["risk_report"]


def _compute_score_histograms(leaderboard_scores: DataFrame) -> DataFrame:
    return distributions.compute_histogram(
        leaderboard_scores, "score", ["board"], fixed_groups=True
    )


def _compute_score_densities(leaderboard_scores: DataFrame) -> DataFrame:
    return distributions.compute_kde_curve(
        leaderboard_scores, "score", ["board"], fixed_groups=True
    )
