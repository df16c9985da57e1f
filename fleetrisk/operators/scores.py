"""Reports on stored risk scores: the overall index, bands, leaderboards and a backtest."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.risk import (
    CLOSED_BANDS,
    OPEN_BANDS,
    BandScheme,
    overall_risk_index,
    risk_band,
    risk_band_open,
)
from fleetrisk.operators.accidents import flag_accidents
from fleetrisk.operators.cleaning import fill_zero
from fleetrisk.operators.features import join_driver_features
from fleetrisk.operators.filters import filter_risk_level
from fleetrisk.operators.ranking import get_top_n_rows

SCORE_COLUMNS = ("risk_score", "fatigue_probability", "speeding_probability")
LEADERBOARD_SIZE = 20
BACKTEST_BINS = 10


@dataclass(frozen=True)
class RiskScores:
    """The three score tables of one run, each with one row per driver. A driver may be missing from any of them."""

    accident: DataFrame
    fatigue: DataFrame
    speeding: DataFrame


def join_risk_scores(scores: RiskScores) -> DataFrame:
    """Left-join the fatigue and speeding tables onto accident scores, fill nulls with 0 and add the overall index."""
    joined = join_driver_features(
        scores.accident.select("driver", "risk_score"), scores.fatigue, scores.speeding
    )
    return fill_zero(joined).withColumn(
        "overall_risk_index", overall_risk_index(*map(F.col, SCORE_COLUMNS))
    )


def build_leaderboard_scores(
    scores: RiskScores, bands: Sequence[str] = OPEN_BANDS.labels
) -> DataFrame:
    """Return the scores for all four leaderboards in long format. ``bands`` filters only the accident leaderboard."""
    unknown_bands = set(bands) - set(OPEN_BANDS.labels)
    if unknown_bands:
        raise ValueError(
            f"unknown risk bands {sorted(unknown_bands)}; choose among {OPEN_BANDS.labels}"
        )
    banded = scores.accident.withColumn(
        "risk_category", risk_band_open(F.col("risk_score"))
    )
    return _union_leaderboards(
        accident=filter_risk_level(banded, bands).select("driver", "risk_score"),
        fatigue=scores.fatigue.select("driver", "fatigue_probability"),
        speeding=scores.speeding.select("driver", "speeding_probability"),
        overall=join_risk_scores(scores).select("driver", "overall_risk_index"),
    )


def build_risk_leaderboards(
    board_scores: DataFrame, accidents: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the ``top_n`` drivers per leaderboard with their accident flag and, for accident scores, risk band."""
    ranked = get_top_n_rows(board_scores, [F.desc("score"), "driver"], top_n, ["board"])
    band = F.when(F.col("board") == "accident", risk_band_open(F.col("score"))).alias(
        "risk_category"
    )
    return flag_accidents(
        ranked.select("board", "place", "driver", "score", band), accidents
    )


def overall_leaderboard(scores: RiskScores, top_n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the ``top_n`` drivers by overall risk index, with its three component scores."""
    combined = join_risk_scores(scores).select(
        "driver", *SCORE_COLUMNS, "overall_risk_index"
    )
    return get_top_n_rows(
        combined, [F.desc("overall_risk_index"), "driver"], top_n
    ).select("place", *combined.columns)


def join_driver_ranks(
    summary: DataFrame,
    scores: RiskScores,
    top_drivers: DataFrame,
    leaderboards: DataFrame,
) -> DataFrame:
    """Return each driver's scores, risk band, and rank in ``top_drivers`` and on each leaderboard, null if missing."""
    rankings = leaderboards.unionByName(
        top_drivers.withColumn("board", F.lit("alarms")), allowMissingColumns=True
    )
    board_names = ("alarms", "accident", "fatigue", "speeding", "overall")
    rank_cols = [
        F.min(F.when(F.col("board") == name, F.col("place"))).alias(f"{name}_place")
        for name in board_names
    ]
    return join_driver_features(
        summary.select("driver", "total_alarms", "has_accident"),
        scores.accident.select(
            "driver",
            "risk_score",
            risk_band_open(F.col("risk_score")).alias("risk_category"),
        ),
        scores.fatigue.select("driver", "fatigue_probability"),
        scores.speeding.select("driver", "speeding_probability"),
        join_risk_scores(scores).select("driver", "overall_risk_index"),
        rankings.groupBy("driver").agg(*rank_cols),
    )


def top_at_risk(scored_summary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` drivers by ``risk_score``, with their total alarms, accident flag and risk band."""
    ranked = get_top_n_rows(scored_summary, [F.desc("risk_score"), "driver"], top_n)
    band = risk_band(F.col("risk_score")).alias("risk_category")
    return ranked.select(
        "place", "driver", "total_alarms", "has_accident", "risk_score", band
    )


def compute_risk_distribution(
    scored: DataFrame, schemes: Sequence[BandScheme] = (CLOSED_BANDS, OPEN_BANDS)
) -> DataFrame:
    """Compute the count and percentage of drivers in every risk band of each scheme, including empty bands."""
    band_structs = []
    for scheme in schemes:
        for label in scheme.labels:
            driver_count = F.count_if(scheme.band(F.col("risk_score")) == label)
            percent = F.try_divide(100 * driver_count, F.count("*"))
            label_cols = F.lit(label).alias("risk_category"), F.lit(scheme.name).alias(
                "scheme"
            )
            band_structs.append(
                F.struct(
                    *label_cols, driver_count.alias("drivers"), percent.alias("percent")
                )
            )
    return scored.agg(F.array(*band_structs).alias("bands")).select(F.inline("bands"))


def score_backtest(scores: RiskScores, outcomes: DataFrame) -> DataFrame:
    """Compare mean score with observed rate in ten equal-width score bins, for scored drivers with known outcomes.

    ``outcomes`` has one row per driver with the labels ``has_accident``, ``fatigue_risk`` and ``speeding_risk``.
    """
    boards = zip(
        ("accident", "fatigue", "speeding"),
        SCORE_COLUMNS,
        ("has_accident", "fatigue_risk", "speeding_risk"),
    )
    score_structs = [
        F.struct(
            F.lit(board).alias("board"),
            F.col(score_column).alias("score"),
            F.col(label_column).alias("outcome"),
        )
        for board, score_column, label_column in boards
    ]
    score_tables = zip(
        (scores.accident, scores.fatigue, scores.speeding), SCORE_COLUMNS
    )
    joined = join_driver_features(
        outcomes,
        *(df.select("driver", score_column) for df, score_column in score_tables),
    )
    scored = joined.select(F.inline(F.array(*score_structs))).filter(
        F.col("score").isNotNull()
    )
    score_bin = F.least(
        F.floor(BACKTEST_BINS * F.col("score")), F.lit(BACKTEST_BINS - 1)
    ).cast("int")
    return scored.groupBy("board", score_bin.alias("score_bin")).agg(
        F.count("*").alias("drivers"),
        F.sum("outcome").alias("positives"),
        F.avg("score").alias("mean_score"),
        F.avg("outcome").alias("observed_rate"),
    )


def _union_leaderboards(**boards: DataFrame) -> DataFrame:
    board_dfs = (
        df.toDF("driver", "score").withColumn("board", F.lit(name))
        for name, df in boards.items()
    )
    return reduce(DataFrame.union, board_dfs)
