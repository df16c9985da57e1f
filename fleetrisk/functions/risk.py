"""Risk bands and the overall risk index."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper bounds of the low, medium and high bands.
BAND_LIMITS = (0.3, 0.7, 1.0)


@dataclass(frozen=True)
class BandScheme:
    """Labels for the three risk bands, and whether the lowest band includes 0."""

    name: str
    labels: tuple[str, str, str]
    includes_zero: bool

    def band(self, score: Column) -> Column:
        """Return the band label for a score, or null if it is out of range. Upper bounds are inclusive."""
        band = F.when(score < 0 if self.includes_zero else score <= 0, None)
        for upper_bound, label in zip(BAND_LIMITS, self.labels):
            band = band.when(score <= upper_bound, label)
        return band


# Band schemes for the baseline score and the accident model score, respectively.
CLOSED_BANDS = BandScheme(
    "closed", ("Low Risk", "Medium Risk", "High Risk"), includes_zero=True
)
OPEN_BANDS = BandScheme("open", ("Low", "Medium", "High"), includes_zero=False)


def risk_band(score: Column) -> Column:
    """Return ``Low Risk`` for [0, 0.3], ``Medium Risk`` for (0.3, 0.7] and ``High Risk`` for (0.7, 1]."""
    return CLOSED_BANDS.band(score)


def risk_band_open(score: Column) -> Column:
    """Return ``Low`` for (0, 0.3], ``Medium`` for (0.3, 0.7] and ``High`` for (0.7, 1]; null for exactly 0."""
    return OPEN_BANDS.band(score)


def overall_risk_index(accident: Column, fatigue: Column, speeding: Column) -> Column:
    """Return the mean of the three scores. Null scores count as 0, so the divisor is always 3."""
    return (F.zeroifnull(accident) + F.zeroifnull(fatigue) + F.zeroifnull(speeding)) / 3
