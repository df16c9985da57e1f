"""DuckDB reference queries used to test the score reports."""

from fleetrisk.plans.inputs_sql import DISTRIBUTION_CTES, FLEET_CTES, REGISTER_CTE, time

_LEADERBOARD_CTES = """
combined AS (
    SELECT driver, risk_score, coalesce(f.fatigue_probability, 0) AS fatigue_probability,
        coalesce(s.speeding_probability, 0) AS speeding_probability,
        (risk_score + coalesce(f.fatigue_probability, 0) + coalesce(s.speeding_probability, 0)) / 3
            AS overall_risk_index
    FROM (SELECT DISTINCT * FROM prior_accident_scores)
    LEFT JOIN prior_fatigue_scores f USING (driver) LEFT JOIN prior_speeding_scores s USING (driver)),
samples (grp, driver, v) AS (
    SELECT 'accident', driver, risk_score FROM combined WHERE risk_score > 0
    UNION ALL SELECT 'fatigue', * FROM prior_fatigue_scores
    UNION ALL SELECT 'speeding', * FROM prior_speeding_scores
    UNION ALL SELECT 'overall', driver, overall_risk_index FROM combined)"""


def _risk_band_sql(score: str) -> str:
    return f"CASE WHEN {score} <= 0.3 THEN 'Low' WHEN {score} <= 0.7 THEN 'Medium' ELSE 'High' END"


OVERALL_RISK_INDEX = f"WITH {_LEADERBOARD_CTES} SELECT * FROM combined"

RISK_BAND_DISTRIBUTION = f"""
WITH scored AS (SELECT DISTINCT * FROM prior_accident_scores),
bands (risk_category, scheme) AS (
    VALUES ('Low Risk', 'closed'), ('Medium Risk', 'closed'), ('High Risk', 'closed'),
        ('Low', 'open'), ('Medium', 'open'), ('High', 'open')),
banded AS (
    SELECT driver, {_risk_band_sql("risk_score")} || ' Risk' AS risk_category FROM scored
    UNION ALL SELECT driver, {_risk_band_sql("risk_score")} FROM scored WHERE risk_score > 0)
SELECT risk_category, scheme, count(driver) AS drivers,
    100 * count(driver) / nullif((SELECT count(*) FROM scored), 0) AS percent
FROM bands LEFT JOIN banded USING (risk_category) GROUP BY risk_category, scheme"""

TOP_AT_RISK = f"""
WITH {FLEET_CTES}
SELECT (row_number() OVER (ORDER BY risk_score DESC, driver))::INT AS place, driver, total_alarms, has_accident,
    risk_score, {_risk_band_sql("risk_score")} || ' Risk' AS risk_category
FROM summary JOIN (SELECT DISTINCT * FROM prior_accident_scores) USING (driver) QUALIFY place <= 10"""

SCORE_HISTOGRAMS = f"WITH {_LEADERBOARD_CTES}, {DISTRIBUTION_CTES} SELECT grp AS board, * EXCLUDE (grp) FROM histogram"

SCORE_BACKTEST = f"""
WITH {FLEET_CTES},
later AS (SELECT driver FROM register WHERE {time("accident_time")} >= '2024-03-01' AND driver IS NOT NULL),
checked (board, score, outcome) AS (
    SELECT 'accident', risk_score, (driver IN (SELECT driver FROM later))::INT
    FROM (SELECT DISTINCT * FROM prior_accident_scores) JOIN summary USING (driver)
    UNION ALL SELECT 'fatigue', fatigue_probability, fatigue_risk FROM prior_fatigue_scores JOIN fatigue USING (driver)
    UNION ALL
    SELECT 'speeding', speeding_probability, speeding_risk FROM prior_speeding_scores JOIN speeding USING (driver))
SELECT board, least(floor(10 * score), 9)::INT AS score_bin, count(*) AS drivers, sum(outcome)::BIGINT AS positives,
    avg(score) AS mean_score, avg(outcome) AS observed_rate
FROM checked GROUP BY ALL"""

RISK_REPORT = f"""
WITH {REGISTER_CTE}, {_LEADERBOARD_CTES}
SELECT grp AS board, (row_number() OVER (PARTITION BY grp ORDER BY v DESC, driver))::INT AS place, driver, v AS score,
    CASE WHEN grp = 'accident' THEN {_risk_band_sql("v")} END AS risk_category,
    EXISTS (SELECT 1 FROM register WHERE register.driver = samples.driver)::INT AS has_accident
FROM samples QUALIFY place <= 20"""

# The job bins nearby scores before smoothing, so its densities only approximate these exact values.
EXACT_SCORE_DENSITIES = f"WITH {_LEADERBOARD_CTES}, {DISTRIBUTION_CTES} SELECT grp AS board, * EXCLUDE (grp) FROM curve"
