"""DuckDB reference queries for testing the driver report jobs."""

from fleetrisk.plans.inputs_sql import (
    ACCIDENT_MODES_CTE,
    DISTRIBUTION_CTES,
    FLEET_CTES,
    KPI_AGGREGATES,
    strip_whitespace,
)

# Job options matching the filters hard-coded in two of the queries. Without options, the jobs keep every driver.
OPTIONS = {
    "total_alarms_histogram": {"least_alarms": 5, "most_alarms": 200},
    "driver_report": {
        "least_alarms": 5,
        "most_alarms": 200,
        "accident_mode": "With Accident",
        "routes": ("2", "36A"),
    },
}

FLEET_KPIS = f"""
WITH {FLEET_CTES}, {ACCIDENT_MODES_CTE}
SELECT accident_filter, {KPI_AGGREGATES}
FROM (SELECT accident_filter, unnest(flags) AS has_accident FROM modes) LEFT JOIN summary USING (has_accident)
GROUP BY accident_filter"""

TOP_DRIVERS = f"""
WITH {FLEET_CTES},
entries AS (
    SELECT *, unnest(['total_alarms', 'avg_speed']) AS sorted_by, unnest([total_alarms, round(avg_speed, 9)]) AS v
    FROM summary)
SELECT sorted_by, (row_number() OVER (PARTITION BY sorted_by ORDER BY v DESC NULLS LAST, driver))::INT AS place,
    driver, total_alarms, avg_speed, has_accident
FROM entries QUALIFY place <= 10"""

_IN_RANGE = f"""{FLEET_CTES},
samples AS (SELECT 0 AS grp, total_alarms AS v FROM summary WHERE total_alarms BETWEEN 5 AND 200), {DISTRIBUTION_CTES}"""

TOTAL_ALARMS_HISTOGRAM = f"WITH {_IN_RANGE} SELECT * EXCLUDE (grp) FROM histogram"

TOTAL_ALARMS_DENSITY = f"""
WITH {FLEET_CTES}, samples AS (SELECT 0 AS grp, total_alarms AS v FROM summary), {DISTRIBUTION_CTES}
SELECT * EXCLUDE (grp) FROM curve"""

_BY_FLAG = f"{FLEET_CTES}, samples AS (SELECT has_accident AS grp, driver, total_alarms AS v FROM summary), {DISTRIBUTION_CTES}"

ALARMS_BY_ACCIDENT_BOX = (
    f"WITH {_BY_FLAG} SELECT grp AS has_accident, * EXCLUDE (grp) FROM boxes"
)

ALARMS_BY_ACCIDENT_OUTLIERS = f"""
WITH {_BY_FLAG}
SELECT grp AS has_accident, driver, v AS total_alarms, side, fence FROM outliers"""

SPEED_VS_ALARMS = f"""
WITH {FLEET_CTES}
SELECT driver, avg_speed, total_alarms, has_accident FROM summary WHERE avg_speed IS NOT NULL"""

SPEED_VS_ALARMS_GRID = f"""
WITH {FLEET_CTES}
SELECT floor(round(avg_speed, 9))::BIGINT AS speed_from, total_alarms // 5 * 5 AS alarms_from, has_accident,
    count(*) AS drivers
FROM summary WHERE avg_speed IS NOT NULL GROUP BY ALL"""

DRIVER_REPORT = f"""
WITH {FLEET_CTES}
SELECT driver, total_alarms, has_accident, avg_speed, routes, bool_or(piece IN ('2', '36A')) AS untrimmed_match
FROM (SELECT *, unnest(string_split(routes, ',')) AS piece FROM summary)
WHERE total_alarms BETWEEN 5 AND 200 AND has_accident = 1 AND {strip_whitespace("piece")} IN ('2', '36A')
GROUP BY ALL"""
