"""DuckDB reference queries used to test the route jobs."""

from fleetrisk.plans.inputs_sql import (
    ACCIDENT_MODES_CTE,
    FLEET_CTES,
    KPI_AGGREGATES,
    strip_whitespace,
)

_ROUTE_MEMBER_CTES = f"""{FLEET_CTES},
members AS (
    SELECT DISTINCT {strip_whitespace("piece")} AS route, driver, total_alarms, has_accident
    FROM (SELECT *, unnest(string_split(routes, ',')) AS piece FROM summary))"""

ROUTE_CHOICES = f"""
WITH {_ROUTE_MEMBER_CTES}
SELECT route, (row_number() OVER (ORDER BY route))::INT AS place FROM members GROUP BY route"""

ROUTE_KPIS = f"""
WITH {_ROUTE_MEMBER_CTES}, {ACCIDENT_MODES_CTE},
cells AS (
    SELECT *, unnest((SELECT list(DISTINCT route) FROM members)) AS route
    FROM (SELECT accident_filter, unnest(flags) AS has_accident FROM modes))
SELECT route, accident_filter, {KPI_AGGREGATES}
FROM cells LEFT JOIN members USING (route, has_accident) GROUP BY route, accident_filter"""

ROUTE_SCORECARD = f"""
WITH {FLEET_CTES}
SELECT operation_line, count(*) AS alarms, count(DISTINCT driver) AS drivers,
    count(DISTINCT driver) FILTER (has_accident = 1) AS drivers_with_accident, sum(weight)::DOUBLE AS severity_score,
    avg(speed_kmh) AS avg_speed, count(*) FILTER (is_fatigue_alarm) AS fatigue_count,
    count(*) FILTER (is_speeding_alarm) AS speeding_count, avg(is_night::INT) AS night_share
FROM marked JOIN summary USING (driver) WHERE operation_line IS NOT NULL GROUP BY operation_line"""

TOP_DRIVERS_PER_ROUTE = f"""
WITH {FLEET_CTES}
SELECT operation_line,
    (row_number() OVER (PARTITION BY operation_line ORDER BY sum(weight) DESC, driver))::INT AS place,
    driver, count(*) AS alarms, sum(weight)::DOUBLE AS severity_score
FROM marked WHERE operation_line IS NOT NULL GROUP BY operation_line, driver QUALIFY place <= 10"""
