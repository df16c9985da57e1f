"""DuckDB reference queries used to test the alarm type jobs."""

from fleetrisk.plans.inputs_sql import DISTRIBUTION_CTES, FLEET_CTES

ALARM_TYPE_FREQUENCY = f"""
WITH {FLEET_CTES}
SELECT alarm_type, count(*) AS alarms, (row_number() OVER (ORDER BY count(*) DESC, alarm_type))::INT AS place
FROM clean WHERE alarm_type IS NOT NULL GROUP BY alarm_type"""

DISTINCT_ALARM_TYPES = (
    f"WITH {FLEET_CTES} SELECT DISTINCT alarm_type FROM type_counts ORDER BY alarm_type"
)

DRIVER_TYPE_COUNTS = f"WITH {FLEET_CTES} SELECT * FROM type_counts"

ALARM_TYPE_PIVOT = f"""
WITH {FLEET_CTES}
SELECT driver,
    count(*) FILTER (alarm_type = 'fatigue alert') AS alarm_fatigue_alert,
    count(*) FILTER (alarm_type = 'forward collision warning') AS alarm_forward_collision_warning,
    count(*) FILTER (alarm_type = 'harsh acceleration') AS alarm_harsh_acceleration,
    count(*) FILTER (alarm_type = 'harsh braking') AS alarm_harsh_braking,
    count(*) FILTER (alarm_type = 'headway monitoring alert') AS alarm_headway_monitoring_alert,
    count(*) FILTER (alarm_type = 'pedestrian collision alert') AS alarm_pedestrian_collision_alert,
    count(*) FILTER (alarm_type = 'sharp cornering') AS alarm_sharp_cornering,
    count(*) FILTER (alarm_type = 'speeding') AS alarm_speeding,
    count(*) FILTER (alarm_type = 'swaying') AS alarm_swaying,
    count(*) FILTER (alarm_type = 'yawn') AS alarm_yawn
FROM clean GROUP BY driver"""

SEVERITY_BREAKDOWN = f"""
WITH {FLEET_CTES}
SELECT driver, alarm_type, count(*) AS alarms, min(weight)::DOUBLE AS weight, sum(weight)::DOUBLE AS severity,
    severity / min(severity_score) AS severity_share
FROM marked JOIN summary USING (driver) WHERE alarm_type IS NOT NULL GROUP BY driver, alarm_type"""

ACCIDENT_RATE_BY_ALARM_TYPE = f"""
WITH {FLEET_CTES},
raised AS (
    SELECT alarm_type, count(*) AS drivers, sum(has_accident)::BIGINT AS drivers_with_accident,
        avg(has_accident) AS rate_with
    FROM type_counts JOIN summary USING (driver) GROUP BY alarm_type),
rates AS (
    SELECT *, ((SELECT sum(has_accident) FROM summary) - drivers_with_accident)
        / nullif((SELECT count(*) FROM summary) - drivers, 0) AS rate_without
    FROM raised)
SELECT *, rate_with / nullif(rate_without, 0) AS relative_risk FROM rates"""

_PER_TYPE = f"{FLEET_CTES}, samples AS (SELECT alarm_type AS grp, driver, alarms AS v FROM type_counts), {DISTRIBUTION_CTES}"

TYPE_COUNT_HISTOGRAM = (
    f"WITH {_PER_TYPE} SELECT grp AS alarm_type, * EXCLUDE (grp) FROM histogram"
)

TYPE_COUNT_DENSITY = (
    f"WITH {_PER_TYPE} SELECT grp AS alarm_type, * EXCLUDE (grp) FROM curve"
)

TYPE_COUNT_VIOLIN = (
    f"WITH {_PER_TYPE} SELECT grp AS alarm_type, * EXCLUDE (grp) FROM violin"
)

TYPE_COUNT_OUTLIERS = f"WITH {_PER_TYPE} SELECT grp AS alarm_type, driver, v AS alarms, side, fence FROM outliers"

ALARM_TYPE_REPORT = (
    f"WITH {_PER_TYPE} SELECT grp AS alarm_type, * EXCLUDE (grp) FROM boxes"
)
