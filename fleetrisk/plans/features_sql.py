"""DuckDB reference queries for testing the feature jobs."""

from fleetrisk.plans.inputs_sql import FLEET_CTES

ALARM_FLAGS = f"""
WITH {FLEET_CTES}
SELECT row_no, driver, alarm_type, hour(alarm_start_time)::INT AS hour, is_night, is_fatigue_alarm, is_speeding_alarm,
    weight::DOUBLE AS weight
FROM marked"""

ALARMS_PER_DRIVER = f"WITH {FLEET_CTES} SELECT driver, total_alarms FROM summary"

AVG_SPEED_PER_DRIVER = f"WITH {FLEET_CTES} SELECT driver, avg_speed FROM summary"

SPEED_STATS = f"WITH {FLEET_CTES} SELECT driver, speed_mean, speed_std, speed_max, speed_min FROM summary"

ROUTES_PER_DRIVER = f"WITH {FLEET_CTES} SELECT driver, routes FROM summary"

SEVERITY_SCORE = f"WITH {FLEET_CTES} SELECT driver, severity_score FROM summary"

_HOUR_COUNTS = ", ".join(
    f"count(*) FILTER (hour(logged_at) = {hour}) AS alarms_hour_{hour}"
    for hour in range(24)
)

HOURLY_ALARM_PROFILE = (
    f"WITH {FLEET_CTES} SELECT driver, {_HOUR_COUNTS} FROM clean GROUP BY driver"
)

FATIGUE_FEATURES = f"WITH {FLEET_CTES} SELECT * FROM fatigue"

SPEEDING_FEATURES = f"WITH {FLEET_CTES} SELECT * FROM speeding"

FEATURE_RANGES = f"""
WITH {FLEET_CTES},
every_type AS (SELECT driver, unnest((SELECT list(DISTINCT alarm_type) FROM type_counts)) AS alarm_type FROM summary),
feature_values AS (
    SELECT unnest(['total_alarms', 'severity_score', 'speed_mean', 'speed_std']) AS feature,
        unnest([total_alarms, severity_score, speed_mean, speed_std]) AS v
    FROM summary
    UNION ALL
    SELECT 'type:' || alarm_type, coalesce(alarms, 0) FROM every_type LEFT JOIN type_counts USING (driver, alarm_type))
SELECT feature, min(v) AS min_value, max(v) AS max_value FROM feature_values GROUP BY feature"""
