"""DuckDB reference queries used to test the timeline jobs."""

from fleetrisk.plans.inputs_sql import FLEET_CTES, time

ROLLING_DRIVER_SEVERITY = f"""
WITH {FLEET_CTES},
daily AS (
    SELECT driver, alarm_start_time::DATE AS alarm_date, count(*) AS alarms, sum(weight) AS weight
    FROM marked WHERE alarm_start_time IS NOT NULL GROUP BY ALL)
SELECT driver, alarm_date, alarms, weight::DOUBLE AS severity, (sum(alarms) OVER trailing_week)::BIGINT AS alarms_7d,
    (sum(weight) OVER trailing_week)::DOUBLE AS severity_7d
FROM daily WINDOW trailing_week AS (PARTITION BY driver ORDER BY alarm_date RANGE INTERVAL 6 DAYS PRECEDING)"""

ALARMS_BEFORE_ACCIDENT = f"""
WITH {FLEET_CTES},
timed AS (SELECT row_no, driver, {time("accident_time")} AS accident_time FROM register)
SELECT timed.*, count(marked.driver) AS alarms, coalesce(sum(weight), 0)::DOUBLE AS severity,
    max(alarm_start_time) AS last_alarm
FROM timed LEFT JOIN marked ON marked.driver = timed.driver
    AND alarm_start_time >= accident_time - INTERVAL 7 DAYS AND alarm_start_time < accident_time
WHERE accident_time IS NOT NULL GROUP BY ALL"""

ALARM_EPISODES = f"""
WITH {FLEET_CTES},
gaps AS (
    SELECT *, alarm_start_time - lag(alarm_start_time) OVER (PARTITION BY driver ORDER BY alarm_start_time) AS gap
    FROM marked WHERE alarm_start_time IS NOT NULL),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 300 SECONDS) OVER (PARTITION BY driver ORDER BY alarm_start_time) AS episode
    FROM gaps)
SELECT driver, min(alarm_start_time) AS first_alarm, max(alarm_start_time) AS last_alarm, count(*) AS alarms,
    sum(weight)::DOUBLE AS severity
FROM numbered GROUP BY driver, episode"""
