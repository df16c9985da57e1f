"""DuckDB reference queries used to test the data quality jobs."""

from fleetrisk.plans.inputs_sql import (
    FLEET_CTES,
    clean_alarms_sql,
    parse_number,
    normalize_staff_id,
    strip_whitespace,
    time,
)

ALARM_QUALITY_PROFILE = f"""
WITH profiled (column_name) AS (
    VALUES ('driver'), ('alarm_type'), ('speed_kmh'), ('alarm_duration'), ('alarm_start_time'), ('logged_at'),
        ('operation_line')),
classed AS (
    SELECT column_name, CASE
        WHEN raw IS NULL THEN 'null'
        WHEN lower({strip_whitespace("raw")}) IN ('', 'nan', 'nat') THEN 'placeholder'
        WHEN column_name = 'driver' AND lower({normalize_staff_id("raw")}) IN ('', 'nan') THEN 'invalid'
        WHEN column_name IN ('speed_kmh', 'alarm_duration') AND {parse_number("raw")} IS NULL THEN 'invalid'
        WHEN column_name IN ('alarm_start_time', 'logged_at') AND {time("raw")} IS NULL THEN 'invalid'
        ELSE 'valid' END AS kind
    FROM alarms UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        driver, alarm_type, speed_kmh, alarm_duration, alarm_start_time, logged_at, operation_line)))
SELECT column_name, count(*) FILTER (kind = 'null') AS null_rows,
    count(*) FILTER (kind = 'placeholder') AS placeholder_rows, count(*) FILTER (kind = 'invalid') AS invalid_rows,
    count(*) FILTER (kind = 'valid') AS valid_rows
FROM profiled LEFT JOIN classed USING (column_name) GROUP BY column_name"""

ACCIDENT_RECONCILIATION = f"""
WITH {FLEET_CTES}
SELECT row_no, case_no, driver, if(lower(coalesce(driver, '')) IN ('', 'nan'), 'no id', 'no alarms') AS reason
FROM register ANTI JOIN clean USING (driver)"""

# Timestamp formats assumed by the query below. By default, the job tries only the first.
OPTIONS = {
    "recover_alarm_times": {
        "time_patterns": ("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm")
    }
}

RECOVER_ALARM_TIMES = f"""
WITH reordered AS (
    SELECT *, CASE WHEN regexp_full_match(alarm_start_time, '../../.... ..:..')
        THEN regexp_replace(alarm_start_time, '(..)/(..)/(....) (.*)', '\\3-\\2-\\1 \\4:00') END AS day_first
    FROM alarms),
read AS (SELECT driver, alarm_start_time AS usual, {time("day_first")} AS other FROM ({clean_alarms_sql("reordered")}))
SELECT driver, count(*) AS total_alarms, count(other) AS recovered_times,
    count(*) - count(usual) - count(other) AS missing_times, max(coalesce(usual, other)) AS last_alarm,
    avg(coalesce(hour(coalesce(usual, other)) NOT BETWEEN 6 AND 21, false)::INT) AS night_share
FROM read GROUP BY driver"""
