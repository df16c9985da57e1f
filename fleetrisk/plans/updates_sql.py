"""DuckDB reference queries that fully recompute the results of the incremental jobs, for comparison in tests."""

from fleetrisk.plans.inputs_sql import (
    LATE_ALARMS_AS_STRINGS,
    REGISTER_CTE,
    clean_alarms_sql,
    build_fleet_ctes,
    time,
)

_IDENTITY = (
    "driver, alarm_type, speed_kmh, alarm_duration, alarm_start_time, operation_line"
)

APPEND_LATE_ALARMS = f"""
SELECT {_IDENTITY} FROM ({clean_alarms_sql(f"({LATE_ALARMS_AS_STRINGS})")})
EXCEPT SELECT {_IDENTITY} FROM ({clean_alarms_sql("alarms")})"""

UPSERT_DRIVER_SUMMARY = f"""
WITH {build_fleet_ctes(f"(SELECT * FROM alarms UNION ALL BY NAME {LATE_ALARMS_AS_STRINGS})")},
changes AS (
    SELECT driver, CASE count(row_no) WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated' END AS change
    FROM clean GROUP BY driver)
SELECT * FROM summary JOIN changes USING (driver)"""

UPSERT_ACCIDENT_REGISTER = f"""
WITH {REGISTER_CTE},
numbered AS (
    SELECT case_no, row_no, driver, {time("accident_time")} AS accident_time, {time("entered_at")} AS entered_at,
        case_status
    FROM register WHERE case_no NOT IN ('', 'nan'))
SELECT *, count(*) OVER (PARTITION BY case_no) AS versions
FROM numbered QUALIFY row_number() OVER (PARTITION BY case_no ORDER BY entered_at DESC NULLS LAST, row_no DESC) = 1"""
