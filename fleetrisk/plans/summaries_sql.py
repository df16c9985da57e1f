"""DuckDB reference queries used to test the summary jobs."""

from fleetrisk.plans.inputs_sql import FLEET_CTES, build_fleet_ctes

DRIVER_SUMMARY = f"WITH {FLEET_CTES} SELECT * FROM summary"

SAMPLE_DRIVER_SUMMARY = f"""
WITH {build_fleet_ctes("(SELECT * FROM alarms ORDER BY row_no LIMIT 1000)")}
SELECT * FROM summary"""

DRIVER_ACCIDENT_ROWS = f"""
WITH {FLEET_CTES}
SELECT driver, total_alarms, has_accident, row_no AS accident_row_no FROM summary LEFT JOIN register USING (driver)"""

DRIVER_SUMMARY_PER_ACCIDENT = f"""
WITH {FLEET_CTES}
SELECT summary.* EXCLUDE (has_accident), has_accident, row_no AS accident_row_no
FROM summary LEFT JOIN register USING (driver)"""

RUN_SUMMARY = f"""
WITH {FLEET_CTES}
SELECT count(*) AS total_drivers, count(*) FILTER (has_accident = 1) AS drivers_with_accident,
    (SELECT count(*) FROM clean) AS total_alarms, (SELECT count(*) FROM register) AS accident_records
FROM summary"""
