"""DuckDB reference query used to test ``approx_frequent_sources``, the only estimate job with an exact result."""

from fleetrisk.plans.inputs_sql import FLEET_CTES

APPROX_FREQUENT_SOURCES = f"""
WITH {FLEET_CTES}
SELECT field, value, count(*) AS alarms
FROM clean UNPIVOT (value FOR field IN (driver, vehicle, operation_line))
GROUP BY field, value HAVING count(*) > 0.002 * (SELECT count(*) FROM clean)"""
