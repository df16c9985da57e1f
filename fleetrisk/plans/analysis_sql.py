"""DuckDB reference query used to test the baseline feature matrix."""

from fleetrisk.plans.inputs_sql import FLEET_CTES

_TYPE_SLOTS = ", ".join(
    f"if({slot} <= types, coalesce(sum(alarms) FILTER (slot = {slot}), 0), NULL)::BIGINT AS type_{slot}"
    for slot in range(1, 11)
)

BASELINE_FEATURES = f"""
WITH {FLEET_CTES},
slotted AS (SELECT *, dense_rank() OVER (ORDER BY alarm_type) AS slot FROM type_counts)
SELECT driver, has_accident, total_alarms, severity_score, speed_mean, speed_std, {_TYPE_SLOTS}
FROM (SELECT *, (SELECT max(slot) FROM slotted) AS types FROM summary) LEFT JOIN slotted USING (driver)
GROUP BY driver, has_accident, total_alarms, severity_score, speed_mean, speed_std, types"""
