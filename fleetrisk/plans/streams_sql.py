"""DuckDB reference queries over full tables, used to test the final output of the streaming jobs."""

from fleetrisk.plans.inputs_sql import FLEET_CTES
from fleetrisk.plans.summaries_sql import DRIVER_SUMMARY
from fleetrisk.plans.timelines_sql import ALARM_EPISODES

STREAM_DISTINCT_ALARMS = f"""
WITH {FLEET_CTES}
SELECT DISTINCT driver, vehicle, alarm_type, alarm_start_time FROM clean WHERE alarm_start_time IS NOT NULL"""

STREAM_DRIVER_SUMMARY = DRIVER_SUMMARY

STREAM_HOURLY_COUNTS = f"""
WITH {FLEET_CTES}
SELECT date_trunc('hour', alarm_start_time) AS hour_start, alarm_type, count(*) AS alarms, max(speed_kmh) AS max_speed
FROM clean WHERE alarm_start_time IS NOT NULL AND alarm_type IS NOT NULL GROUP BY ALL"""

STREAM_RISK_WATCHLIST = f"""
WITH {FLEET_CTES}
SELECT driver, 'fatigue' AS rule, row_no, alarm_start_time FROM marked WHERE is_fatigue_alarm
QUALIFY row_number() OVER (PARTITION BY driver ORDER BY row_no) = 6
UNION ALL
SELECT driver, 'speeding', row_no, alarm_start_time FROM marked WHERE is_speeding_alarm
QUALIFY row_number() OVER (PARTITION BY driver ORDER BY row_no) = 4"""

STREAM_ALARM_EPISODES = ALARM_EPISODES
