"""DuckDB reference queries for testing the merge and cleaning jobs."""

from fleetrisk.plans.inputs_sql import (
    LATE_ALARMS_AS_STRINGS,
    REGISTER_CTE,
    clean_alarms_sql,
)

MERGE_ALARM_EXPORTS = (
    f"SELECT *, 'nan' AS reviewed FROM alarms UNION ALL {LATE_ALARMS_AS_STRINGS}"
)

CLEAN_ALARMS = clean_alarms_sql("alarms")

CLEAN_ACCIDENTS = f"WITH {REGISTER_CTE} SELECT * FROM register"
