"""Schemas and header mappings for the input tables."""

# Map trimmed, lower-cased export headers to column names.
ALARM_HEADERS = {
    "driver": "driver",
    "alarm type": "alarm_type",
    "speed(km/h)": "speed_kmh",
    "alarm duration": "alarm_duration",
    "alarm start time": "alarm_start_time",
    "operation line": "operation_line",
}
ACCIDENT_HEADERS = {
    "employee no": "employee_no",
    "case no": "case_no",
    "accident time": "accident_time",
    "case status": "case_status",
    "narrative": "narrative",
    "injury": "injury",
}
COLUMN_BY_HEADER = {
    **ALARM_HEADERS,
    **ACCIDENT_HEADERS,
    "timestamp": "logged_at",
    "entered at": "entered_at",
}

# Lineage metadata columns. They keep their types and are ignored when checking for blank rows.
ORIGIN_COLUMNS = ("row_no", "file_id", "file_digest", "sheet_row")

ALARMS = (
    "row_no bigint, driver string, alarm_type string, speed_kmh string, alarm_duration string, "
    "alarm_start_time string, logged_at string, operation_line string, vehicle string, remark string"
)
WORKBOOKS = (
    "file_id bigint, file_name string, uploaded_at timestamp_ntz, file_bytes binary"
)
ACCIDENT_SCORES = "driver string, risk_score double"
FATIGUE_SCORES = "driver string, fatigue_probability double"
SPEEDING_SCORES = "driver string, speeding_probability double"
PREDICTIONS = "driver string, run_month string, task string, model string, actual int, probability double"
