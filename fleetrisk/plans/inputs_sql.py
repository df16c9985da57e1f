"""DuckDB SQL fragments shared by the jobs' reference queries. Executed only in tests."""

_WHITESPACE_PATTERN = r"[\s\x0b\x85\p{Z}]"


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_staff_id(expr: str) -> str:
    """Return SQL that normalises a staff ID by trimming whitespace and removing a trailing ``.0``."""
    return rf"regexp_replace({strip_whitespace(expr)}, '\.0$', '')"


def parse_number(expr: str) -> str:
    """Return SQL that parses a decimal string as a finite double, yielding null if invalid."""
    cast_expr = f"TRY_CAST({strip_whitespace(expr)} AS DOUBLE)"
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({strip_whitespace(expr)}, '{decimal_pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def time(expr: str) -> str:
    """Return SQL that parses a timestamp, yielding null unless it round-trips to the same string."""
    cast_expr = f"TRY_CAST({expr} AS TIMESTAMP)"
    return f"CASE WHEN length({expr}) = 19 AND CAST({cast_expr} AS VARCHAR) = {expr} THEN {cast_expr} END"


def round_ratio_half_even(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL that rounds the exact ratio of two integers to ``scale`` decimal places, half to even."""
    dividend = f"(({numerator})::HUGEINT * {10**scale})"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    quotient = f"({dividend} // {divisor})"
    return f"({quotient} + (2 * ({dividend} % {divisor}) + {quotient} % 2 > {divisor})::INT)::DOUBLE / {10**scale}"


def format_double(expr: str) -> str:
    """Return SQL that formats a double as an export string. Assumes a value of moderate magnitude."""
    return f"CASE WHEN {expr} IS NULL OR isnan({expr}) THEN 'nan' ELSE CAST({expr} AS VARCHAR) END"


def clean_alarms_sql(raw_alarms: str) -> str:
    """Return a query that cleans a raw alarm table."""
    return f"""
    SELECT * REPLACE (
        {normalize_staff_id("driver")} AS driver,
        {parse_number("speed_kmh")} AS speed_kmh,
        {parse_number("alarm_duration")} AS alarm_duration,
        {time("alarm_start_time")} AS alarm_start_time,
        {time("logged_at")} AS logged_at)
    FROM {raw_alarms} raw
    WHERE lower({normalize_staff_id("raw.driver")}) NOT IN ('', 'nan')"""


LATE_ALARMS_AS_STRINGS = f"""
    SELECT NULL::BIGINT AS row_no, {format_double("driver")} AS driver, coalesce(alarm_type, 'nan') AS alarm_type,
        {format_double("speed_kmh")} AS speed_kmh, coalesce(alarm_duration::VARCHAR, 'nan') AS alarm_duration,
        coalesce(strftime(alarm_start_time, '%Y-%m-%d %H:%M:%S'), 'NaT') AS alarm_start_time, 'nan' AS logged_at,
        coalesce(operation_line, 'nan') AS operation_line, 'nan' AS vehicle, 'nan' AS remark,
        CASE WHEN reviewed THEN 'True' WHEN NOT reviewed THEN 'False' ELSE 'nan' END AS reviewed
    FROM late_alarms"""

REGISTER_CTE = f"""
register AS (
    SELECT row_no, case_no, {normalize_staff_id("employee_no")} AS driver, accident_time, entered_at, case_status, narrative
    FROM accidents
    WHERE coalesce(case_no, employee_no, accident_time, entered_at, case_status, narrative) IS NOT NULL)"""


def build_fleet_ctes(raw_alarms: str) -> str:
    """Build the CTEs that clean the alarms and derive the driver summary and task features."""
    return f"""{REGISTER_CTE},
clean AS ({clean_alarms_sql(raw_alarms)}),
marked AS (
    SELECT *,
        CASE WHEN alarm_type IS NULL THEN 0 ELSE CASE alarm_type
            WHEN 'swaying' THEN 0.8 WHEN 'sharp cornering' THEN 1.1 WHEN 'harsh braking' THEN 1.2
            WHEN 'headway monitoring alert' THEN 1.3 WHEN 'speeding' THEN 1.5 WHEN 'yawn' THEN 1.5
            WHEN 'fatigue alert' THEN 2 WHEN 'forward collision warning' THEN 2.5
            WHEN 'pedestrian collision alert' THEN 3 ELSE 1 END END AS weight,
        coalesce(lower(alarm_type) LIKE '%fatigue%' OR lower(alarm_type) LIKE '%yawn%', false) AS is_fatigue_alarm,
        coalesce(lower(alarm_type) LIKE '%speed%', false) AS is_speeding_alarm,
        coalesce(hour(alarm_start_time) IN (22, 23, 0, 1, 2, 3, 4, 5), false) AS is_night
    FROM clean),
type_counts AS (
    SELECT driver, alarm_type, count(*) AS alarms FROM clean WHERE alarm_type IS NOT NULL GROUP BY ALL),
summary AS (
    SELECT driver, count(*) AS total_alarms,
        EXISTS (SELECT 1 FROM register WHERE register.driver = marked.driver)::INT AS has_accident,
        avg(speed_kmh) AS avg_speed,
        coalesce(string_agg(DISTINCT operation_line, ', ' ORDER BY operation_line), '') AS routes,
        sum(weight)::DOUBLE AS severity_score,
        coalesce(avg(speed_kmh), 0) AS speed_mean, coalesce(stddev_samp(speed_kmh), 0) AS speed_std,
        coalesce(max(speed_kmh), 0) AS speed_max, coalesce(min(speed_kmh), 0) AS speed_min
    FROM marked GROUP BY driver),
fatigue AS (
    SELECT driver, coalesce(avg(speed_kmh), 0) AS mean_speed, coalesce(avg(alarm_duration), 0) AS mean_duration,
        count(*) FILTER (is_fatigue_alarm) AS fatigue_count, avg(is_night::INT) AS night_share,
        (fatigue_count > 5)::INT AS fatigue_risk
    FROM marked GROUP BY driver),
speeding AS (
    SELECT driver, coalesce(avg(speed_kmh), 0) AS avg_speed, coalesce(stddev_samp(speed_kmh), 0) AS speed_std,
        coalesce(max(speed_kmh), 0) AS max_speed, count(*) FILTER (is_speeding_alarm) AS speeding_count,
        (speeding_count > 3)::INT AS speeding_risk
    FROM marked GROUP BY driver)"""


FLEET_CTES = build_fleet_ctes("alarms")

KPI_AGGREGATES = f"""
    count(driver) AS total_drivers, count(driver) FILTER (has_accident = 1) AS drivers_with_accident,
    {round_ratio_half_even("sum(total_alarms)", "count(driver)", 2)} AS avg_alarms"""

ACCIDENT_MODES_CTE = """
modes (accident_filter, flags) AS (VALUES ('All Drivers', [0, 1]), ('With Accident', [1]), ('Without Accident', [0]))"""

# Requires an upstream CTE samples(grp, v) with one row per driver and group.
DISTRIBUTION_CTES = """
stats AS (
    SELECT grp, count(*) AS n, min(v)::DOUBLE AS lo, max(v)::DOUBLE AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h,
        quantile_cont(v::DOUBLE, 0.25) AS q1, quantile_cont(v::DOUBLE, 0.5) AS median,
        quantile_cont(v::DOUBLE, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
        if(lo = hi, lo - 0.5, lo) AS first_edge, if(lo = hi, hi + 0.5, hi) - first_edge AS span
    FROM samples GROUP BY grp),
binned AS (SELECT grp, least(floor(30 * (v - first_edge) / span), 29) AS bin FROM samples JOIN stats USING (grp)),
histogram AS (
    SELECT grp, bin::INT AS bin,
        first_edge + bin * span / 30 AS bin_low, first_edge + (bin + 1) * span / 30 AS bin_high,
        (SELECT count(*) FROM binned WHERE binned.grp = bins.grp AND binned.bin = bins.bin) AS drivers
    FROM (SELECT *, unnest(range(30)) AS bin FROM stats) bins),
boxes AS (
    SELECT grp, n AS drivers, q1, median, q3,
        least(min(v) FILTER (v >= low_fence), q1) AS whisker_low,
        greatest(max(v) FILTER (v <= high_fence), q3) AS whisker_high,
        count(*) FILTER (v < low_fence OR v > high_fence) AS outliers
    FROM samples JOIN stats USING (grp) GROUP BY grp, n, q1, median, q3),
outliers AS (
    SELECT samples.*, if(v < low_fence, 'low', 'high') AS side, if(v < low_fence, low_fence, high_fence) AS fence
    FROM samples JOIN stats USING (grp) WHERE v < low_fence OR v > high_fence),
curve_sums AS (
    SELECT grp, point::INT AS point, x,
        avg(exp(-pow((x - v) / h, 2) / 2) / h / sqrt(2 * pi()) * n * (hi - lo) / 30) AS y
    FROM (SELECT *, lo + point * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200)) AS point FROM stats))
    JOIN samples USING (grp) WHERE lo < hi GROUP BY ALL),
curve AS (SELECT grp, point, x, if(y < 1e-12, 0, y) AS height FROM curve_sums),
violin_sums AS (
    SELECT grp, point::INT AS point, x, q1, median, q3, avg(exp(-pow((x - v) / h, 2) / 2) / h / sqrt(2 * pi())) AS y
    FROM (SELECT *, lo - 2 * h + point * (hi - lo + 4 * h) / 99 AS x
          FROM (SELECT *, unnest(range(100)) AS point FROM stats))
    JOIN samples USING (grp) WHERE lo < hi GROUP BY ALL),
violin AS (SELECT grp, point, x, if(y < 1e-12, 0, y) AS density, q1, median, q3 FROM violin_sums)"""
