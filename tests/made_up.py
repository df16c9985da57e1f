"""Test data builders. All ids, text and files are synthetic, and much of the data is intentionally dirty."""

import io
import os
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from fleetrisk.operators.cleaning import clean_accidents, clean_alarms
from fleetrisk.sources import schemas
from fleetrisk.sources.literals import create_local_dataframe

TABLE_SCHEMAS = {
    "alarms": schemas.ALARMS,
    "late_alarms": (
        "alarm_start_time timestamp_ntz, operation_line string, alarm_type string, driver double, alarm_duration int, "
        "speed_kmh double, reviewed boolean"
    ),
    "accidents": (
        "row_no bigint, case_no string, employee_no string, accident_time string, entered_at string, "
        "case_status string, narrative string"
    ),
    "alarm_workbooks": schemas.WORKBOOKS,
    "accident_workbooks": schemas.WORKBOOKS,
    "prior_accident_scores": schemas.ACCIDENT_SCORES,
    "prior_fatigue_scores": schemas.FATIGUE_SCORES,
    "prior_speeding_scores": schemas.SPEEDING_SCORES,
    "prior_predictions": schemas.PREDICTIONS,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_schema(table_name):
    return pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, TABLE_SCHEMAS[table_name].split(","))
    )


def write_tables(data_dir, **rows_by_table):
    """Write all tables to ``data_dir`` as Parquet. Rows are dicts; omitted columns are null, omitted tables empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        rows = [
            {"row_no": row_no, **row}
            for row_no, row in enumerate(rows_by_table.get(table_name, []), 1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema(table_name)),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def append_feed_file(data_dir, table_name, rows):
    """Append a Parquet file to a feed, with a later modification time than the previous files."""
    feed_dir = Path(data_dir, f"{table_name}.parquet")
    feed_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(feed_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema(table_name)),
        feed_dir / f"{file_index}.parquet",
    )
    os.utime(feed_dir / f"{file_index}.parquet", (1_700_000_000 + file_index,) * 2)


def create_raw_df(spark, table_name, rows):
    columns = arrow_schema(table_name).names
    numbered_rows = ({"row_no": row_no, **row} for row_no, row in enumerate(rows, 1))
    return create_local_dataframe(
        spark,
        [[row.get(column) for column in columns] for row in numbered_rows],
        TABLE_SCHEMAS[table_name],
    )


def alarms(spark, columns, *rows):
    """Build a cleaned alarms DataFrame from raw string rows and space-separated column names."""
    return clean_alarms(
        create_raw_df(
            spark, "alarms", [dict(zip(columns.split(), row)) for row in rows]
        )
    )


def accidents(spark, columns, *rows):
    """Build a cleaned accidents DataFrame from raw string rows and space-separated column names."""
    return clean_accidents(
        create_raw_df(
            spark, "accidents", [dict(zip(columns.split(), row)) for row in rows]
        )
    )


def make_edge_case_tables():
    """Generate a small dataset with nulls in every column, duplicates, a hot key (1/3 of rows) and a DST change."""
    rng = random.Random(7)
    driver_ids = [str(number) for number in range(100, 125)] + [
        "T7",
        "t7",
        "007",
        "None",
        "\U0001f68c",
        "\uff5e",
        "12.0",
    ]
    alarm_types = [
        "yawn",
        "YAWNING",
        "speeding",
        "Overspeed",
        "fatigue at speed",
        "harsh braking",
        "Harsh Braking",
    ]
    alarm_types += [
        "harsh braking ",
        "swaying",
        "nan",
        "",
        None,
        "it's `odd`, v2.1",
        "\U0001f68c",
        "\uff5e",
    ]
    speeds = [
        "47.3",
        " 47.3\xa0",
        "+5",
        "4.75e+01",
        ".5",
        "5.",
        "-1.0",
        "1e999",
        "0x1p3",
        "47,5",
        "12d",
        "inf",
        "nan",
    ]
    routes = ["2", "10", "36A", "36a", " 10", "10,2", "2.0", "236", "", "nan", None]

    def random_driver_id():
        template = rng.choice(["{}", "{}.0", "{}.0", " {}.0\n", "\u3000{}\xa0"])
        if rng.random() < 0.08:
            return rng.choice([None, "", " NaN ", ".0", "nan.0", "\t", "NaT"])
        return template.format(
            "999"
            if rng.random() < 0.34
            else driver_ids[int(rng.random() ** 2 * len(driver_ids))]
        )

    def random_timestamp():
        offset = timedelta(
            days=rng.choice([-8, -7, -6, 0, 0, 7]), seconds=150 * rng.randrange(60)
        )
        return datetime(2024, 3, 10, 1) + offset

    def random_timestamp_str():
        edge_cases = [
            None,
            "NaT",
            "2024-02-30 10:00:00",
            "2024-03-01 24:00:00",
            "2024-03-01T10:00:00",
            "2000-01-01 23:00:01",
        ]
        return (
            rng.choice(edge_cases) if rng.random() < 0.15 else str(random_timestamp())
        )

    def random_speed_str():
        return (
            rng.choice([*speeds, "", None])
            if rng.random() < 0.4
            else str(rng.randrange(900) / 10)
        )

    raw_alarms = [
        {
            "driver": random_driver_id(),
            "alarm_type": rng.choice(alarm_types),
            "speed_kmh": random_speed_str(),
            "alarm_duration": rng.choice(["7", "7.0", "00:00:07", None]),
            "alarm_start_time": random_timestamp_str(),
            "logged_at": random_timestamp_str(),
            "operation_line": rng.choice(routes),
            "vehicle": rng.choice(["V-1", "V-2", "nan", None]),
        }
        for _ in range(900)
    ]
    rare_alarm = {
        "driver": "500",
        "alarm_type": "lone type",
        "alarm_duration": "7",
        "operation_line": "nan",
    }
    raw_alarms += [*rng.choices(raw_alarms, k=60), rare_alarm, {"driver": "501"}, {}]
    late_alarms = [
        {
            "driver": rng.choice(
                [999.0, 100.0, 101.0, 10004240.0, 12.5, float("nan"), None]
            ),
            "alarm_type": rng.choice(alarm_types),
            "speed_kmh": rng.choice([47.3, 0.1 + 0.2, float("nan"), None]),
            "alarm_duration": rng.choice([7, None]),
            "alarm_start_time": rng.choice(
                [random_timestamp() + timedelta(microseconds=999_999), None]
            ),
            "operation_line": rng.choice(routes),
            "reviewed": rng.choice([True, False, None]),
        }
        for _ in range(120)
    ]
    raw_accidents = [
        {
            "case_no": rng.choice(
                [
                    "C-1",
                    "C-1",
                    "C-2",
                    "c-2",
                    "NaN",
                    "nan",
                    "",
                    None,
                    f"C-{rng.randrange(20)}",
                ]
            ),
            "employee_no": rng.choice(
                [random_driver_id(), random_driver_id(), "unknown"]
            ),
            "accident_time": random_timestamp_str(),
            "entered_at": rng.choice([random_timestamp_str(), "2024-05-01 08:00:00"]),
            "case_status": rng.choice(["open", "withdrawn", None]),
        }
        for _ in range(70)
    ]
    accident_scores = [
        {"driver": driver, "risk_score": rng.choice([0, 0.3, 0.7, 1, rng.random()])}
        for driver in driver_ids[3:]
    ]
    predictions = [
        {
            "driver": driver,
            "run_month": month,
            "task": task,
            "model": model,
            "actual": 1 if task == "" else index % 3 // 2,
            "probability": 0.5 if model == "Neural Network" else rng.randrange(5) / 4,
        }
        for month in ("2024-01", "2024-02")
        for task in ("Accident Risk", ' odd, "task"\n', "")
        for model in ("Logistic Regression", "Random Forest", "Neural Network")
        for index, driver in enumerate(driver_ids)
    ]
    return {
        "alarms": [
            {**row, "row_no": 2**33 - 5 * index} for index, row in enumerate(raw_alarms)
        ],
        "late_alarms": [
            *late_alarms,
            *late_alarms[:9],
            {},
            {**rare_alarm, "driver": 500.0, "alarm_duration": 7},
        ],
        "accidents": [*raw_accidents, *raw_accidents[:5], {}],
        "prior_accident_scores": accident_scores + accident_scores[:9],
        "prior_fatigue_scores": [
            {"driver": driver, "fatigue_probability": rng.random()}
            for driver in driver_ids[:20]
        ],
        "prior_speeding_scores": [
            {"driver": driver, "speeding_probability": 0.25}
            for driver in driver_ids[10:]
        ],
        "prior_predictions": predictions + predictions[::7],
    }


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;km/h&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)
BUILT_IN_DATE = 1
CUSTOM_DATE = 2
SPEED_WITH_UNIT = 3


def workbook(rows, book_properties="", addressed=True):
    """Return the bytes of an ``.xlsx`` file with ``rows`` in its first tab, which is stored as ``sheet2.xml``.

    Each cell is None (skipped), a str (shared string), a number, a boolean, or an (XML attributes, content) tuple.
    """
    shared_strings = []

    def render_cell(value, address):
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            value = 't="s"', f"<v>{len(shared_strings) - 1}</v>"
        elif isinstance(value, bool):
            value = 't="b"', f"<v>{int(value)}</v>"
        elif not isinstance(value, tuple):
            value = "", f"<v>{value:.17g}</v>"
        return f"<c {address if addressed else ''} {value[0]}>{value[1]}</c>"

    sheet_xml = ""
    for row_no, row in enumerate(rows, 1):
        cells = [
            render_cell(value, f'r="{chr(65 + index)}{row_no}"')
            for index, value in enumerate(row)
            if value is not None
        ]
        row_address = f'r="{row_no}"' if addressed else ""
        sheet_xml += f"<row {row_address}>{''.join(cells)}</row>" if row else ""

    def render_relationships(*relationships):
        entries = (
            f'<Relationship Id="{rel_id}" Type="{_OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(entries)}</Relationships>'

    notes_xml = '<row r="1"><c r="A1" t="inlineStr"><is><t>Driver</t></is></c></row><row r="2"><c r="A2"><v>0</v></c></row>'
    tabs_xml = (
        '<sheets><sheet name="Export" r:id="b"/><sheet name="Notes" r:id="a"/></sheets>'
    )
    parts = {
        "_rels/.rels": render_relationships(("a", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELS_NS}">{book_properties}{tabs_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("a", "worksheet", "worksheets/sheet1.xml"),
            ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("c", "styles", "styles.xml"),
            ("d", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{notes_xml}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_xml}</sheetData></worksheet>',
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{_STYLES}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(path), xml)
    return buffer.getvalue()


def make_upload_rows(*contents, first_id=1):
    """Build one workbook table row per file, all with the same file name."""
    return [
        {
            "file_id": file_id,
            "file_name": "export.xlsx",
            "uploaded_at": datetime(2024, 4, 1),
            "file_bytes": content,
        }
        for file_id, content in enumerate(contents, first_id)
    ]
