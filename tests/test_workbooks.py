import html
import io
import random
import re
import zipfile
from collections import defaultdict

import pandas as pd
import pyarrow as pa
import pytest

from fleetrisk.errors import InputError
from fleetrisk.plans import ingest, quality, summaries
from fleetrisk.sources import workbooks, xlsx
from fleetrisk.sources.tables import TableFolder
from tests import made_up
from tests.made_up import make_upload_rows, workbook
from tests.support import assert_same_rows, sorted_column_values, sorted_rows

VALID_WORKBOOK = workbook([["Driver", "Vehicle"], [7, "V-1"], [7, "V-1"]])
MISSING_KEY_WORKBOOK = workbook(
    [["Vehicle", "Depot"], ["V-1"], [("t='e'", "<v>#N/A</v>")]]
)
# Intentionally corrupt inputs: malformed XML after a valid row, truncated, modified bytes, non-XLSX, empty and null.
MALFORMED_WORKBOOK = workbook([["Driver"], [7], [("", "<v>8")]])
CORRUPT_WORKBOOKS = (
    MALFORMED_WORKBOOK,
    VALID_WORKBOOK[:-40],
    VALID_WORKBOOK.replace(b'<c r="A2"><v>0', b'<c r="A2"><v>1'),
    b"sorry",
    b"",
    None,
)


def ingest_files(spark, tmp_path, *contents):
    data_dir = made_up.write_tables(
        tmp_path / "data", alarm_workbooks=make_upload_rows(*contents)
    )
    return ingest.ingest_alarm_workbooks(spark, data_dir, str(tmp_path / "out"))


def test_converts_all_cell_types_to_strings(spark, tmp_path):
    rich_text = "<is><r><t>two</t></r><r><rPr><b/></rPr><t xml:space='preserve'> fonts</t></r><rPh><t>guide</t></rPh></is>"
    cases = [
        (" kept <as> is\n", " kept <as> is\n"),
        (47.3, "47.3"),
        (10004240.0, "10004240"),
        (1e-7, "0.0000001"),
        (1e21, "1000000000000000000000"),
        (True, "True"),
        (False, "False"),
        (("t='inlineStr'", rich_text), "two fonts"),
        (("t='str'", "<f>A1</f><v>result</v>"), "result"),
        (("t='e'", "<v>#DIV/0!</v>"), None),
        (("s='1'", ""), None),
        (
            (f"s='{made_up.BUILT_IN_DATE}'", "<v>45383.999999</v>"),
            "2024-04-02 00:00:00",
        ),
        (
            (f"s='{made_up.CUSTOM_DATE}'", "<v>45383.472754629634</v>"),
            "2024-04-01 11:20:46",
        ),
        ((f"s='{made_up.CUSTOM_DATE}'", "<v>59</v>"), "1900-02-28 00:00:00"),
        ((f"s='{made_up.CUSTOM_DATE}'", "<v>1e9</v>"), None),
        ((f"s='{made_up.SPEED_WITH_UNIT}'", "<v>47.5</v>"), "47.5"),
        (("t='d'", "<v>2024-04-01T10:00:00.6</v>"), "2024-04-01 10:00:01"),
    ]
    ingested_df = ingest_files(
        spark,
        tmp_path,
        workbook([["Driver", "Alarm Type"], *(["7", cell] for cell, _ in cases)]),
    )
    assert [row.alarm_type for row in ingested_df.orderBy("sheet_row").collect()] == [
        expected for _, expected in cases
    ]


def test_parses_sheets_with_1904_date_system_and_no_cell_references(spark, tmp_path):
    sheet = [
        ["Driver", "Alarm Start Time"],
        [7, (f"s='{made_up.BUILT_IN_DATE}'", "<v>1.5</v>")],
    ]
    ingested_df = ingest_files(
        spark, tmp_path, workbook(sheet, '<workbookPr date1904="1"/>', addressed=False)
    )
    assert sorted_rows(
        ingested_df.select("sheet_row", "driver", "alarm_start_time")
    ) == [(2, "7", "1904-01-02 12:00:00")]


def test_aligns_columns_by_header_and_stores_all_columns(spark, tmp_path, out_dir):
    duplicate_header_workbook = workbook(
        [
            [" ALARM TYPE", "driver ", "Driver"],
            ["yawn", 8, 9],
            [],
            [None, None, None, "stray"],
        ]
    )
    ingested_df = ingest_files(
        spark, tmp_path, VALID_WORKBOOK, duplicate_header_workbook, MISSING_KEY_WORKBOOK
    )
    assert sorted_rows(
        ingested_df.select("file_id", "sheet_row", "driver", "alarm_type")
    ) == [
        (1, 2, "7", None),
        (1, 3, "7", None),
        (2, 2, "8", "yawn"),
        (2, 4, None, None),
    ]
    stored_df = TableFolder(spark, out_dir).read("alarms")
    assert stored_df.columns[9:] == ["unnamed 3", "unnamed 4", "vehicle", "row_no"]
    assert sorted_column_values(stored_df, "unnamed 4") == ["stray", None, None, None]
    assert len(set(sorted_column_values(stored_df, "row_no"))) == 4


def test_every_header_gets_its_own_column(spark, tmp_path, out_dir):
    headers = [
        "Driver",
        *(f"No. {index}" for index in range(150)),
        "Timestamp",
        "file_id",
    ]
    ingest_files(
        spark,
        tmp_path,
        VALID_WORKBOOK,
        workbook([headers, [header.upper() for header in headers]], addressed=False),
    )
    row = TableFolder(spark, out_dir).read("alarms").where("file_id = 2").first()
    assert [row[f"no. {index}"] for index in range(150)] == [
        f"NO. {index}" for index in range(150)
    ]
    assert (row.timestamp, row.file_id_, row.vehicle) == ("TIMESTAMP", "FILE_ID", None)


def test_row_numbers_follow_file_and_sheet_order_under_any_partitioning(
    spark, tmp_path, out_dir, monkeypatch
):
    results = []
    for num_partitions in (1, 5):
        monkeypatch.setattr(
            workbooks,
            "spread_files",
            lambda files, num_partitions=num_partitions: files.repartition(
                num_partitions, "file_id"
            ),
        )
        ingest_files(spark, tmp_path, *[VALID_WORKBOOK] * 12)
        stored_df = TableFolder(spark, out_dir).read("alarms")
        results.append(sorted_rows(stored_df.select("row_no", "file_id", "sheet_row")))
    assert results[0] == results[1]
    assert [row[1:] for row in results[0]] == [
        (file_id, row) for file_id in range(1, 13) for row in (2, 3)
    ]


def test_invalid_files_are_skipped_and_reported_with_reason(spark, tmp_path, out_dir):
    assert sorted_column_values(
        ingest_files(
            spark,
            tmp_path,
            VALID_WORKBOOK,
            VALID_WORKBOOK,
            MISSING_KEY_WORKBOOK,
            *CORRUPT_WORKBOOKS,
        ),
        "file_id",
    ) == [1, 1, 2, 2]
    skipped_files = sorted_rows(
        TableFolder(spark, out_dir).read("skipped_alarm_workbooks")
    )
    assert [(row[0], row[2]) for row in skipped_files] == list(
        enumerate(["missing key"] + ["unreadable"] * 6, 3)
    )
    assert all(reason for *_, reason in skipped_files)


def test_corruption_at_end_of_long_sheet_yields_no_data_rows(monkeypatch):
    monkeypatch.setattr(xlsx, "_RECORDS_PER_BATCH", 2)
    (batch,) = xlsx.unpack_files(
        [pa.record_batch({"file_bytes": [CORRUPT_WORKBOOKS[0]]})],
        "driver",
        with_rows=True,
    )
    assert [
        (record["sheet_row"], bool(record["error"])) for record in batch.to_pylist()
    ] == [(None, True)]


def test_random_sheets_round_trip(spark, tmp_path):
    rng = random.Random(5)
    headers = list(workbooks.ALARM_LAYOUT.column_by_header)
    files = []
    expected = []
    for file_id, num_rows in enumerate([0, 1, 30, 10_500], 1):
        shuffled_headers = rng.sample(headers, len(headers))
        rows = [
            {header: rng.choice([None, "é&" + str(rng.random())]) for header in headers}
            for _ in range(num_rows)
        ]
        files.append(
            workbook(
                [
                    [header.title() for header in shuffled_headers],
                    *([row[header] for header in shuffled_headers] for row in rows),
                ]
            )
        )
        expected += [
            (file_id, row_number, *row.values())
            for row_number, row in enumerate(rows, 2)
            if any(row.values())
        ]
    assert sorted_rows(ingest_files(spark, tmp_path, *files)) == expected


def test_directory_ingestion_produces_valid_summary_inputs(spark, tmp_path, out_dir):
    files = {
        "alarm_workbooks/north/march.xlsx": VALID_WORKBOOK,
        "alarm_workbooks/south/march.XLSX": VALID_WORKBOOK,
        "alarm_workbooks/south/empty.xlsx": b"",
        "alarm_workbooks/notes.txt": b"not an upload",
        "accident_workbooks/register.xlsx": workbook(
            [["Injury", "Employee No"], [True, 7]]
        ),
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    ingest.ingest_alarm_workbooks(spark, str(tmp_path), out_dir)
    skipped_df = TableFolder(spark, out_dir).read("skipped_alarm_workbooks")
    assert sorted_rows(skipped_df.select("file_name", "status")) == [
        ("empty.xlsx", "unreadable")
    ]
    assert (
        ingest.ingest_accident_workbooks(spark, str(tmp_path), out_dir).first().injury
        == "True"
    )
    assert summaries.driver_summary(spark, out_dir).first()[:3] == ("7", 4, 1)
    with pytest.raises(InputError, match="neither a table"):
        ingest.ingest_alarm_workbooks(spark, out_dir)


def test_workbook_audit_reports_status_row_counts_and_duplicates(spark, tmp_path):
    alarm_files = make_upload_rows(
        VALID_WORKBOOK,
        MISSING_KEY_WORKBOOK,
        VALID_WORKBOOK,
        None,
        None,
        b"",
        b"",
        workbook([[], ["Driver"]]),
    )
    accident_files = make_upload_rows(VALID_WORKBOOK, first_id=9)
    data_dir = made_up.write_tables(
        tmp_path, alarm_workbooks=alarm_files[::-1], accident_workbooks=accident_files
    )
    assert sorted_rows(quality.workbook_audit(spark, data_dir)) == [
        ("accident", 9, "missing key", 2, None),
        ("alarm", 1, "ok", 2, None),
        ("alarm", 2, "missing key", 1, None),
        ("alarm", 3, "ok", 2, 1),
        ("alarm", 4, "unreadable", None, None),
        ("alarm", 5, "unreadable", None, None),
        ("alarm", 6, "unreadable", None, None),
        ("alarm", 7, "unreadable", None, 6),
        ("alarm", 8, "missing key", 1, None),
    ]


def parse_sheet_with_regex(content):
    """Parse the first sheet of a sample workbook into {row number: {column letter: text}} without an XML parser."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    rel_id = re.search(r'r:id="(\w+)"', parts["workbook.xml"])[1]
    sheet_xml = parts[
        re.search(
            rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["_rels/workbook.xml.rels"]
        )[1]
    ]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.DOTALL
    )
    format_ids = re.findall(r'<xf numFmtId="(\d+)"', parts["styles.xml"])
    rows = defaultdict(dict)
    cells = re.findall(
        r'<c r="(\D+)(\d+)"(?: s="(\d+)")?(?: t="(\w+)")?>(.*?)</c>',
        sheet_xml,
        re.DOTALL,
    )
    for column_letter, row_number, style_index, cell_type, inner_xml in cells:
        value = html.unescape(
            re.sub(
                "<.*?>",
                "",
                shared_strings[int(inner_xml[3:-4])] if cell_type == "s" else inner_xml,
            )
        )
        if cell_type == "b":
            value = str(value == "1")
        elif not cell_type and format_ids[int(style_index or 0)] in ("22", "164"):
            value = str(
                pd.to_datetime(float(value), unit="D", origin="1899-12-30").round("s")
            )
        elif not cell_type:
            value = repr(float(value)).removesuffix(".0")
        if cell_type != "e":
            rows[int(row_number)][column_letter] = value
    return rows


@pytest.mark.parametrize(
    "layout",
    [workbooks.ALARM_LAYOUT, workbooks.ACCIDENT_LAYOUT],
    ids=lambda layout: layout.kind,
)
def test_sample_workbooks_match_reference_parser(spark, medium_data, layout):
    expected_rows, expected_audit = [], []
    for file in pd.read_parquet(
        f"{medium_data}/{layout.kind}_workbooks.parquet"
    ).itertuples():
        if not zipfile.is_zipfile(io.BytesIO(file.file_bytes or b"")):
            expected_audit.append((file.file_id, "unreadable", None))
            continue
        rows = parse_sheet_with_regex(file.file_bytes)
        letter_by_header = {
            header.strip().lower(): letter
            for letter, header in reversed(rows.pop(1, {}).items())
        }
        expected_audit.append(
            (
                file.file_id,
                "ok" if layout.key_header in letter_by_header else "missing key",
                len(rows),
            )
        )
        if layout.key_header in letter_by_header:
            column_letters = [
                letter_by_header.get(header) for header in layout.column_by_header
            ]
            expected_rows += [
                (file.file_id, row_number, *map(cells.get, column_letters))
                for row_number, cells in rows.items()
            ]
    assert expected_rows
    assert_same_rows(
        getattr(ingest, f"ingest_{layout.kind}_workbooks")(spark, medium_data),
        expected_rows,
    )
    audit_df = quality.workbook_audit(spark, medium_data).where(
        f"kind = '{layout.kind}'"
    )
    assert_same_rows(audit_df.select("file_id", "status", "data_rows"), expected_audit)


def test_empty_input_returns_no_rows(spark, empty_data):
    assert ingest.ingest_alarm_workbooks(spark, empty_data).count() == 0
    assert quality.workbook_audit(spark, empty_data).count() == 0
