"""Parse the first sheet of ``.xlsx`` files into rows of strings, inside Spark tasks.

Spark has no reader for the format. This module is pickled by value for executors, so it imports nothing from the
package. A corrupt sheet must yield no rows. Small sheets are parsed once and buffered; large sheets are validated
before the first row is emitted, and then streamed row by row.
"""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import chain, islice
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from xml.parsers import expat

import numpy as np
import pyarrow as pa

# Each file yields one record per data row, plus one with a null sheet_row holding its headers and row count or error.
RECORD_SCHEMA = pa.schema(
    {
        "sheet_row": pa.int32(),
        "cells": pa.map_(pa.string(), pa.string()),
        "headers": pa.list_(pa.string()),
        "data_rows": pa.int64(),
        "error": pa.string(),
    }
)
_RECORDS_PER_BATCH = 10_000
_ROW_NUMBER = re.compile("[1-9][0-9]{0,8}")

# Built-in Office Open XML number format ids for dates and times.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

_DAMAGED_ARCHIVE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
)
_DAMAGED_CONTENT = (ParseError, expat.ExpatError, LookupError, ValueError)
# A cell whose value is invalid for its type, such as a date in the year 100,000, is treated as an error cell.
_IMPOSSIBLE_VALUE = (IndexError, OverflowError, ValueError)


def unpack_files(
    batches: Iterator[pa.RecordBatch], key_header: str, with_rows: bool
) -> Iterator[pa.RecordBatch]:
    """Parse ``file_bytes`` into records, keeping the other columns. Only files with ``key_header`` yield data rows."""
    for batch in batches:
        file_indices, records = [], []
        for file_index, content in enumerate(batch["file_bytes"]):
            for record in _iter_file_records(content.as_py(), key_header, with_rows):
                if len(records) == _RECORDS_PER_BATCH:
                    yield _build_record_batch(batch, file_indices, records)
                    file_indices, records = [], []
                file_indices.append(file_index)
                records.append(record)
        if records:
            yield _build_record_batch(batch, file_indices, records)


def _build_record_batch(
    file_batch: pa.RecordBatch, file_indices: list[int], records: list[dict]
) -> pa.RecordBatch:
    metadata = file_batch.drop_columns("file_bytes").take(file_indices)
    parsed = pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
    return pa.RecordBatch.from_arrays(
        metadata.columns + parsed.columns, metadata.column_names + parsed.column_names
    )


def _iter_file_records(
    content: bytes | None, key_header: str, with_rows: bool
) -> Iterator[dict]:
    try:
        sheet = _FirstSheet(content)
        rows = sheet.rows()
        buffered_rows = list(islice(rows, _RECORDS_PER_BATCH))
        if len(buffered_rows) == _RECORDS_PER_BATCH:
            sheet.check()
    except _DAMAGED_ARCHIVE + _DAMAGED_CONTENT as error:
        yield {"error": f"{type(error).__name__}: {error}"}
        return
    headers, row_count = _Headers({}), 0
    for row_number, cells in chain(buffered_rows, rows):
        if row_number == 1:
            headers = _Headers(cells)
            continue
        row_count += 1
        if with_rows and key_header in headers.values():
            yield {
                "sheet_row": row_number,
                "cells": [(headers[column], text) for column, text in cells.items()],
            }
    yield {"headers": list(headers.values()), "data_rows": row_count}


class _Headers(dict):
    """Trimmed, lower-cased headers by column number. Blank or duplicate headers get a generated name."""

    def __init__(self, header_row: dict[int, str]):
        super().__init__()
        for column, text in sorted(header_row.items()):
            header = text.strip().lower()
            if header and header not in self.values():
                self[column] = header

    def __missing__(self, column: int) -> str:
        header = f"unnamed {column}"
        while header in self.values():
            header += "_"
        self[column] = header
        return header


class _FirstSheet:
    """Reader for the first sheet of a workbook that resolves shared strings and cell styles."""

    def __init__(self, content: bytes | None):
        if not content:
            raise ValueError("the file is empty")
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        if corrupt_member := self.archive.testzip():
            raise ValueError(f"{corrupt_member} is damaged")
        book_path = self._links("")["officeDocument"]
        book = self._part(book_path)
        rels = self._links(book_path)
        first_sheet = book.findall("{*}sheets/{*}sheet")[0]
        self.path = rels[
            {_local_name(name): value for name, value in first_sheet.items()}["id"]
        ]
        self.strings = [
            _parse_rich_text(item)
            for item in self._part(rels.get("sharedStrings")).iterfind("{*}si")
        ]
        self.date_styles = _find_date_styles(self._part(rels.get("styles")))
        self.counts_from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in book.iterfind("{*}workbookPr")
        )

    def check(self) -> None:
        """Raise if the sheet's XML is not well-formed."""
        expat.ParserCreate(namespace_separator="}").ParseFile(
            self.archive.open(self.path)
        )

    def rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each non-empty row as its row number and its cell text keyed by column number."""
        row_number = 0
        for _, row in iterparse(self.archive.open(self.path)):
            if not row.tag.endswith("}row"):
                continue
            row_number = (
                int(row.get("r"))
                if _ROW_NUMBER.fullmatch(row.get("r", ""))
                else row_number + 1
            )
            column, cells = 0, {}
            for cell in row:
                column = _column_number(cell.get("r", "")) or column + 1
                try:
                    text = self._text(cell)
                except _IMPOSSIBLE_VALUE:
                    text = None
                if text:
                    cells[column] = text
            row.clear()
            if cells:
                yield row_number, cells

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        namespace = cell.tag[:-1]
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell.findall(namespace + "is")))
        value = cell.findtext(namespace + "v")
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self.strings[int(value)]
        if cell_type == "b":
            return str(value in ("1", "true"))
        if cell_type == "d":
            timestamp = datetime.fromisoformat(value).replace(tzinfo=None)
            return _format_timestamp(
                timestamp.replace(microsecond=0), timestamp.microsecond / 1e6
            )
        if cell_type != "n":
            return value
        if cell.get("s", "0") in self.date_styles:
            return _format_timestamp(
                self._day_zero(float(value)), float(value) * 86_400
            )
        return np.format_float_positional(float(value), trim="-")

    def _day_zero(self, days: float) -> datetime:
        if self.counts_from_1904:
            return datetime(1904, 1, 1)
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as serial day 60.
        return datetime(1899, 12, 31) if 1 <= days < 60 else datetime(1899, 12, 30)

    def _part(self, path: str | None) -> Element:
        return fromstring(self.archive.read(path)) if path else Element("absent")

    def _links(self, path: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship id and type."""
        directory, name = posixpath.split(path)
        rels = {}
        for rel in self._part(posixpath.join(directory, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(directory, rel.attrib["Target"])
            ).lstrip("/")
            rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = (
                target
            )
        return rels


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_rich_text(item: Element) -> str:
    """Concatenate the text of a plain or rich text string, skipping phonetic runs."""
    runs = (run for run in item if not run.tag.endswith("}rPh"))
    return "".join(
        node.text or ""
        for run in runs
        for node in run.iter()
        if node.tag.endswith("}t")
    )


def _find_date_styles(styles: Element) -> set[str]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"]).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            symbol in symbols for symbol in "ymdhs"
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _format_timestamp(start: datetime, seconds: float) -> str:
    """Format ``start`` plus ``seconds`` as a timestamp, rounded to the nearest second."""
    return (start + timedelta(seconds=(seconds + 0.5) // 1)).isoformat(" ")
