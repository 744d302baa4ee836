"""Read Excel workbooks (.xlsx).

The format limits a sheet to about a million rows, so large tables span multiple workbooks. Tasks
parse the workbooks in parallel into string cells, then Spark casts and validates the values.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from io import BytesIO
from itertools import islice
from xml.etree.ElementTree import Element, iterparse
from zipfile import ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, rint, timestamp_millis, when

from tillhouse.functions.columns import require_converted
from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    parse_time,
    time_to_nanos,
    format_utc,
)
from tillhouse.sources.schemas import (
    EPOCH_NANOS,
    INTEGER,
    NUMBER,
    TIME_TEXT,
    raw_columns,
)
from tillhouse.storage.files import join_path
from tillhouse.storage.parquet import replace_folder

# Serial dates for 1970-01-01 in Excel's 1900 (default) and 1904 date systems, set per workbook.
EPOCH_DAY_1900 = 25_569
EPOCH_DAY_1904 = 24_107
ROWS_PER_BATCH = 10_000
_WORKBOOK_GLOB = "*.[xX][lL][sS][xX]"

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_workbooks(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read every sheet of the workbooks under `path` into one raw table with its declared schema.

    Each sheet must start with a header listing the table's columns in any order. Blank rows are
    skipped and empty cells are read as null. Timestamps are UTC, stored as date cells (millisecond
    precision) or ISO strings. Missing columns, error cells and invalid values raise an error to
    prevent silent data loss.
    """
    column_names = raw_columns(table)
    cell_columns = [*column_names, "epoch_day"]

    def parse_workbooks(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        workbooks = (
            workbook
            for batch in file_batches
            for workbook in zip(batch["path"], batch["content"])
        )
        rows = (
            row
            for file_path, content in workbooks
            for row in _rows(file_path.as_py(), content.as_py(), column_names)
        )
        while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
            columns = [pa.array(cells, pa.string()) for cells in zip(*batch_rows)]
            yield pa.record_batch(columns, cell_columns)

    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter=_WORKBOOK_GLOB, recursiveFileLookup=True
    )
    cells_df = files_df.select("path", "content").mapInArrow(
        parse_workbooks, ", ".join(f"{name} string" for name in cell_columns)
    )
    conversions = {
        name: require_converted(name, convert(col(name)), logical_type)
        for logical_type, convert in _CELL_CONVERTERS.items()
        for name in raw_columns(table, logical_type)
    }
    return cells_df.withColumns(conversions).select(*column_names)


def land_workbooks(
    spark: SparkSession, path: str, table: str, raw_dir: str
) -> DataFrame:
    """Overwrite `<raw_dir>/<table>` with data from the .xlsx workbooks under `path`."""
    return replace_folder(read_workbooks(spark, path, table), join_path(raw_dir, table))


def _parse_integer_cell(cell: Column) -> Column:
    number = cell.try_cast("decimal(38,18)")
    return coalesce(
        cell.try_cast("long"), when(number % 1 == 0, number.try_cast("long"))
    )


def _parse_date_cell(cell: Column) -> Column:
    days_since_epoch = cell.try_cast("double") - col("epoch_day").cast("int")
    return timestamp_millis(
        rint(days_since_epoch * SECONDS_PER_DAY * 1_000).try_cast("long")
    )


_CELL_CONVERTERS = {
    INTEGER: _parse_integer_cell,
    NUMBER: lambda cell: cell.try_cast("double"),
    TIME_TEXT: lambda cell: coalesce(format_utc(_parse_date_cell(cell)), cell),
    EPOCH_NANOS: lambda cell: time_to_nanos(
        coalesce(_parse_date_cell(cell), parse_time(cell))
    ),
}


def _rows(path: str, content: bytes, column_names: Sequence[str]) -> Iterator[tuple]:
    """Yield each row's string values for `column_names`, followed by the workbook's epoch day."""
    workbook = ZipFile(BytesIO(content))
    shared_strings = [
        _extract_text(entry)
        for entry in _iter_elements(workbook, "xl/sharedStrings.xml", "si")
    ]
    settings = _iter_elements(workbook, "xl/workbook.xml", "workbookPr")
    uses_1904_dates = any(
        setting.get("date1904") in ("1", "true") for setting in settings
    )
    epoch_day = str(EPOCH_DAY_1904 if uses_1904_dates else EPOCH_DAY_1900)

    for sheet in filter(
        re.compile(r"xl/worksheets/[^/]+\.xml").fullmatch, workbook.namelist()
    ):
        rows = filter(
            None,
            (
                _cells(row, shared_strings)
                for row in _iter_elements(workbook, sheet, "row")
            ),
        )
        header = {name: column_index for column_index, name in next(rows, {}).items()}
        if header and (
            missing_columns := [name for name in column_names if name not in header]
        ):
            raise ValueError(f"{sheet} of {path} lacks {', '.join(missing_columns)}")
        for row in rows:
            yield *(row.get(header[name]) for name in column_names), epoch_day


def _cells(row: Element, shared_strings: Sequence[str]) -> dict[int, str]:
    """Return the row's non-empty cell values, keyed by 1-based column index.

    A cell without a cell reference is assigned to the column after the previous cell.
    """
    cell_values, column_index = {}, 0
    for cell in row:
        letters = cell.get("r", "").rstrip("0123456789")
        explicit_index = sum(
            (int(letter, 36) - 9) * 26**power
            for power, letter in enumerate(letters[::-1])
        )
        column_index = explicit_index or column_index + 1
        value = cell.findtext("{*}v") or _extract_text(cell)
        if cell.get("t") == "e":
            raise ValueError(f"a cell in column {column_index} holds the error {value}")
        if text := (
            shared_strings[int(value)] if value and cell.get("t") == "s" else value
        ):
            cell_values[column_index] = text
    return cell_values


def _extract_text(element: Element) -> str:
    """Join all text runs, skipping phonetic hints and decoding _xHHHH_ control characters."""
    phonetic_runs = element.findall(".//{*}rPh/{*}t")
    text = "".join(
        run.text or ""
        for run in element.iterfind(".//{*}t")
        if run not in phonetic_runs
    )
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)


def _iter_elements(workbook: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream elements matching `tag` from a workbook part; yield nothing if the part is missing."""
    if part in workbook.namelist():
        for _, element in iterparse(workbook.open(part)):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()
