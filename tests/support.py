"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import math
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from notespan.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def datetime_at_day(day_offset: float) -> dt.datetime:
    """Return the datetime ``day_offset`` days after the start of 2022."""
    return dt.datetime(2022, 1, 1) + dt.timedelta(days=day_offset)


def report(
    sid: int, impression: str | None = None, body: str | None = None, **overrides
) -> dict:
    """Build a synthetic row for the report table."""
    return {
        "report_sid": sid,
        "exam_sid": sid,
        "version_no": 1,
        "patient_sid": 1,
        "facility_id": 1,
        "exam_at": datetime_at_day(sid),
        "loaded_at": datetime_at_day(sid + 1),
        "impression_text": impression,
        "report_text": body,
        **overrides,
    }


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    fields = re.findall(r"(\w+) ([\w<>]+)", SCHEMAS[name])
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    )


def create_df(spark, rows: list[dict], name: str = "rad_reports") -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the data directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets of tuples, within floating-point tolerance."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return type(a) is type(b) and a == b
