"""Helpers shared by the tests."""

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cohortline.deliveries.lines import DeliveredLines
from cohortline.sources.schemas import LANDING, SOURCES
from cohortline.sql_definitions import with_definitions
from tests.samples import records

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def data_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as `sf0.01`."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(folder: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run `statement` in an in-process DuckDB with the tables in `folder` registered as views."""
    connection = duckdb.connect()
    for source in (*SOURCES, LANDING):
        path = Path(folder) / f"{source.name}.parquet"
        if path.exists():
            parquet_path = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(parquet_path)).create_view(source.name)
    return connection.execute(statement)


def fetch_rows(folder: str, statement: str) -> list[tuple]:
    """Run `statement` with the library's SQL definitions available and return its rows."""
    return run_sql(folder, with_definitions(statement)).fetchall()


def split_by_delivery_date(landing_df: DataFrame) -> list[DeliveredLines]:
    """Split the landing table into one batch per delivery date, oldest first."""
    days = collect_sorted_rows(landing_df.select("delivery_date").distinct())
    return [
        DeliveredLines(landing_df.filter(landing_df.delivery_date == day))
        for (day,) in days
    ]


def assert_matches_sql(result_df: DataFrame, folder: str, statement: str) -> None:
    """Assert that `result_df` matches the schema and rows of `statement` run against `folder`."""
    expected = run_sql(folder, statement)
    types = [(name, str(dtype).lower()) for name, dtype, *_ in expected.description]
    assert result_df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in types
    ]
    assert_same_rows(result_df, expected.fetchall())


def assert_lines(result_df: DataFrame, expected_csv: str) -> None:
    """Assert that `result_df` has exactly the rows in `expected_csv`, ignoring order."""
    assert_same_rows(result_df, records(result_df.schema, expected_csv))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order: doubles to nine digits, other values exactly."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def collect_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""

    def sort_key(row: tuple) -> list:
        doubles_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is None, type(value).__name__, value) for value in doubles_last]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df`. After an action, this is the executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
