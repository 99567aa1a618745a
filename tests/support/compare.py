"""Compare DataFrames with expected rows, tolerating only float error from summation order."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence | Mapping], ordered=False
) -> None:
    """Assert that ``df`` contains exactly the expected rows.

    Expected rows are tuples in column order, or mappings in which missing columns default to null.
    """
    actual = list(zip(*df.toArrow().to_pydict().values()))
    expected = [
        tuple(map(row.get, df.columns)) if isinstance(row, Mapping) else tuple(row)
        for row in expected
    ]
    if not ordered:
        actual, expected = sorted(actual, key=_row_sort_key), sorted(
            expected, key=_row_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str, ordered=False) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, rows, ordered)


def read_exported_lines(export_dir: str) -> list[str]:
    """Read the lines of an export's part files in filename order."""
    files = sorted(Path(export_dir).glob("part-*"))
    return [line.decode() for file in files for line in file.read_bytes().splitlines()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [None if isinstance(value, float) else value for value in row]
    return repr(non_floats), [
        value if isinstance(value, float) else -math.inf for value in row
    ]
