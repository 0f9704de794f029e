"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def data_folder(name: str) -> str:
    """Return the path to a test dataset, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, padding short rows with nulls."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from tuples, padding short rows with nulls."""
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def _sort_key(row: tuple) -> list:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return [
        non_floats,
        [math.inf if math.isnan(value) else round(value, 6) for value in floats],
    ]


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-14)
    return got == wanted and isinstance(got, type(wanted))


def assert_rows(df: DataFrame, expected: list[tuple] | DataFrame) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for floats."""
    expected_rows = sorted(
        rows(expected) if isinstance(expected, DataFrame) else expected, key=_sort_key
    )
    actual_rows = sorted(rows(df), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        )
        assert is_match, f"got {row!r:.600}\nexpected {expected_row!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        # Parquet statistics omit NaN, so DuckDB would wrongly infer that a column has no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL query result."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows(df, expected)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan Spark will run or, after an action on ``df``, the plan it ran."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the rows unchanged, incrementing ``counter`` each time a row is read."""

    def count_read() -> bool:
        counter.add(1)
        return True

    return df.where(udf(count_read, "boolean", useArrow=False).asNondeterministic()())


def data_files(folder: Path | str) -> dict[str, int]:
    """Map the relative path of each data file under ``folder`` to its modification time."""
    paths = Path(folder).rglob("part-*")
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


def write_files(folder: str, contents: dict[str, str]) -> None:
    """Write text files under ``folder`` from a mapping of relative paths to contents."""
    for name, content in contents.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
