"""Shared test helpers."""

import math
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tickloom.sources.schemas import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def sample_data_dir(name: str) -> str:
    """Return the path to a sample dataset, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(text: str) -> datetime:
    """Parse an ISO timestamp. The date defaults to 2024-01-01 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-01 {text}")


def arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from a flat Spark DDL schema and tuple or dict rows. Missing keys become nulls."""
    fields = [field.split() for field in schema.split(",")]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from the given schema and rows."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_data_folder(data_dir: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, ())), table_path(data_dir, name)
        )
    return str(data_dir)


def run_duckdb(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query over the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection.sql(sql)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float | tuple)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two collections have the same rows, ignoring order and comparing floats within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not _is_close(*pair, tolerance)
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not mismatches
    ), f"{len(actual_rows)} rows where {len(expected_rows)} were expected; {len(mismatches)} differ, first {mismatches[:2]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the DuckDB query result."""
    expected = run_duckdb(sql, data_dir)
    assert actual.columns == expected.columns
    for (name, dtype), expected_type in zip(actual.dtypes, expected.types):
        assert dtype.startswith("array") or _DUCKDB_TYPES.get(
            dtype, dtype.upper()
        ) == str(expected_type), name
    assert_rows_equal(actual, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan that ``explain`` would print."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_scans(df: DataFrame, node_name: str) -> list[JavaObject]:
    """Return optimized plan leaves by node name: ``LogicalRelation`` for files, ``InMemoryRelation`` for cached data."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == node_name
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config within a ``with`` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def refusing_plans(pattern: str) -> Iterator[None]:
    """Within a ``with`` block, fail any Parquet write whose physical plan matches ``pattern``."""
    original_write = DataFrameWriter.parquet

    def check_then_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        match = re.search(pattern, physical_plan(writer._df))
        assert not match, f"a step's plan has {match[0]}"
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", check_then_write):
        yield
