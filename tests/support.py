"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlens.schemas import TABLES

NOON = datetime(2025, 3, 1, 12)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an input table. Integers default to 1, 2, ..., timestamps to ``NOON``, others to null."""
    schema = to_arrow_schema(TABLES[name])
    integer_columns = [
        field.name for field in schema if pa.types.is_integer(field.type)
    ]
    timestamp_defaults = {
        field.name: NOON for field in schema if pa.types.is_timestamp(field.type)
    }
    records = [
        dict.fromkeys(integer_columns, i) | timestamp_defaults | dict(row)
        for i, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create an input table as a DataFrame; see ``create_arrow_table`` for defaults."""
    return spark.createDataFrame(create_arrow_table(name, rows), TABLES[name])


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet files in ``data_dir`` with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float differences from summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list:
    """Sort nulls first and compare floats last, so rounding error does not determine row order."""
    values = sorted(row, key=lambda value: isinstance(value, float))
    return [
        ("", 0) if value is None else (type(value).__name__, value) for value in values
    ]
