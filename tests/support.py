"""Test helpers for running reference SQL in DuckDB and comparing results with Spark."""

import importlib
import inspect
import io
import json
import math
import pkgutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import haulcast.queries
from haulcast.queries.sql import build_statement


def _find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    queries = {}
    for module in pkgutil.iter_modules(haulcast.queries.__path__, "haulcast.queries."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            signature = inspect.signature(function)
            has_query_params = list(signature.parameters) == ["spark", "data_dir"]
            if (
                has_query_params
                and signature.return_annotation is DataFrame
                and name[0] != "_"
            ):
                queries[name] = function
    return queries


QUERIES = _find_queries()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def run_named_sql(
    data_dir: str, name: str, select: str = "*", rest: str = ""
) -> pa.Table:
    """Run a named SQL statement with an optional projection and trailing clauses (`rest`)."""
    return run_sql(data_dir, f"SELECT {select} FROM ({build_statement(name)}) {rest}")


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual_table = actual.toArrow()
    assert _get_column_types(actual_table) == _get_column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    for left, right in zip(
        _sorted_rows(actual_table), _sorted_rows(expected), strict=True
    ):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or "*")).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"array<{_type_name(dtype.value_type)}>"
    if pa.types.is_struct(dtype):
        return f"struct<{','.join(f'{field.name}:{_type_name(field.type)}' for field in dtype)}>"
    return str(dtype)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return json.dumps(non_floats, default=str), [
            v for v in row if isinstance(v, float)
        ]

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=sort_key)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
