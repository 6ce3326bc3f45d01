"""Test helpers for writing small export directories and collecting results as plain Python values."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from knotwork.jobs.definitions import load_sql
from knotwork.sources.exports import SCHEMAS


def write_exports(export_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every export table as Parquet. Omitted tables are empty and omitted columns are null."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.pop(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(table, export_dir / f"{name}.parquet")
    assert not tables, f"unknown tables: {sorted(tables)}"
    return str(export_dir)


def read_export(export_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{export_dir}/{table_name}.parquet").to_pylist()


def create_df(
    spark: SparkSession, schema: StructType | str, *rows: Mapping | tuple
) -> DataFrame:
    """Create a DataFrame from rows given as dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def records(data: DataFrame | pa.Table) -> list[dict]:
    return _as_table(data).to_pylist()


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting only `columns` if given."""
    table = _as_table(data)
    return sorted(
        zip(*[table[name].to_pylist() for name in columns or table.column_names]),
        key=_sort_key,
    )


def run_sql(export_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(export_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    result: DataFrame | pa.Table, export_dir: str, query_name: str
) -> None:
    assert_same_rows(result, run_sql(export_dir, load_sql(query_name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual = _as_table(actual)
    expected = _as_table(expected)
    assert actual.column_names == expected.column_names
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = collect_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _as_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 3, [_sort_key(element) for element in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.7g}"))
    return (0, 0) if value is None else (2, value)
