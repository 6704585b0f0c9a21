"""Helpers for comparing Spark results with each other and with the reference SQL."""

from collections import Counter
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gateline.catalog import QUERIES
from gateline.sources.schemas import TABLES


def get_reference_sql(name: str) -> str:
    """Return a query's reference SQL, looked up by uppercase name in its package's ``sql``."""
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), name.upper())


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as tuples sorted with nulls last, selecting only ``columns`` if given."""
    return sorted(
        _to_tuples(_to_arrow(result.select(list(columns)) if columns else result)),
        key=lambda row: [(value is None, value) for value in row],
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    columns, expected_columns = (
        [(f.name, f.type) for f in t.schema] for t in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} != {expected_columns}"
    counts = _row_counts(actual)
    expected_counts = _row_counts(expected)
    extra = list(counts - expected_counts)
    missing = list(expected_counts - counts)
    assert (
        counts == expected_counts
    ), f"{len(extra)} extra {extra[:3]}; {len(missing)} missing {missing[:3]}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _row_counts(table: pa.Table) -> Counter:
    """Count occurrences of each row, rounding floats to 12 significant digits."""
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in _to_tuples(table)
    )
