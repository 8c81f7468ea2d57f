"""Helpers for comparing Spark results with DuckDB reference results or hand-written DataFrames."""

from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerframe.queries.sql import build_statement
from tickerframe.sources.landing import LANDED_SCHEMAS


def run_reference_query(
    name: str, data_dir: str, landed_before: date | None = None
) -> pa.Table:
    """Run a named query in DuckDB on a landing directory, optionally only on rows fetched before a cutoff date."""
    with duckdb.connect() as connection:
        for table, schema in LANDED_SCHEMAS.items():
            path = Path(data_dir, f"{table}.parquet")
            apply_cutoff = landed_before and "fetched_at" in schema.names
            where_clause = (
                f"WHERE fetched_at < DATE '{landed_before}'" if apply_cutoff else ""
            )
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}' {where_clause}"
            )
        return connection.sql(build_statement(name)).to_arrow_table()


def to_arrow_table(data: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    """Convert Spark, pandas or Arrow data to an Arrow table, which distinguishes null from NaN."""
    if isinstance(data, DataFrame):
        return data.toArrow()
    return (
        pa.Table.from_pandas(data, preserve_index=False)
        if isinstance(data, pd.DataFrame)
        else data
    )


def assert_rows_equal(
    actual, expected, tolerance: float = 1e-9, check_types: bool = False
) -> None:
    """Assert that columns and rows match, ignoring row order. Floating-point values may differ by ``tolerance``."""
    actual, expected = to_arrow_table(actual), to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    if check_types:
        assert actual.schema.types == expected.schema.types
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            left, right = (
                table[name].cast(pa.float64()).to_numpy()
                for table in (actual, expected)
            )
            np.testing.assert_allclose(
                left, right, rtol=1e-12, atol=tolerance, err_msg=name
            )
        else:
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            mismatches = [(left, right) for left, right in pairs if left != right]
            assert (
                not mismatches
            ), f"{name}: {len(mismatches)} rows differ, such as {mismatches[:3]}"
