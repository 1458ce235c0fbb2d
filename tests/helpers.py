"""Helpers for building test DataFrames and comparing results."""

import io
import math
import tracemalloc
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.features.vectors import DENSE_FEATURES_SQL, vector
from rentlens.operators.batches import to_list_array
from rentlens.operators.frames import collect_as_dicts, create_local_df
from rentlens.sources.tables import TABLE_TYPES, to_ddl_schema


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build the input table ``name``. The first column defaults to a 1-based row number and the others to null."""
    schema = TABLE_TYPES[name]
    records = (
        {next(iter(schema)): row_number, **row}
        for row_number, row in enumerate(rows, 1)
    )
    return create_local_df(
        spark,
        [[row.get(column) for column in schema] for row in records],
        to_ddl_schema(schema),
    )


def write_tables(
    spark: SparkSession, data_dir: Path, **tables: Iterable[Mapping]
) -> str:
    """Write the given tables to ``data_dir`` as Parquet and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_input_df(spark, name, rows).toArrow(), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_matrix_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> DataFrame:
    """Build a feature matrix DataFrame with every row in the train split."""
    return (
        spark.createDataFrame(
            pa.table(
                {
                    "property_id": np.arange(len(labels)),
                    "split": ["train"] * len(labels),
                    "label": labels.astype(float),
                    "x": to_list_array(features.astype(float)),
                }
            )
        )
        .withColumn(
            "features", F.expr(vector(f"x[{i}]" for i in range(features.shape[1])))
        )
        .drop("x")
    )


def collect_dense_features(df: DataFrame) -> np.ndarray:
    """Collect the feature vectors into a dense matrix, ordered by the first column."""
    return np.stack(
        to_pandas(df.withColumn("features", F.expr(DENSE_FEATURES_SQL)))["features"]
    )


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert to pandas, sorted by ``sort_columns`` (the first column by default)."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_columns or df.columns[:1]), ignore_index=True)
    )


def collect_by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows as dictionaries indexed by ``key``, which must be unique."""
    rows = collect_as_dicts(df)
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by the DataFrame's first column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[0])]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_queries_concurrently(
    spark: SparkSession, queries: Iterable[Callable], data_dir: str
) -> dict[Callable, Future[pa.Table]]:
    """Run small queries concurrently. Each future's ``result()`` returns that query's rows or raises its error."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_TYPES:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in dict.fromkeys(non_float_columns + actual.column_names)
    ]
    actual = actual.sort_by(sort_keys)
    expected = expected.cast(
        pa.schema((field.name, field.type) for field in actual.schema)
    ).sort_by(sort_keys)
    for name in actual.column_names:
        for i, (left, right) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            assert _values_match(
                left, right
            ), f"{name}: {left!r} != {right!r} in {actual.slice(i, 1).to_pylist()}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, abs_tol=1e-9, rel_tol=1e-9)
    return actual == expected


def measure_peak_bytes(func):
    """Return the peak memory, in bytes, that Python and NumPy allocate while ``func`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
