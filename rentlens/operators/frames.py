"""Projections and aggregations built from named SQL expressions.

A SQL string reaches the JVM in one call, whereas a ``Column`` tree takes several calls per operator. On tables
with hundreds of derived columns, this cuts planning time from seconds to milliseconds.
"""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from rentlens.functions.sql import array, literal, quoted


def project(frame: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns followed by the named expressions, which may reference earlier aliases."""
    return frame.selectExpr(
        *map(quoted, kept),
        *(f"{expr} AS {quoted(name)}" for name, expr in expressions.items()),
    )


def derive_columns(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns or replace them in place. References to a replaced column resolve to its original value."""
    if expressions.keys().isdisjoint(frame.columns):
        return frame.selectExpr(
            "*", *(f"{expr} AS {quoted(name)}" for name, expr in expressions.items())
        )
    names = dict.fromkeys([*frame.columns, *expressions])
    return frame.selectExpr(
        *(
            f"{expressions[n]} AS {quoted(n)}" if n in expressions else quoted(n)
            for n in names
        )
    )


def aggregate(
    frame: DataFrame, keys: Sequence[str], /, **expressions: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. With no keys, return a single row."""
    return frame.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items())
    )


def totals(frame: DataFrame, /, **expressions: str) -> dict:
    """Compute global aggregates and return them as a dictionary of Python values."""
    return project(frame, **expressions).collect()[0].asDict() if expressions else {}


def melt(
    frame: DataFrame,
    kept: Sequence[str],
    values: Iterable[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``values`` to long format, keeping nulls. ``values`` lists columns or maps names to expressions."""
    expressions = (
        values
        if isinstance(values, Mapping)
        else {column: quoted(column) for column in values}
    )
    long_df = frame.selectExpr(
        *map(quoted, kept),
        f"posexplode({array(expressions.values())}) AS (_slot, _cell)",
    )
    return project(
        long_df,
        *kept,
        **{
            name_col: f"string({literal(list(expressions))}[_slot])",
            value_col: "_cell",
        },
    )


def double_cast_exprs(columns: Iterable[str]) -> dict[str, str]:
    """Return expressions that cast each column to double."""
    return {name: f"double({quoted(name)})" for name in columns}


def conform_to_schema(
    frame: DataFrame, types: Mapping[str, str], kept: Sequence[str] = ()
) -> DataFrame:
    """Select only ``kept`` and the columns in ``types``, casting the latter. Missing or uncastable values are null."""
    sources = dict.fromkeys(types, "NULL") | {
        name: quoted(name) for name in frame.columns
    }
    return project(
        frame,
        *kept,
        **{
            name: f"try_cast({sources[name]} AS {dtype})"
            for name, dtype in types.items()
        },
    )


def existing_columns(frame: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that exist in the DataFrame."""
    names = set(frame.columns)
    return [name for name in columns if name in names]


def numeric_columns(frame: DataFrame) -> list[str]:
    """Return the names of the DataFrame's numeric columns."""
    return [
        field.name for field in frame.schema if isinstance(field.dataType, NumericType)
    ]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame that has known size statistics and needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_as_dicts(frame: DataFrame) -> list[dict]:
    """Collect rows to the driver as dictionaries. Use only for summaries whose size doesn't grow with the data."""
    return [row.asDict(recursive=True) for row in frame.collect()]
