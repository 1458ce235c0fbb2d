"""Feature standardization for linear models and neural networks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rentlens.columns import PREDICTOR_COLUMNS
from rentlens.features.step import Step
from rentlens.functions.numeric import has_multiple_values
from rentlens.functions.sql import array, literal
from rentlens.operators.frames import aggregate, derive_columns


def element_moments(df: DataFrame, array_expr: str) -> tuple[list[float], list[float]]:
    """Return the mean and population standard deviation of each array element, or empty lists if ``df`` is empty.

    A constant element gets its exact value as the mean and a standard deviation of 1, so it scales to exactly 0.
    """
    moments_df = aggregate(
        df.selectExpr(f"posexplode({array_expr}) AS (slot, value)"),
        ["slot"],
        mean=f"IF({has_multiple_values('value')}, avg(value), min(value))",
        deviation=f"IF({has_multiple_values('value')}, stddev_pop(value), 1D)",
    )
    rows = sorted(moments_df.collect())
    return [row.mean for row in rows], [row.deviation for row in rows]


@dataclass(frozen=True)
class Standardize(Step):
    """Fills nulls (with 0 by default), then standardizes each column by its training mean and standard deviation."""

    fills: Mapping[str, float]
    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        columns: Sequence[str] = PREDICTOR_COLUMNS,
        fill_values: Mapping[str, float] | None = None,
    ) -> "Standardize":
        fill_values = {name: (fill_values or {}).get(name, 0.0) for name in columns}
        means, stddevs = element_moments(
            train_df,
            array(
                _fill_nulls(name, fill_value)
                for name, fill_value in fill_values.items()
            ),
        )
        return cls(
            fill_values,
            dict(zip(columns, means, strict=False)),
            dict(zip(columns, stddevs, strict=False)),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return derive_columns(
            df,
            **{
                name: f"({_fill_nulls(name, fill_value)} - {literal(self.means.get(name))}) / {literal(self.deviations.get(name))}"
                for name, fill_value in self.fills.items()
            },
        )


def _fill_nulls(name: str, fill_value: float) -> str:
    return f"coalesce(double({name}), {literal(fill_value)})"
