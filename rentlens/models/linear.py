"""Ridge and lasso regression on standardized features, solved by MLlib in one pass over the rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from rentlens.columns import IS_TRAIN, PREDICTOR_COLUMNS
from rentlens.features.scaling import element_moments
from rentlens.features.vectors import DENSE_FEATURES_SQL, vector
from rentlens.functions.numeric import dispersion
from rentlens.functions.sql import literal
from rentlens.operators.frames import derive_columns, create_local_df, project, totals
from rentlens.operators.quantiles import column_quantiles

RIDGE_PENALTY = 1.0
LASSO_PENALTY = 0.1
MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an ``intercept`` and one coefficient per standardized feature."""

    intercept: float
    coefficients: Sequence[float]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, l1: float = 0.0, l2: float = 0.0
    ) -> "LinearModel":
        """Fit on ``label`` and ``features``, minimizing (sum(error^2) + l2 * sum(w^2)) / 2n + l1 * sum(|w|)."""
        label_stats = totals(
            train_df, rows="count(*)", mean="avg(label)", deviation=dispersion("label")
        )
        means, stddevs = element_moments(train_df, DENSE_FEATURES_SQL)
        if not label_stats["deviation"]:
            return cls(label_stats["mean"], [0.0] * len(means), means, stddevs)
        # MLlib scales the label to unit variance, which divides the L2 penalty by the label's standard deviation.
        reg_param = l1 + l2 * label_stats["deviation"] / label_stats["rows"]
        standardized_sql = f"(x - {literal(means)}[i]) / {literal(stddevs)}[i]"
        scaled_df = project(
            train_df,
            "label",
            scaled=f"transform({DENSE_FEATURES_SQL}, (x, i) -> {standardized_sql})",
        )
        estimator = LinearRegression(
            regParam=reg_param,
            elasticNetParam=l1 / reg_param if reg_param else 0.0,
            maxIter=MAX_ITERATIONS,
            tol=1e-12,
        )
        model = estimator.fit(
            scaled_df.select("label", array_to_vector("scaled").alias("features"))
        )
        return cls(
            label_stats["mean"], model.coefficients.toArray().tolist(), means, stddevs
        )

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add ``output_col`` with the prediction for each row's ``features``."""
        slopes = [
            coefficient / stddev
            for coefficient, stddev in zip(
                self.coefficients, self.deviations, strict=True
            )
        ]
        terms_sql = f"transform({DENSE_FEATURES_SQL}, (x, i) -> (x - {literal(self.means)}[i]) * {literal(slopes)}[i])"
        return derive_columns(
            df,
            **{
                output_col: f"aggregate({terms_sql}, {literal(self.intercept)}, (total, term) -> total + term)"
            },
        )


def estimate_feature_effects(
    records_df: DataFrame, l1: float = 0.0, l2: float = 0.0
) -> DataFrame:
    """Estimate the effect on rent of one standard deviation of each predictor, imputing nulls with the median.

    Returns one row per ``term``, including the intercept, or no rows if no training record has a rent.
    """
    train_df = records_df.filter(f"{IS_TRAIN} AND rent IS NOT NULL")
    num_rows, coefficients = train_df.count(), {}
    if num_rows:
        medians = column_quantiles(train_df, PREDICTOR_COLUMNS, [0.5], num_rows)
        features = vector(
            f"coalesce({name}, {literal(medians.get(name, [0.0])[0])})"
            for name in PREDICTOR_COLUMNS
        )
        model = LinearModel.fit(
            project(train_df, label="rent", features=features), l1, l2
        )
        coefficients = {
            "intercept": model.intercept,
            **dict(zip(PREDICTOR_COLUMNS, model.coefficients, strict=True)),
        }
    rows = [
        (term, coefficient + 0.0, num_rows)
        for term, coefficient in coefficients.items()
    ]
    return create_local_df(
        records_df.sparkSession,
        rows,
        "term string, coefficient double, train_rows bigint",
    )
