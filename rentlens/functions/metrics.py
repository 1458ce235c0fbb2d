"""Regression metrics as aggregate expressions over the ``actual`` and ``predicted`` columns."""

from rentlens.functions.numeric import has_multiple_values
from rentlens.functions.sql import literal

ABS_ERROR = "abs(predicted - actual)"
_MEAN_SQUARED_ERROR = "avg((predicted - actual) * (predicted - actual))"

MAE = f"avg({ABS_ERROR})"
RMSE = f"sqrt({_MEAN_SQUARED_ERROR})"
# Constant actuals have zero variance, so R2 is defined as 1 for a perfect model and 0 otherwise.
R2 = (
    f"CASE WHEN {has_multiple_values('actual')} THEN 1 - try_divide({_MEAN_SQUARED_ERROR}, var_pop(actual))"
    f" ELSE double(max({ABS_ERROR}) = 0) END"
)
MAPE = f"avg(100 * {ABS_ERROR} / greatest(abs(actual), {literal(2.0**-52)}))"


def share(condition: str) -> str:
    """Return the fraction of rows (0 to 1) where ``condition`` is true."""
    return f"avg(IF({condition}, 1D, 0D))"


def share_within(tolerance: float) -> str:
    """Return the fraction of rows with relative error strictly below ``tolerance``. A zero actual never qualifies."""
    return share(f"abs(try_divide(predicted - actual, actual)) < {literal(tolerance)}")


ACCURACY = {"n": "count(*)", "mae": MAE, "rmse": RMSE, "r2": R2, "mape": MAPE}
WITHIN_DAYS = {
    f"within_{days}_days": share(f"{ABS_ERROR} <= {days}") for days in (7, 30, 90)
}
