"""Aggregate expressions for correlation and regression metrics.

They are plain Spark aggregates (central moments, sums, min and max), so every
use gets partial aggregation on the map side and scales with the row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def regression_metric_columns(label: Column | str, prediction: Column | str) -> list[Column]:
    """n_rows, mae, mse, rmse and r2 of a prediction against a label.

    r2 is ``1 - mse / var_pop(label)`` about the evaluated rows' own mean. With a
    constant label it is 1 when every prediction equals its label and 0
    otherwise; with fewer than two rows it is null.
    """
    y, p = _c(label).cast("double"), _c(prediction).cast("double")
    err = y - p
    mse = F.avg(err * err)
    constant = F.min(y) == F.max(y)
    r2 = (
        F.when(F.count(F.lit(1)) < 2, F.lit(None).cast("double"))
        .when(constant, F.when(F.max(F.abs(err)) == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.try_divide(mse, F.var_pop(y)))
    )
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(err)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        r2.alias("r2"),
    ]
