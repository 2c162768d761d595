"""Regression metrics of a prediction column, overall or per group, in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.stats import regression_metric_columns


def regression_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """n_rows, mae, mse, rmse, r2 per group of ``by`` (all rows pooled when empty)."""
    cols = regression_metric_columns(label, prediction)
    out = df.groupBy(*by).agg(*cols) if by else df.agg(*cols)
    return out.withColumn("n_rows", F.col("n_rows").cast("long"))


def rounded_report(metrics: DataFrame, id_col: str, digits: int = 2) -> DataFrame:
    """One row per id and metric (MAE, RMSE, R2), rounded half away from zero."""
    pairs = [
        F.struct(F.lit(name).alias("metric"), F.round(F.col(col), digits).alias("value"))
        for name, col in (("MAE", "mae"), ("RMSE", "rmse"), ("R2", "r2"))
    ]
    return metrics.select(id_col, F.inline(F.array(*pairs)))
