"""Exploratory statistics: correlation, summaries, profiles and approximate sketches.

Each statistic is one aggregation pass with partial aggregation, whatever the
number of columns; the long output tables are unpivoted from that single row
(or one row per group), never computed column by column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.comoments import comoments, correlations


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value) -> str:
    """An exact SQL double literal (NaN and infinities included)."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"CAST('{float(value)!r}' AS DOUBLE)"


def string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long Pearson matrix ``(feature_a, feature_b, corr)``: every ordered pair once."""
    moments = comoments(df.withColumn("_all", F.lit(0)), columns, "_all")
    return matrix_of(moments, columns)


def matrix_of(moments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The Pearson matrix of the ``columns`` that a single record of ``comoments`` describes."""
    pairs = [(a, b) for a in columns for b in columns]
    return correlations(moments, columns, pairs).select("feature_a", "feature_b", "corr")


def rank_by_correlation(matrix: DataFrame, target: str) -> DataFrame:
    """Columns ranked by signed correlation with ``target``; nulls last, ties by name."""
    rows = matrix.where(F.col("feature_b") == target).select(F.col("feature_a").alias("feature"), "corr")
    # At most one row per column of the matrix, so a single ordered window is small.
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("feature").asc())
    return rows.select("feature", "corr", F.row_number().over(w).cast("int").alias("rank"))


def correlation_by_group(
    df: DataFrame, group: str, features: Sequence[str], target: str
) -> DataFrame:
    """Per-group correlation of each feature with ``target`` and the group's row count."""
    columns = [*features, target]
    long = correlations(comoments(df, columns, group), columns, [(f, target) for f in features])
    return long.select(F.col("group").alias(group), F.col("feature_a").alias("feature"), F.col("n").alias("n_rows"), "corr")


def feature_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, mean, population stddev (0 for constants), min, max and exact distinct count."""
    cols = list(columns)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_pop(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    moments = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"n{i}").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.when(F.col(f"min{i}") == F.col(f"max{i}"), F.lit(0.0)).otherwise(F.col(f"sd{i}")).alias("stddev"),
            F.col(f"min{i}").alias("min_value"),
            F.col(f"max{i}").alias("max_value"),
            (F.col(f"min{i}") == F.col(f"max{i}")).alias("is_constant"),
        )
        for i, c in enumerate(cols)
    ]
    long_moments = moments.select(F.inline(F.array(*structs)))
    # Exact distinct counts: one (feature, value) pair per row and column, deduplicated
    # with partial aggregation; adding 0.0 folds -0.0 into 0.0.
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), (F.col(c).cast("double") + F.lit(0.0)).alias("value"))
                    for c in cols
                ]
            )
        )
    ).where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("feature").agg(F.count(F.lit(1)).alias("n_distinct"))
    out = long_moments.join(F.broadcast(distinct), "feature", "left")
    return out.select(
        "feature",
        "n",
        "mean",
        "stddev",
        "min_value",
        "max_value",
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        "is_constant",
    )


def target_profile(df: DataFrame, groups: Sequence[str], target: str = "pm2_5") -> DataFrame:
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(target).alias(f"mean_{target}"),
        F.min(target).alias(f"min_{target}"),
        F.max(target).alias(f"max_{target}"),
    )


def approx_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per-group exact count and approximate quantiles (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable sketch per group, so a group holding
    a large share of the rows is combined from per-task partial sketches.
    """
    x = F.col(value)
    valid = df.where(F.col(group).isNotNull() & x.isNotNull() & ~F.isnan(x))
    qs = F.percentile_approx(x, list(quantiles), accuracy)
    out = valid.groupBy(group).agg(F.count(F.lit(1)).alias("n_values"), qs.alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return out.select(group, "n_values", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, columns: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values, one output column each."""
    return df.agg(*[F.approx_count_distinct(src, rsd).alias(name) for name, src in columns.items()])
