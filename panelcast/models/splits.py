"""Exact best single split of a regression target, per feature (a tree's root split).

Per distinct feature value: the count and the sum of mean-centred labels, with
partial aggregation. Running sums over the values in ascending order come from
a range-partitioned prefix sum, so a feature with very many distinct values is
never one task. For a threshold t (every distinct value but the largest) the
squared-error reduction is SL^2/nL + SR^2/nR - S^2/n, which centring keeps
accurate; the best is picked with a partial aggregation as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.ranking import running_sums
from panelcast.operators.stats import quote, string_literal


def exact_best_splits(df: DataFrame, features: dict[str, str], label: str) -> DataFrame:
    """``(feature, threshold, n_left, n_right, gain)`` for each named feature column.

    Left holds rows with value <= threshold. Ties in gain go to the smallest
    threshold. A feature with one distinct value has null threshold and gain,
    ``n_left`` 0 and every row on the right.
    """
    mean = df.agg(F.avg(label)).first()[0]
    args = []
    for name, col in features.items():
        args += [string_literal(name), f"CAST({quote(col)} AS DOUBLE)"]
    pairs = df.withColumn("_r", F.col(label).cast("double") - F.lit(mean)).selectExpr(
        "_r", f"stack({len(features)}, {', '.join(args)}) AS (feature, x)"
    )
    per_value = (
        pairs.groupBy("feature", F.col("x") + F.lit(0.0))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_r").alias("s"))
        .toDF("feature", "x", "n", "s")
    )
    totals = per_value.groupBy("feature").agg(F.sum("n").alias("n_all"), F.sum("s").alias("s_all"))
    cum = running_sums(per_value, [F.col("x").asc()], ["n", "s"], group_cols=["feature"], small_groups=True)
    cand = cum.join(F.broadcast(totals), "feature").where(F.col("cum_n") < F.col("n_all"))
    nl, sl = F.col("cum_n").cast("double"), F.col("cum_s")
    nr, sr = (F.col("n_all") - F.col("cum_n")).cast("double"), F.col("s_all") - F.col("cum_s")
    gain = sl * sl / nl + sr * sr / nr - F.col("s_all") * F.col("s_all") / F.col("n_all").cast("double")
    best = cand.groupBy("feature").agg(
        F.max(
            F.struct(
                gain.alias("gain"),
                (-F.col("x")).alias("neg_x"),
                F.col("cum_n").alias("nl"),
                (F.col("n_all") - F.col("cum_n")).alias("nr"),
            )
        ).alias("b")
    )
    out = totals.join(best, "feature", "left")
    return out.select(
        "feature",
        (-F.col("b.neg_x")).alias("threshold"),
        F.coalesce(F.col("b.nl"), F.lit(0)).cast("long").alias("n_left"),
        F.coalesce(F.col("b.nr"), F.col("n_all")).cast("long").alias("n_right"),
        F.col("b.gain").alias("gain"),
    )
