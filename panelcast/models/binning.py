"""Quantile bin edges and binning of model features.

Edges are approximate quantiles from one aggregation pass over the training rows
(one mergeable sketch per feature), so their cost does not depend on how rows
are spread. A value ``x`` falls in bin ``b`` when ``edge[b-1] < x <= edge[b]``;
the last bin (numbered as the edge count) holds values above the largest edge.
Binning uses MLlib's Bucketizer (a binary search in the JVM) on the negated
value, which turns its left-closed buckets into these right-closed bins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.stats import quote

MAX_BINS = 255
# percentile_approx accuracy: rank error about 1/accuracy of the row count.
EDGE_ACCURACY = 2000
#: Features whose values are sketched side by side.
TOGETHER = 3


def quantile_edges(
    df: DataFrame, features: Sequence[str], max_bins: int = MAX_BINS, accuracy: int = EDGE_ACCURACY
) -> list[list[float]]:
    """Ascending, de-duplicated finite edges per feature at quantiles k/max_bins, k = 1..max_bins-1."""
    qs = ", ".join(repr(k / max_bins) for k in range(1, max_bins))
    # A row is read once for a few features together, and each such group of sketches is merged in a task of its own.
    groups = [[f"CAST({quote(f)} AS DOUBLE)" for f in features[i : i + TOGETHER]] for i in range(0, len(features), TOGETHER)]
    values = ", ".join(f"{k}, {', '.join(g + ['CAST(NULL AS DOUBLE)'] * (TOGETHER - len(g)))}" for k, g in enumerate(groups))
    names = [f"v{i}" for i in range(TOGETHER)]
    stacked = df.selectExpr(f"stack({len(groups)}, {values}) AS (part, {', '.join(names)})")
    sketches = [F.expr(f"percentile_approx({v}, array({qs}), {accuracy})").alias(v) for v in names]
    found = {r["part"]: r for r in stacked.groupBy("part").agg(*sketches).collect()}
    out = []
    for i in range(len(features)):
        edges = found[i // TOGETHER][f"v{i % TOGETHER}"] if found else None
        out.append(sorted({float(v) for v in edges or [] if v is not None and math.isfinite(v)}))
    return out


def edges_frame(spark, features: Sequence[str], edges: Sequence[Sequence[float]]) -> DataFrame:
    """``(feature, bin_index, upper_edge)`` rows for a set of edges."""
    rows = [(f, i, float(e)) for f, es in zip(features, edges) for i, e in enumerate(es)]
    return spark.createDataFrame(rows, "feature string, bin_index int, upper_edge double")


def add_bins(df: DataFrame, features: Sequence[str], edges: Sequence[Sequence[float]], prefix: str = "_b") -> DataFrame:
    """Add an int bin column ``<prefix><i>`` per feature (right-closed bins, see module doc)."""
    neg_cols, splits, outs = [], [], []
    for i, (f, es) in enumerate(zip(features, edges)):
        neg_cols.append(f"_neg{i}")
        splits.append([-math.inf, *[-e for e in reversed(es)], math.inf])
        outs.append(f"_bk{i}")
    negated = df.withColumns({f"_neg{i}": -F.col(f).cast("double") for i, f in enumerate(features)})
    bucketed = Bucketizer(splitsArray=splits, inputCols=neg_cols, outputCols=outs, handleInvalid="keep").transform(
        negated
    )
    bins = {f"{prefix}{i}": (F.lit(len(es)) - F.col(f"_bk{i}")).cast("int") for i, es in enumerate(edges)}
    return bucketed.withColumns(bins).drop(*neg_cols, *outs)
