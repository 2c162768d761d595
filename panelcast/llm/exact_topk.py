"""Exact nearest neighbours by inner product over an impact-ordered index.

Vectors are whole numbers. A block of candidates is indexed by posting segments: for each
dimension, the candidates at each quantised impact. A query adds segments to its scores in
descending order of what they contribute. It stops once the scores prove which few
candidates can still be among the best, and scores those exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.llm.tables import read_table, stored

SCALE = 256
LEVELS = 8
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 1_024


class ImpactIndex:
    """Posting segments of a block of integer vectors, for queries of either sign per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        self.step = (high - low) // LEVELS + 1
        self.origin = {1: low, -1: high}
        self.segments = {}
        for sign in (1, -1):
            levels = ((vectors - self.origin[sign]) * sign // self.step).T
            self.segments[sign] = [[np.flatnonzero(row == n) for n in range(LEVELS)] for row in levels]

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the ``k`` best; every other row is proven not to be."""
        rows = len(self.vectors)
        weight, signs = np.abs(query), np.where(query < 0, -1, 1)
        impact = (weight * self.step)[:, None] * np.arange(LEVELS)
        order = np.argsort(-impact, axis=None, kind="stable")
        open_level = np.full(len(query), LEVELS - 1)
        scores = np.zeros(rows, np.int64)
        for done, at in enumerate(order, 1):
            dim, level = divmod(int(at), LEVELS)
            gain = impact[dim, level]
            if gain:
                scores[self.segments[signs[dim]][dim][level]] += gain
            open_level[dim] = level - 1
            if gain and done % 48:
                continue
            # What any row may still gain: its dimension's next segment, and the part lost to quantising.
            slack = int((weight * ((np.maximum(open_level, 0) + 1) * self.step - 1)).sum())
            floor = np.partition(scores, rows - k)[rows - k]
            members = np.flatnonzero(scores + slack >= floor)
            if not gain or len(members) <= max(8 * k, rows // 32):
                return members
        return np.arange(rows)

    def search(self, query: np.ndarray, k: int, ids: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but ``own``, ties to the smaller id."""
        members = self.possible(query, k + 1) if len(ids) > k + 1 else np.arange(len(ids))
        members = members[ids[members] != own]
        exact = self.vectors[members] @ query
        best = np.lexsort((ids[members], -exact))[:k]
        return ids[members][best], exact[best]


def _search_block(k: int):
    def matrix(table: pa.Table) -> np.ndarray:
        return np.stack(table["vector"].to_numpy()).astype(np.int64)

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            index, ids = ImpactIndex(matrix(rows)), rows["vec_id"].to_numpy()
            for own, query in zip(queries["vec_id"].to_numpy(), matrix(queries), strict=True):
                best, scores = index.search(query, k, ids, own)
                found["query_id"].append(np.full(len(best), own))
                found["vec_id"].append(best)
                found["score"].append(scores)
        none = [np.empty(0, np.int64)]
        return pa.table({c: np.concatenate(v or none) for c, v in found.items()})

    return run


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` as floor(256 x) of each component.

    Rows without an id, and vectors that are null, empty or hold a null or non-finite
    component, are left out. Of rows that share an id the smallest vector is taken.
    """
    parts = F.col("embedding").cast("array<double>")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return (
        vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
        .select("vec_id", F.transform(parts, lambda x: F.floor(x * SCALE)).alias("vector"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def top_neighbours(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of the ``k`` best of ``rows`` for every query.

    Both tables hold ``vec_id`` and an integer ``vector``. They meet block by block, so no
    task holds more than one block of each. A query with fewer than ``k`` others gets all of
    them. Only vectors of one length are compared.
    """

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select(
            "*",
            F.size("vector").alias("dims"),
            F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other),
        )

    n_rows = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    n_queries = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    key = ["dims", "row_block", "query_block"]
    found = (
        dealt(queries, "query_block", n_queries, "row_block", n_rows)
        .groupBy(key)
        .cogroup(dealt(rows, "row_block", n_rows, "query_block", n_queries).groupBy(key))
        .applyInArrow(_search_block(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every embedding whose id is divisible by 50."""
    rows = stored(whole_vectors(read_table(spark, data_dir, "embeddings")), "whole-vectors")
    return top_neighbours(rows.where("vec_id % 50 = 0"), rows, 5)
