"""Counts, means and centred products of many columns per group, in one pass over the rows.

Each task condenses its rows with numpy into one record per group: the row count, the means,
the sums of products of deviations from these means, the smallest and the largest values. Two
records of a group merge into one without a loss of precision, however large the means are, so
groups can be merged further into any larger ones.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks get this module's code by value, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Records that a task holds before it merges those of equal groups.
HELD_RECORDS = 20_000


@dataclass
class Moments:
    """One record per group; ``products`` holds the columns' products row by row."""

    n: np.ndarray
    means: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_rows(cls, values: np.ndarray) -> Moments:
        width = values.shape[1]
        return cls(np.ones(len(values)), values, np.zeros((len(values), width * width)), values, values)

    def merged(self, starts: np.ndarray) -> Moments:
        """Records merged from each start to the next."""
        sizes = np.diff([*starts, len(self.n)])
        n = np.add.reduceat(self.n, starts)
        # Infinite values leave NaN in their own columns only.
        with np.errstate(invalid="ignore"):
            means = np.add.reduceat(self.means * self.n[:, None], starts) / n[:, None]
            off = self.means - np.repeat(means, sizes, axis=0)
            width = off.shape[1]
            products = np.empty((len(starts), width * width))
            for i in range(width):
                own = slice(i * width, (i + 1) * width)
                products[:, own] = np.add.reduceat(self.products[:, own] + off * (off[:, i] * self.n)[:, None], starts)
        return Moments(n, means, products, np.minimum.reduceat(self.low, starts), np.maximum.reduceat(self.high, starts))

    @classmethod
    def joined(cls, parts: Sequence[Moments]) -> Moments:
        return cls(*(np.concatenate([getattr(p, name) for p in parts]) for name in cls.__dataclass_fields__))


def _merge_groups(groups: pa.Array, moments: Moments) -> tuple[pa.Array, Moments]:
    codes = groups.dictionary_encode("encode")
    place = codes.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(place, kind="stable")
    found, starts = np.unique(place[order], return_index=True)
    sorted_moments = Moments(*(getattr(moments, name)[order] for name in Moments.__dataclass_fields__))
    return codes.dictionary.take(pa.array(found)), sorted_moments.merged(starts)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1])
    return pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(matrix).ravel()))


def _matrix(lists: pa.Array, rows: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


_RECORD = ["n", "means", "products", "low", "high"]


def _condense(rows: bool):
    """Task that yields one record per group of its rows, or of the records of other tasks."""

    def read(batch: pa.RecordBatch) -> Moments:
        if rows:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]
            return Moments.of_rows(np.column_stack(columns).astype(np.float64))
        return Moments(
            batch.column(1).to_numpy(zero_copy_only=False), *(_matrix(c, batch.num_rows) for c in batch.columns[2:])
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.Array, Moments]] = []

        def together() -> tuple[pa.Array, Moments]:
            return _merge_groups(pa.concat_arrays([g for g, _ in held]), Moments.joined([m for _, m in held]))

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(_merge_groups(batch.column(0), read(batch)))
            if len(held) > 1 and sum(len(g) for g, _ in held) > HELD_RECORDS:
                groups, moments = together()
                held = [(groups, moments)]
                if rows and len(groups) > HELD_RECORDS // 2:
                    # The next step merges records of one group from several tasks anyway.
                    yield _batch(groups, moments)
                    held = []
        if held:
            yield _batch(*together())

    return run


def _batch(groups: pa.Array, m: Moments) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [groups, pa.array(m.n), *(_lists(x) for x in (m.means, m.products, m.low, m.high))], names=["group", *_RECORD]
    )


def comoments(df: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """One record per value of ``group``: ``n``, ``means``, ``products``, ``low`` and ``high`` of ``columns``.

    Columns must hold no nulls. ``products`` lists the sums of products of deviations for every
    ordered pair of columns, row by row.
    """
    kind = df.schema[group].dataType.simpleString()
    schema = f"group {kind}, n double, means array<double>, products array<double>, low array<double>, high array<double>"
    values = df.select(F.col(group).alias("group"), *[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    partial = values.mapInArrow(_condense(rows=True), schema)
    return partial.repartition("group").mapInArrow(_condense(rows=False), schema)


def with_group_value(moments: DataFrame, value: str) -> DataFrame:
    """Records with one more first column, which is ``value`` in all rows of a group."""
    width = F.size("means") + 1
    own = F.array(F.col(value).cast("double"))

    def product(place) -> F.Column:
        row, column = F.floor(place / width).cast("int"), place % width
        inner = F.get("products", (row - 1) * (width - 1) + column - 1)
        return F.when((row > 0) & (column > 0), inner).otherwise(0.0)

    widened = moments.withColumn("products", F.transform(F.sequence(F.lit(0), width * width - 1), product))
    return widened.select("group", "n", *[
        F.concat(own, name).alias(name) if name != "products" else F.col(name) for name in _RECORD[1:]
    ])


def overall(moments: DataFrame) -> DataFrame:
    """The records of all groups merged into one, ``group`` null; no row if there are none."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in moments.schema.fields)
    one = moments.withColumn("group", F.lit(None).cast(moments.schema["group"].dataType))
    # Every task merges its own groups first, so few records meet in the last one.
    return one.mapInArrow(_condense(rows=False), schema).repartition(1).mapInArrow(_condense(rows=False), schema)


def correlations(moments: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(``group``, ``feature_a``, ``feature_b``, ``n``, ``corr``) of column pairs from their records.

    Null where a column is constant or holds an infinite value, or with fewer than two rows;
    a column's correlation with itself is exactly 1 otherwise.
    """
    at = {c: i for i, c in enumerate(columns)}
    listed = F.array(
        *[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.lit(at[a]).alias("i"), F.lit(at[b]).alias("j"))
          for a, b in pairs]
    )
    long = moments.withColumn("pair", F.explode(listed)).select("*", "pair.*")

    def item(array: str, place) -> F.Column:
        return F.element_at(array, place + 1)

    def varies(place) -> F.Column:
        low, high = item("low", place), item("high", place)
        return (low > float("-inf")) & (high < float("inf")) & (low < high)

    i, j, width = F.col("i"), F.col("j"), len(columns)
    product = item("products", i * width + j)
    raw = F.try_divide(product, F.sqrt(item("products", i * width + i)) * F.sqrt(item("products", j * width + j)))
    value = F.when(i == j, 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    usable = (F.col("n") >= 2) & varies(i) & varies(j)
    return long.select(
        "group", "feature_a", "feature_b", F.col("n").cast("long").alias("n"), F.when(usable, value).alias("corr")
    )
