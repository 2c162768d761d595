"""Running sums and ranks over a global sort order, without a single-task window.

A window with no partition (or one hot partition) puts every row in one task.
These helpers instead range-partition the rows, compute running sums inside
each range, and add the totals of all earlier ranges, taken from a table whose
size is bounded by the number of ranges plus the number of groups. A group that
holds a third of all rows is spread over many ranges.

The range id of each row is materialised with a reliable checkpoint, so both
uses of it (local sums and range totals) see the same assignment even when the
plan is re-executed after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import checkpoint_dir, shuffle_partitions


def running_sums(
    df: DataFrame,
    order_by: Sequence[Column],
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    n_ranges: int | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same group up to this row.

    Rows are ordered by ``order_by`` within each group; ties are broken
    arbitrarily, so callers pass a total order. ``small_groups`` marks a group
    count known to be small, which lets the offsets table be broadcast.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = n_ranges or shuffle_partitions(spark)
    group_cols = list(group_cols)
    ranged = (
        df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order_by)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    inside = Window.partitionBy("_range", *group_cols).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumns({f"_local_{c}": F.sum(c).over(inside) for c in sum_cols})
    totals = ranged.groupBy("_range", *group_cols).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        *group_cols,
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    if small_groups:
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, ["_range", *group_cols], "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_local_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols],
    )


def global_rank(df: DataFrame, order_by: Sequence[Column], name: str = "code") -> DataFrame:
    """0-based position of each row in a total sort order, computed without one task."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_sums(ones, order_by, ["_one"], small_groups=True)
    return ranked.select(*df.columns, (F.col("cum__one") - 1).cast("int").alias(name))
