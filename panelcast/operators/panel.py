"""Panel operators over keyed hourly series: lags, positions, splits and checks.

A series is one ``site_id`` ordered by ``ts``. All per-series windows here use
the same partitioning (``site_id``) and ordering (``ts``), so Catalyst plans
lags, the incomplete-row drop, positions, series sizes and the split with one
exchange and one sort. A site's series holds at most one row per hour, so a
window partition is bounded by the calendar span, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.timeparts import calendar_columns, cyclical_columns, hours_between
from panelcast.operators.encoding import bounded_broadcast

SITE = "site_id"
TIME = "ts"
TARGET = "pm2_5"
LAGS = (1, 6, 24)


def series_window(key: str = SITE, order: str | Sequence[str] = TIME):
    return Window.partitionBy(key).orderBy(order)


def add_lags(
    df: DataFrame,
    lags: Sequence[int] = LAGS,
    target: str = TARGET,
    key: str = SITE,
    order: str | Sequence[str] = TIME,
) -> DataFrame:
    """``lag_k``: the target ``k`` rows earlier in the same series (rows, not hours)."""
    w = series_window(key, order)
    return df.withColumns({f"lag_{k}": F.lag(target, k).over(w) for k in lags})


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no null and no NaN in any (or the given) column; infinities stay."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def numbered(df: DataFrame, key: str = SITE, order: str = TIME) -> DataFrame:
    """1-based ``position`` in the series."""
    return df.withColumn("position", F.row_number().over(series_window(key, order)))


def add_positions(df: DataFrame, key: str = SITE, order: str = TIME) -> DataFrame:
    """1-based ``position`` in the series and the series size ``n_site_rows``."""
    return numbered(df, key, order).withColumn("n_site_rows", F.count(F.lit(1)).over(Window.partitionBy(key)))


def split_point(n: Column, fraction: float) -> Column:
    """``floor(n * fraction)`` in double arithmetic (90 rows at 0.7 give 62)."""
    return F.floor(n.cast("double") * F.lit(float(fraction)))


def take_split(df: DataFrame, name: str) -> DataFrame:
    """Rows of one split (``train`` or ``test``) of a split table."""
    return df.where(F.col("split") == F.lit(name))


def with_series_size(
    df: DataFrame, key: str = SITE, name: str = "n_site_rows", sizes_of: DataFrame | None = None
) -> DataFrame:
    """Each row with its series' row count, as an equi-join with per-series counts.

    ``add_positions`` gets the same count from the series window without a join;
    this form suits callers that have no window over the series yet. The counts
    table has one row per series; it is broadcast up to a bound and joined by shuffle
    beyond. It is counted in ``sizes_of``, if given, whose series have the same rows as those of ``df``.
    """
    counts = (df if sizes_of is None else sizes_of).groupBy(key).agg(F.count(F.lit(1)).cast("long").alias(name))
    return df.join(bounded_broadcast(counts), key, "inner")


def add_split(
    df: DataFrame, fraction: float = 0.7, key: str = SITE, order: str = TIME
) -> DataFrame:
    """Per-series chronological split: the first ``floor(n * fraction)`` rows train."""
    return split_by_position(add_positions(df, key, order), fraction)


def split_by_position(df: DataFrame, fraction: float = 0.7) -> DataFrame:
    """The same split of rows that have their ``position`` and ``n_site_rows`` already."""
    return df.withColumn(
        "split",
        F.when(F.col("position") <= split_point(F.col("n_site_rows"), fraction), F.lit("train")).otherwise(
            F.lit("test")
        ),
    )


def add_calendar(df: DataFrame, ts: str = TIME) -> DataFrame:
    return df.withColumns(calendar_columns(ts))


def add_cyclical(df: DataFrame) -> DataFrame:
    return df.withColumns(cyclical_columns("hour", "day_of_week"))


def select_series(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def sort_panel(df: DataFrame, key: str = SITE, order: str = TIME) -> DataFrame:
    return df.orderBy(F.col(key).asc_nulls_last(), F.col(order).asc_nulls_last())


def lagged_complete(curated: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Curated rows with lags, then only the rows with every column present."""
    return drop_incomplete(add_lags(curated, lags))


def fill_hours(parsed: DataFrame, lags: Sequence[int] = LAGS, target: str = TARGET) -> DataFrame:
    """An unbroken hourly series per site: the last known target is carried across gaps.

    An hour's own value is the largest target among its latest fetched rows. ``hours_carried``
    tells how old a value is, and ``lag_<k>h`` is the series exactly ``k`` hours earlier.
    """
    known = F.when(~F.isnan(target), F.col(target))
    own = parsed.groupBy(SITE, TIME).agg(F.max(F.struct("collected_at", known.alias(target)))[target].alias(target))
    own = own.where(F.col(target).isNotNull())
    until_next = F.coalesce(hours_between(F.col(TIME), F.lead(TIME).over(series_window())), F.lit(1))
    filled = (
        own.withColumn("_hours", until_next)
        .select(SITE, TIME, target, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_hours") - 1)).alias("hours_carried"))
        .withColumn(TIME, F.col(TIME) + F.make_dt_interval(F.lit(0), F.col("hours_carried").cast("int")))
    )
    return filled.withColumns({f"lag_{k}h": F.lag(target, k).over(series_window()) for k in lags})
