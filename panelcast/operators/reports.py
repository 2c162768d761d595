"""Data-quality reports over parsed and curated readings.

Reports keyed by site-hour aggregate first with partial aggregation, so a group
of many identical deliveries collapses on the map side; reports that need
neighbouring rows use the per-site series window shared with the lag features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.timeparts import hours_between, seconds_between
from panelcast.operators.panel import LAGS, SITE, TIME, series_window
from panelcast.sources.schemas import PARSED_COLUMNS


def duplicate_deliveries(parsed: DataFrame) -> DataFrame:
    """Site-hours delivered more than once: rows, distinct versions, first and last fetch.

    Versions compare every column with null equal to null and NaN equal to NaN
    (Spark normalises NaN in grouping keys). The first aggregation groups by the
    whole row, so repeated copies collapse before the shuffle.
    """
    versions = parsed.groupBy(*PARSED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(SITE, TIME).agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_versions"),
        F.min("collected_at").alias("first_collected_at"),
        F.max("collected_at").alias("last_collected_at"),
    )
    return per_key.where(F.col("n_rows") >= 2)


def arrival_delays(parsed: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per site and observation day: rows, rows later than the threshold, largest delay."""
    delay_s = seconds_between(F.col(TIME), F.col("collected_at"))
    late = F.col("collected_at") > F.col(TIME) + F.make_dt_interval(F.lit(0), F.lit(late_after_hours))
    return parsed.groupBy(SITE, F.to_date(TIME).alias("obs_date")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.sum(late.cast("long")).cast("long").alias("n_late"),
        F.max(delay_s).cast("long").alias("max_delay_seconds"),
    )


def series_sizes(curated: DataFrame) -> DataFrame:
    return curated.groupBy(SITE).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.min(TIME).alias("first_ts"),
        F.max(TIME).alias("last_ts"),
    )


def hourly_gaps(curated: DataFrame) -> DataFrame:
    """Per site: rows, hours spanned, missing hours and the longest run of absent hours."""
    prev = F.lag(TIME, 1).over(series_window())
    steps = curated.select(SITE, TIME, (hours_between(prev, F.col(TIME)) - 1).alias("_gap"))
    per_site = steps.groupBy(SITE).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        (hours_between(F.min(TIME), F.max(TIME)) + 1).cast("long").alias("expected_hours"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap_hours"),
    )
    return per_site.select(
        SITE,
        "n_rows",
        "expected_hours",
        (F.col("expected_hours") - F.col("n_rows")).alias("n_missing_hours"),
        F.greatest(F.col("longest_gap_hours"), F.lit(0)).alias("longest_gap_hours"),
    )


def lag_reach(curated: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Per site: how many rows have a k-th earlier row, and how many reach past k hours."""
    w = series_window()
    cols = {}
    for k in lags:
        earlier = F.lag(TIME, k).over(w)
        cols[f"_def{k}"] = earlier.isNotNull().cast("long")
        cols[f"_str{k}"] = (earlier < F.col(TIME) - F.make_dt_interval(F.lit(0), F.lit(k))).cast("long")
    flagged = curated.select(SITE, TIME).withColumns(cols)
    aggs = [F.count(F.lit(1)).cast("long").alias("n_rows")]
    for k in lags:
        aggs.append(F.sum(f"_def{k}").cast("long").alias(f"n_lag{k}_defined"))
        aggs.append(F.coalesce(F.sum(f"_str{k}"), F.lit(0)).cast("long").alias(f"n_lag{k}_stretched"))
    return flagged.groupBy(SITE).agg(*aggs)


def missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows where it is null or NaN; plus ``*any*`` for rows missing anything."""

    def missing(c: str):
        x = F.col(c)
        is_num = dict(df.dtypes)[c] in ("double", "float")
        return (x.isNull() | F.isnan(x)) if is_num else x.isNull()

    flags = [missing(c).cast("long").alias(f"m{i}") for i, c in enumerate(columns)]
    any_missing = F.greatest(*[missing(c).cast("long") for c in columns]).alias("m_any")
    counts = df.select(*flags, any_missing).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        *[F.coalesce(F.sum(f"m{i}"), F.lit(0)).cast("long").alias(f"s{i}") for i in range(len(columns))],
        F.coalesce(F.sum("m_any"), F.lit(0)).cast("long").alias("s_any"),
    )
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"s{i}").alias("n_missing")) for i, c in enumerate(columns)
    ]
    structs.append(F.struct(F.lit("*any*").alias("column_name"), F.col("s_any").alias("n_missing")))
    return counts.select("n_rows", F.inline(F.array(*structs))).select("column_name", "n_missing", "n_rows")


def split_sizes(split_rows: DataFrame) -> DataFrame:
    """Per site: rows, train and test sizes, last train hour and first test hour."""
    is_train = F.col("split") == "train"
    return split_rows.groupBy(SITE).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.sum(is_train.cast("long")).cast("long").alias("n_train"),
        F.sum((~is_train).cast("long")).cast("long").alias("n_test"),
        F.max(F.when(is_train, F.col(TIME))).alias("last_train_ts"),
        F.min(F.when(~is_train, F.col(TIME))).alias("first_test_ts"),
    )

