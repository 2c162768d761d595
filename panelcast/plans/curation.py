"""Curation and panel jobs: merged site-hour series, their shape, lags and split.

Every job here reads the raw collection from ``data_dir`` and builds its rows
with the operators; the plan for lags, the incomplete-row drop, positions and
the split shares a single exchange on ``site_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.timeparts import calendar_columns, cyclical_columns
from panelcast.operators.curate import KEY, merge_readings, read_curated
from panelcast.operators.panel import (
    LAGS,
    add_lags,
    add_positions,
    add_split,
    drop_incomplete,
    fill_hours,
    select_series,
    sort_panel,
)
from panelcast.operators.reports import (
    arrival_delays,
    duplicate_deliveries,
    hourly_gaps,
    lag_reach,
    missing_values,
    series_sizes,
    split_sizes,
)
from panelcast.plans.common import curated, parsed, raw_readings
from panelcast.plans.ingest import PARSED_READINGS_SQL
from panelcast.session import new_run_dir
from panelcast.sources.schemas import CURATED_COLUMNS, MEASURES

# What the reports on the target itself need of a reading.
PANEL_COLUMNS = ["site_id", "ts", "district", "pm2_5"]
LAG_COLUMNS = [f"lag_{k}" for k in LAGS]
# District used by the single-district extract when no other is given.
EXAMPLE_DISTRICT = "Port Velmorra"


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the parsed collection into a fresh curated table and return that table."""
    table = f"{new_run_dir(spark, 'curated')}/curated"
    merge_readings(parsed(spark, data_dir), table)
    return read_curated(spark, table)


def duplicate_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_deliveries(parsed(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_delays(parsed(spark, data_dir))


def count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null districts and distinct sites of the raw collection."""
    raw = raw_readings(spark, data_dir)
    return raw.agg(
        F.count_distinct("district").cast("long").alias("n_districts"),
        F.count_distinct("site_id").cast("long").alias("n_sites"),
    )


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_readings(spark, data_dir).where(F.col("district").isNotNull())
    return raw.groupBy("district").agg(
        F.count_distinct("site_id").cast("long").alias("n_sites"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    )


def series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_sizes(curated(spark, data_dir, columns=KEY))


def series_filter(spark: SparkSession, data_dir: str, district: str = EXAMPLE_DISTRICT) -> DataFrame:
    """Curated readings of one district, matched exactly as stored."""
    return select_series(curated(spark, data_dir), "district", district)


def panel_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_panel(curated(spark, data_dir, columns=PANEL_COLUMNS))


def daily_district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and observation day: sites reporting, readings, and PM2.5 mean and peak.

    The daily digest of the curated collection. Means and peaks use the valid
    (non-null, non-NaN) PM2.5 values only; a null district is left out.
    """
    rows = curated(spark, data_dir, columns=PANEL_COLUMNS).where(F.col("district").isNotNull())
    valid = F.when(~F.isnan("pm2_5"), F.col("pm2_5"))
    return rows.groupBy("district", F.to_date("ts").alias("obs_date")).agg(
        F.count_distinct("site_id").cast("long").alias("n_sites"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count(valid).cast("long").alias("n_valid_pm2_5"),
        F.avg(valid).alias("mean_pm2_5"),
        F.max(valid).alias("max_pm2_5"),
    )


def hourly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's PM2.5 for every hour of its span, with lags in true hours."""
    return fill_hours(parsed(spark, data_dir))


def hourly_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_gaps(curated(spark, data_dir, columns=KEY))


def lag_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag_reach(curated(spark, data_dir, columns=KEY))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_lags(curated(spark, data_dir, columns=[*KEY, "pm2_5"]))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = calendar_columns("ts")
    return curated(spark, data_dir, columns=KEY).select("site_id", "ts", *[c.alias(n) for n, c in cal.items()])


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    with_cal = curated(spark, data_dir, columns=KEY).withColumns(calendar_columns("ts"))
    return with_cal.select("site_id", "ts", *[c.alias(n) for n, c in cyclical_columns().items()])


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows with lags, keeping rows where every column holds a value."""
    return drop_incomplete(add_lags(curated(spark, data_dir)))


def drop_incomplete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_readings(spark, data_dir).select(*CURATED_COLUMNS, *LAG_COLUMNS)


def incomplete_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lagged = add_lags(curated(spark, data_dir))
    columns = [c for c in CURATED_COLUMNS if c not in ("site_id", "ts")] + LAG_COLUMNS
    return missing_values(lagged, columns)


def series_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_positions(complete_readings(spark, data_dir)).select("site_id", "ts", "position", "n_site_rows")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = add_split(complete_readings(spark, data_dir))
    return split.select("site_id", "ts", "position", F.col("n_site_rows").cast("long"), "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_sizes(add_split(complete_readings(spark, data_dir)))


# DuckDB statements stating what the jobs above return.
def curated_sql(*values: str) -> str:
    """Curated rows with these columns beside the key; of versions fetched together the greatest wins."""
    order = ", ".join(["collected_at DESC", *[f"{c} DESC NULLS LAST" for c in values if c != "collected_at"]])
    return (
        f"SELECT {', '.join([*KEY, *values])} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY site_id, ts ORDER BY {order}) AS rn FROM ({PARSED_READINGS_SQL})) WHERE rn = 1"
    )


def _lagged_sql(rows: str) -> str:
    return (
        "SELECT *, lag(pm2_5, 1) OVER w AS lag_1, lag(pm2_5, 6) OVER w AS lag_6, lag(pm2_5, 24) OVER w AS lag_24 "
        f"FROM ({rows}) WINDOW w AS (PARTITION BY site_id ORDER BY ts)"
    )


CURATED_SQL = curated_sql("district", *MEASURES, "aqi", "collected_at")
LAGGED_SQL = _lagged_sql(CURATED_SQL)
_PRESENT = " AND ".join(
    [f"{c} IS NOT NULL" for c in [*CURATED_COLUMNS, *LAG_COLUMNS]]
    + [f"NOT isnan({c})" for c in [*MEASURES, *LAG_COLUMNS]]
)
COMPLETE_SQL = f"SELECT * FROM ({LAGGED_SQL}) WHERE {_PRESENT}"
SPLIT_SQL = (
    "SELECT *, CASE WHEN position <= floor(n_site_rows * CAST(0.7 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split "
    "FROM (SELECT *, CAST(row_number() OVER (PARTITION BY site_id ORDER BY ts) AS INTEGER) AS position, "
    f"count(*) OVER (PARTITION BY site_id) AS n_site_rows FROM ({COMPLETE_SQL}))"
)

UPSERT_READINGS_SQL = CURATED_SQL
DUPLICATE_READINGS_SQL = (
    "SELECT site_id, ts, count(*) AS n_rows, count(DISTINCT (district, temperature, humidity, wind_speed, "
    "precipitation, pressure, pm10, no2, so2, co, o3, pm2_5, aqi, collected_at)) AS n_versions, "
    "min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at "
    f"FROM ({PARSED_READINGS_SQL}) GROUP BY site_id, ts HAVING count(*) >= 2"
)
LATE_ARRIVALS_SQL = (
    "SELECT site_id, CAST(ts AS DATE) AS obs_date, count(*) AS n_rows, "
    "CAST(sum(CASE WHEN collected_at > ts + INTERVAL 24 HOUR THEN 1 ELSE 0 END) AS BIGINT) AS n_late, "
    "max(CAST(trunc(epoch_us(collected_at - ts) / 1000000.0) AS BIGINT)) AS max_delay_seconds "
    f"FROM ({PARSED_READINGS_SQL}) GROUP BY site_id, CAST(ts AS DATE)"
)
COUNT_SERIES_SQL = "SELECT count(DISTINCT district) AS n_districts, count(DISTINCT site_id) AS n_sites FROM air_readings"
DISTINCT_SERIES_SQL = (
    "SELECT district, count(DISTINCT site_id) AS n_sites, count(*) AS n_rows FROM air_readings "
    "WHERE district IS NOT NULL GROUP BY district"
)
SERIES_COUNTS_SQL = (
    f"SELECT site_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM ({CURATED_SQL}) GROUP BY site_id"
)
SERIES_FILTER_SQL = f"SELECT * FROM ({CURATED_SQL}) WHERE district = 'Port Velmorra'"
DAILY_DISTRICT_SUMMARY_SQL = (
    "SELECT district, CAST(ts AS DATE) AS obs_date, count(DISTINCT site_id) AS n_sites, count(*) AS n_rows, "
    "count(pm2_5) FILTER (WHERE NOT isnan(pm2_5)) AS n_valid_pm2_5, "
    "avg(pm2_5) FILTER (WHERE NOT isnan(pm2_5)) AS mean_pm2_5, max(pm2_5) FILTER (WHERE NOT isnan(pm2_5)) AS max_pm2_5 "
    f"FROM ({curated_sql('district', 'pm2_5')}) WHERE district IS NOT NULL GROUP BY district, CAST(ts AS DATE)"
)
PANEL_SORT_SQL = f"{curated_sql('district', 'pm2_5')} ORDER BY site_id, ts"
HOURLY_GAP_SQL = (
    "SELECT site_id, count(*) AS n_rows, date_diff('hour', min(ts), max(ts)) + 1 AS expected_hours, "
    "date_diff('hour', min(ts), max(ts)) + 1 - count(*) AS n_missing_hours, "
    "greatest(coalesce(max(gap), 0), 0) AS longest_gap_hours FROM (SELECT site_id, ts, "
    "date_diff('hour', lag(ts) OVER (PARTITION BY site_id ORDER BY ts), ts) - 1 AS gap "
    f"FROM ({CURATED_SQL})) GROUP BY site_id"
)
LAG_GAP_AUDIT_SQL = (
    "SELECT site_id, count(*) AS n_rows, "
    + ", ".join(
        f"count(p{k}) AS n_lag{k}_defined, "
        f"coalesce(sum(CASE WHEN p{k} < ts - INTERVAL {k} HOUR THEN 1 ELSE 0 END), 0) AS n_lag{k}_stretched"
        for k in LAGS
    )
    + " FROM (SELECT site_id, ts, "
    + ", ".join(f"lag(ts, {k}) OVER (PARTITION BY site_id ORDER BY ts) AS p{k}" for k in LAGS)
    + f" FROM ({CURATED_SQL})) GROUP BY site_id"
)
LAG_FEATURES_SQL = _lagged_sql(curated_sql("pm2_5"))
CALENDAR_SQL = (
    "SELECT site_id, ts, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, "
    "CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend, CAST(hour(ts) AS INTEGER) AS hour "
    f"FROM ({CURATED_SQL})"
)
CYCLICAL_SQL = (
    "SELECT site_id, ts, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos, "
    "sin(2 * pi() * day_of_week / 7) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7) AS day_of_week_cos "
    f"FROM ({CALENDAR_SQL})"
)
DROP_INCOMPLETE_SQL = f"SELECT {', '.join([*CURATED_COLUMNS, *LAG_COLUMNS])} FROM ({COMPLETE_SQL})"
_MISSING_COLS = [c for c in CURATED_COLUMNS if c not in ("site_id", "ts")] + LAG_COLUMNS
_NUMERIC = set(MEASURES) | set(LAG_COLUMNS)


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _NUMERIC else f"({c} IS NULL)"


INCOMPLETE_ROWS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)}) AS n_missing, count(*) AS n_rows "
        f"FROM ({LAGGED_SQL})"
        for c in _MISSING_COLS
    ]
    + [
        "SELECT '*any*' AS column_name, count(*) FILTER (WHERE "
        + " OR ".join(_missing_sql(c) for c in _MISSING_COLS)
        + f") AS n_missing, count(*) AS n_rows FROM ({LAGGED_SQL})"
    ]
)
SERIES_ROW_NUMBER_SQL = f"SELECT site_id, ts, position, n_site_rows FROM ({SPLIT_SQL})"
CHRONOLOGICAL_SPLIT_SQL = f"SELECT site_id, ts, position, n_site_rows, split FROM ({SPLIT_SQL})"
SPLIT_SUMMARY_SQL = (
    "SELECT site_id, count(*) AS n_rows, count(*) FILTER (WHERE split = 'train') AS n_train, "
    "count(*) FILTER (WHERE split = 'test') AS n_test, max(ts) FILTER (WHERE split = 'train') AS last_train_ts, "
    f"min(ts) FILTER (WHERE split = 'test') AS first_test_ts FROM ({SPLIT_SQL}) GROUP BY site_id"
)
HOURLY_PANEL_SQL = (
    "WITH latest AS (SELECT site_id, ts, pm2_5, collected_at = max(collected_at) OVER (PARTITION BY site_id, ts) AS top "
    f"FROM ({PARSED_READINGS_SQL})), own AS (SELECT site_id, ts, max(pm2_5) AS v FROM latest "
    "WHERE top AND pm2_5 IS NOT NULL AND NOT isnan(pm2_5) GROUP BY site_id, ts), "
    "hours AS (SELECT site_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM own GROUP BY site_id), "
    "filled AS (SELECT h.site_id, h.ts, o.v AS pm2_5, date_diff('hour', o.ts, h.ts) AS hours_carried "
    "FROM hours h ASOF JOIN own o ON h.site_id = o.site_id AND h.ts >= o.ts) SELECT f.*, "
    + ", ".join(f"l{k}.pm2_5 AS lag_{k}h" for k in LAGS)
    + " FROM filled f "
    + " ".join(f"LEFT JOIN filled l{k} ON l{k}.site_id = f.site_id AND l{k}.ts = f.ts - INTERVAL {k} HOUR" for k in LAGS)
)
