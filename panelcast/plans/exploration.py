"""Exploration jobs over the feature table: correlation, summaries, profiles, baselines.

All of them are single aggregation passes over the feature table (or the
curated/raw readings); none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.comoments import comoments, overall, with_group_value
from panelcast.operators.metrics import regression_metrics as metrics_of
from panelcast.operators.ranking import global_rank
from panelcast.operators.stats import (
    approx_distinct,
    approx_quantiles,
    correlation_by_group,
    feature_summary as summary_of,
    matrix_of,
    rank_by_correlation,
    target_profile,
)
from panelcast.plans.common import curated, raw_readings
from panelcast.plans.features import EXPLORATORY_COLUMNS, FEATURE_TABLE_SQL, calendar_rows, feature_set
from panelcast.session import checkpoint_dir

TARGET = "pm2_5"
# The district's code comes first among the exploratory columns.
MEASURED_COLUMNS = EXPLORATORY_COLUMNS[1:]
DISTRICT_FEATURES = [c for c in MEASURED_COLUMNS if c != TARGET]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the eighteen exploratory columns.

    One pass condenses the readings per district. A district's code is the same in all its
    rows, so it joins the other columns when the districts are merged.
    """
    checkpoint_dir(spark)
    moments = comoments(calendar_rows(spark, data_dir), MEASURED_COLUMNS, "district").checkpoint()
    coded = global_rank(moments, [F.col("group").asc()], "code")
    return matrix_of(overall(with_group_value(coded, "code")), EXPLORATORY_COLUMNS)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory columns ranked by signed correlation with PM2.5."""
    return rank_by_correlation(correlation_matrix(spark, data_dir), TARGET)


def correlation_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_by_group(calendar_rows(spark, data_dir), "district", DISTRICT_FEATURES, TARGET)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_of(feature_set(spark, data_dir).table, EXPLORATORY_COLUMNS)


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_profile(calendar_rows(spark, data_dir), ["district", "hour"], TARGET)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    table = calendar_rows(spark, data_dir)
    return table.groupBy("district", "day_of_week", "is_weekend").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.avg(TARGET).alias("mean_pm2_5")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the persistence forecast (last reading's value) per split."""
    return metrics_of(calendar_rows(spark, data_dir), TARGET, "lag_1", by=["split"])


def regression_metrics_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_of(calendar_rows(spark, data_dir), TARGET, "lag_1", by=["site_id", "split"])


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct sites and districts, 1% relative standard error."""
    est = approx_distinct(raw_readings(spark, data_dir), {"n_sites": "site_id", "n_districts": "district"})
    return est.select(F.col("n_sites").cast("long"), F.col("n_districts").cast("long"))


def approx_target_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(curated(spark, data_dir, columns=["site_id", "ts", "district", TARGET]), "district", TARGET)


# DuckDB statements stating what the jobs above return.
def _pearson_sql(a: str, b: str) -> str:
    def varying(c):
        return f"(min({c}) < max({c}) AND min({c}) > '-inf'::DOUBLE AND max({c}) < 'inf'::DOUBLE)"

    if a == b:
        return f"CASE WHEN count(*) >= 2 AND {varying(a)} THEN 1.0 END"
    return (
        f"CASE WHEN count(*) >= 2 AND {varying(a)} AND {varying(b)} THEN "
        f"greatest(-1.0, least(1.0, covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})))) END"
    )


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_pearson_sql(a, b)} AS corr FROM f"
    for a in EXPLORATORY_COLUMNS
    for b in EXPLORATORY_COLUMNS
)
CORRELATION_MATRIX_SQL = f"WITH f AS ({FEATURE_TABLE_SQL}) " + CORRELATION_MATRIX_SQL
TARGET_CORRELATION_SQL = (
    f"WITH m AS ({CORRELATION_MATRIX_SQL}) SELECT feature_a AS feature, corr, CAST(row_number() OVER "
    "(ORDER BY corr DESC NULLS LAST, feature_a) AS INTEGER) AS rank FROM m WHERE feature_b = 'pm2_5'"
)
CORRELATION_BY_DISTRICT_SQL = f"WITH f AS ({FEATURE_TABLE_SQL}) " + " UNION ALL ".join(
    f"SELECT district, '{c}' AS feature, count(*) AS n_rows, {_pearson_sql(c, 'pm2_5')} AS corr "
    "FROM f GROUP BY district"
    for c in DISTRICT_FEATURES
)
FEATURE_SUMMARY_SQL = f"WITH f AS ({FEATURE_TABLE_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count({c}) AS n, avg({c}) AS mean, "
    f"CASE WHEN min({c}) = max({c}) THEN 0.0 ELSE stddev_pop({c}) END AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
    f"count(DISTINCT CAST({c} AS DOUBLE) + 0.0) AS n_distinct, min({c}) = max({c}) AS is_constant FROM f"
    for c in EXPLORATORY_COLUMNS
)
HOUR_OF_DAY_PROFILE_SQL = (
    f"WITH f AS ({FEATURE_TABLE_SQL}) SELECT district, hour, count(*) AS n_rows, avg(pm2_5) AS mean_pm2_5, "
    "min(pm2_5) AS min_pm2_5, max(pm2_5) AS max_pm2_5 FROM f GROUP BY district, hour"
)
WEEKDAY_PROFILE_SQL = (
    f"WITH f AS ({FEATURE_TABLE_SQL}) SELECT district, day_of_week, is_weekend, count(*) AS n_rows, "
    "avg(pm2_5) AS mean_pm2_5 FROM f GROUP BY district, day_of_week, is_weekend"
)


def _metrics_sql(by: str) -> str:
    return (
        f"WITH f AS ({FEATURE_TABLE_SQL}) SELECT {by}, count(*) AS n_rows, avg(abs(pm2_5 - lag_1)) AS mae, "
        "avg((pm2_5 - lag_1) ^ 2) AS mse, sqrt(avg((pm2_5 - lag_1) ^ 2)) AS rmse, "
        "CASE WHEN count(*) < 2 THEN NULL WHEN min(pm2_5) = max(pm2_5) THEN "
        "(CASE WHEN max(abs(pm2_5 - lag_1)) = 0 THEN 1.0 ELSE 0.0 END) "
        f"ELSE 1 - avg((pm2_5 - lag_1) ^ 2) / var_pop(pm2_5) END AS r2 FROM f GROUP BY {by}"
    )


REGRESSION_METRICS_SQL = _metrics_sql("split")
REGRESSION_METRICS_BY_SITE_SQL = _metrics_sql("site_id, split")
