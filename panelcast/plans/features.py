"""Feature jobs: the complete, encoded, split feature table and its encoders.

The feature table is the one input that every model trains and scores on:
curated site-hour rows with lags, dropped where anything is missing, plus
calendar and cyclical terms, the alphabetical district code and the
chronological split. The complete rows are stored once, by site and in time order and with
their position in the series, because the dictionary fit and every pass over the table read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.encoding import (
    ALPHABETICAL,
    FREQUENCY,
    encode,
    fit_dictionary,
    with_indicators,
)
from panelcast.operators.panel import (
    add_calendar,
    add_cyclical,
    add_split,
    lagged_complete,
    numbered,
    split_by_position,
    with_series_size,
)
from panelcast.plans.common import SCORE, curated
from panelcast.plans.curation import COMPLETE_SQL, CURATED_SQL, LAG_COLUMNS
from panelcast.session import checkpoint_dir, new_run_dir
from panelcast.sources.schemas import CURATED_COLUMNS, MEASURES
from panelcast.sources.series_store import store_series

FEATURE_TABLE_COLUMNS = [
    "site_id",
    "ts",
    "district",
    *MEASURES,
    "aqi",
    *LAG_COLUMNS,
    "day_of_week",
    "is_weekend",
    "hour",
    "hour_sin",
    "hour_cos",
    "day_of_week_sin",
    "day_of_week_cos",
    "district_code",
    "split",
]

# Numeric model features shared by every encoding, in model order.
BASE_FEATURES = [
    "temperature",
    "humidity",
    "wind_speed",
    "pressure",
    "pm10",
    "no2",
    "so2",
    "co",
    "o3",
    "is_weekend",
    "lag_1",
    "lag_6",
    "lag_24",
    "hour_sin",
    "hour_cos",
    "day_of_week_sin",
    "day_of_week_cos",
]
# The district as a plain number is the last model feature of the label encoding.
CODE_FEATURE = "district_code"
LABEL_FEATURES = [*BASE_FEATURES, CODE_FEATURE]

# Columns of the exploratory correlation, in report order.
EXPLORATORY_COLUMNS = [
    "district_code",
    "temperature",
    "humidity",
    "wind_speed",
    "precipitation",
    "pressure",
    "pm10",
    "no2",
    "so2",
    "co",
    "o3",
    "pm2_5",
    "day_of_week",
    "is_weekend",
    "hour",
    "lag_1",
    "lag_6",
    "lag_24",
]


@dataclass
class FeatureSet:
    """The feature table with the dictionaries fitted on its complete rows."""

    table: DataFrame
    alphabetical: DataFrame
    frequency: DataFrame
    n_categories: int


def complete_rows(curated_rows: DataFrame) -> DataFrame:
    """Lagged complete rows with their ``position``, stored so that later stages need no exchange for their series."""
    path = f"{new_run_dir(curated_rows.sparkSession, 'series')}/complete"
    return store_series(curated_rows, path, lambda series: numbered(lagged_complete(series)))


def calendar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with calendar terms and split, for jobs that pass over them once; nothing is stored."""
    return add_split(add_calendar(lagged_complete(curated(spark, data_dir))))


def build_feature_set(spark: SparkSession, curated_rows: DataFrame, train_fraction: float = 0.7) -> FeatureSet:
    checkpoint_dir(spark)
    complete = complete_rows(curated_rows)
    alphabetical = fit_dictionary(complete, "district", ALPHABETICAL)
    frequency = fit_dictionary(complete, "district", FREQUENCY)
    coded = encode(complete, alphabetical, "district", "district_code")
    # With stored positions only the series' sizes are missing, so no pass over the table sorts its rows again.
    split = split_by_position(with_series_size(coded, sizes_of=complete), train_fraction)
    table = add_cyclical(add_calendar(split)).select(FEATURE_TABLE_COLUMNS)
    return FeatureSet(table, alphabetical, frequency, alphabetical.count())


def write_feature_table(features: FeatureSet, path: str) -> DataFrame:
    """Write the feature table (and its dictionaries beside it) and read the table back."""
    spark = features.table.sparkSession
    features.table.write.mode("errorifexists").parquet(f"{path}/rows")
    features.alphabetical.write.mode("errorifexists").parquet(f"{path}/dictionary_alphabetical")
    features.frequency.write.mode("errorifexists").parquet(f"{path}/dictionary_frequency")
    return spark.read.parquet(f"{path}/rows")


def stored_feature_set(curated_rows: DataFrame, write_to: str | None = None) -> FeatureSet:
    """Feature set of curated readings; its table is written and re-read when a path is given."""
    fs = build_feature_set(curated_rows.sparkSession, curated_rows)
    if write_to:
        fs.table = write_feature_table(fs, write_to)
    return fs


def feature_set(spark: SparkSession, data_dir: str, write_to: str | None = None) -> FeatureSet:
    """Feature set of the collection in ``data_dir``."""
    return stored_feature_set(curated(spark, data_dir), write_to)


def with_frequency_code(fs: FeatureSet, name: str = "district_freq_code") -> DataFrame:
    return encode(fs.table, fs.frequency, "district", name)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the raw collection, write it, and return it."""
    return feature_set(spark, data_dir, write_to=f"{new_run_dir(spark, 'feature-table')}/features").table


def label_encode_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    complete = lagged_complete(curated(spark, data_dir))
    return fit_dictionary(complete, "district", ALPHABETICAL).select("district", "code", "n_rows")


def label_encode_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    complete = lagged_complete(curated(spark, data_dir))
    return fit_dictionary(complete, "district", FREQUENCY).select("district", "code", "n_rows")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact one-hot form: indicator count K and the position of the set indicator."""
    complete = complete_rows(curated(spark, data_dir))
    dictionary = fit_dictionary(complete, "district", ALPHABETICAL)
    k = dictionary.count()
    coded = encode(complete, dictionary, "district", "one_hot_index")
    return coded.select("site_id", "ts", "district", F.lit(k).cast("int").alias("one_hot_size"), "one_hot_index")


def attach_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete reading with the 0/1 indicators of all districts, ``district_<value>`` by name.

    ``operators.encoding.indicator_columns`` makes any of them a column of its own.
    """
    complete = complete_rows(curated(spark, data_dir))
    dictionary = fit_dictionary(complete, "district", ALPHABETICAL)
    return with_indicators(complete, dictionary).select(*CURATED_COLUMNS, *LAG_COLUMNS, "indicators")


def encode_new_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts of the later period encoded with the training dictionaries."""
    complete = complete_rows(curated(spark, data_dir))
    alphabetical = fit_dictionary(complete, "district", ALPHABETICAL)
    frequency = fit_dictionary(complete, "district", FREQUENCY)
    k = alphabetical.count()
    new = (
        curated(spark, data_dir, SCORE)
        .where(F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    )
    alpha = encode(new, alphabetical, "district", "_alpha")
    both = encode(alpha, frequency, "district", "_freq")
    seen = F.col("_alpha").isNotNull()
    return both.select(
        "district",
        seen.alias("seen"),
        F.coalesce(F.col("_alpha"), F.lit(k)).cast("int").alias("alpha_code"),
        F.coalesce(F.col("_freq"), F.lit(k)).cast("int").alias("freq_code"),
        F.when(seen, F.col("_alpha")).cast("int").alias("one_hot_index"),
        "n_rows",
    )


def feature_matrix_rows(fs: FeatureSet) -> DataFrame:
    """Label and the ordered list of label-encoding features, per feature-table row."""
    coded = with_frequency_code(fs, "_freq_code")
    feats = [F.col(c).cast("double") for c in BASE_FEATURES] + [F.col("_freq_code").cast("double")]
    return coded.select("site_id", "ts", "split", F.col("pm2_5").alias("label"), F.array(*feats).alias("features"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_matrix_rows(feature_set(spark, data_dir))


# DuckDB statements stating what the jobs above return.
_COUNTS = f"SELECT district, count(*) AS n_rows FROM ({COMPLETE_SQL}) GROUP BY district"
ALPHABETICAL_DICTIONARY_SQL = (
    "SELECT district, CAST(row_number() OVER (ORDER BY district) - 1 AS INTEGER) AS code, n_rows "
    f"FROM ({_COUNTS})"
)
FREQUENCY_DICTIONARY_SQL = (
    "SELECT district, CAST(row_number() OVER (ORDER BY n_rows DESC, district) - 1 AS INTEGER) AS code, n_rows "
    f"FROM ({_COUNTS})"
)
ONE_HOT_SQL = (
    "SELECT c.site_id, c.ts, c.district, CAST((SELECT count(*) FROM d) AS INTEGER) AS one_hot_size, "
    f"d.code AS one_hot_index FROM ({COMPLETE_SQL}) c JOIN d USING (district)"
)
ONE_HOT_SQL = f"WITH d AS ({ALPHABETICAL_DICTIONARY_SQL}) " + ONE_HOT_SQL
FEATURE_TABLE_SQL = (
    f"WITH d AS ({ALPHABETICAL_DICTIONARY_SQL}), "
    f"c AS (SELECT x.*, d.code AS district_code, CAST(isodow(x.ts) - 1 AS INTEGER) AS day_of_week, "
    "CAST(hour(x.ts) AS INTEGER) AS hour FROM "
    f"({COMPLETE_SQL}) x JOIN d USING (district)), "
    "s AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts) AS position, "
    "count(*) OVER (PARTITION BY site_id) AS n_site_rows FROM c) "
    "SELECT site_id, ts, district, " + ", ".join(MEASURES) + ", aqi, lag_1, lag_6, lag_24, day_of_week, "
    "CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END AS is_weekend, hour, "
    "sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos, "
    "sin(2 * pi() * day_of_week / 7) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7) AS day_of_week_cos, "
    "district_code, CASE WHEN position <= floor(n_site_rows * CAST(0.7 AS DOUBLE)) THEN 'train' ELSE 'test' END "
    "AS split FROM s"
)
FEATURE_MATRIX_SQL = (
    f"WITH f AS ({FEATURE_TABLE_SQL}), q AS ({FREQUENCY_DICTIONARY_SQL}) "
    "SELECT site_id, ts, split, pm2_5 AS label, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in BASE_FEATURES)
    + ", CAST(q.code AS DOUBLE)] AS features FROM f JOIN q USING (district)"
)
_NEW_COUNTS = (
    CURATED_SQL.replace("FROM air_readings", "FROM score_readings")
)
ENCODE_NEW_DISTRICTS_SQL = (
    f"WITH a AS ({ALPHABETICAL_DICTIONARY_SQL}), q AS ({FREQUENCY_DICTIONARY_SQL}), "
    f"n AS (SELECT district, count(*) AS n_rows FROM ({_NEW_COUNTS}) WHERE district IS NOT NULL GROUP BY district) "
    "SELECT n.district, a.code IS NOT NULL AS seen, CAST(coalesce(a.code, (SELECT count(*) FROM a)) AS INTEGER) "
    "AS alpha_code, CAST(coalesce(q.code, (SELECT count(*) FROM a)) AS INTEGER) AS freq_code, "
    "a.code AS one_hot_index, n.n_rows FROM n LEFT JOIN a USING (district) LEFT JOIN q USING (district)"
)
