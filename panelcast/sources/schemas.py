"""Explicit schemas of the collection tables and the canonical reading schema.

Readers never infer types: an inference pass costs a full extra scan at scale
and guesses differently from file to file.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven measures of a reading, in canonical order.
MEASURES = [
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
]

TARGET = "pm2_5"
SITE = "site_id"
DISTRICT = "district"
TIME = "ts"


def _doubles(names):
    return [T.StructField(n, T.DoubleType(), True) for n in names]


# First dialect: day text and hour text, as the main collection stores them.
RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType(), True),
        T.StructField("district", T.StringType(), True),
        T.StructField("date_text", T.StringType(), True),
        T.StructField("time_text", T.StringType(), True),
        *_doubles(MEASURES),
        T.StructField("aqi", T.StringType(), True),
        T.StructField("collected_at", T.TimestampNTZType(), True),
    ]
)

# Second provider's column names mapped to the canonical names.
FEED_RENAMES = {
    "temperature_celsius": "temperature",
    "humidity_percentage": "humidity",
    "windspeed_kmh": "wind_speed",
    "precipitation_millimeters": "precipitation",
    "atmosphericpressure_millibars": "pressure",
    "pm10_ugm3": "pm10",
    "no2_ugm3": "no2",
    "so2_ugm3": "so2",
    "co_ugm3": "co",
    "o3_ugm3": "o3",
    "pm2_5_ugm3": "pm2_5",
    "aqi_index_level": "aqi",
}

# Second dialect: one full timestamp text per row.
RAW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType(), True),
        T.StructField("district", T.StringType(), True),
        T.StructField("obs_time", T.StringType(), True),
        *_doubles(list(FEED_RENAMES)[:11]),
        T.StructField("aqi_index_level", T.StringType(), True),
        T.StructField("collected_at", T.TimestampNTZType(), True),
    ]
)

# Parsed readings: one row per parsable raw row, canonical names.
PARSED_COLUMNS = ["site_id", "district", "ts", *MEASURES, "aqi", "collected_at"]

# Curated readings: one row per (site_id, ts).
CURATED_COLUMNS = ["site_id", "ts", "district", *MEASURES, "aqi", "collected_at"]

MODEL_SPECS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("n_trees", T.IntegerType(), True),
        T.StructField("learning_rate", T.DoubleType(), True),
        T.StructField("max_depth", T.IntegerType(), True),
        T.StructField("seed", T.LongType(), True),
        T.StructField("l2", T.DoubleType(), True),
        T.StructField("min_rows_per_leaf", T.IntegerType(), True),
    ]
)

# Header names of the comma-separated files the first provider delivers,
# mapped to canonical names (the two unnamed extras keep their names).
CSV_HEADER_TO_CANONICAL = {
    "site_id": "site_id",
    "District": "district",
    "Date (D-M-YYYY)": "date_text",
    "Time (Hour of a day)": "time_text",
    "Temperature (Celsius)": "temperature",
    "Humidity (%)": "humidity",
    "Wind Speed (KM/H)": "wind_speed",
    "Precipitation (Millimeters)": "precipitation",
    "Atmospheric Pressure (Millibars)": "pressure",
    "PM10 (ug/m3)": "pm10",
    "NO2 (ug/m3)": "no2",
    "SO2 (ug/m3)": "so2",
    "CO (ug/m3)": "co",
    "O3 (ug/m3)": "o3",
    "PM2.5 (ug/m3)": "pm2_5",
    "AQI (Index/Level)": "aqi",
    "collected_at": "collected_at",
}

# The same for the second header dialect of such files.
SECOND_CSV_HEADER_TO_CANONICAL = {
    "District": "district",
    "Date(D_M_YYYY)": "date_text",
    "Time(Hour_of_a_day)": "time_text",
    "Temperature(Celsius)": "temperature",
    "Humidity(Percentage)": "humidity",
    "WindSpeed(KM/H)": "wind_speed",
    "Precipitation(Millimeters)": "precipitation",
    "AtmosphericPressure(Millibars)": "pressure",
    "PM10(ug/m3)": "pm10",
    "NO2(ug/m3)": "no2",
    "SO2(ug/m3)": "so2",
    "CO(ug/m3)": "co",
    "O3(ug/m3)": "o3",
    "PM2_5(ug/m3)": "pm2_5",
    "AQI(Index/Level)": "aqi",
}
