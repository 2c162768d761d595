"""Shared building steps of the jobs: raw tables to parsed and curated readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.curate import latest_versions
from panelcast.operators.ingest import parsed_feed, parsed_readings
from panelcast.sources.schemas import CURATED_COLUMNS
from panelcast.sources.tables import read_feed, read_readings, table_path

READINGS = "air_readings"
FEED = "feed_readings"
SCORE = "score_readings"
MODEL_SPECS = "model_specs"


def raw_readings(spark: SparkSession, data_dir: str, table: str = READINGS) -> DataFrame:
    return read_readings(spark, table_path(data_dir, table))


def parsed(spark: SparkSession, data_dir: str, table: str = READINGS) -> DataFrame:
    """Parsed readings of a first-dialect table (repeats kept)."""
    return parsed_readings(raw_readings(spark, data_dir, table))


def parsed_feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_feed(read_feed(spark, table_path(data_dir, FEED)))


def curated(
    spark: SparkSession, data_dir: str, table: str = READINGS, columns: Sequence[str] = CURATED_COLUMNS
) -> DataFrame:
    """Curated readings: one row per site and hour, latest fetched version; only ``columns`` are read."""
    return latest_versions(parsed(spark, data_dir, table), columns)
