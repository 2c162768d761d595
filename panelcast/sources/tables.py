"""Readers for the collection tables stored as Parquet.

All readers apply an explicit schema, so Spark prunes columns and pushes
filters into the scan and never spends a pass on type inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.schemas import MODEL_SPECS_SCHEMA, RAW_FEED_SCHEMA, RAW_READINGS_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings in the first dialect (day text plus hour text)."""
    return spark.read.schema(RAW_READINGS_SCHEMA).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings in the second provider's dialect (one timestamp text)."""
    return spark.read.schema(RAW_FEED_SCHEMA).parquet(path)


def read_model_specs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SPECS_SCHEMA).parquet(path)
