"""Curation: one current row per site and hour, latest fetched version winning.

The winner is chosen by an aggregation, not a window, so partial aggregation on
the map side collapses repeated deliveries before anything is shuffled: a key
that holds a huge group of copies costs one row of shuffle per map task.

The curated table on storage is a log of versions. A merge only appends, and a
reader picks each key's latest version. So a merge costs as much as its batch,
nothing that is stored is ever replaced or deleted, and a run that is killed and
repeated leaves the same table. ``compact_readings`` writes the current rows to a
new folder once a log holds many outdated versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.schemas import CURATED_COLUMNS

KEY = ["site_id", "ts"]
VERSION = "collected_at"
# Rows per written file (about a few hundred megabytes of readings).
MAX_ROWS_PER_FILE = 5_000_000


def latest_versions(parsed: DataFrame, columns: Sequence[str] = CURATED_COLUMNS) -> DataFrame:
    """One row per (site_id, ts): the version with the latest ``collected_at``.

    ``columns`` are the ones returned; only they, the key and the version are read. Ties on
    ``collected_at`` go to the greatest row in the order of the returned columns, a
    deterministic choice, so merging in any batch split or order, or twice, yields the
    same rows.
    """
    rest = [c for c in columns if c not in KEY and c != VERSION]
    winner = F.max(F.struct(F.col(VERSION), *[F.col(c) for c in rest])).alias("_w")
    return parsed.groupBy(*KEY).agg(winner).select([F.col(c) if c in KEY else F.col(f"_w.{c}").alias(c) for c in columns])


def _append(rows: DataFrame, table_path: str) -> None:
    rows.write.mode("append").option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(table_path)


def read_curated(spark: SparkSession, table_path: str, columns: Sequence[str] = CURATED_COLUMNS) -> DataFrame:
    """The current row of every site and hour in the curated table."""
    return latest_versions(spark.read.parquet(table_path), columns)


def merge_readings(batch: DataFrame, table_path: str) -> None:
    """Merge parsed readings into the curated table at ``table_path``, which need not exist yet.

    New keys are inserted and older versions superseded. Merging a batch again, also
    after a merge that died half-way, changes nothing that ``read_curated`` returns.
    """
    _append(latest_versions(batch), table_path)


def compact_readings(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write the current rows of ``table_path`` to the new folder ``new_path``, without outdated versions.

    Jobs go on with the new folder once this has returned. The old one stays as it is.
    """
    read_curated(spark, table_path).write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(new_path)
