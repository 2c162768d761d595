"""Structured Streaming jobs: ingest, feature maintenance, scoring and outage alerts as data arrives.

All jobs read newly landed Parquet files of the raw collection with an explicit
schema and process them in micro-batches through ``foreachBatch``:

* progress lives in the query's checkpoint folder, so a stopped or crashed job
  resumes with the first unprocessed file;
* every table is only ever appended to, and readers pick the latest version of each
  row. A batch that died half-way and is processed again therefore changes nothing
  that a reader sees, and nothing stored can be lost;
* nothing is dropped for arriving late: a reading ten days behind its hour is
  merged like any other.

A reading changes its own derived row (features, score) and those of the next 24
readings of its site. Just these are written again, with a mark where a row is no
longer complete.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.timeparts import calendar_columns, hours_between
from panelcast.models.boosting import BoostedTrees
from panelcast.operators.curate import KEY, merge_readings, read_curated
from panelcast.operators.ingest import parsed_readings, quarantined_readings
from panelcast.operators.panel import LAGS, add_lags, drop_incomplete, series_window
from panelcast.plans.forecast import recent_history, score_new_readings
from panelcast.session import checkpoint_dir
from panelcast.sources.schemas import RAW_READINGS_SCHEMA

FEATURE_COLUMNS = [
    "site_id", "ts", "district", "pm2_5", "lag_1", "lag_6", "lag_24", "day_of_week", "is_weekend", "hour",
]


def raw_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_READINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(
    spark: SparkSession,
    source_dir: str,
    stream_checkpoint: str,
    process: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None,
) -> StreamingQuery:
    """Hand every landed file to ``process`` in micro-batches until none are left."""
    checkpoint_dir(spark)
    return (
        raw_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", stream_checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ---- quarantine -------------------------------------------------------------------------
def _write_quarantine(batch: DataFrame, quarantine_path: str, batch_id: int) -> None:
    attempt = f"{time.time_ns():020d}"
    tagged = quarantined_readings(batch).withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(attempt)})
    tagged.write.mode("append").parquet(quarantine_path)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rows that did not parse, with the reason; of a batch that was processed again, the last attempt."""
    rows = spark.read.parquet(quarantine_path)
    last = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    cols = [f.name for f in RAW_READINGS_SCHEMA.fields] + ["reason"]
    return rows.join(last, ["batch_id", "attempt"], "left_semi").select(cols)


# ---- derived tables ---------------------------------------------------------------------
def _revise(
    readings: DataFrame, arrived: DataFrame, derive: Callable[[DataFrame], DataFrame], path: str, batch_id: int
) -> None:
    """Append the derived rows that the ``arrived`` keys change; without ``present`` where there is none.

    Only the series of sites with arrivals are read into the derivation.
    """
    series = readings.join(arrived.select("site_id").distinct(), "site_id", "left_semi")
    marked = series.select(KEY).join(arrived.withColumn("_arrived", F.lit(True)), KEY, "left")
    reach = series_window().rowsBetween(-max(LAGS), 0)
    changed = marked.withColumn("_changed", F.max("_arrived").over(reach)).where("_changed").select(KEY)
    derived = derive(series).withColumn("present", F.lit(True))
    changed.join(derived, KEY, "left").withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)


def read_revised(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a derived table: each key as the last batch that changed it left it."""
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c not in (*KEY, "batch_id")]
    latest = rows.groupBy(KEY).agg(F.max(F.struct("batch_id", *columns)).alias("_w")).where("_w.present")
    return latest.select(*KEY, *[F.col(f"_w.{c}").alias(c) for c in columns if c != "present"])


def feature_rows(curated: DataFrame) -> DataFrame:
    """Complete rows with lags and calendar terms (no split or codes)."""
    complete = drop_incomplete(add_lags(curated))
    return complete.withColumns(calendar_columns("ts"))


# ---- jobs -------------------------------------------------------------------------------
def start_ingest(
    spark: SparkSession,
    source_dir: str,
    curated_path: str,
    quarantine_path: str,
    stream_checkpoint: str,
    features_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest landed files until none are left: quarantine, merge, and optionally revise features."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        _write_quarantine(batch, quarantine_path, batch_id)
        parsed = parsed_readings(batch)
        merge_readings(parsed, curated_path)
        if features_path:
            _revise(
                read_curated(spark, curated_path),
                parsed.select(KEY).distinct(),
                lambda series: feature_rows(series).select(FEATURE_COLUMNS),
                features_path,
                batch_id,
            )

    return _run(spark, source_dir, stream_checkpoint, process, max_files_per_trigger)


def start_scoring(
    spark: SparkSession,
    source_dir: str,
    history: DataFrame,
    model: BoostedTrees,
    dictionary: DataFrame,
    work_dir: str,
    stream_checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score newly landed readings with a loaded model; history supplies each site's earlier rows.

    The model is loaded once by the caller and never retrained. Late or corrected rows
    re-score the rows whose lags they change. The scores are under ``work_dir``/scored, to
    be read with ``read_revised``.
    """
    checkpoint_dir(spark)
    curated_path = f"{work_dir}/curated"
    recent = recent_history(history).checkpoint()

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        _write_quarantine(batch, f"{work_dir}/quarantine", batch_id)
        parsed = parsed_readings(batch)
        merge_readings(parsed, curated_path)
        _revise(
            read_curated(spark, curated_path),
            parsed.select(KEY).distinct(),
            lambda series: score_new_readings(model, dictionary, recent, series),
            f"{work_dir}/scored",
            batch_id,
        )

    return _run(spark, source_dir, stream_checkpoint, process, max_files_per_trigger)


def start_outage_watch(
    spark: SparkSession,
    source_dir: str,
    latest_path: str,
    stream_checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each site's latest hour current under ``latest_path``; ``open_outages`` tells who is silent."""

    def process(batch: DataFrame, batch_id: int) -> None:
        latest = parsed_readings(batch).groupBy("site_id").agg(F.max("ts").alias("last_ts"))
        latest.write.mode("append").parquet(latest_path)

    return _run(spark, source_dir, stream_checkpoint, process, max_files_per_trigger)


def open_outages(spark: SparkSession, latest_path: str) -> DataFrame:
    """Sites whose latest reading is older than the latest of all sites, and for how many hours.

    A site that has caught up is no longer listed.
    """
    rows = spark.read.parquet(latest_path)
    silent = hours_between(F.col("last_ts"), F.col("as_of_ts")).cast("long")
    return (
        rows.groupBy("site_id")
        .agg(F.max("last_ts").alias("last_ts"))
        .withColumn("as_of_ts", rows.agg(F.max("last_ts")).scalar())
        .where("last_ts < as_of_ts")
        .withColumn("hours_silent", silent)
    )
