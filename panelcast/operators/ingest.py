"""Parse raw rows of either dialect into canonical readings, with a quarantine.

Parsing is a narrow (map-only) step: no shuffle, so it runs at scan speed and
each output partition matches an input split. Rows whose time text does not
parse are never dropped silently; they go to the quarantine with their raw
values and a reason, and ``parsed + quarantined = input`` holds exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.timeparts import (
    compose_timestamp,
    day_start,
    hour_from_text,
    timestamp_from_text,
)
from panelcast.sources.schemas import FEED_RENAMES, PARSED_COLUMNS, RAW_READINGS_SCHEMA

QUARANTINE_COLUMNS = ["site_id", "date_text", "time_text", "collected_at", "reason"]


def with_parse_result(raw: DataFrame) -> DataFrame:
    """Raw first-dialect rows plus ``ts`` and ``reason`` (null when the row parses).

    ``reason`` is ``date``, ``hour`` or ``both`` for the part(s) that fail.
    """
    day = F.col("_day")
    hour = F.col("_hour")
    return (
        raw.withColumns({"_day": day_start("date_text"), "_hour": hour_from_text("time_text")})
        .withColumns(
            {
                "ts": compose_timestamp(day, hour),
                "reason": F.when(day.isNull() & hour.isNull(), F.lit("both"))
                .when(day.isNull(), F.lit("date"))
                .when(hour.isNull(), F.lit("hour")),
            }
        )
        .drop("_day", "_hour")
    )


def parsed_readings(raw: DataFrame) -> DataFrame:
    """Rows whose day and hour both parse, in the canonical reading schema.

    Only such rows have a time, so each text is parsed for the time alone and not for a reason.
    """
    time = compose_timestamp(day_start("date_text"), hour_from_text("time_text"))
    return raw.withColumn("ts", time).where(F.col("ts").isNotNull()).select(PARSED_COLUMNS)


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Rows that fail to parse, with every raw column kept and the failure reason."""
    raw_cols = [f.name for f in RAW_READINGS_SCHEMA.fields]
    return with_parse_result(raw).where(F.col("ts").isNull()).select(*raw_cols, "reason")


def feed_with_parse_result(raw_feed: DataFrame) -> DataFrame:
    """Second-dialect rows renamed to canonical names, plus ``ts`` and ``reason``."""
    ts = timestamp_from_text("obs_time")
    return normalize_columns(raw_feed, FEED_RENAMES).withColumns(
        {"ts": ts, "reason": F.when(ts.isNull(), F.lit("obs_time"))}
    )


def parsed_feed(raw_feed: DataFrame) -> DataFrame:
    return feed_with_parse_result(raw_feed).where(F.col("reason").isNull()).select(PARSED_COLUMNS)


def quarantined_feed(raw_feed: DataFrame) -> DataFrame:
    """Second-dialect rows whose timestamp text fails, raw columns kept, plus the reason."""
    raw_cols = raw_feed.columns
    reason = F.when(timestamp_from_text("obs_time").isNull(), F.lit("obs_time"))
    return raw_feed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*raw_cols, "reason")


def normalize_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by a dialect mapping; names not in the mapping are kept."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping every row (no deduplication)."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def stack_sources(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack parsed readings of several sources by column name, tagging each row's source.

    A plain ``unionByName``: no deduplication, no shuffle.
    """
    return union_all([df.select(F.lit(name).alias("source"), *PARSED_COLUMNS) for name, df in frames.items()])
