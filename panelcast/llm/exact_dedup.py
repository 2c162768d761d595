"""Group documents whose texts are equal but for white space, reading as little as possible.

Texts are compared in three steps, each only within what the step before left over: by
length, by the hash of a short prefix, and by the hash of the whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table, stored

PREFIX = 128
#: Slots of the filter that tells which texts are worth a full hash; bounds what is broadcast to 8 MB.
FILTER_SLOTS = 1 << 20


def without_space(text) -> F.Column:
    """The text without blanks, tabs, line breaks, vertical tabs and form feeds; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", "")


def _repeated_slots(rows: DataFrame) -> DataFrame:
    """Filter slots of the (length, prefix hash) pairs that several rows share."""
    lengths = rows.groupBy("length").agg(F.count("*").alias("n")).where("n > 1").select("length")
    return (
        rows.join(lengths, "length", "left_semi")
        .groupBy("length", "prefix")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .select(_slot().alias("slot"))
        .distinct()
    )


def _slot() -> F.Column:
    return F.pmod(F.xxhash64("length", "prefix"), F.lit(FILTER_SLOTS))


def exact_duplicates(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with ``keep_id``, ``group_size``, ``kept``.

    Of equal texts the one with the most code points stays, then the smallest ``doc_id``.
    ``carry`` names columns of ``docs`` to pass through. The filter can let texts through
    that have no equal (two pairs in one slot); their full hash then sorts them out, so the
    result is exact at any size. Null texts count as empty, and empty texts are equal. Rows
    that repeat a kept row's ``doc_id`` and length are kept with it. A null ``doc_id`` ranks
    last. An empty table gives no rows.
    """
    keys = docs.select(
        F.col("doc_id").alias("_id"),
        *[F.col(c).alias(f"_carry_{i}") for i, c in enumerate(carry)],
        F.length(F.coalesce("text", F.lit(""))).alias("points"),
        without_space(F.col("text")).alias("bare"),
    ).withColumns({"length": F.length("bare"), "prefix": F.xxhash64(F.substring("bare", 1, PREFIX))})
    slots = stored(_repeated_slots(keys.select("length", "prefix")), "repeated-slots")
    rows = stored(
        keys.withColumn("slot", _slot())
        .join(F.broadcast(slots.withColumn("again", F.lit(True))), "slot", "left")
        .withColumn("whole", F.when(F.col("again"), F.sha2("bare", 256)))
        .drop("bare", "slot", "again", "length", "prefix"),
        "text-hashes",
    )
    best = F.min(F.struct((-F.col("points")).alias("less"), F.col("_id").isNull().alias("none"), F.col("_id").alias("id")))
    groups = (
        rows.where("whole IS NOT NULL")
        .groupBy("whole")
        .agg(best.alias("best"), F.count("*").alias("n"))
        .where("n > 1")
    )
    # Rows that never needed a full hash join under a key of their own, so that they spread out.
    joined = rows.withColumn("whole", F.coalesce("whole", F.concat(F.lit("-"), F.xxhash64("_id").cast("string")))).join(
        groups, "whole", "left"
    )
    alone = F.col("best").isNull()
    return joined.select(
        F.col("_id").alias("doc_id"),
        F.when(alone, F.col("_id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("_id").eqNullSafe(F.col("best.id")) & (F.col("points") == -F.col("best.less")))).alias("kept"),
        *[F.col(f"_carry_{i}").alias(c) for i, c in enumerate(carry)],
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it and the SHA-256 of its text without white space."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.sha2(without_space(F.col("text")), 256).alias("text_sha256")
    )
    return exact_duplicates(docs, carry=("text_sha256",))
