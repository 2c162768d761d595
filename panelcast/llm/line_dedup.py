"""Remove passages that repeat an earlier document's lines, by windows of three lines.

Every three consecutive non-blank lines are hashed. Where a window repeats anywhere in the
corpus, its first occurrence (smallest document id, then position) stays and the lines of
later ones go. Overlapping windows merge, so a longer passage goes as a whole. A line that
an earlier document holds goes even where it also belongs to the first occurrence of
another window.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table, stored

WINDOW_LINES = 3


def _lines(text: str | None) -> list[tuple[int, str]]:
    """(index, trimmed line) of the non-blank lines."""
    return [(i, s) for i, line in enumerate((text or "").split("\n")) if (s := line.strip())]


def window_hashes(text: str | None) -> list[bytes]:
    """A 128-bit hash of each window of consecutive non-blank lines, in order."""
    lines = [hashlib.blake2b(s.encode(), digest_size=16).digest() for _, s in _lines(text)]
    return [
        hashlib.blake2b(b"".join(lines[i : i + WINDOW_LINES]), digest_size=16).digest()
        for i in range(len(lines) - WINDOW_LINES + 1)
    ]


def without_lines(text: str | None, gone: list[int] | None) -> str | None:
    """``text`` without the non-blank lines at the given places among the non-blank ones."""
    if text is None or gone is None:
        return text
    where = _lines(text)
    drop = {where[i][0] for i in gone}
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``text_key``, ``gone``): places of the non-blank lines to remove from a document.

    All lines of windows that occur first in an earlier document go. Of windows that repeat
    within their first document, lines that also belong to a first occurrence stay. So every
    line is left in the earliest document that holds it. Only documents that lose lines are listed.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").select(
        "doc_id", "text_key", F.posexplode(F.udf(window_hashes, "array<binary>", useArrow=True)("text")).alias("at", "window")
    )
    rows = stored(rows, "line-windows")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key", "at")
    firsts = rows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    here = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & F.col("text_key").eqNullSafe(F.col("first.text_key"))
    covered = F.sequence(F.col("at"), F.col("at") + WINDOW_LINES - 1)
    return (
        rows.join(firsts, "window")
        .select(
            "doc_id", "text_key", here.alias("here"), (F.col("at") == F.col("first.at")).alias("same"), covered.alias("covered")
        )
        .groupBy("doc_id", "text_key")
        .agg(
            F.flatten(F.collect_set(F.when(~F.col("here"), F.col("covered")))).alias("earlier"),
            F.flatten(F.collect_set(F.when(F.col("here") & ~F.col("same"), F.col("covered")))).alias("again"),
            F.flatten(F.collect_set(F.when(F.col("here") & F.col("same"), F.col("covered")))).alias("first"),
        )
        .select("doc_id", "text_key", F.array_union("earlier", F.array_except("again", "first")).alias("gone"))
        .where(F.size("gone") > 0)
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed and the number of ``removed_lines`` at the end.

    All rows stay, also those whose text becomes empty; ``n_chars``, where there is one, is
    renewed for changed texts. Null texts and texts of fewer than three non-blank lines stay
    as they are. Rows that repeat both ``doc_id`` and ``text`` keep or lose the same lines. A
    null ``doc_id`` comes after all others.
    """
    gone = repeated_lines(docs).select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"), "gone")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    joined = rows.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("gone_key")), "left")
    hit = F.col("gone").isNotNull()
    # Only texts that change are sent to Python.
    changing = F.when(hit, F.col("row.text"))
    joined = joined.withColumn("left", F.udf(without_lines, "string", useArrow=True)(changing, "gone"))
    renewed = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return joined.select(
        *[
            (F.when(hit, renewed[c]).otherwise(F.col(f"row.{c}")) if c in renewed else F.col(f"row.`{c}`")).alias(c)
            for c in docs.columns
            if c != "removed_lines"
        ],
        F.when(hit, F.size("gone")).otherwise(0).alias("removed_lines"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without repeated passages."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))
