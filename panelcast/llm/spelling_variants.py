"""Group spelling variants: words one edit apart, each led to the more frequent form.

Of two words one edit apart, the shorter one (or either, if they are equally long) is cut
into two halves, its chunks. One edit leaves at least one chunk whole, and the other word
then holds it as a gram at the same place or one place further. So chunks are joined with
the grams of the other words at these places, and every pair found is verified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import stored

WORD = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words with the same chunk that one task compares with the other words at a time.
BLOCK = 4096


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(``word``, ``n``) of the letter runs in all texts; only A-Z are lower-cased."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run"))
    # Spellings are counted before they are lower-cased: far fewer strings to change.
    spelled = runs.where(F.length("run") >= min_length).groupBy("run").agg(F.count("*").alias("n"))
    return (
        spelled.groupBy(F.translate("run", _UPPER, _LOWER).alias("word"))
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def _chunk(place: int, length, text) -> F.Column:
    """Key of a half of a word of ``length`` code points."""
    return F.xxhash64(F.lit(place), length, text)


def near_words(words: DataFrame) -> DataFrame:
    """(``a``, ``a_n``, ``b``, ``b_n``): every pair of ``words`` (``word``, ``n``) one edit apart, once."""
    length = F.length("word")
    half = F.floor(length / 2).cast("int")
    chunks = words.select(
        F.col("word").alias("a"),
        F.col("n").alias("a_n"),
        F.posexplode(
            F.array(
                _chunk(0, length, F.left("word", half)),
                _chunk(1, length, F.right("word", length - half)),
            )
        ).alias("place", "chunk"),
    )

    def grams(shorter: int) -> list[F.Column]:
        # After an edit the first chunk still begins the word and the second one still ends it.
        other = length - shorter
        first = F.floor(other / 2).cast("int")
        return [_chunk(0, other, F.left("word", first)), _chunk(1, other, F.right("word", other - first))]

    positional = words.select(
        F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(F.array(*grams(0), *grams(1))).alias("chunk")
    )
    # The words of a very common chunk are dealt into blocks, and the grams go to each of them.
    crowded = chunks.groupBy("chunk").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    chunks = chunks.join(crowded, "chunk", "left").withColumn("block", F.pmod(F.xxhash64("a"), blocks).cast("int"))
    positional = positional.join(crowded, "chunk", "left").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    a_length = F.length("a")
    a_half = F.floor(a_length / 2).cast("int")
    once = (a_length < F.length("b")) | (F.col("a") < F.col("b"))
    # A pair that shares both chunks is taken by the first.
    first_shared = (F.col("place") == 0) | (F.left("a", a_half) != F.left("b", a_half))
    return (
        chunks.drop("blocks")
        .join(positional.drop("blocks"), ["chunk", "block"])
        .where(once & first_shared & (F.levenshtein("a", "b", 1) == 1))
        .select("a", "a_n", "b", "b_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(``variant``, ``root``): the last word that the forms of ``forms`` (``variant``, ``root``) lead to.

    Each round doubles the steps taken. A form is at least twice as frequent as its variant,
    so no chain has more steps than a count has binary digits.
    """
    now = stored(forms, "spelling-roots")
    while True:
        further = now.select(F.col("variant").alias("root"), F.col("root").alias("next"))
        moved = stored(now.join(further, "root", "left"), "spelling-roots")
        now = moved.select("variant", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return now


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n`` of every word in ``docs`` (``text``).

    Words are runs of Latin letters with at least ``min_length`` code points that occur
    ``min_count`` times overall. A word's ``form`` is the most frequent word one inserted,
    deleted or replaced code point away (of equally frequent ones the first in code-point
    order), if it is at least twice as frequent; else it is null. ``root`` is where forms lead
    in the end: the word itself if it has no form. Repeated rows count each time. Null and
    empty texts hold no words; without words there are no rows.
    """
    words = stored(word_counts(docs, min_length, min_count), "word-counts")
    pairs = near_words(words)
    sides = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = pairs.select(F.inline(sides)).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= 2 * F.col("n")
    found = stored(
        words.join(nearest, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(found.where("form IS NOT NULL").select(F.col("word").alias("variant"), F.col("form").alias("root")))
    return found.join(roots, F.col("word") == F.col("variant"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
