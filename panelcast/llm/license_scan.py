"""Recognise known licences by the digest of a canonical text.

Texts that differ only in case, punctuation, white space, copyright lines or equivalent
spellings have one canonical form, so a licence is found by one hash join. Whole documents
and their single lines are looked up, since a licence often stands as one line in a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.license_texts import all_texts
from panelcast.llm.tables import read_table

#: Spellings that mean the same, after case and punctuation are gone: variant, standard form.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("copyright owner", "copyright holder"),
    ("version 2 0", "version 2"),
    ("v 2 0", "version 2"),
    ("https", "http"),
)
#: Words after "copyright" where a line of running text happens to begin with it.
_RUNNING = "notice|and|are|disclaimer|doctrine|holder|if|interest|law|licen[sc]e|of|on|or|owner|permission|resulting|statement|the|treaty"
COPYRIGHT_LINE = rf"(?im)^[ \t/*#;-]*(?:copyright(?![a-z]|[ \t]+(?:{_RUNNING})s?(?:hip)?\b)|\(c\)(?![ \t]+(?:the|you|under)\b)|©|all rights reserved)[^\n]*$"


def standard_spelling(plain) -> F.Column:
    for variant, standard in EQUIVALENT_SPELLINGS:
        plain = F.replace(plain, F.lit(variant), F.lit(standard))
    return plain


def canonical_lines(text) -> F.Column:
    """The canonical non-empty lines of a text; copyright lines are left out."""
    plain = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, ""))
    plain = standard_spelling(F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " "))
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def text_digest(lines) -> F.Column:
    """Digest of canonical lines as one text, wherever its line breaks were."""
    # A line break may have parted the words of a variant.
    return F.sha2(standard_spelling(F.array_join(lines, " ")), 256)


def known_digests(spark: SparkSession, texts=None) -> DataFrame:
    """(``license``, ``digest``) of each known text, one row per digest."""
    known = spark.createDataFrame(list(texts or all_texts()), "license string, text string")
    return known.groupBy(text_digest(canonical_lines(F.col("text"))).alias("digest")).agg(F.min("license").alias("license"))


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``line``, ``license``, ``digest`` for every known text found in ``docs``.

    ``line`` is 0 where the whole document is the licence, else the place of the line among
    the document's canonical lines, from 1; a document of one line is reported as a whole.
    Null, empty and unlicensed texts give no rows; repeated rows are each reported. ``known``
    joins by digest, so it may be of any size.
    """
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines")).where(F.size("lines") > 0)
    single = F.when(F.size("lines") > 1, F.transform("lines", lambda line: F.sha2(line, 256)))
    digests = F.concat(F.array(text_digest(F.col("lines"))), F.coalesce(single, F.array().cast("array<string>")))
    return (
        lines.select("doc_id", F.posexplode(digests).alias("line", "digest"))
        .join(known, "digest")
        .select("doc_id", "line", "license", "digest")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences in every document."""
    return find_licenses(read_table(spark, data_dir, "documents"), known_digests(spark))
