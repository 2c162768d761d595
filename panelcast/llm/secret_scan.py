"""Find leaked credentials in every version of every document, scanning each text once.

A ledger on shared storage records which texts (by SHA-256) were scanned with which
rule versions, and what was found. A run scans only the (text, rule version) pairs that
the ledger lacks, then joins the findings back to every path that holds the text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.tables import read_table
from panelcast.session import new_run_dir


class Rule(NamedTuple):
    """``least``: smallest length of the secret part (``group``); shorter matches are dropped."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


_KEY_END = r"-----END [A-Z ]{0,40}PRIVATE KEY-----"
#: What may stand between the lines of a key: white space, also as escapes, and signs of quoting or comments.
_KEY_GAP = r"""(?:[\s>#*|"',;]|\\++[nrt]?+|[+/]++(?=\s))*+"""
_KEY_CHAR = "[A-Za-z0-9+/=]"
#: A private key from its first line to its END line. Without one, to the end of its base64 lines.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    rf"(?:{_KEY_GAP}(?:Proc-Type|DEK-Info):\x20*+[\w,-]++)*+"
    rf"(?:(?:{_KEY_GAP}{_KEY_CHAR}++)*+{_KEY_GAP}{_KEY_END}"
    rf"|(?:{_KEY_GAP}{_KEY_CHAR}{{16,}}+)++"
    rf"""(?:{_KEY_GAP}(?:{_KEY_CHAR}{{4}}){{1,3}}+(?=[\x20\t\r"',;]*+(?:[\n\\]|\Z)))?+)?+"""
)

RULES = (
    Rule(
        "assign",
        1,
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]+", 0, 24),
    Rule("private_key", 2, PRIVATE_KEY),
    Rule("web_token", 1, r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")

FINDINGS = T.ArrayType(
    T.StructType(
        [
            T.StructField("start", T.IntegerType()),
            T.StructField("order", T.IntegerType()),
            T.StructField("kind", T.StringType()),
            T.StructField("end", T.IntegerType()),
        ]
    )
)
LEDGER = T.StructType(
    [
        T.StructField("digest", T.StringType()),
        T.StructField("rules", T.ArrayType(T.StringType())),
        T.StructField("findings", FINDINGS),
    ]
)


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, str, int]]:
    """(start, rule position, kind, end) of each match, in code points, leftmost first."""
    found = []
    for order, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text, re.ASCII):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append((m.start(), order, rule.kind, m.end()))
    return sorted(found)


def _scanner(rules: tuple[Rule, ...]):
    by_key = {r.key: (i, r) for i, r in enumerate(rules)}

    def scan(text: str, missing: list[str]) -> list[tuple[int, int, str, int]]:
        wanted = [by_key[k] for k in missing]
        found = find_secrets(text, tuple(r for _, r in wanted))
        return [(start, wanted[i][0], kind, end) for start, i, kind, end in found]

    return F.udf(scan, FINDINGS, useArrow=True)


def _read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger_dir)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(LEDGER).parquet(ledger_dir)
    return spark.createDataFrame([], LEDGER)


def update_ledger(texts: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger lacks of ``texts`` (``text``, ``digest``) and append the findings.

    Copies of a text collapse before the shuffle, so a text with very many copies costs one
    scan. A run that dies leaves the ledger as it was; a repeated pair does no harm.
    """
    spark = texts.sparkSession
    ledger = _read_ledger(spark, ledger_dir)
    known = ledger.groupBy("digest").agg(F.flatten(F.collect_set("rules")).alias("known"))
    every = F.array(*[F.lit(r.key) for r in rules])
    (
        texts.groupBy("digest")
        .agg(F.first("text").alias("text"))
        .join(known, "digest", "left")
        .withColumn("missing", F.array_except(every, F.coalesce("known", F.array().cast("array<string>"))))
        .where(F.size("missing") > 0)
        .select("digest", F.col("missing").alias("rules"), _scanner(rules)("text", "missing").alias("findings"))
        .write.mode("append")
        .parquet(ledger_dir)
    )


def with_findings(rows: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Join the ledger's findings of the current rules to every row by its ``digest``."""
    current = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.key)])
    found = (
        _read_ledger(rows.sparkSession, ledger_dir)
        # What a former version of a rule found no longer counts.
        .withColumn("findings", F.filter("findings", lambda x: F.array_contains("rules", current[x["kind"]])))
        .where(F.size("findings") > 0)
        .groupBy("digest")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings"))
    )
    return rows.join(found, "digest", "left").withColumn(
        "findings", F.coalesce("findings", F.array().cast(FINDINGS))
    )


def with_digest(docs: DataFrame) -> DataFrame:
    """``docs`` with null texts made empty and the SHA-256 of the text as ``digest``."""
    return docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("digest", F.sha2("text", 256))


def scan_history(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its ``findings``.

    Null texts count as empty; empty texts have no findings. Repeated rows each get the
    findings of their text. Other columns are ignored. An empty table gives no rows.
    """
    hashed = with_digest(docs.select("doc_id", "text"))
    update_ledger(hashed, ledger_dir, rules)
    return with_findings(hashed.select("doc_id", "digest"), ledger_dir, rules)


def spans_text(findings) -> F.Column:
    """kind:start:end of each finding, comma-joined in order."""
    return F.array_join(
        F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per base kind, all spans and a digest of the base spans."""
    found = scan_history(read_table(spark, data_dir, "documents"), new_run_dir(spark, "secret-ledger"))
    base = F.filter("findings", lambda x: x["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k) for k in BASE_KINDS],
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text("findings").alias("spans"),
    )


def mask_secrets(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every found secret replaced by ``[kind]``; all rows and columns stay.

    ``n_chars``, where there is one, is renewed for the changed texts. Null texts stay null.
    """
    rows = with_digest(docs.select("text", F.struct("*").alias("row")))
    update_ledger(rows.select("digest", "text"), ledger_dir, rules)

    def mask(text: str | None, findings: list) -> str | None:
        if text is None:
            return None
        out, at = [], 0
        for x in findings:
            if x["start"] >= at:
                out += [text[at : x["start"]], f"[{x['kind']}]"]
            at = max(at, x["end"])
        return "".join([*out, text[at:]])

    found = with_findings(rows.select("row", "digest"), ledger_dir, rules)
    hit = F.size("findings") > 0
    # Only texts that change are sent to Python.
    changing = F.when(hit, F.coalesce("row.text", F.lit("")))
    masked = found.withColumn("masked", F.udf(mask, "string", useArrow=True)(changing, "findings"))
    renewed = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select(
        [
            (F.when(hit, renewed[c]).otherwise(F.col(f"row.{c}")) if c in renewed else F.col(f"row.`{c}`")).alias(c)
            for c in docs.columns
        ]
    )
