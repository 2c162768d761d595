"""Find personal data by patterns, and further spans by weak supervision.

Strict patterns give the base spans, which always stay. Looser patterns propose further
candidates (a phone number without its country code, a spelled-out mail address, an IP
address in brackets, a card number with other separators). Three
labelers vote on every candidate: its format, a gazetteer of known prefixes and endings, and
the words around it. Expectation-maximisation estimates from their agreement how far each
can be trusted, and the resulting labels train the classifier that accepts candidates.
"""

from __future__ import annotations

import bisect
import itertools
import re
import zlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table, stored

KINDS = ("email", "ip", "card", "phone")
#: Candidates that the span classifier is fitted on.
FIT_SPANS = 20_000
#: Places for hashed context words in the classifier, after those for kind, length and votes.
CONTEXT_SLOTS = 512
CONTEXT_CHARS = 40

_MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[\x20-][0-9]{3}[\x20-][0-9]{4}(?![\w-])", re.ASCII)
_SPELLED_MAIL = re.compile(
    r"(?<!\S)[A-Za-z0-9._-]{1,64}\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9-]{1,63}\x20?[\[(.]\x20?(?:dot\x20?[\])]\x20?)?[A-Za-z]{2,10}"
)
_BRACKETED_IP = re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\x20?[\[(]?\.[\])]?\x20?[0-9]{1,3}){3}(?![0-9.])")
_OTHER_CARD = re.compile(r"(?<![0-9])[0-9]{4}(?:[._/][0-9]{4}){3}(?![0-9])")
_NOT_DIGIT = re.compile("[^0-9]+")

#: Words that often stand near each kind, in English, French, German and Spanish.
CONTEXT_WORDS = {
    "email": {"mail", "email", "e-mail", "contact", "write", "courriel", "correo", "kontakt"},
    "ip": {"ip", "host", "server", "address", "adresse", "login", "client"},
    "card": {"card", "visa", "mastercard", "credit", "carte", "karte", "tarjeta", "payment"},
    "phone": {"phone", "call", "tel", "mobile", "fax", "telefon", "telephone", "telefono", "contact"},
}
#: First digits of payment cards, and mail endings that are common worldwide.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
MAIL_ENDINGS = ("com", "org", "net", "edu", "gov", "de", "fr", "es", "uk", "io")


class Candidate(NamedTuple):
    """A span with its votes (1 personal, 0 not, -1 no opinion) and classifier features."""

    start: int
    order: int
    end: int
    base: bool
    votes: list[int]
    features: list[int]


CANDIDATES = "array<struct<start:int,order:int,end:int,base:boolean,votes:array<int>,features:array<int>>>"


def luhn_valid(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(double)) % 10 == 0


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        name = text[done:at]
        start = done + len(name.rstrip(_MAIL_NAME))
        host = _MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def _ips(text: str):
    for run in _DOTTED.finditer(text):
        parts, at = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = at + len(".".join(four))
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield at, end
            at = end + 1


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, position of the kind, end) of what the strict patterns find, leftmost first."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    spans += [(a, 1, b) for a, b in _ips(text)]
    for m in _CARD.finditer(text):
        if len(m[0]) >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn_valid(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _further_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    loose = [(m.start(), 3, m.end()) for m in _LOCAL_PHONE.finditer(text)]
    loose += [(m.start(), 2, m.end()) for m in _OTHER_CARD.finditer(text)]
    for m in _BRACKETED_IP.finditer(text):
        if max(map(int, re.findall("[0-9]+", m[0]))) <= 255:
            loose.append((m.start(), 1, m.end()))
    if "at" in text:
        loose += [(m.start(), 0, m.end()) for m in _SPELLED_MAIL.finditer(text)]
    starts = [start for start, _, _ in taken]
    # How far the spans up to each one reach: a further span overlaps one of them if it starts before that.
    reach = [0, *itertools.accumulate((end for _, _, end in taken), max)]
    return [s for s in loose if reach[bisect.bisect_left(starts, s[2])] <= s[0]]


def _in_gazetteer(kind: str, span: str) -> int:
    digits = _NOT_DIGIT.sub("", span)
    if kind == "email":
        return int(re.split(r"[^A-Za-z]+", span)[-1].lower() in MAIL_ENDINGS)
    if kind == "card":
        return int(digits.startswith(CARD_PREFIXES))
    if kind == "ip":
        return int(not span.startswith(("0.", "127.", "255.")))
    return int(digits[-10:-9] not in ("0", "1"))


def candidates(text: str | None) -> list[Candidate]:
    """All base and further spans of a text, with votes and features."""
    text = text or ""
    base = base_spans(text)
    found = []
    for sure, spans in ((True, base), (False, _further_spans(text, base))):
        for start, order, end in spans:
            kind = KINDS[order]
            around = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS // 2]
            words = re.findall(r"[^\W\d_]+", around.lower())
            # Without any words around there is no opinion.
            context_vote = int(bool(CONTEXT_WORDS[kind] & {*words})) if words else -1
            votes = [int(sure), _in_gazetteer(kind, text[start:end]), context_vote]
            seen = [order, 4 + min(end - start, 31), *[36 + 3 * i + v + 1 for i, v in enumerate(votes)]]
            context = {45 + zlib.crc32(w.encode()) % CONTEXT_SLOTS for w in words}
            found.append(Candidate(start, order, end, sure, votes, [*seen, *sorted(context)]))
    return sorted(found)


def label_model(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate is personal data, for each pattern of votes.

    ``patterns`` holds every pattern with its number of candidates. Expectation-maximisation
    alternates between these probabilities and each labeler's reliability in both classes.
    """
    if not patterns:
        return {}
    votes = np.array([p for p, _ in patterns])
    n = np.array([c for _, c in patterns], float)
    cast = votes >= 0
    personal = (np.where(cast, votes, 0).sum(axis=1) + 1) / (cast.sum(axis=1) + 2)
    for _ in range(rounds):
        log = []
        for share in (personal, 1 - personal):
            weight = (n * share)[:, None] * cast
            says = ((weight * votes).sum(axis=0) + 1) / (weight.sum(axis=0) + 2)
            prior = np.log((n * share).sum() + 1)
            log.append(prior + (cast * np.where(votes == 1, np.log(says), np.log(1 - says))).sum(axis=1))
        personal = 1 / (1 + np.exp(np.clip(log[1] - log[0], -30, 30)))
    return {p: float(x) for (p, _), x in zip(patterns, personal, strict=True)}


def fit_classifier(features: list[list[int]], target: list[float], steps: int = 200) -> np.ndarray:
    """Logistic weights over the features (the last one is the bias) for targets between 0 and 1."""
    size = 45 + CONTEXT_SLOTS
    weights = np.zeros(size + 1)
    if not features:
        return weights
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    col, y = np.concatenate(features).astype(int), np.array(target)
    rate = 4.0 / np.bincount(row).max()
    for _ in range(steps):
        z = np.bincount(row, weights[col], len(y)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
        weights[:-1] -= rate * (np.bincount(col, error[row], size) + 1e-4 * weights[:-1])
        weights[-1] -= rate * error.sum()
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, base) of each row of ``docs``.

    Null and empty texts have no spans. Repeated rows are scanned alike; other columns are
    ignored. The votes are counted over all candidates; the classifier is fitted on the
    FIT_SPANS candidates with the smallest hash.
    """
    found = stored(
        docs.select("doc_id", F.udf(candidates, CANDIDATES, useArrow=True)("text").alias("found")), "pii-candidates"
    )
    each = found.select("doc_id", F.inline("found"))
    counted = each.groupBy("votes").agg(F.count("*").alias("n")).collect()
    posterior = label_model(sorted((tuple(r["votes"]), r["n"]) for r in counted))
    order = F.xxhash64("doc_id", "start", "order")
    sample = each.select("votes", "features", order.alias("o")).orderBy("o", "features").limit(FIT_SPANS).collect()
    weights = fit_classifier([r["features"] for r in sample], [posterior[tuple(r["votes"])] for r in sample])

    def accept(spans: list) -> list[tuple[str, int, int, bool]]:
        return [
            (KINDS[s["order"]], s["start"], s["end"], s["base"])
            for s in spans
            if s["base"] or weights[s["features"]].sum() + weights[-1] > 0
        ]

    kind = "array<struct<kind:string,start:int,end:int,base:boolean>>"
    return found.select("doc_id", F.udf(accept, kind, useArrow=True)("found").alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per base kind, a digest of the base spans, all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def text(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(text(base), 256).alias("base_sha256"), text("spans").alias("spans")
    )
