"""Score documents for toxicity and point to the sentences at fault.

Labels exist for documents only. A sentence's score is a logistic function of the distinct
words in it, a document's score is the noisy-or of its sentences (toxic unless every sentence is
clean), and the word weights are fitted so that the documents' scores match their labels.
"""

from __future__ import annotations

import functools
import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table

THRESHOLD = 0.7
#: Labelled documents of each label that the model is fitted on, and the longest text among them.
FIT_DOCS = 3_000
FIT_CHARS = 20_000
#: Word parts the model keeps, by how clearly they tell the labels apart.
MODEL_PARTS = 6_000
#: Standard errors by which a part's share among toxic documents must differ from the rest. Settled
#: by cross-validation within the documents that labels may be learnt from.
CERTAINTY = 2.5
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")


def sentences(text: str | None) -> list[tuple[int, int]]:
    """(start, end) of the sentences of a text."""
    return [m.span() for m in _SENTENCE.finditer(text or "")]


@functools.lru_cache(50_000)
def word_parts(word: str) -> tuple[str, ...]:
    """What the model sees of a word: the word itself and the beginnings of longer words."""
    word = word.lower()
    return (word, *[f"{word[:n]}-" for n in range(3, min(len(word), 9))])


class ToxicityModel:
    """Weights of word parts and the sentence bias."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias, self._words = weights, bias, {}

    def __getstate__(self):
        return {"weights": self.weights, "bias": self.bias, "_words": {}}

    def _weight(self, word: str) -> float:
        known = self._words.get(word)
        if known is None:
            if len(self._words) > 200_000:
                self._words.clear()
            known = self._words[word] = sum(self.weights.get(p, 0.0) for p in word_parts(word))
        return known

    def sentence_score(self, sentence: str) -> float:
        z = self.bias + sum(map(self._weight, {*_WORD.findall(sentence)}))
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))

    def score(self, text: str | None) -> float:
        """Noisy-or of the sentences; 0 for a text without any."""
        clean = 0.0
        for sentence in _SENTENCE.findall(text or ""):
            z = self.bias + sum(map(self._weight, {*_WORD.findall(sentence)}))
            clean -= np.log1p(np.exp(min(z, 40.0)))
        return float(-np.expm1(clean))

    def locate(self, text: str | None, least: float = 0.5) -> list[tuple[int, int, float]]:
        """(start, end, score) of the sentences that score at least ``least``."""
        spans = [(a, b, float(self.sentence_score(text[a:b]))) for a, b in sentences(text)]
        return [s for s in spans if s[2] >= least]


def _telling_parts(texts: list[str], labels: np.ndarray) -> list[str]:
    """Parts found in several documents whose share among toxic ones differs most surely from the rest."""
    seen = [Counter(), Counter()]
    for text, label in zip(texts, labels, strict=True):
        seen[int(label)].update({p for w in set(_WORD.findall(text)) for p in word_parts(w)})
    total = np.array([max(1, (labels == 0).sum()), max(1, (labels == 1).sum())])
    names = [p for p in seen[0].keys() | seen[1].keys() if seen[0][p] + seen[1][p] >= 4]
    counts = np.array([[seen[0][p], seen[1][p]] for p in names], float).reshape(-1, 2)
    share = (counts + 0.5) / (total + 1)
    sure = np.abs(np.log(share[:, 1] / share[:, 0])) / np.sqrt((1 / (counts + 0.5)).sum(axis=1))
    return [names[i] for i in np.lexsort((names, -sure))[:MODEL_PARTS] if sure[i] >= CERTAINTY]


def fit_model(texts: list[str], labels: list[int], toxic_share: float, steps: int = 400) -> ToxicityModel:
    """Fit word weights by gradient descent on the noisy-or likelihood of the document labels.

    ``toxic_share`` is the share of toxic documents in the whole labelled collection; the
    sample's two classes are weighted to match it. Without texts of both labels nothing tells
    toxic from clean, and every score is close to 0.
    """
    y = np.array(labels, float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel({}, -30.0)
    parts = _telling_parts(texts, y)
    column = {p: i for i, p in enumerate(parts)}
    doc, row, col, n = [], [], [], 0
    bare = np.zeros(len(texts))  # sentences without any kept part score alike, so they are counted only
    for d, text in enumerate(texts):
        for sentence in _SENTENCE.findall(text):
            kept = [column[p] for w in sorted({*_WORD.findall(sentence)}) for p in word_parts(w) if p in column]
            if kept:
                doc.append(d)
                row += [n] * len(kept)
                col += kept
                n += 1
            else:
                bare[d] += 1
    doc, row, col = np.array(doc, int), np.array(row, int), np.array(col, int)
    importance = np.where(y == 1, toxic_share / y.mean(), (1 - toxic_share) / (1 - y.mean())) / len(y)
    theta, bias = np.zeros(len(parts)), -5.0
    mean, square = np.zeros(len(parts) + 1), np.zeros(len(parts) + 1)
    for step in range(1, steps + 1):
        z = np.clip(bias + np.bincount(row, theta[col], n), -30, 30)
        base = np.clip(bias, -30, 30)
        clean = np.bincount(doc, np.log1p(np.exp(z)), len(y)) + bare * np.log1p(np.exp(base))
        toxic = np.maximum(-np.expm1(-clean), 1e-9)
        pull = importance * (1 - y / toxic)
        p, p0 = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-base))
        error = pull[doc] * p
        slope = np.append(np.bincount(col, error[row], len(parts)) + 2e-5 * theta, error.sum() + (pull * bare).sum() * p0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        theta, bias = theta - move[:-1], bias - move[-1]
    return ToxicityModel({p: float(w) for p, w in zip(parts, theta, strict=True) if abs(w) > 1e-4}, float(bias))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``docs`` joined to ``labels`` (``doc_id``, ``toxic``).

    Of each label, the FIT_DOCS documents with the smallest hash of their id are taken, of
    those with texts of at most FIT_CHARS characters. Null labels are left out; of several
    labels for one document the largest counts.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["n"] for r in marked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    order = F.xxhash64(F.col("doc_id").cast("string"))
    short = docs.where(F.length("text") <= FIT_CHARS).select("doc_id", "text")
    sample = []
    for label in (0, 1):
        chosen = marked.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(FIT_DOCS)
        sample += short.join(F.broadcast(chosen), "doc_id").select("text", "toxic").limit(FIT_DOCS).collect()
    sample.sort()
    return fit_model([r["text"] for r in sample], [r["toxic"] for r in sample], share)


def toxicity_score(text, model: ToxicityModel) -> F.Column:
    return F.udf(model.score, "double", useArrow=True)(text)


def toxic_sentences(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``start``, ``end``, ``score`` of every sentence that scores at least ``least``."""
    kind = "array<struct<start:int,end:int,score:double>>"
    located = F.udf(functools.partial(model.locate, least=least), kind, useArrow=True)("text")
    return docs.select("doc_id", F.inline(located))


def held_out(doc_id) -> F.Column:
    """Documents whose labels are never learnt from: a third, by the id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_collection(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    return train(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document and whether it passes the threshold.

    Null and empty texts score 0. Rows that repeat an id are scored each by their own text.
    """
    docs = read_table(spark, data_dir, "documents")
    model = train_on_collection(spark, docs, data_dir)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
