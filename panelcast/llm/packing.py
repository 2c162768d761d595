"""Pack tokenized documents into training sequences of fixed length with hardly any padding.

A document fills whole sequences first. For what is left of each, short combinations of
remainder lengths that fill a sequence exactly are enumerated, and non-negative least
squares against the histogram of remainders tells how often to use each. Remainders that
rounding leaves over are laid end to end and cut where a sequence is full.
"""

from __future__ import annotations

import base64
import functools
import itertools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.llm.tables import read_table, stored, tokenizer_file

SEQUENCE = 1024
END_ID = 0
#: Stands for the full sequences among the remainder lengths.
FULL = -1
#: Common remainder lengths that combinations of three are built from.
SHARED_LENGTHS = 6
#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANK = r"[\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: White space that SPLIT cannot look back through, as its regex engine runs out of stack.
LONG_BLANK_CHARS = 100_000
_LONG_BLANK = re.compile(f"(?<!{_BLANK}){_BLANK}{{{LONG_BLANK_CHARS},}}")


@functools.cache
def load_tokenizer(path: str):
    """Byte-level tokenizer of a rank file; it treats the text of special tokens as plain text."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encode(tokenizer, text: str) -> list[int]:
    """Token ids of a text. Very long white space is cut out as SPLIT would and merged on its own."""
    ids, at = [], 0
    for run in _LONG_BLANK.finditer(text) if len(text) >= LONG_BLANK_CHARS else ():
        # The last blank belongs to what follows.
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += tokenizer.encode_ordinary(text[at : run.start()])
        ids += tokenizer._encode_single_piece(text[run.start() : end])
        at = end
    return ids + tokenizer.encode_ordinary(text[at:])


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def tokenize(docs: DataFrame, rank_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Token count, checksums of the full sequences and the remaining ids of every document.

    ``task`` and the running counts ``nth_full`` (full sequences before it in its task) and
    ``nth`` (documents of equal remainder before it) give every document a place that later
    steps turn into a global one. The result must be stored before it is used twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = load_tokenizer(rank_file), TaskContext.get().partitionId()
        nth_full, nth = 0, np.zeros(sequence, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, rows = batch.slice(at, 512), []
                for text in part["text"]:
                    ids = np.array([*encode(tokenizer, text.as_py() or ""), END_ID], np.uint32)
                    full, rest = divmod(len(ids), sequence)
                    sums = [checksum(ids[i * sequence : (i + 1) * sequence]) for i in range(full)]
                    small = ids[full * sequence :].astype("<u2" if tokenizer.n_vocab <= 1 << 16 else "<u4")
                    rows.append((task, len(ids), rest, sums, small.tobytes(), nth_full, int(nth[rest])))
                    nth_full += full
                    nth[rest] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names=["doc_id", *names])

    names = ["task", "doc_tokens", "rest", "full_sums", "rest_ids", "nth_full", "nth"]
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.int64(), pa.int64()]
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(
        run,
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, task int, doc_tokens long, rest int, "
        "full_sums array<long>, rest_ids binary, nth_full long, nth long",
    )


def combinations(histogram: np.ndarray) -> list[tuple[int, ...]]:
    """Pairs of lengths that fill a sequence, and triples that hold one of the commonest lengths."""
    size = len(histogram)
    found = {(a, size - a) for a in range(1, size // 2 + 1)}
    common = [int(c) for c in np.argsort(-histogram, kind="stable")[:SHARED_LENGTHS] if histogram[c] and c]
    for c, a in itertools.product(common, range(1, size)):
        if size - a - c > 0:
            found.add(tuple(sorted((a, c, size - a - c))))
    return sorted(c for c in found if all(histogram[x] for x in c))


def repeat_counts(histogram: np.ndarray, combos: list[tuple[int, ...]], steps: int = 3000) -> np.ndarray:
    """Non-negative least squares: how often to use each combination to match the histogram."""
    if not combos:
        return np.empty(0)
    col = np.repeat(np.arange(len(combos)), [len(c) for c in combos])
    row = np.concatenate(combos)
    used = np.zeros(len(combos))
    ahead, t = used, 1.0
    # The largest column sum times the largest row sum bounds the curvature.
    bound = 3.0 * np.bincount(row).max()
    for _ in range(steps):
        miss = np.bincount(row, ahead[col], len(histogram)) - histogram
        new = np.maximum(ahead - np.bincount(col, miss[row], len(combos)) / bound, 0)
        t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, used = new + (last - 1) / t * (new - used), new
    return used


class Layout:
    """Where the nth document of each remainder length goes; a few entries per length."""

    def __init__(self, histogram: np.ndarray):
        self.size = size = len(histogram)
        left = histogram.astype(np.int64).copy()
        left[0] = 0
        slots: dict[int, list[tuple[int, int, int]]] = {n: [] for n in range(size)}
        self.sequences = 0
        combos = combinations(left)
        for combo, count in zip(combos, repeat_counts(left.astype(float), combos), strict=True):
            each = {n: combo.count(n) for n in combo}
            count = min(int(round(count)), *[left[n] // k for n, k in each.items()])
            if count <= 0:
                continue
            offset = 0
            for n in combo:
                slots[n].append((int(histogram[n] - left[n]), self.sequences, offset))
                left[n] -= count
                offset += n
            self.sequences += int(count)
        self.first = [np.array([s[0] for s in slots[n]], np.int64) for n in range(size)]
        self.slots, self.fitted = slots, histogram - left
        lengths = np.arange(size)
        self.tail = np.append(0, np.cumsum(lengths[::-1] * left[::-1]))[::-1][1:]  # longest first
        self.residual_start = self.sequences
        self.sequences += -(-int((lengths * left).sum()) // size)

    def pieces(self, length: int, nth: int) -> list[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of the pieces of the nth remainder of ``length``."""
        if nth < self.fitted[length]:
            first, sequence, offset = self.slots[length][int(np.searchsorted(self.first[length], nth, "right")) - 1]
            return [(0, length, sequence + nth - first, offset)]
        found, at = [], 0
        place = int(self.tail[length]) + (nth - int(self.fitted[length])) * length
        while at < length:
            sequence, offset = divmod(place + at, self.size)
            n = min(length - at, self.size - offset)
            found.append((at, n, self.residual_start + sequence, offset))
            at += n
        return found


def _task_places(rows: DataFrame) -> DataFrame:
    """For every task, how many documents of each remainder earlier tasks hold; at FULL, full sequences."""
    full = rows.groupBy("task").agg(F.lit(FULL).alias("rest"), F.sum(F.size("full_sums")).alias("n"))
    counts = rows.groupBy("task", "rest").agg(F.count("*").alias("n")).union(full)
    before = Window.partitionBy("rest").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # One row a task, with at most one entry for each remainder length.
    return earlier.groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("rest", "earlier"))).alias("earlier"))


def pack(docs: DataFrame, rank_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``) laid into sequences of ``sequence`` tokens.

    Per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset``. Every id, with the end id after each document, lies in exactly one piece, and
    only one sequence of all is not full. Null and empty texts have just the end id. Repeated
    rows are packed each. An empty table gives no rows.
    """
    rows = stored(tokenize(docs, rank_file, sequence), "token-rows")
    histogram = np.zeros(sequence, np.int64)
    for r in rows.groupBy("rest").agg(F.count("*").alias("n")).collect():
        histogram[r["rest"]] = r["n"]
    layout = Layout(histogram)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, pieces = [], []
            for i, r in enumerate(batch.select(columns).to_pylist()):
                full, rest = len(r["full_sums"]), r["rest"]
                for j, total in enumerate(r["full_sums"]):
                    pieces.append((j * sequence, sequence, total, r["doc_tokens"], layout.sequences + r["full_at"] + j, 0))
                if rest:
                    ids = np.frombuffer(r["rest_ids"], f"<u{len(r['rest_ids']) // rest}")
                    for start, n, at, offset in layout.pieces(rest, r["rest_at"]):
                        total = checksum(ids[start : start + n])
                        pieces.append((full * sequence + start, n, total, r["doc_tokens"], at, offset))
                source += [i] * (len(pieces) - len(source))
            if pieces:
                longs = [pa.array(c, pa.int64()) for c in zip(*pieces, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(source)), *longs], names=["doc_id", *names])

    columns = ["doc_tokens", "rest", "full_sums", "rest_ids", "full_at", "rest_at"]
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    placed = rows.join(_task_places(rows), "task").select(
        "doc_id",
        *columns[:4],
        (F.element_at("earlier", F.lit(FULL)) + F.col("nth_full")).alias("full_at"),
        (F.element_at("earlier", F.col("rest")) + F.col("nth")).alias("rest_at"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(place, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens of the 50k byte vocabulary."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_file(None, "byte_bpe_50k.tiktoken"))
