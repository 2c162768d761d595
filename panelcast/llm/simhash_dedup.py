"""Link documents whose SimHash fingerprints differ in few bits, without comparing all pairs.

A fingerprint is embedded as the bit counts of its 32 two-bit segments. The Manhattan
distance of two embeddings never exceeds the number of differing bits, so a range join on
the embeddings finds every link. The grid of that join: the segments form six bands, and
two fingerprints within three bits have equal counts in at least three of the bands.
Candidates that share such a cell are compared by Manhattan distance, and those within
three bit by bit.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.tables import read_table, stored

MAX_BITS = 3
SHINGLE_WORDS = 3
#: Bits of each band; every one holds whole two-bit segments.
BANDS = (12, 12, 10, 10, 10, 10)
#: Fingerprints of one cell that are compared with each other at once; larger cells are split.
BLOCK = 2048
_LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles as a signed integer; zero without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - words_each + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 8192):
        shingles = (b" ".join(words[i : i + words_each]) for i in range(at, min(at + 8192, count)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """(``doc_id``, ``fp``) of every row of ``docs``."""
    simhash = F.udf(functools.partial(fingerprint, words_each=words_each), "long", useArrow=True)
    return docs.select("doc_id", simhash("text").alias("fp"))


def segment_counts(fp) -> F.Column:
    """The bit counts of all two-bit segments, each in its own two bits."""
    low = fp.bitwiseAND(F.lit(_LOW_BITS))
    high = F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(_LOW_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def segment_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of the fingerprints' embeddings, the bit counts of their two-bit segments."""

    def unary(fp: np.ndarray) -> np.ndarray:
        # Counts 0, 1, 2 as 00, 01, 11, so that they differ in as many bits as in value.
        low, high = fp & np.uint64(_LOW_BITS), fp >> np.uint64(1) & np.uint64(_LOW_BITS)
        return low | high | (low & high) << np.uint64(1)

    return np.bitwise_count(unary(a) ^ unary(b))


def _cell_masks(max_bits: int) -> list[int]:
    """For each choice of bands that may all agree, a mask over their segments."""
    starts = [sum(BANDS[:i]) for i in range(len(BANDS))]
    bands = [((1 << n) - 1) << at for at, n in zip(starts, BANDS, strict=True)]
    masks = [sum(chosen) for chosen in itertools.combinations(bands, len(BANDS) - max_bits)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def _local_links(group: np.ndarray, side: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``max_bits`` of each other, in rows sorted by group.

    Of two rows on sides 1 and 2 each is compared with the other side only; side 0 with all.
    Rows that are connected already are not linked again.
    """
    root = np.arange(len(fp))
    at, lag = np.arange(len(fp)), 0
    found_a, found_b = [], []
    while True:
        lag += 1
        at = at[at < len(fp) - lag]
        at = at[group[at] == group[at + lag]]
        if not len(at):
            break
        new = at[(root[at] != root[at + lag]) & ((side[at] == 0) | (side[at] != side[at + lag]))]
        new = new[segment_distance(fp[new], fp[new + lag]) <= max_bits]
        new = new[np.bitwise_count(fp[new] ^ fp[new + lag]) <= max_bits]
        if not len(new):
            continue
        found_a.append(new)
        found_b.append(new + lag)
        a, b = root[new], root[new + lag]
        while (a != b).any():
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
    if not found_a:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(found_a), np.concatenate(found_b)


def _compare(max_bits: int):
    """Task that reads rows sorted by group and yields links; holds one group at a time or a batch."""

    def links(held: pa.Table) -> pa.RecordBatch:
        group, side, fp = (held[c].to_numpy() for c in ("group", "side", "fp"))
        a, b = _local_links(group, side, fp.view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(fp[a]), pa.array(fp[b])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            part = pa.Table.from_batches([batch])
            held = part if held is None else pa.concat_tables([held, part]).combine_chunks()
            group = held["group"].to_numpy()
            done = int(np.searchsorted(group, group[-1]))
            if done:
                yield links(held.slice(0, done))
                held = held.slice(done)
        if held is not None:
            yield links(held)

    return run


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` within ``max_bits`` of each other.

    A cell with more than BLOCK fingerprints is dealt into blocks, and every pair of blocks is
    a group of its own, so no task holds more than two blocks of a cell.
    """
    cells = F.posexplode(F.array(*[F.lit(m) for m in _cell_masks(max_bits)])).alias("band", "mask")
    members = fps.select("fp", segment_counts(F.col("fp")).alias("counts"), cells).select(
        "fp", F.xxhash64("band", F.col("counts").bitwiseAND(F.col("mask"))).alias("cell")
    )
    shared = members.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    crowded = stored(members.join(shared, "cell"), "fingerprint-cells")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    dealt = (
        crowded.withColumns({"blocks": blocks, "own": own})
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
            F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
            "fp",
        )
    )
    return (
        dealt.repartition("group").sortWithinPartitions("group").mapInArrow(_compare(max_bits), "a long, b long").distinct()
    )


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``fp``, ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Null, empty and blank
    texts have fingerprint zero and link like any other. A null ``doc_id`` is never the
    smallest, unless there is no other. Repeated rows share a fingerprint, so they share a
    component. An empty table gives no rows.
    """
    rows = stored(with_fingerprint(docs, words_each), "fingerprints")
    fps = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    found = connected_components(fingerprint_links(fps, max_bits))
    linked = fps.join(found.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    names = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = linked.join(names, "component").select("fp", "component_id")
    return rows.join(named, "fp").select("doc_id", "fp", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
