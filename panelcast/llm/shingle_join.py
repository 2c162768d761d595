"""Link documents whose sets of word shingles are nearly equal, by an exact set-similarity join.

Similar sets differ in few shingles. Every set is dealt by hash into a few more parts than that, so
two similar sets have some parts that are identical, and an index over whole parts finds every link.
A part holds several shingles, which unrelated texts hardly ever share all. So the index needs
no knowledge of how common shingles are, and its matches grow with the similar texts, not with the pairs.

The sets that share a part are not compared with each other but with one of them, its leader. What
a set and its leader do not share is all that later comparisons need: two sets differ in what
exactly one of them has different from the leader. So the answers of a set follow from those
of a highly similar one, and sets that their leaders have connected are not compared at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.tables import read_table, stored

SHINGLE_WORDS = 4
#: Smallest similarity of linked sets in percent.
MIN_PERCENT = 85
#: Sets have one more part to spare for this many shingles in which similar ones may differ.
SPARE_STEP = 8
#: Sets of a group that are compared at once; larger groups are split.
BLOCK = 2048
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _class_starts() -> np.ndarray:
    """Smallest size of every size class; similar sets lie in the same class or in neighbouring ones."""
    starts = [1, 2]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, 100 * (starts[-1] - 1) // MIN_PERCENT + 1))
    return np.array(starts)


_STARTS = _class_starts()


def shingle_set(text: str | None, words_each: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; of all its words if they are fewer."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - words_each + 1)
    hashes = np.ones(count, np.uint64)
    for k in range(min(words_each, len(words))):
        hashes = hashes * _MULTIPLIER + codes[k : k + count]
    return np.unique(hashes)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def part_hashes(shingles: np.ndarray, size_class: int) -> np.ndarray:
    """Hashes of a set's parts, one of which every similar set has too.

    That holds for two sets of ``size_class``, and for one of them and one of the class above.
    Parts of fewer than two shingles tell little. They are left out while the set has fewer of them than
    similar sets have identical parts; otherwise every two of them count as one part.
    """
    largest = int(_STARTS[size_class + 1]) - 1
    differing = (largest + 100 * largest // MIN_PERCENT) * (100 - MIN_PERCENT) // (100 + MIN_PERCENT)
    if not differing:
        return np.empty(0, np.uint64)
    identical = 2 + differing // SPARE_STEP
    count = differing + identical
    mixed = _mixed(shingles)
    part = (mixed % np.uint64(count)).astype(np.int64)
    sums = np.zeros(count, np.uint64)
    np.add.at(sums, part, mixed)
    hashes = _mixed(sums + _mixed(np.arange(count, dtype=np.uint64) + np.uint64(size_class << 32)))
    small = np.bincount(part, minlength=count) < 2
    if small.sum() < identical:
        return hashes[~small]
    a, b = np.triu_indices(int(small.sum()), 1)
    return np.concatenate([hashes[~small], _mixed(hashes[small][a] * _MULTIPLIER + hashes[small][b])])


def _longs(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def shingle_sets(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key``, ``size``, ``key``, ``parts`` and ``larger`` of every row of ``docs``.

    ``key`` is a hash of the whole set (null for none). ``parts`` are to be matched with sets of the
    same size class or the one above, ``larger`` with those of the class below.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            sizes, keys, parts, larger = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words_each)
                size_class = int(np.searchsorted(_STARTS, len(shingles), "right")) - 1
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None)
                parts.append(part_hashes(shingles, size_class) if size_class >= 0 else shingles)
                larger.append(part_hashes(shingles, size_class - 1) if size_class > 0 else shingles[:0])
            columns = [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*columns, _longs(parts), _longs(larger)], names=["doc_id", "text_key", "size", "key", "parts", "larger"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, f"doc_id {id_type}, text_key long, size long, key long, parts array<long>, larger array<long>"
    )


def leaders(sets: DataFrame) -> DataFrame:
    """(``key``, ``leader``): sets that can be linked have a leader in common; leaders lead themselves."""
    known = sets.where("key IS NOT NULL")
    smaller = known.select("key", F.explode("parts").alias("part"), F.lit(True).alias("smaller"))
    larger = known.select("key", F.explode("larger").alias("part"), F.lit(False).alias("smaller"))
    sharing = Window.partitionBy("part")
    return (
        smaller.union(larger)
        .withColumns(
            {
                "leader": F.min("key").over(sharing),
                "last": F.max("key").over(sharing),
                # Sets that are all of the class above share parts of their own class too.
                "needed": F.max("smaller").over(sharing),
            }
        )
        .where("needed AND leader < last")
        .select("key", "leader")
        .distinct()
    )


def _relate(words_each: int):
    """Task that reads texts by group, the leader's first, and yields each set's difference from the leader's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, lead, last = None, None, None
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("leader", "part", "key")), batch["text"], strict=True)
            out: list[tuple] = []
            for leader, part, key, text in rows:
                if (leader, part, key) == last:
                    continue
                last = leader, part, key
                own = shingle_set(text.as_py(), words_each)
                if (leader, part) != group:
                    group, lead = (leader, part), own
                    if part:
                        continue
                differs = np.setxor1d(lead, own, assume_unique=True)
                common = (len(lead) + len(own) - len(differs)) // 2
                near = 100 * common >= MIN_PERCENT * (len(lead) + len(own) - common)
                out.append((leader, key, len(own), near, differs))
            leader, key, size, near, differs = zip(*out, strict=True) if out else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(leader, pa.int64()),
                    pa.array(key, pa.int64()),
                    pa.array(size, pa.int64()),
                    pa.array(near, pa.bool_()),
                    _longs(list(differs)),
                ],
                names=["leader", "key", "size", "near", "differs"],
            )

    return run


def relations(docs: DataFrame, sets: DataFrame, led: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """Every set with its leaders: ``leader``, ``key``, ``size``, whether they are ``near``, and how they differ."""
    wanted = sets.join(led, "key", "left_semi").groupBy("key").agg(
        F.min_by(F.struct("doc_id", "text_key"), "text_key").alias("row")
    )
    wanted = stored(wanted.select("key", F.col("row.doc_id").alias("id"), F.col("row.text_key").alias("text_key")), "compared-sets")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    # Rows that repeat both id and text give the same set again; it is related once.
    texts = rows.join(wanted, (rows["text_key"] == wanted["text_key"]) & rows["doc_id"].eqNullSafe(wanted["id"])).select("key", "text")
    # Members of a large group are dealt into parts, each of which gets the leader's text as well.
    parts = led.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    leads = F.col("key") == F.col("leader")
    own = F.array(F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    dealt = led.join(parts, "leader").select(
        "leader", "key", F.explode(F.when(leads, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own)).alias("part")
    )
    return (
        dealt.join(texts, "key")
        .repartition("leader", "part")
        .sortWithinPartitions("leader", "part", F.col("key") != F.col("leader"), "key")
        .select("leader", "part", "key", "text")
        .mapInArrow(_relate(words_each), "leader long, key long, size long, near boolean, differs array<long>")
    )


def _links(side: np.ndarray, component: np.ndarray, size: np.ndarray, differs: pa.ListArray) -> set[tuple[int, int]]:
    """Pairs of components that similar sets of one group connect."""
    total = np.diff(differs.offsets.to_numpy())
    row = np.repeat(np.arange(len(size)), total)
    _, element, holding = np.unique(differs.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = holding[element] > 1
    row, (_, element) = row[shared], np.unique(element[shared], return_inverse=True)
    order = np.argsort(element, kind="stable")
    ends = np.cumsum(np.bincount(element))
    holders = np.split(row[order], ends[:-1]) if len(ends) else []
    starts = np.searchsorted(row, np.arange(len(size) + 1))
    found = set()
    for x in range(len(size)):
        other = (component != component[x]) & ((side == 0) | (side != side[x]))
        other[: x + 1] = False
        if not other.any():
            continue
        mine = [holders[e] for e in element[starts[x] : starts[x + 1]]]
        both = np.bincount(np.concatenate(mine), minlength=len(size)) if mine else np.zeros(len(size), np.int64)
        common = (size[x] + size - (total[x] + total - 2 * both)) // 2
        near = other & (100 * common >= MIN_PERCENT * (size[x] + size - common))
        found.update((int(component[x]), int(c)) for c in np.unique(component[near]))
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that reads rows sorted by group and yields connected components; holds one group or a batch."""

    def links(held: pa.Table) -> Iterator[pa.RecordBatch]:
        group = held["group"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
        found = set()
        for at, end in zip(cuts, cuts[1:], strict=False):
            part = held.slice(at, end - at).combine_chunks()
            columns = [part[c].to_numpy() for c in ("side", "component", "size")]
            found |= _links(*columns, pa.concat_arrays(part["differs"].chunks))
        a, b = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        group = held["group"].to_numpy()
        done = int(np.flatnonzero(group != group[-1])[-1]) + 1 if group[0] != group[-1] else 0
        if done:
            yield from links(held.slice(0, done))
            held = held.slice(done)
    if held is not None:
        yield from links(held)


def remaining_links(related: DataFrame, components: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between ``components`` that no leader has connected."""
    named = components.select(F.col("node").alias("key"), "component")
    members = related.join(named, "key", "left").withColumn("component", F.coalesce("component", "key"))
    apart = members.groupBy("leader").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    return (
        members.join(apart.where("low < high"), "leader")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("leader", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
            F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
            "component",
            "size",
            "differs",
        )
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(_compare, "a long, b long")
        .distinct()
    )


def similar_documents(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``size``, ``component_id``.

    ``size`` counts the text's distinct word shingles, with A-Z lower-cased. Documents are
    linked when they share at least ``MIN_PERCENT`` percent of all shingles that either has;
    ``component_id`` is the smallest ``doc_id`` that links lead to. A text of fewer words is
    one shingle. Null, empty and blank texts have none and are linked with nothing. Repeated
    rows are linked. A null ``doc_id`` is never the smallest, unless there is no other. An empty
    table gives no rows.
    """
    sets = stored(shingle_sets(docs, words_each), "shingle-sets")
    led = stored(leaders(sets), "set-leaders")
    related = stored(relations(docs, sets, led, words_each), "set-relations")
    near = stored(connected_components(related.where("near").select(F.col("leader").alias("a"), F.col("key").alias("b"))), "near-sets")
    joined = connected_components(remaining_links(related, near)).select(
        F.col("node").alias("component"), F.col("component").alias("whole")
    )
    least = sets.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("least"))
    named = (
        least.join(near.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
        .join(joined, "component", "left")
        .withColumn("whole", F.coalesce("whole", "component"))
    )
    named = stored(named.select("key", "least", "whole"), "named-sets")
    names = named.groupBy("whole").agg(F.min("least").alias("component_id"))
    return (
        sets.join(named.join(names, "whole").select("key", "component_id"), "key", "left")
        .select("doc_id", "size", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    )


def document_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and group of similar texts of every document."""
    found = similar_documents(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id")
