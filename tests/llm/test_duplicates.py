"""Exact and near duplicates and repeated lines, against plain loops over small made-up texts."""

import random
import re

import numpy as np
import xxhash

from panelcast.llm import exact_dedup, line_dedup, simhash_dedup
from panelcast.llm.components import connected_components

DOCS = "doc_id long, text string, keep_id string, n long, removed_lines int, n_chars long"


def table(spark, texts, ids=None):
    return spark.createDataFrame(
        [(i, t, "clash", 1, 9, None if t is None else len(t)) for i, t in zip(ids or range(len(texts)), texts, strict=True)], DOCS
    )


def test_exact_duplicates_equal_a_plain_grouping(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab \t\n\x0b\x0c\r\x85é", k=rng.randint(0, 5))) for _ in range(300)]
    texts += ["x" * 5000 + "a", "x" * 5000 + "b", "x " * 5000 + "a", None, ""]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(table(spark, texts), carry=("keep_id",)).drop("keep_id").collect()}
    keep = {r["doc_id"]: r["keep_id"] for r in exact_dedup.exact_duplicates(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for group in groups.values():
        for _, i in group:
            assert (keep[i], found[i]["group_size"], found[i]["kept"]) == (min(group)[1], len(group), i == min(group)[1])


def test_exact_duplicates_with_repeated_and_null_ids(spark):
    found = exact_dedup.exact_duplicates(table(spark, ["a", "a", "b", "c"], [4, 4, None, None])).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["kept"]) for r in found) == [
        ("4", "4", 2, True), ("4", "4", 2, True), ("None", "None", 1, True), ("None", "None", 1, True),
    ]


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(nodes, linked):
    """Smallest member reachable from each node."""
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and name[a] < name[b]:
                    name[b], changed = name[a], True
    return name


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", " \t", "One", "one", "ÉCOLE Ünder ab", "a\x1cb c\x85d e f"]
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(150)]
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(150)] = "new"
    prints = [plain_fingerprint(t) for t in texts]
    expected = components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash_dedup.near_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: r["fp"] & (1 << 64) - 1 for r in found} == dict(enumerate(prints))
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert 5 < len(set(expected.values())) < len(texts)


def test_segment_distance_is_the_manhattan_distance_of_bit_counts():
    a, b = np.random.default_rng(4).integers(0, 1 << 64, (2, 500), np.uint64)
    counts = [[[(int(x) >> at & 3).bit_count() for at in range(0, 64, 2)] for x in side] for side in (a, b)]
    assert (simhash_dedup.segment_distance(a, b) == np.abs(np.subtract(*counts)).sum(axis=1)).all()


def test_split_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BLOCK", 4)
    rng = random.Random(3)
    prints = {0}
    while len(prints) < 150:
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63))
    prints |= {rng.randrange(1 << 63) for _ in range(50)}
    fps = spark.createDataFrame([(p,) for p in prints], "fp long")
    expected = components(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 3)
    found = {r["node"]: r["component"] for r in connected_components(simhash_dedup.fingerprint_links(fps)).collect()}
    assert {p: found.get(p, p) for p in prints} == expected


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    random.Random(4).shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {
        **dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200,
    }
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_line_dedup(texts):
    first, windows = {}, []
    for d, text in enumerate(texts):
        lines = [(i, x.strip()) for i, x in enumerate((text or "").split("\n")) if x.strip()]
        for at in range(len(lines) - 2):
            key = tuple(x for _, x in lines[at : at + 3])
            windows.append((d, [i for i, _ in lines[at : at + 3]], key, key not in first))
            first.setdefault(key, []).append(d)
    later = {(d, i) for d, where, _, new in windows if not new for i in where}
    later -= {(d, i) for d, where, key, new in windows if new and len(first[key]) > 1 for i in where}
    later |= {(d, i) for d, where, key, _ in windows if first[key][0] < d for i in where}
    return [
        t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in later) for d, t in enumerate(texts)
    ]


def test_repeated_lines_equal_a_plain_pass(spark):
    rng = random.Random(6)
    texts = ["\n".join(rng.choices(["a", "b", " c ", "", "d", "é"], k=rng.randint(0, 12))) for _ in range(120)]
    texts += [None, "", "p\nq\nr\ns\nt", "start\np\nq\nr\ns\nt\nend", "p\nq"]
    found = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert [found[i]["text"] for i in range(len(texts))] == plain_line_dedup(texts)
    assert found[len(texts) - 2]["text"] == "start\nend" and found[len(texts) - 2]["removed_lines"] == 5
    assert all(r["text"] is None or r["n_chars"] == len(r["text"]) for r in found.values())


def test_a_copied_passage_goes_from_documents_with_later_copies(spark):
    texts = ["a\nb\nc", "x\na\nb\nc\ny", "x\na\nb\nc\ny", "p\nq\nr\np\nq\nr"]
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert found == {0: "a\nb\nc", 1: "x\ny", 2: "", 3: "p\nq\nr"}


def test_rows_that_repeat_lose_the_same_lines(spark):
    found = line_dedup.remove_repeated_lines(table(spark, ["a\nb\nc"] * 4, [1, 1, 2, None])).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in found) == [("1", "a\nb\nc"), ("1", "a\nb\nc"), ("2", ""), ("None", "")]


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    for operator in (exact_dedup.exact_duplicates, simhash_dedup.near_duplicates, line_dedup.remove_repeated_lines):
        assert operator(none).count() == 0
