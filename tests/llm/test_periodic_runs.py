"""Runs of repeated words, against a search over all periods of small made-up texts."""

import hashlib
import random

from panelcast.llm.periodic_runs import find_runs, periodic_runs, run_summary


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            run = words[start:at]
            smaller = any(run[d:] == run[:-d] for d in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randint(0, 9)):
        words += rng.choices("abcde"[: rng.choice([1, 2, 2, 3, 5])], k=rng.randint(1, 4))
        words += words[-rng.randint(1, 9) :] * rng.randint(0, 6)
    return words[: rng.randint(0, 90)]


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(1)
    found = 0
    for _ in range(4000):
        words = [w.encode() for w in repetitive(rng)]
        expected = plain_runs(words)
        assert find_runs(words) == expected
        found += len(expected)
    assert found > 4000


def test_runs_within_runs_and_overlapping_runs():
    inner = ["a"] * 7 + ["b"]
    assert set(find_runs(inner * 4)) == {(0, 32, 8), (0, 7, 1), (8, 7, 1), (16, 7, 1), (24, 7, 1)}
    assert find_runs(list("xababababcbcbcbcby")) == [(1, 8, 2), (8, 9, 2)]


def test_a_long_repetitive_text_takes_no_quadratic_time():
    words = [str(i % 3000).encode() for i in range(30_000)] + [b"x"] * 100_000
    assert find_runs(words) == [(0, 30_000, 3000), (30_000, 100_000, 1)]


def test_rows_with_odd_texts(spark):
    texts = [None, "", " \t\n", "a a a a a", "a a\x0ba\x0ca\ra\na b", "é é\x85 é é\x85 é é\x85 é é\x85", "A a " * 4, "q " + "r s t " * 5 + "r"]
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)] + [(7, texts[7], "clash", 7), (None, "z " * 9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int")
    found = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()), key=str)
    assert found == sorted([
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "a a a a a"), (4, [(0, 6, 1)], "a b"),
        (5, [(0, 8, 2)], "é é\x85"), (6, [(0, 8, 2)], "A a"), (7, [(1, 16, 3)], "q r s t"), (7, [(1, 16, 3)], "q r s t"),
        (None, [(0, 9, 1)], "z"),
    ], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0 and run_summary(docs.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    text = "a " * 8 + "b c " * 4 + "d " * 6
    row, none = run_summary(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row)[:6] == (1, 3, 0, 8, 1, 8000)
    assert row["runs_sha256"] == hashlib.sha256(b"0,8,1\n8,8,2\n16,6,1\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"a b c d").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (2, 0, None, None, None, None, empty, hashlib.sha256(b"a b").hexdigest())
