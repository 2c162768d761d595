"""Similar documents, against a comparison of all pairs of small made-up texts."""

import random
import re

import pytest

from panelcast.llm import shingle_join


def plain_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain_groups(texts):
    sets = [plain_set(t) for t in texts]
    name = list(range(len(texts)))

    def top(i):
        while name[i] != i:
            i = name[i]
        return i

    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                high, low = sorted((top(a), top(b)), reverse=True)
                name[high] = low
    return {i: (len(sets[i]), top(i)) for i in range(len(texts))}


def found_groups(spark, texts):
    rows = [(i, t, 5, "clash") for i, t in enumerate(texts)]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string, size long, key string")).collect()
    assert len(found) == len(texts)
    return {r["doc_id"]: (r["size"], r["component_id"]) for r in found}


def families(rng, count, members, words, changes):
    """Texts that differ from others of their family in a few words, some with a passage that all share."""
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for _ in range(count):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.randint(*words))]
        if rng.random() < 0.4:
            base += passage
        for _ in range(rng.randint(1, members)):
            text = list(base)
            for _ in range(rng.randint(0, changes)):
                at = rng.randrange(len(text))
                text[at : at + rng.randint(0, 2)] = [f"n{rng.randrange(50)}"] * rng.randint(0, 2)
            texts.append(rng.choice([" ", "\n"]).join(text))
    return texts


@pytest.mark.parametrize("block", [shingle_join.BLOCK, 3])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rng = random.Random(block)
    texts = families(rng, 25, 14, (20, 200), 4) + families(rng, 4, 40, (90, 110), 3) + families(rng, 30, 3, (1, 12), 1)
    texts += [None, "", " \t\n", "One", "one", "a b", "A B", "a b c", "É b c d", "é b c d", "x " * 5000, "x x x x", "a\x85b c d e", texts[0]]
    expected = plain_groups(texts)
    assert found_groups(spark, texts) == expected
    sizes = [sum(e[1] == i for e in expected.values()) for i in {e[1] for e in expected.values()}]
    assert sum(s > 2 for s in sizes) > 10 and sum(s == 1 for s in sizes) > 20


def test_the_least_similarity_links_and_one_shingle_less_does_not(spark):
    words = [f"w{i}" for i in range(103)]
    # 100 shingles against the first 85 and 84 of them.
    assert [g for _, g in found_groups(spark, [" ".join(words), " ".join(words[:88])]).values()] == [0, 0]
    assert [g for _, g in found_groups(spark, [" ".join(words), " ".join(words[:87])]).values()] == [0, 1]


def test_texts_that_only_share_sentences_are_not_compared(spark):
    rng = random.Random(5)
    # Made-up texts: each quotes 5 of 40 sentences that all texts draw from.
    sentences = [" ".join(f"s{i}w{k}" for k in range(8)) for i in range(40)]
    texts = [" ".join([*rng.sample(sentences, 5), *(f"t{i}w{k}" for k in range(200))]) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert shingle_join.leaders(shingle_join.shingle_sets(docs)).count() < 30


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(4, "a b"), (4, "a b"), (4, "c"), (None, "a b"), (None, "d"), (9, None)], "doc_id long, text string")
    found = shingle_join.similar_documents(docs).collect()
    assert sorted((str(r["doc_id"]), r["size"], str(r["component_id"])) for r in found) == [
        ("4", 1, "4"), ("4", 1, "4"), ("4", 1, "4"), ("9", 0, "9"), ("None", 1, "4"), ("None", 1, "None"),
    ]
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0
