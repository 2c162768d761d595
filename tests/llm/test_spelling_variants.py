"""Spelling variants, against a comparison of all pairs of small made-up vocabularies."""

import random
import re
from collections import Counter

from panelcast.llm import spelling_variants as sv


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, min_length=5, min_count=3):
    runs = (r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs)
    n = {w: c for w, c in n.items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v.encode()), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def found_variants(spark, texts):
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    rows = sv.spelling_variants(docs).collect()
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(found) == len(rows)
    return found


def vocabulary(rng, size):
    words = {"".join(rng.choices("abÉé", k=rng.randint(4, 9))) for _ in range(size)}
    texts = []
    for word in sorted(words):
        texts += [rng.choice(["{}", "{}1", " {}\n", "{}, x"]).format(word)] * rng.choice([1, 2, 3, 3, 4, 8, 17, 40])
    return texts


def test_variants_equal_all_pairs(spark):
    texts = [*vocabulary(random.Random(1), 700), None, "", "Word WORD word. wOrds", "ÀÉÎÕÜ " * 3, "àéîõü " * 9, "x" * 30_000]
    texts += ["x" * 30_001] * 3 + ["x" * 30_000] * 7
    expected = plain_variants(texts)
    assert found_variants(spark, texts) == expected
    assert sum(e[0] is not None for e in expected.values()) > 50
    assert any(e[0] not in (None, e[1]) for e in expected.values())


def test_common_chunks_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(sv, "BLOCK", 3)
    texts = vocabulary(random.Random(2), 300)
    assert found_variants(spark, texts) == plain_variants(texts)


def test_long_chains_of_forms_and_equal_counts(spark):
    texts = ["chain" + "s" * i for i in range(8) for _ in range(3 * 2**i)] + ["mouse", "house", "louse"] * 6 + ["rouse"] * 3
    found = found_variants(spark, texts)
    assert found == plain_variants(texts)
    assert found["chain"][:2] == ("chains", "chain" + "s" * 7) and found["rouse"][0] == "house"


def test_no_words_give_no_rows(spark):
    assert found_variants(spark, [None, "", "1 2", "few few"]) == {}
    assert sv.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
