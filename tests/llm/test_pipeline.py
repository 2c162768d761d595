"""The corpus pipeline on a small collection. All texts, the secret among them, are made up for the tests."""

import random

import pytest

import corpus_pipeline
from panelcast.llm.tables import read_table

DOCS = "doc_id long, text string, kept_id string, fp int, n_chars long"


def write(spark, folder, texts, toxic):
    rows = [(i, t, "clash", 1, None if t is None else len(t)) for i, t in texts]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i, _ in texts if i is not None], "doc_id long, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")


@pytest.fixture
def collection(spark, tmp_path):
    rng = random.Random(2)

    def prose(n=60):
        return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))

    texts = [(i, f"{prose()}. {prose()}." + (" You blorgface!" if i % 4 == 0 else "")) for i in range(160)]
    toxic = {i for i, _ in texts if i % 4 == 0}
    passage = "\n".join(prose(12) for _ in range(4))
    near = prose(300)
    texts += [
        (201, f"{prose()}\n{passage}\n{prose()}"),
        (202, f"{prose()}\n{passage}\n{prose()}"),
        (203, near),
        (204, near + " end"),
        (205, f"{prose()} password = hunter2secret {prose()}"),
        (206, None),
        (207, ""),
        (208, "short"),
        (208, "short"),
        (None, prose()),
    ]
    write(spark, tmp_path, texts, toxic)
    return str(tmp_path), dict(texts), toxic, passage


def test_every_stage_does_its_part(spark, collection):
    folder, texts, toxic, passage = collection
    docs, kept = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).checkpoint()
        assert out.columns == docs.columns, name
        docs, kept[name] = out, {r["doc_id"]: r["text"] for r in out.collect()}
    assert set(kept["toxicity"]) == set(texts) - toxic
    lines = kept["line dedup"]
    assert set(lines) == set(kept["toxicity"]) and passage in lines[201] and passage.split("\n")[1] not in lines[202]
    # Null, empty and very short texts: those without words are near-duplicates of each other.
    assert set(lines) - set(kept["SimHash near-dedup"]) == {204, 207}
    hidden = kept["secret scans"]
    assert "hunter2secret" not in hidden[205] and hidden[203] == texts[203] and docs.where("doc_id = 208").count() == 2

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p["doc_id"] for p in pieces} == set(hidden)
    by_doc = {}
    for p in pieces:
        if p["doc_id"] not in (208, None):
            by_doc.setdefault(p["doc_id"], []).append((p["start"], p["length"], p["doc_tokens"]))
    for parts in by_doc.values():
        at = 0
        for start, length, _ in sorted(parts):
            assert start == at
            at += length
        assert at == parts[0][2]


def test_an_empty_collection_gives_no_sequences(spark, tmp_path):
    write(spark, tmp_path, [], set())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
