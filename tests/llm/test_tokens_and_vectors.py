"""Tokenizing, packing and vector search, against the libraries and plain loops."""

import os
import random
import zlib

import numpy as np
import pytest

from panelcast.llm import exact_topk, packing, piece_codec
from panelcast.llm.tables import tokenizer_file

DOCS = "doc_id long, text string, ids string, task int"


def odd_texts(count, seed=7):
    rng = random.Random(seed)
    pieces = ["the", "Ing", " ", "  ", "\n", "\t", "é", "▁", "日本", "🙂", " ", "ﬁ", "\x00", "'s", "12", "!!", "<s>", "<|endoftext|>", "á"]
    return [None, "", " ", "x" * 3000, *["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(count)]]


def test_pieces_equal_the_library(spark):
    import sentencepiece

    path = tokenizer_file(None, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = odd_texts(800)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], DOCS)
    encoded = piece_codec.encode_documents(docs, path)
    found = {r["doc_id"]: r for r in encoded.withColumn("text", piece_codec.decode_ids("ids", path)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert found[i]["ids"] == ids, repr(text)
        assert found[i]["text"] == library.decode(ids)


def test_small_blocks_and_repeated_rows_give_the_same_ids(spark):
    path = tokenizer_file(None, "piece_bpe_32k.model")
    model = piece_codec.load_model(path)
    texts = [None, "", *["one two  three one"] * 40, *odd_texts(60)]
    docs = spark.createDataFrame([(i // 2, t, "clash", 1) for i, t in enumerate(texts)], DOCS)
    found = sorted((r["doc_id"], r["ids"]) for r in piece_codec.encode_documents(docs, path, 30).collect())
    assert found == sorted((i // 2, model.encode(t or "", add_eos=True)) for i, t in enumerate(texts))


def test_segment_table_starts_afresh_when_full(monkeypatch):
    model = piece_codec.load_model(tokenizer_file(None, "piece_bpe_32k.model"))
    monkeypatch.setattr(piece_codec, "TABLE_SIZE", 3)
    table = piece_codec.SegmentTable(model)
    for text in ("one two three four", "five six seven", "one two"):
        found = np.frombuffer(b"".join(table.look_up(piece_codec.split_chunks(text))), np.int32)
        assert found.tolist() == model.encode(text)
    assert len(table) == 5


def test_documents_are_cut_into_blocks_once(spark, sf_small):
    found = piece_codec.document_pieces(spark, sf_small)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan


def unpack(pieces, tokens):
    """Check the layout of ``pieces`` against each document's token ids; return the padding."""
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
        ids = np.array(tokens[p["doc_id"]][p["start"] : p["start"] + p["length"]], "<u4")
        assert p["length"] == len(ids) > 0 and p["ids_crc32"] == zlib.crc32(ids.tobytes())
        assert p["doc_tokens"] == len(tokens[p["doc_id"]])
    assert by_doc.keys() == tokens.keys()
    for found, key in ((by_doc, "start"), (by_sequence, "offset")):
        for name, group in found.items():
            end = 0
            for p in sorted(group, key=lambda p: p[key]):
                assert p[key] == end
                end += p["length"]
            assert end == len(tokens[name]) if key == "start" else end <= 1024
    return sum(1024 - sum(p["length"] for p in g) for g in by_sequence.values())


def test_packing_holds_every_id_once(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file(None, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rng = random.Random(8)
    texts = odd_texts(300) + ["word " * rng.randint(1, 3000) for _ in range(150)] + ["same length here " * 150] * 200
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], DOCS).repartition(5)
    pieces = packing.pack(docs, tokenizer_file(None, "byte_bpe_50k.tiktoken")).collect()
    tokens = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert unpack(pieces, tokens) < 1024


def test_very_long_white_space_gets_the_ids_of_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file(None, "byte_bpe_50k.json"))
    tokenizer = packing.load_tokenizer(tokenizer_file(None, "byte_bpe_50k.tiktoken"))
    long = packing.LONG_BLANK_CHARS
    for text in (
        "a" + " " * 1_000_000 + "b c", "a\n" + "\n" * 1_000_000, "\u3000" * 1_000_000 + "\t1", " \n" * long + "\x1c!" + "\t" * long + " x",
        "a" + " " * (long - 1) + "b", "a" + " " * long + "b", " " * long,
    ):
        assert packing.encode(tokenizer, text) == library.encode(text, add_special_tokens=False).ids


def test_least_squares_matches_a_histogram_that_combinations_fill():
    histogram = np.zeros(1024)
    histogram[[300, 724, 100, 200]] = [90, 50, 20, 20]
    histogram[[1024 - 300 - 100, 1024 - 300 - 200]] = [20, 20]
    combos = packing.combinations(histogram)
    used = packing.repeat_counts(histogram, combos)
    filled = np.zeros(1024)
    for combo, n in zip(combos, used, strict=True):
        np.add.at(filled, list(combo), n)
    assert (used >= 0).all() and np.abs(filled - histogram)[[300, 724]].max() < 1


@pytest.mark.parametrize("spread", [4, 200])
def test_search_equals_all_scores(spark, monkeypatch, spread):
    monkeypatch.setattr(exact_topk, "BLOCK_ROWS", 150)
    monkeypatch.setattr(exact_topk, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(9)
    vectors = rng.integers(-spread, spread, (700, 6)) / 256
    table = [(i, [float(x) for x in v], "clash") for i, v in enumerate(vectors)]
    odd = [(1000, None, ""), (1001, [], ""), (1002, [None] * 6, ""), (1003, [float("nan")] * 6, ""), (1004, [float("inf")] * 6, ""), (None, [9.0] * 6, "")]
    df = spark.createDataFrame(table + odd + table[:9], "vec_id long, embedding array<float>, score string")
    rows = exact_topk.whole_vectors(df)
    found = exact_topk.top_neighbours(rows.where("vec_id % 10 = 0"), rows, 5).collect()
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    for q in range(0, 700, 10):
        scores = whole @ whole[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:5]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert got == [(n, i, scores[i]) for n, i in enumerate(best, 1)]


def test_search_with_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [0.5, 0.1]), (1, [0.5, 0.2]), (50, [1.0, 0.0, 0.0])], "vec_id long, embedding array<float>")
    rows = exact_topk.whole_vectors(df)
    found = exact_topk.top_neighbours(rows, rows, 5).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in found) == [(0, 1), (1, 0)]
    assert exact_topk.top_neighbours(rows.limit(0), rows.limit(0), 5).count() == 0


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    assert packing.pack(none, tokenizer_file(None, "byte_bpe_50k.tiktoken")).count() == 0
    assert piece_codec.encode_documents(none, tokenizer_file(None, "piece_bpe_32k.model")).count() == 0


def test_tokenizer_folder_may_be_given():
    assert tokenizer_file("/vocabularies", "x.model") == os.path.join("/vocabularies", "x.model")
