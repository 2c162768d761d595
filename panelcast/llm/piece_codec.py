"""Encode and decode documents with a SentencePiece model, segmenting each distinct word once.

No piece of the supported models crosses from a word into the marker of the next one, so a
text splits at its word markers into chunks that are segmented independently. Documents
are turned into positions in the list of distinct chunks of their block. The lists of all
blocks are dealt into buckets by chunk, so that equal chunks meet and are segmented once for
the whole corpus. The ids go back to the blocks, where every position takes its ids.
"""

from __future__ import annotations

import functools
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table, tokenizer_file
from panelcast.session import shuffle_partitions

MARKER = "▁"
#: Characters of text after which a block of documents is closed; bounds what a task holds.
BLOCK_CHARS = 24_000_000
#: Distinct chunks whose ids a task keeps at once. A task that meets more segments some of them again.
TABLE_SIZE = 500_000
_CHUNKS = re.compile(" +[^ ]*|[^ ]+")


def crosses_markers(model) -> bool:
    """Whether some piece joins the end of one word with the marker of the next."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return any(re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces)


@functools.cache
def load_model(path: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if crosses_markers(model):
        raise ValueError(f"{path} has pieces that cross word markers; its words cannot be segmented alone")
    return model


def split_chunks(text: str | None) -> list[str]:
    """The words of a text, each with the blanks before it; the model puts one blank before any text."""
    return _CHUNKS.findall(" " + text.replace(MARKER, " ")) if text else []


class SegmentTable(dict):
    """Chunk -> its ids as bytes."""

    def __init__(self, model):
        self.model = model
        self.lone_marker = [model.piece_to_id(MARKER)]

    def look_up(self, chunks: list[str]) -> list[bytes]:
        if len(self) > TABLE_SIZE:
            self.clear()
        new = [c for c in chunks if c not in self]
        # The marker that the model adds stands for a chunk's first blank; a lone blank is that marker only.
        for chunk, ids in zip(new, self.model.encode([c[1:] for c in new], num_threads=1), strict=True):
            self[chunk] = np.array(ids or self.lone_marker, np.int32).tobytes()
        return [self[c] for c in chunks]


def pack(numbers) -> bytes:
    return zlib.compress(np.asarray(numbers, np.uint32).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint32)


class ChunkCodes(dict):
    """Chunk -> its place among the distinct chunks met so far."""

    def __missing__(self, chunk: str) -> int:
        code = self[chunk] = len(self)
        return code


def _cut_blocks(block_chars: int, buckets: int):
    """Documents as ``codes`` into the chunk list of their ``block``, and that list by ``bucket``.

    A row holds either a document (without bucket) or the ``chunks`` of one bucket and their codes.
    A block's name depends on its chunks. Should a repeated task read its rows in another order,
    its codes find no list and the job fails, instead of taking the ids of other words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, blocks = TaskContext.get().partitionId(), 0
        known, doc_ids, codes, chars = ChunkCodes(), [], [], 0

        def closed() -> pa.RecordBatch:
            name = hashlib.blake2b(" ".join([f"{task}:{blocks}", *known]).encode(), digest_size=8).digest()
            dealt = [([], []) for _ in range(buckets)]
            for chunk, code in known.items():
                members, places = dealt[zlib.crc32(chunk.encode()) % buckets]
                members.append(chunk)
                places.append(code)
            lists = [(i, pack(at), zlib.compress(MARKER.join(c).encode(), 1)) for i, (c, at) in enumerate(dealt) if c]
            bucket, places, chunks = zip(*lists, strict=True) if lists else ((), (), ())
            none = [None] * len(codes)
            columns = [
                pa.repeat(int.from_bytes(name, signed=True), len(codes) + len(lists)),
                pa.concat_arrays([*doc_ids, pa.nulls(len(lists), doc_ids[0].type)]),
                pa.array([*codes, *places], pa.binary()),
                pa.array([*none, *bucket], pa.int32()),
                pa.array([*none, *chunks], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["block", "doc_id", "codes", "bucket", "chunks"])

        for batch in batches:
            for at, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                doc_ids.append(batch["doc_id"].slice(at, 1))
                codes.append(pack([known[c] for c in split_chunks(text)]))
                chars += len(text)
                if chars >= block_chars:
                    yield closed()
                    known, doc_ids, codes, chars, blocks = ChunkCodes(), [], [], 0, blocks + 1
        if codes:
            yield closed()

    return run


def _chunk_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.select(["block", "bucket", "chunks"]).filter(batch["bucket"].is_valid())


def _segment(model_path: str):
    """Ids of the chunks of each list; all lists of a bucket come to one task, one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = SegmentTable(load_model(model_path))
        for batch in batches:
            sizes, ids = [], []
            for chunks in batch["chunks"]:
                found = table.look_up(zlib.decompress(chunks.as_py()).decode().split(MARKER))
                sizes.append(pack([len(x) // 4 for x in found]))
                ids.append(zlib.compress(b"".join(found), 1))
            columns = [batch["block"], batch["bucket"], pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "bucket", "sizes", "ids"])

    return run


def _ids_by_code(places: pa.Table, lists: pa.Table) -> pa.Array:
    """The ids of a block's chunks in the order of their codes, which ``places`` holds for each bucket."""

    def joined(table: pa.Table, column: str) -> np.ndarray:
        return np.concatenate([unpack(x.as_py()) for x in table.sort_by("bucket")[column]])

    if not lists.num_rows:
        return pa.array([], pa.list_(pa.int32()))
    codes, sizes, ids = joined(places, "codes"), joined(lists, "sizes"), joined(lists, "ids")
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, ids.view(np.int32)).take(pa.array(np.argsort(codes)))


def _with_ids(
    docs: DataFrame,
    model_path: str,
    finish: Callable[[object, np.ndarray], tuple],
    result: pa.Schema,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``doc_id`` and what ``finish`` makes of the model and the document's ids, end id included."""

    def join_ids(rows: pa.Table, lists: pa.Table) -> pa.Table:
        model, ids = load_model(model_path), _ids_by_code(rows.filter(rows["bucket"].is_valid()), lists)
        documents = rows.filter(rows["bucket"].is_null())
        made = []
        for codes in documents["codes"]:
            found = ids.take(pa.array(unpack(codes.as_py()))).flatten()
            made.append(finish(model, np.append(found.to_numpy(), np.int32(model.eos_id()))))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*made, strict=True), result, strict=True)]
        return pa.table([documents["doc_id"], *columns], names=["doc_id", *result.names])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    cut = rows.mapInArrow(
        _cut_blocks(block_chars, shuffle_partitions(docs.sparkSession)),
        f"block long, doc_id {kind}, codes binary, bucket int, chunks binary",
    )
    # Both uses read this one exchange, so documents are cut once.
    blocks = cut.repartition("block")
    lists = (
        blocks.mapInArrow(_chunk_lists, "block long, bucket int, chunks binary")
        .repartition("bucket")
        .mapInArrow(_segment(model_path), "block long, bucket int, sizes binary, ids binary")
    )
    names = {pa.int64(): "long", pa.string(): "string", pa.list_(pa.int32()): "array<int>"}
    schema = ", ".join([f"doc_id {kind}", *[f"{f.name} {names[f.type]}" for f in result]])
    return blocks.groupBy("block").cogroup(lists.groupBy("block")).applyInArrow(join_ids, schema)


def encode_documents(docs: DataFrame, model_path: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` (with the end id) of each row of ``docs``.

    Null and empty texts have only the end id. Repeated rows are encoded alike. Other
    columns are ignored. An empty table gives no rows. The model file must be readable at
    the same path on every executor.
    """
    result = pa.schema([("ids", pa.list_(pa.int32()))])
    return _with_ids(docs, model_path, lambda model, ids: (ids,), result, block_chars)


def decode_ids(ids, model_path: str) -> F.Column:
    """The text of an ids column, by the library's own decoder."""
    return F.udf(lambda x: load_model(model_path).decode(list(map(int, x))), "string", useArrow=True)(ids)


def encoded_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, one row per document.

    Digests are taken where the ids are joined, so that no ids leave the task.
    """

    def digest(model, ids: np.ndarray) -> tuple[int, str, str]:
        ids = ids.tolist()
        listed, decoded = " ".join(map(str, ids)), model.decode(ids)
        return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    result = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    return _with_ids(docs, model_path, digest, result)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again with the 32k piece vocabulary."""
    return encoded_digests(read_table(spark, data_dir, "documents"), tokenizer_file(None, "piece_bpe_32k.model"))
