"""Byte-level BPE encoding of whole texts, long ones in overlapping chunks, and decoding.

The split pattern looks only forward, so once two passes over the same text share
a pre-token boundary they agree from there on. Long texts are cut into chunks that
overlap by a stretch; chunks are pre-tokenised in parallel, neighbours are stitched
at the first boundary that both found in the overlap, and the stitched pieces are
encoded in parallel. Chunks without a common boundary (one unbroken run of letters,
say) are joined and encoded as one. Short texts are one chunk and need no shuffle.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.text_arrays import slices_by_size

# Pre-token pattern of the rank files: contractions, letters, digits, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
# Longest stretch of text that a match of the pattern looks at beyond its own start, contractions included.
LOOK_AHEAD = 3
SLICE_BYTES = 1 << 22
LONG_SPACE = regex.compile(r"\s{10000}")


@functools.cache
def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def _encoder(path: str, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=read_ranks(path), special_tokens={})


def encode_text(text: str, path: str) -> list[int]:
    """Token ids of one text. Very long white space goes piece by piece: it exhausts the encoder's own splitter."""
    if LONG_SPACE.search(text):
        one_piece = _encoder(path, r"(?s).+")
        return [i for piece in regex.findall(SPLIT_PATTERN, text) for i in one_piece.encode_ordinary(piece)]
    return _encoder(path, SPLIT_PATTERN).encode_ordinary(text)


def boundaries(chunk: str, low: int, high: int, last: bool) -> list[int]:
    """Starts of pre-tokens in ``[low, high)`` that text after the chunk can't move and where texts may be cut.

    How white space is split depends on what follows it, so no cut comes right after white space.
    """
    found = []
    for match in regex.finditer(SPLIT_PATTERN, chunk):
        if match.start() >= high:
            break
        if match.start() >= low and not chunk[max(0, match.start() - 1):match.start()].isspace():
            found.append(match.start())
        if not last and max(match.end() + 1, match.start() + LOOK_AHEAD) > len(chunk):
            break
    return found


def _ids_column(texts: list[str], path: str) -> pa.Array:
    ids = [np.asarray(encode_text(text, path), np.int32) for text in texts]
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int), one row per row of ``docs``.

    A null or empty text has no ids. Special tokens are ordinary text. Rows with
    equal or null ids are encoded one by one. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    is_long = F.char_length("text") > chunk_chars

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_size(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _ids_column(part.column("text").to_pylist(), ranks_path)],
                                                 ["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text")), strict=True):
                for k, start in enumerate(range(0, len(text), chunk_chars)):
                    last = start + chunk_chars >= len(text)
                    yield pa.RecordBatch.from_pylist(
                        [{"row": row, "doc_id": doc_id, "chunk": k, "last": last, "text": text[start:start + chunk_chars + overlap_chars]}],
                        schema=pa.schema([("row", pa.int64()), batch.schema.field("doc_id"), ("chunk", pa.int32()), ("last", pa.bool_()), ("text", pa.string())]))

    def pretokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.int32())
        for batch in batches:
            texts, ends = batch.column("text").to_pylist(), batch.column("last").to_pylist()
            both = [boundaries(t, 0, len(t), end) for t, end in zip(texts, ends, strict=True)]
            head = pa.array([[b for b in x if b < overlap_chars] for x in both], kind)
            tail = pa.array([[b - chunk_chars for b in x if b >= chunk_chars] for x in both], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, head, tail], [*batch.schema.names, "head", "tail"])

    def encode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for parts, start, end in zip(*(batch.column(c).to_pylist() for c in ("parts", "start", "end")), strict=True):
                *first, final = [part["text"] for part in parts]
                final = final if end is None else final[:chunk_chars + end]
                texts.append("".join([*(t[:chunk_chars] for t in first), final])[start:])
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), batch.column("run"), _ids_column(texts, ranks_path)],
                                             ["row", "doc_id", "run", "ids"])

    chunks = (rows.where(is_long).withColumn("row", F.monotonically_increasing_id())
              .mapInArrow(cut, f"row long, doc_id {id_type}, chunk int, last boolean, text string")
              .repartition("row", "chunk")
              .mapInArrow(pretokenise, f"row long, doc_id {id_type}, chunk int, last boolean, text string, head array<int>, tail array<int>"))
    order = Window.partitionBy("row").orderBy("chunk")
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    stitched = (chunks.withColumn("start", F.when(F.col("chunk") == 0, F.lit(0)).otherwise(shared))
                .withColumn("run", F.count("start").over(order)).withColumn("next", F.lead("start").over(order)))
    runs = (stitched.groupBy("row", "run").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"),
        F.array_sort(F.collect_list(F.struct("chunk", "text"))).alias("parts"),
        F.max_by("next", "chunk").alias("end")))
    encoded = runs.mapInArrow(encode_runs, f"row long, doc_id {id_type}, run long, ids array<int>")
    joined = (encoded.groupBy("row").agg(F.first("doc_id").alias("doc_id"),
                                         F.array_sort(F.collect_list(F.struct("run", "ids"))).alias("runs"))
              .select("doc_id", F.flatten("runs.ids").alias("ids")))
    return rows.where(~is_long).mapInArrow(encode_whole, f"doc_id {id_type}, ids array<int>").unionByName(joined)


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` (``doc_id, ids``) with ``decoded``: the ids' raw bytes, concatenated; valid UTF-8 only as a whole."""
    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {rank: token for token, rank in read_ranks(ranks_path).items()}
        words = np.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], object)
        for batch in batches:
            column = batch.column("ids")
            ids, ends = column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy().cumsum()
            texts, start = [], 0
            for end in ends:
                texts.append(b"".join(words[ids[start:end]]))
                start = end
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(join_bytes, f"{schema}, decoded binary")


def default_ranks(folder: str | None = None) -> str:
    """The 50k rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
