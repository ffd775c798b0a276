"""Passages that repeat across documents, by a distributed difference-cover sort.

A suffix array would put equal passages next to each other. Only equality over
``length`` bytes matters here, so suffixes are sampled, named and compared no
further than that:

1. Texts are stored in blocks. In each block the suffixes at positions of a
   difference cover (5 of every 21) are sampled. For any two positions some shift
   below 21 moves both onto the sample, so a repeat of ``length`` bytes contains a
   repeated sampled tuple of ``length - 20`` bytes.
2. Blocks sort the tuples' names and send them, coded by their gaps, to the tasks
   that own a range of names. These merge them and answer with one bit per name:
   whether other blocks have it too. Unique names drop out.
3. Whole copies of a smaller document are found the same way and removed at once. The
   remaining suffixes, those next to a repeated tuple, are sorted by the name of
   their first ``length`` bytes and merged likewise, now with the smallest document
   of each name; the answer is whether a smaller document lies in another block.
4. Blocks turn the answers into removed spans.

Names are hashes: of tuples just long enough to keep false repeats rare (those only
cost time), of whole passages 64 bits, so two different passages among n share a
name with a chance of about n^2 / 2^65. Text crosses the network only as whole
compressed blocks, and no group of equal passages is ever gathered: each block
sends a name once.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickscope.llm.text_arrays import mix, pack_numbers, pack_sorted, release_memory, unpack_numbers, unpack_sorted, utf8_column
from clickscope.plans.common import materialize
from clickscope.session import new_run_dir

PASSAGE_BYTES = 50
# Every difference modulo PERIOD is a difference of two of these residues.
PERIOD = 21
COVER = (3, 6, 7, 12, 14)
BLOCK_BYTES = 4 << 20
NAMES_PER_TASK = 1 << 21
# Bits of a tuple's name beyond the logarithm of their number: a false repeat in 2^9.
SPARE_BITS = 9


class Block:
    """Texts of one block as one byte array, ordered by document id."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, data: bytes):
        self.ids, self.offsets, self.size = ids, offsets, int(offsets[-1])
        self.data = data
        self.words = np.ndarray((self.size + 1,), "<u8", data + bytes(8), 0, (1,))
        self.document = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(offsets))

    def fitting(self, positions: np.ndarray, length: int) -> np.ndarray:
        """The positions from which ``length`` bytes stay inside their document."""
        return positions[self.offsets[self.document[positions] + 1] >= positions + length]

    def names(self, positions: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit name of the ``length`` bytes (8 at least) from each position."""
        name = np.full(len(positions), length, np.uint64)
        for start in [*range(0, length - 8, 8), length - 8]:
            name = mix(name + self.words[positions + start])
        return name

    def sample(self, length: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the difference cover and the names of their tuples."""
        grid = (np.arange(0, self.size, PERIOD)[:, None] + np.array(COVER)).ravel()
        positions = self.fitting(grid[grid < self.size], length - PERIOD + 1)
        return positions, self.names(positions, length - PERIOD + 1) >> np.uint64(64 - bits)

    def repeated(self, length: int, bits: int, answers: list[dict], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions that may start a repeat of ``length`` bytes, and the names of these, outside of ``copies``."""
        positions, tuples = self.sample(length, bits)
        ordered = np.sort(tuples)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        distinct = ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(ordered) else ordered
        shared = np.concatenate((distinct[read_answers(answers, len(distinct))], again))
        shared = np.append(np.sort(shared), np.uint64(2**64 - 1))
        # A table of low name bits leaves few tuples to look up.
        low = np.uint64((1 << 22) - 1)
        table = np.zeros(1 << 22, bool)
        table[shared & low] = True
        likely = np.flatnonzero(table[tuples & low])
        likely = likely[shared[np.searchsorted(shared[:-1], tuples[likely])] == tuples[likely]]
        hits = np.zeros(self.size + PERIOD + 1, np.int32)
        hits[positions[likely] + 1] = 1
        np.cumsum(hits, out=hits)
        starts = self.fitting(np.flatnonzero(hits[PERIOD:self.size + PERIOD] > hits[:self.size]), length)
        starts = starts[~copies[self.document[starts]]]
        return starts, self.names(starts, length)

    def whole_texts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ascending distinct names of whole texts, the first document of each, and each document's place among them."""
        bounds = self.offsets.tolist()
        names = [xxhash.xxh3_64_intdigest(self.data[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return np.unique(np.array(names, np.uint64), return_index=True, return_inverse=True)

    def copies(self, answers: list[dict]) -> np.ndarray:
        """Which documents repeat the whole text of one with a smaller id."""
        names, first, place = self.whole_texts()
        return read_answers(answers, len(names))[place] | (self.ids > self.ids[first][place])


def read_answers(answers: list[dict], count: int) -> np.ndarray:
    """One boolean per name from the answers of all ranges, in order of the ranges."""
    parts = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["count"]) for a in sorted(answers or [], key=lambda a: a["range"])]
    flags = np.concatenate([np.empty(0, np.uint8), *parts]).astype(bool)
    if len(flags) != count:
        raise ValueError(f"a block has {count} names but got {len(flags)} answers")
    return flags


def _by_range(names: np.ndarray, bits: int, range_bits: int) -> Iterator[tuple[int, slice]]:
    """The ranges, by leading bits, that ascending names fall into."""
    owners = (names >> np.uint64(bits - range_bits)).astype(np.int64) if range_bits else np.zeros(len(names), np.int64)
    cuts = np.flatnonzero(np.diff(owners, prepend=-1, append=-1)) if len(owners) else []
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(owners[start]), slice(start, end)


def _with_documents(block: int, names: np.ndarray, documents: np.ndarray, range_bits: int) -> pa.RecordBatch:
    """One row per range of ascending 64-bit names, with the smallest document of each name."""
    return pa.RecordBatch.from_pylist(
        [{"block": block, "range": r, "names": pack_sorted(names[part]), "lowest": int(documents[part].min()),
          "documents": pack_numbers((documents[part] - documents[part].min()).view(np.uint64))}
         for r, part in _by_range(names, 64, range_bits)],
        pa.schema([("block", pa.int64()), ("range", pa.int64()), ("names", pa.binary()), ("lowest", pa.int64()), ("documents", pa.binary())]))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[dict, Block]]:
    for row in range(batch.num_rows):
        values = {name: batch.column(name)[row].as_py() for name in batch.schema.names if name != "payload"}
        data = zstandard.ZstdDecompressor().decompress(batch.column("payload")[row].as_buffer())
        yield values, Block(np.array(values["ids"], np.int64), np.array(values["offsets"], np.int64), data)
        release_memory()


def _store_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).sort_by("doc_id").combine_chunks()
        data, offsets = utf8_column(table.column("text"))
        return pa.RecordBatch.from_pydict({
            "ids": pa.array([table.column("doc_id").to_numpy()], pa.list_(pa.int64())), "offsets": pa.array([offsets], pa.list_(pa.int64())),
            "payload": pa.array([zstandard.ZstdCompressor(level=3).compress(data.tobytes())], pa.binary())})

    waiting, size = [], 0
    for batch in batches:
        sizes = np.diff(utf8_column(batch.column("text"))[1])
        start = 0
        for row, more in enumerate(sizes.tolist()):
            if size and size + more > BLOCK_BYTES:
                yield block([*waiting, batch.slice(start, row - start)])
                waiting, size, start = [], 0, row
            size += more
        waiting.append(batch.slice(start))
    if sum(part.num_rows for part in waiting):
        yield block(waiting)


def _answer_repeats(names: pd.DataFrame) -> pd.DataFrame:
    """Which tuple names other blocks have as well."""
    lists = [unpack_sorted(packed) for packed in names["names"]]
    merged = np.sort(np.concatenate(lists))
    shared = np.append(merged[1:][merged[1:] == merged[:-1]], np.uint64(2**64 - 1))
    bits = [np.packbits(shared[np.searchsorted(shared[:-1], own)] == own).tobytes() for own in lists]
    del merged, shared
    release_memory()
    return pd.DataFrame({"block": names["block"], "range": names["range"], "count": [len(x) for x in lists], "bits": bits})


def _answer_smaller(names: pd.DataFrame) -> pd.DataFrame:
    """Which passage names a smaller document of another block has."""
    lists = [unpack_sorted(packed) for packed in names["names"]]
    merged = np.concatenate(lists)
    documents = np.concatenate([unpack_numbers(packed).view(np.int64) + lowest
                                for packed, lowest in zip(names["documents"], names["lowest"], strict=True)])
    order = np.argsort(merged)
    merged, sorted_documents = merged[order], documents[order]
    first = np.concatenate(([True], merged[1:] != merged[:-1]))
    smallest = np.minimum.reduceat(sorted_documents, np.flatnonzero(first))[np.cumsum(first) - 1]
    smaller = np.empty(len(order), bool)
    smaller[order] = smallest < sorted_documents
    bits = [np.packbits(part).tobytes() for part in np.split(smaller, np.cumsum([len(x) for x in lists])[:-1])]
    del merged, documents, order, sorted_documents, first, smallest
    release_memory()
    return pd.DataFrame({"block": names["block"], "range": names["range"], "count": [len(x) for x in lists], "bits": bits})


def _stored(spark: SparkSession, blocks: DataFrame, path: str) -> DataFrame:
    """Write blocks bucketed by their number, so that joins with their answers don't shuffle them."""
    table = f"blocks_{uuid.uuid4().hex}"
    blocks.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").option("path", path).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the name only; the files stay
    return stored


def repeated_passages(spark: SparkSession, docs: DataFrame, length: int = PASSAGE_BYTES, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, spans, kept``.

    A byte is removed when a string of ``length`` bytes that covers it also starts in
    a document with a smaller id. ``spans`` are the maximal removed byte ranges
    (``start``, ``end``), ``kept`` the remaining bytes; a cut may fall inside a
    character. Null texts count as empty. Ids must be integers; a null id sorts below
    all others, and rows that repeat an id don't remove from each other. Other
    columns are ignored. A block is held in memory with its index, so one text may
    take a worker about 30 times its size.
    """
    if length < PERIOD + 7:
        raise ValueError(f"passages must have {PERIOD + 7} bytes or more")
    run = new_run_dir(spark, "repeated-passages")
    lowest = F.lit(-2**63).cast("long")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), lowest).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = _stored(spark, texts.mapInArrow(_store_blocks, "ids array<long>, offsets array<long>, payload binary")
                     .withColumn("block", F.monotonically_increasing_id()), f"{run}/blocks")
    total = blocks.agg(F.sum(F.element_at("offsets", -1))).first()[0] or 0
    sampled = max(2, total * len(COVER) // PERIOD)
    bits = min(63, math.ceil(math.log2(sampled)) + SPARE_BITS)
    range_bits = max(0, math.ceil(math.log2(sampled / NAMES_PER_TASK)))
    text_range_bits = max(0, range_bits - 8)
    answer = "block long, range long, count long, bits binary"

    def send_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in _blocks(batch):
                names = np.unique(block.sample(length, bits)[1])
                sent = [{"block": row["block"], "range": r, "names": pack_sorted(names[part])} for r, part in _by_range(names, bits, range_bits)]
                yield pa.RecordBatch.from_pylist(sent, pa.schema([("block", pa.int64()), ("range", pa.int64()), ("names", pa.binary())]))

    def send_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in _blocks(batch):
                names, first, _ = block.whole_texts()
                yield _with_documents(row["block"], names, block.ids[first], text_range_bits)

    def send_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in _blocks(batch):
                starts, names = block.repeated(length, bits, row["tuples"], block.copies(row["texts"]))
                names, first = np.unique(names, return_index=True)
                yield _with_documents(row["block"], names, block.ids[block.document[starts[first]]], range_bits)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in _blocks(batch):
                copies = block.copies(row["texts"])
                yield _remove_repeats(block, length, *block.repeated(length, bits, row["tuples"], copies), row["passages"], copies)

    def answers(name: str, df: DataFrame) -> DataFrame:
        stored = materialize(spark, df, f"{run}/{name}")
        return stored.groupBy("block").agg(F.collect_list(F.struct("range", "count", "bits")).alias(name))

    named = "block long, range long, names binary, lowest long, documents binary"
    tuples = answers("tuples", blocks.mapInArrow(send_tuples, "block long, range long, names binary")
                     .groupBy("range").applyInPandas(_answer_repeats, answer))
    texts = answers("texts", blocks.mapInArrow(send_texts, named).groupBy("range").applyInPandas(_answer_smaller, answer))
    known = blocks.join(tuples, "block", "left").join(texts, "block", "left")
    passages = answers("passages", known.mapInArrow(send_passages, named).groupBy("range").applyInPandas(_answer_smaller, answer))
    return (known.join(passages, "block", "left")
            .mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")
            .withColumn("doc_id", F.nullif("doc_id", lowest)))


@F.pandas_udf(StringType())
def whole_characters(kept: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """``kept`` as text, each cut widened to the borders of the characters that it splits."""
    texts = []
    for data, start, end in zip(kept, starts, ends, strict=True):
        sizes = end - start
        bounds = [0, *(start - np.cumsum(sizes) + sizes).tolist(), len(data)]
        # Only split characters are invalid in a piece between two cuts, and only at its ends.
        texts.append("".join(data[a:b].decode(errors="ignore") for a, b in zip(bounds[:-1], bounds[1:], strict=True)))
    return pd.Series(texts, dtype=object)


def _remove_repeats(block: Block, length: int, starts: np.ndarray, names: np.ndarray, answers: list[dict],
                    copies: np.ndarray) -> pa.RecordBatch:
    """Spans and remaining bytes of each document of a block."""
    distinct, first, place = np.unique(names, return_index=True, return_inverse=True)
    owners = block.ids[block.document[starts]]
    covered = read_answers(answers, len(distinct))[place] | (owners > owners[first][place])
    change = np.zeros(block.size + 1, np.int32)
    change[starts[covered]] += 1
    change[starts[covered] + length] -= 1
    removed = np.cumsum(change[:-1]) > 0
    removed |= (copies & (np.diff(block.offsets) >= length))[block.document]
    edges = np.zeros(block.size + 1, bool)
    edges[block.offsets] = True
    begin = np.flatnonzero(removed & (edges[:-1] | ~np.concatenate(([False], removed[:-1]))))
    end = np.flatnonzero(removed & (edges[1:] | ~np.concatenate((removed[1:], [False])))) + 1
    kept = np.frombuffer(block.data, np.uint8)[~removed].tobytes()
    kept_before = np.concatenate(([0], np.cumsum(~removed)))[block.offsets]
    bounds, own = np.searchsorted(begin, block.offsets), block.document[begin]
    spans = pa.StructArray.from_arrays([pa.array((x - block.offsets[own]).astype(np.int32)) for x in (begin, end)], ["start", "end"])
    return pa.RecordBatch.from_arrays(
        [pa.array(block.ids), pa.array(np.diff(block.offsets)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spans),
         pa.array([kept[a:b] for a, b in zip(kept_before[:-1].tolist(), kept_before[1:].tolist(), strict=True)], pa.binary())],
        ["doc_id", "n_bytes", "spans", "kept"])
