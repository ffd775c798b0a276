"""Removal of word windows that earlier documents have, by compressed indexes of the contested text.

A window is ``width`` words in a row. Equal windows have equal short shingles, and so the
same least one by hash (Schleimer et al., "Winnowing", 2003). Consecutive windows with
the same least shingle form a *segment*; a window can only repeat in segments under the
same shingle. That settles most text without looking at it again:

* A shingle with one segment text: the segment is new in its first document, a whole repeat in later ones.
* A shingle with several segment texts: each is kept once, from its first document, and
  sent to a shard with its shingle. The shard builds an FM-index of them and streams
  them through it; backward search tells how far they match smaller documents, and
  stretches of at least ``width`` words are reported.
* A shingle with very many segment texts (a common line in ever new company) could
  overfill a shard: those segments are cut into windows, and a plain aggregation finds
  the first document of each.

Segments and windows are told apart by 128-bit digests; the index compares the words themselves.
Copies cost a digest per segment, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.fm_index import FMIndex
from clickscope.llm.shingles import word_hashes
from clickscope.llm.text_arrays import mix, random_words, release_memory, slices_by_size
from clickscope.plans.common import materialize
from clickscope.session import new_run_dir

WINDOW_WORDS = 50
SHINGLE_WORDS = 12
WORDS_PER_SHARD = 1 << 18
SEGMENTS_PER_SHINGLE = 1 << 12
SLICE_BYTES = 1 << 20
SPANS = "array<struct<start:int,stop:int>>"


def normalised(text: str | None) -> bytes:
    """The words of a text, which end at the space and at bytes 9 to 13, with one space between."""
    return b" ".join((text or "").encode().split())


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(texts: list[bytes], width: int, shingle: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per text with a whole window: its number, where words start, and first window, number of windows and shingle of each segment."""
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)  # texts have no line feeds of their own
    hashes, bounds = word_hashes(data, offsets, fold_case=False)
    gap = (data == 32) | (data == 10)
    starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    factors = random_words(shingle, 17)
    sums = np.zeros(max(0, len(hashes) - shingle + 1), np.uint64)
    for k in range(shingle):
        sums += hashes[k:k + len(sums)] * factors[k]
    sums = mix(sums)
    for number, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if high - low >= width:
            least = _sliding_least(sums[low:high - shingle + 1], width - shingle + 1)
            first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
            yield number, starts[low:high] - offsets[number], first, np.diff(np.append(first, len(least))), least[first].view(np.int64)


def _stretch(text: bytes, starts: np.ndarray, first: int, words: int) -> bytes:
    end = int(starts[first + words]) - 1 if first + words < len(starts) else len(text)
    return text[int(starts[first]):end]


def _search_shard(rows: pd.DataFrame, width: int) -> pd.DataFrame:
    """Spans of ``width`` words and more that texts of smaller documents in the shard have too."""
    numbers: dict[bytes, int] = {}
    texts = [np.array([numbers.setdefault(word, len(numbers)) for word in text.split(b" ")]) for text in rows["text"]]
    owners = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)[1]
    index = FMIndex(texts, owners)
    lengths = np.array([len(text) for text in texts])
    row, first, last = index.matched_windows(index.starts, index.starts + lengths - width, owners, width)
    hit = rows.iloc[row]
    start = hit["start"].to_numpy() - index.starts[row]
    found = pd.DataFrame({"doc_id": hit["doc_id"], "text_key": hit["text_key"], "start": start + first, "stop": start + last + width})
    release_memory()
    return found


def repeated_windows(spark: SparkSession, docs: DataFrame, width: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text",
                     segments_per_shingle: int = SEGMENTS_PER_SHINGLE) -> DataFrame:
    """``doc_id, n_words, spans, kept``: each text without the words of windows that also start in a document with a smaller id.

    ``spans`` are the removed runs of words, ``kept`` the remaining words with one space
    between. Windows are judged on the input, not on what is left. Null texts have no
    words. Rows that share an id are not smaller than one another; rows without an id
    are kept whole and no source. Other columns are ignored.
    """
    folder, shingle = new_run_dir(spark, "repeated-windows"), min(SHINGLE_WORDS, width)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    key = ["doc_id", "text_key"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_size(batch, "text", SLICE_BYTES):
                texts, rows, columns = [normalised(text.as_py()) for text in part.column("text")], [], []
                digests = []
                for number, starts, first, count, least in segments(texts, width, shingle):
                    rows.append(np.full(len(first), number))
                    columns.append((first, count, least))
                    digests += [xxhash.xxh3_128_digest(_stretch(texts[number], starts, a, n + width - 1))
                                for a, n in zip(first.tolist(), count.tolist(), strict=True)]
                if rows:
                    own = part.take(pa.array(np.concatenate(rows)))
                    first, count, least = (np.concatenate(c) for c in zip(*columns, strict=True))
                    yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("text_key"), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)),
                                                      pa.array(least), pa.array(digests, pa.binary())], ["doc_id", "text_key", "start", "windows", "shingle", "digest"])

    found = materialize(spark, docs.where("doc_id is not null").mapInArrow(
        cut, "doc_id long, text_key long, start int, windows int, shingle long, digest binary"), f"{folder}/segments")
    texts = found.groupBy("shingle", "digest").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    contested = texts.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    told = (texts.join(contested, "shingle", "left").where("texts is not null or first_doc < last_doc")
            .select("shingle", "digest", "first_doc", F.coalesce("texts", F.lit(1)).alias("texts")))
    marked = materialize(spark, found.join(told, ["shingle", "digest"]).drop("digest"), f"{folder}/marked")
    whole = marked.where("doc_id > first_doc").select(*key, "start", (F.col("start") + F.col("windows") - 1 + width).alias("stop"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = normalised(row["text"])
                starts = np.concatenate(([0], np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1))
                wanted = row["wanted"]
                for low in range(0, len(wanted), 4096):
                    part = wanted[low:low + 4096]
                    yield pa.RecordBatch.from_pylist([{"doc_id": row["doc_id"], "text_key": row["text_key"], "start": w["start"], "shingle": w["shingle"], "texts": w["texts"],
                                                       "text": _stretch(text, starts, w["start"], w["windows"] + width - 1)} for w in part],
                                                     schema=pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()),
                                                                       ("shingle", pa.int64()), ("texts", pa.int64()), ("text", pa.binary())]))

    first_ones = marked.where("doc_id = first_doc and texts > 1")
    wanted = first_ones.groupBy(*key).agg(F.collect_list(F.struct("start", "windows", "shingle", "texts")).alias("wanted"))
    distinct_docs = docs.join(wanted, key).dropDuplicates(key)
    cut_texts = materialize(spark, distinct_docs.mapInArrow(
        cut_out, "doc_id long, text_key long, start int, shingle long, texts long, text binary"), f"{folder}/contested")

    crowded = F.col("texts") > segments_per_shingle
    words = first_ones.where(~crowded).agg(F.sum(F.col("windows") + width)).first()[0] or 0
    shard = F.pmod(F.xxhash64("shingle"), F.lit(words // WORDS_PER_SHARD + 1))
    span_type = "doc_id long, text_key long, start int, stop int"
    searched = cut_texts.where(~crowded).groupBy(shard).applyInPandas(lambda rows: _search_shard(rows, width), span_type)

    def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = row["text"]
                starts = np.concatenate(([0], np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1))
                n = len(starts) - width + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["doc_id"])), pa.array(np.full(n, row["text_key"])), pa.array(np.arange(row["start"], row["start"] + n, dtype=np.int32)),
                     pa.array([xxhash.xxh3_128_digest(_stretch(text, starts, a, width)) for a in range(n)], pa.binary())], ["doc_id", "text_key", "start", "digest"])

    windows = cut_texts.where(crowded).mapInArrow(cut_windows, "doc_id long, text_key long, start int, digest binary")
    earliest = windows.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    single = windows.join(earliest, "digest").where("doc_id > first_doc").select(*key, "start", (F.col("start") + width).alias("stop"))

    spans = (whole.unionByName(searched).unionByName(single).groupBy(*key)
             .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, removed, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                words, runs = (text.as_py() or "").encode().split(), []
                for span in found or []:
                    if runs and span["start"] <= runs[-1]["stop"]:
                        runs[-1]["stop"] = max(runs[-1]["stop"], span["stop"])
                    else:
                        runs.append(span)
                edges = [0, *(edge for run in runs for edge in (run["start"], run["stop"])), len(words)]
                n_words.append(len(words))
                removed.append(runs)
                kept.append(b" ".join([word for a, b in zip(edges[::2], edges[1::2], strict=True) for word in words[a:b]]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()),
                                              pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                                              pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "spans", "kept"])

    return docs.join(spans, key, "left").select("doc_id", "text", "spans").mapInArrow(remove, f"doc_id long, n_words long, spans {SPANS}, kept string")
