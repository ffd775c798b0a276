"""Packing of tokenised documents into training sequences of one length.

Documents longer than a sequence are first cut into full windows. What is left is
packed best-fit decreasing: from long to short, each piece goes to the open
sequence with the least room that still holds it, found through a segment tree over
remaining capacities. Pieces are packed in hashed groups of a few thousand, which
is enough for tight fits, so groups run in parallel and no task sees the corpus.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickscope.llm.text_arrays import slices_by_size
from clickscope.plans.common import materialize
from clickscope.session import new_run_dir

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2
PIECES_PER_GROUP = 8192
REMEMBERED_WORDS = 1_000_000
SLICE_BYTES = 1 << 22
WORDS_PER_CALL = 1000


class WordTokenizer:
    """Ids of texts under a tokenizer that drops white space, each distinct word encoded once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {b"": b""}

    def _learn(self, words: set[bytes]) -> None:
        """Encode words many at a time; a token's place in the list tells whose it is.

        A full stop or comma after a letter or digit is always a token of its own, so
        words that differ by one only are encoded once.
        """
        stopped = {word for word in words if word.endswith((b".", b",")) and word[-2:-1].isalnum()}
        bare = (words - stopped) | {word[:-1] for word in stopped} | {b".", b","}
        new = [word for word in bare if word not in self.known]
        for start in range(0, len(new), WORDS_PER_CALL):
            group = new[start:start + WORDS_PER_CALL]
            encoded = self.tokenizer.encode([word.decode() for word in group], is_pretokenized=True, add_special_tokens=False)
            data, owners = np.array(encoded.ids, "<u4").tobytes(), np.array(encoded.word_ids, np.int64)
            ends = [0, *(4 * np.searchsorted(owners, np.arange(len(group)), "right")).tolist()]
            self.known.update((word, data[a:b]) for word, a, b in zip(group, ends[:-1], ends[1:], strict=True))
        self.known.update((word, self.known[word[:-1]] + self.known[word[-1:]]) for word in stopped)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit numbers."""
        # The tokenizer lower-cases as well; doing it to A-Z first leaves fewer distinct words.
        split = [text.encode().lower().replace(b"\n", b" ").split(b" ") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {b"": b""}
        self._learn(set(chain.from_iterable(split)).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


class OpenSequences:
    """A segment tree over remaining capacities: which of them some open sequence has."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        if room:
            self.by_room[room].append(sequence)
            node = self.leaves + room
            while node and not self.used[node]:
                self.used[node] = 1
                node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the open sequence with the least room of at least ``length``, and that room."""
        node = self.leaves + length
        while not self.used[node]:
            while node & 1:  # a right child: nothing larger under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.used[node] = 0
            while node > 1 and not self.used[node ^ 1]:
                node >>= 1
                self.used[node] = 0
        return sequence, room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and offset of each length, packed best-fit decreasing."""
    open_sequences, sequences, offsets, n = OpenSequences(capacity), [0] * len(lengths), [0] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_sequences.take(lengths[i])
        sequence, room = found if found else (n, capacity)
        n += not found
        sequences[i], offsets[i] = sequence, capacity - room
        open_sequences.add(sequence, room - lengths[i])
    return sequences, offsets


def token_windows(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                  sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Documents' ids with their end mark, cut into full windows and a rest:
    ``doc_id, start, length, doc_tokens, ids_crc32`` and, if asked for, ``ids``."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    end, step = np.array([END_OF_TEXT], "<u4").tobytes(), 4 * sequence_tokens
    columns = {"start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "ids_crc32": pa.int64()}
    columns |= {"ids": pa.binary()} if with_ids else {}

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            for part in slices_by_size(batch, "text", SLICE_BYTES):
                owners, windows = [], []
                for i, ids in enumerate(tokenizer.encode(part.column("text").to_pylist())):
                    ids += end
                    for at in range(0, len(ids), step):
                        window = ids[at:at + step]
                        owners.append(i)
                        windows.append((at // 4, len(window) // 4, len(ids) // 4, zlib.crc32(window), window))
                values = list(zip(*windows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(owners, pa.int64())),
                     *(pa.array(v, kind) for v, kind in zip(values, columns.values(), strict=False))], ["doc_id", *columns])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(tokenise, f"doc_id {id_type}, start long, length long, doc_tokens long, ids_crc32 long"
                           + ", ids binary" * with_ids)


def pack(spark: SparkSession, docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes:
    ``doc_id, start, length, doc_tokens, ids_crc32, sequence_id, offset``, with ``ids`` if asked for.

    Ids are little-endian unsigned 32-bit numbers; ``ids_crc32`` is their CRC-32.
    Sequences hold at most ``sequence_tokens`` and are gapless from offset 0. A null
    or empty text is its end mark alone. Rows with equal or null ids are packed row
    by row. An empty table gives no pieces; other columns are ignored.
    """
    windows = materialize(spark, token_windows(docs, tokenizer_path, id_col, text_col, sequence_tokens, with_ids)
                          .withColumn("row", F.monotonically_increasing_id()), f"{new_run_dir(spark, 'packing')}/windows")
    groups = windows.count() // PIECES_PER_GROUP + 1

    def lay_out(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("row", ignore_index=True)
        sequences, offsets = best_fit(pieces["length"].tolist(), sequence_tokens)
        return pieces.assign(sequence_id=np.array(sequences, np.int64) + (int(key[0]) << 32), offset=offsets).drop(columns="group")

    small = windows.drop("ids")
    placed = (small.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))).groupBy("group")
              .applyInPandas(lay_out, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in small.schema)
                             + ", sequence_id long, offset long"))
    return (placed.join(windows.select("row", "ids"), "row") if with_ids else placed).drop("row")


def default_tokenizer(folder: str | None = None) -> str:
    """The 49k word tokenizer in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
