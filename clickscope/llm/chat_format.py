"""Conversations as training text, assembled column by column.

A turn becomes ``<|turn|>role<|text|>text<|end|>`` and a line break. Roles and texts get a
backslash after every ``<`` and ``[``, which all common control strings start with, so
none survives inside a text, and dropping those backslashes restores it. Segment
lengths, their offsets and the place of every byte are computed in numpy, and headers
and contents are copied into one preallocated buffer per batch.

Rows are ranged by conversation and turn, so one very long conversation spreads over
tasks; it comes out as several parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.text_arrays import slices_by_size, utf8_column

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>\n"
LEARNED_ROLE = "assistant"
SLICE_BYTES = 4 << 20
ESCAPE, OPENING = ord("\\"), np.zeros(256, bool)
OPENING[[ord("<"), ord("[")]] = True


def _escaped_lengths(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each byte lands once escapes are put in, and the length of each value."""
    places = np.concatenate(([0], np.cumsum(1 + OPENING[data], dtype=np.int64)))
    return places, places[offsets[1:]] - places[offsets[:-1]]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one byte buffer, the start of each turn (and the end), and each text's start and end."""
    columns = [utf8_column(roles), utf8_column(texts)]
    (role_places, role_lengths), (text_places, text_lengths) = (_escaped_lengths(*column) for column in columns)
    count = len(role_lengths)
    lengths = np.stack([np.full(count, len(TURN)), role_lengths, np.full(count, len(TEXT)), text_lengths, np.full(count, len(END))], axis=1)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    starts = offsets[:-1].reshape(count, 5)
    buffer = np.full(offsets[-1], ESCAPE, np.uint8)
    for segment, mark in ((0, TURN), (2, TEXT), (4, END)):
        buffer[starts[:, segment, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for segment, places, (data, bounds) in ((1, role_places, columns[0]), (3, text_places, columns[1])):
        shift = np.repeat(starts[:, segment] - places[bounds[:-1]], np.diff(bounds))
        buffer[places[:-1] + shift] = data
    return buffer, np.append(starts[:, 0], offsets[-1]), np.stack([starts[:, 3], starts[:, 4]], axis=1)


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Formatted conversations: ``conv_id, first_turn, part, n_turns, formatted, loss_spans``.

    Most conversations are one row; the parts of the others follow each other by
    ``first_turn``, then ``part``. ``loss_spans`` are the byte ranges of ``formatted``
    that a model learns from: the assistant's texts. Null roles and texts count as
    empty, a null turn comes first, turns with the same number are ordered by role
    and text, and repeated rows are turns of their own. Other columns are ignored.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 0
        for batch in batches:
            for rows in slices_by_size(batch, "text", SLICE_BYTES):
                buffer, starts, spans = assemble(rows.column("role"), rows.column("text"))
                ids = rows.column("conv_id").dictionary_encode("encode").indices.to_numpy()
                bounds = np.flatnonzero(np.diff(ids, prepend=-1, append=-1))
                learned = np.flatnonzero(rows.column("role").to_numpy(zero_copy_only=False) == LEARNED_ROLE)
                own = starts[bounds[np.searchsorted(bounds, learned, "right") - 1]]
                pairs = pa.StructArray.from_arrays([pa.array(spans[learned, i] - own) for i in (0, 1)], ["start", "end"])
                first = pa.array(bounds[:-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("conv_id").take(first), rows.column("turn").take(first), pa.array(part + np.arange(len(first))),
                     pa.array(np.diff(bounds)),
                     pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(starts[bounds].astype(np.int32)), pa.py_buffer(buffer)]),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, bounds).astype(np.int32)), pairs)],
                    ["conv_id", "first_turn", "part", "n_turns", "formatted", "loss_spans"])
                part += len(first)

    return (rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(write, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, first_turn long, part long, n_turns long, "
                               "formatted binary, loss_spans array<struct<start: long, end: long>>"))


def unescape(data: bytes) -> bytes:
    return data.replace(b"<\\", b"<").replace(b"[\\", b"[")


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """Role and text of each turn of a formatted part."""
    turns = [turn.removeprefix(TURN).split(TEXT) for turn in formatted.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted parts:
    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.

    ``turns_sha256`` covers each turn's role and text, each with a line break;
    ``loss_sha256`` all text under the loss spans. Parts stream through in order, so a
    conversation of any length takes no more memory than one batch.
    """
    def summary(conv_id, turns: int, chars: int, loss: int, digests: list) -> dict:
        return {"conv_id": conv_id, "n_turns": turns, "turns_sha256": digests[0].hexdigest(), "loss_chars": loss,
                "loss_sha256": digests[1].hexdigest(), "formatted_chars": chars}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = None
        current, turns, chars, loss, digests = None, 0, 0, 0, []
        for batch in batches:
            kinds = pa.schema([batch.schema.field("conv_id"), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                               ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            done = []
            for conv_id, data, spans in zip(*(batch.column(c) for c in ("conv_id", "formatted", "loss_spans")), strict=True):
                conv_id, data = conv_id.as_py(), data.as_py()
                if not digests or conv_id != current:
                    done += [summary(current, turns, chars, loss, digests)] if digests else []
                    current, turns, chars, loss, digests = conv_id, 0, 0, 0, [hashlib.sha256(), hashlib.sha256()]
                found = read_turns(data)
                turns, chars = turns + len(found), chars + len(data.decode())
                digests[0].update(b"".join(role + b"\n" + text + b"\n" for role, text in found))
                learned = b"".join(unescape(data[span["start"]:span["end"]]) for span in spans.as_py())
                loss += len(learned.decode())
                digests[1].update(learned)
            yield pa.RecordBatch.from_pylist(done, kinds)
        if digests:
            yield pa.RecordBatch.from_pylist([summary(current, turns, chars, loss, digests)], kinds)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn", "part")
            .mapInArrow(digest, f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
                                "loss_chars long, loss_sha256 string, formatted_chars long"))
