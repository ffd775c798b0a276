"""Token counts under a unigram vocabulary, without building the tokens.

Words are segmented by dynamic programming: an Aho-Corasick automaton lists every
vocabulary piece that ends at each character, and each position keeps only the best
score and its number of pieces. Equal scores go to the longer last piece, as the
common unigram tokenizers do. A character that no path covers scores below any
piece and costs one token per UTF-8 byte. No piece of the vocabularies this serves
continues across a word start, so a text's count is the sum over its words, and
each distinct word of a batch is segmented once.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED_WORDS = 400_000
# A word: the marks that stand for its leading spaces, then everything up to the next mark.
WORDS = regex.compile(f"{WORD_START}+[^{WORD_START}]*")


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece file, without control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class PieceCounter:
    """Counts the pieces of words and remembers a bounded number of them."""

    def __init__(self, vocabulary: dict[str, float]):
        if any(regex.search(f"[^{WORD_START}]{WORD_START}", piece) for piece in vocabulary):
            raise ValueError("a piece continues across a word start, so words can't be counted one by one")
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ending[end].append(match)
        best, pieces = [0.0], [0]
        for end, matches in enumerate(ending):
            top, count, single = float("-inf"), 0, False
            for length, score in sorted(matches, reverse=True):
                single |= length == 1
                total = best[end + 1 - length] + score
                if total > top:
                    top, count = total, pieces[end + 1 - length] + 1
            if not single and best[end] + self.unknown > top:
                top, count = best[end] + self.unknown, pieces[end] + len(word[end].encode())
            best.append(top)
            pieces.append(count)
        return pieces[-1]

    def count_text(self, text: str) -> int:
        if not text:
            return 0
        words, known, total = WORDS.findall(WORD_START + text.replace(" ", WORD_START)), self.known, 0
        for word in words:
            count = known.get(word)
            if count is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                count = known[word] = self.count_word(word)
            total += count
        return total


@functools.cache
def _counter(path: str) -> PieceCounter:
    return PieceCounter(read_vocabulary(path))


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens``, one row per row of ``docs``.

    Null and empty texts have 0 tokens; equal or null ids are counted row by row;
    other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in batches:
            counts = [counter.count_text(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def default_vocabulary(folder: str | None = None) -> str:
    """The 32k piece file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
