"""Spelling variants: frequent words and the rarer words one letter away from them.

The words of a corpus form a finite-state acceptor; composed with a transducer that
makes one edit and with the acceptor again, it accepts exactly the pairs of words one
edit apart (Mohri, "Edit-distance of weighted automata", 2003). The composition is
partitioned by its initial state. Words are cut into pieces at fixed places; as one
edit touches one piece, a near pair shares all letters before and after it. Those
letters are the initial state, and only the pieces in between are composed
(``acceptors``). Where many words share an initial state, words of that length are cut
into more pieces, until no state has too many or pieces are single letters.

Each task sends a word's number of near words and the best of them, never the pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.acceptors import Acceptor, inserted_pairs, replaced_pairs
from clickscope.llm.text_arrays import release_memory, runs_in_pieces
from clickscope.plans.common import materialize
from clickscope.session import new_run_dir

MIN_LETTERS = 7
MIN_COUNT = 2
FORM_RATIO = 10
WORDS_PER_TASK = 1 << 16
WORDS_PER_STATE = 1 << 14
COUNTED_AT_ONCE = 1 << 18
LETTER_RUN = re.compile(rb"[a-z\xc0-\xff]+")


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: runs of letters (A-Z, a-z and U+00C0 to U+00FF; A-Z lower-cased) with enough letters and occurrences.

    Null texts have no words.
    """
    long_run = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_letters)

    def rows(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([word.decode("latin-1") for word in counts], pa.string()),
                                           pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                # In Latin-1 a letter is one byte; characters beyond it become question marks, which are no letters either.
                for words in runs_in_pieces(long_run, (text.as_py() or "").encode("latin-1", "replace").lower(), LETTER_RUN):
                    counts.update(words)
                    if len(counts) > COUNTED_AT_ONCE:
                        yield rows(counts)
                        counts.clear()
        yield rows(counts)

    counted = docs.select(F.col(text_col)).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _cut_words(words: DataFrame, pieces: dict[int, int]) -> DataFrame:
    """Every word once per piece, as the shorter word of a pair (``length`` is its own) and as the longer one (one less).

    ``pieces`` has the number of pieces per length of the shorter word. Adds ``prefix``
    and ``suffix``, all before and after the piece, and whether it is the ``last`` one.
    """
    counts = F.create_map(*[F.lit(x) for pair in pieces.items() for x in pair])
    shorter = words.withColumn("length", F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)))
    dealt = (shorter.withColumn("pieces", counts[F.col("length")]).where("pieces is not null")
             .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))))
    return dealt.select("word", "n", "length", "piece", (F.col("piece") == F.col("pieces") - 1).alias("last"),
                        F.expr("left(word, length * piece div pieces)").alias("prefix"),
                        F.expr("right(word, length - length * (piece + 1) div pieces)").alias("suffix"))


def _pieces_per_length(words: DataFrame) -> dict[int, int]:
    """The fewest pieces per length with which no initial state has more than ``WORDS_PER_STATE`` words."""
    lengths = [row[0] for row in words.select(F.char_length("word")).distinct().collect()]
    pieces = {length: min(2, length) for length in lengths}
    crowded = pieces
    while crowded:
        states = _cut_words(words, crowded).groupBy("length", "piece", "prefix", "suffix").count()
        full = states.where(F.col("count") > WORDS_PER_STATE).select("length").distinct().collect()
        crowded = {row[0]: min(2 * pieces[row[0]], row[0]) for row in full if pieces[row[0]] < row[0]}
        pieces |= crowded
    return pieces


def _matrix(words: np.ndarray) -> np.ndarray:
    """Equally long words as a byte matrix."""
    return np.frombuffer(b"".join(words.tolist()), np.uint8).reshape(len(words), -1)


def _near_words(cut: pd.DataFrame) -> pd.DataFrame:
    """Per word of one task its number of near words and the one with the largest ``n``, ties to the smallest."""
    found = []
    for (length, _, last), part in cut.groupby(["length", "piece", "last"]):
        part = part.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)  # the best near word comes first
        words, group = part["word"].to_numpy(), part.groupby(["prefix", "suffix"], sort=False).ngroup().to_numpy()
        middles = np.array([w[len(a):len(w) - len(b)].encode("latin-1") for w, a, b in zip(words, part["prefix"], part["suffix"], strict=True)])
        order = np.lexsort((middles, group))
        is_short = (part["word"].str.len() == length).to_numpy()[order]
        short, long = order[is_short], order[~is_short]
        if not len(short):
            continue
        own = Acceptor(group[short], _matrix(middles[short]))
        pairs = [(short[i], short[j]) for i, j in replaced_pairs(own)]
        if len(long):
            longer = Acceptor(group[long], _matrix(middles[long]))
            pairs += [(short[i], long[j]) for i, j in inserted_pairs(own, longer, last)]
        if pairs:
            left, right = (np.concatenate(side) for side in zip(*pairs, strict=True))
            n_near, best = np.bincount(np.concatenate((left, right)), minlength=len(part)), np.full(len(part), len(part))
            np.minimum.at(best, left, right)
            np.minimum.at(best, right, left)
            near = np.flatnonzero(n_near)
            found.append(pd.DataFrame({"word": words[near], "n_near": n_near[near], "near": words[best[near]],
                                       "near_n": part["n"].to_numpy()[best[near]]}))
    release_memory()
    return pd.concat(found) if found else pd.DataFrame({"word": [], "n_near": [], "near": [], "near_n": []})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, near, near_n`` for ``words`` (``word, n``, each word once).

    ``n_near`` counts the words that one inserted, deleted or replaced letter turns into
    ``word``; ``near`` is the one with the largest ``n``, the smallest of equal ones, null if there is none.
    """
    pieces = _pieces_per_length(words)
    if not pieces:
        return words.selectExpr("word", "n", "0L AS n_near", "string(null) AS near", "bigint(null) AS near_n")
    cut = _cut_words(words, pieces)
    tasks = cut.count() // WORDS_PER_TASK + 1
    # A state whose words lack a partner of the right length costs little: its composition is empty.
    task = F.pmod(F.xxhash64("length", "piece", "prefix", "suffix"), F.lit(tasks))
    found = cut.groupBy(task).applyInPandas(_near_words, "word string, n_near long, near string, near_n long")
    both = words.selectExpr("word", "n", "0L AS n_near", "string(null) AS near", "bigint(null) AS near_n").unionByName(
        found.selectExpr("word", "bigint(null) AS n", "n_near", "near", "near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    return (both.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")))


def spelling_variants(spark: SparkSession, words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for ``words`` (``word, n``).

    A word's ``form`` is its near word of largest ``n`` if that is at least ``ratio`` (above one)
    times its own, else null. ``root`` is where following forms ends: the word itself if it has none.
    """
    folder = new_run_dir(spark, "spelling-variants")
    near = near_words(materialize(spark, words, f"{folder}/words"))
    has_form = F.col("near_n") >= F.col("n") * ratio
    formed = materialize(spark, near.select("word", F.when(has_form, F.col("near")).alias("form"), "n", "n_near",
                                            F.when(has_form, F.col("near_n")).alias("form_n")), f"{folder}/forms")
    # Each round doubles how far a root looks ahead. Counts grow along the way, so it ends.
    roots, step = formed.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            break
        roots = materialize(spark, roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"{folder}/roots-{step}")
        step += 1
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
