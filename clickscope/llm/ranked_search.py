"""Ranked lexical search with a limited number of accumulators.

Documents are first reduced to the counts of the terms that some query has, which is a
small stored table; document frequencies and lengths come from it. Then each block of
documents is searched term at a time (Moffat and Zobel, "Self-indexing inverted files",
1996): a query's rarest term comes first, and every document it meets gets an
accumulator. Once the terms still to come could not lift a new document to the k-th best
partial score, no accumulator is added any more, and later terms only update those
that exist, so all scores are exact. The best of each block are merged per query.

All arithmetic but the logarithm is in 64-bit integers, so equal inputs tie exactly.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.text_arrays import runs_in_pieces
from clickscope.plans.common import materialize
from clickscope.session import new_run_dir

# Runs of letters and digits: ASCII ones and every character beyond ASCII. ASCII letters are lower-cased before.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
QUERIES_AT_ONCE = 1000
BLOCK_DOCUMENTS = 1 << 16
# Score of a term: weight * SCALE * tf / (SATURATION * tf + 12 * m), m being about 100 for a text of mean length.
SCALE, SATURATION, LENGTH_SHARE = 1_000_000_000, 1000, 25


def count_terms(text: str | None) -> Counter[bytes]:
    counts: Counter[bytes] = Counter()
    for terms in runs_in_pieces(TERM, (text or "").encode().lower()):
        counts.update(terms)
    return counts


def term_weight(documents: int, frequency: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency + 1)))


def best_of_block(query: list[tuple[int, int]], postings: dict[int, tuple[np.ndarray, np.ndarray]], doc_ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``k`` best documents of a block.

    ``query`` lists (term, weight), rarest first; ``postings`` has the rows of each term and what a weight of one adds there.
    """
    query = [(weight, *postings[term]) for term, weight in query if term in postings]
    bounds = np.cumsum([weight * int(gains.max()) for weight, _, gains in query][::-1])[::-1]
    scores, open_to_new = np.zeros(len(doc_ids), np.int64), True
    for (weight, rows, gains), bound in zip(query, bounds, strict=True):
        if open_to_new and len(scores) > k:
            open_to_new = bound >= np.partition(scores, -k)[-k]
        if not open_to_new:
            known = scores[rows] > 0
            rows, gains = rows[known], gains[known]
        scores[rows] += weight * gains
    least = max(1, np.partition(scores, -k)[-k]) if len(scores) > k else 1
    rows = np.flatnonzero(scores >= least)
    rows = rows[np.lexsort((doc_ids[rows], -scores[rows]))[:k]]
    return rows, scores[rows]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_DOCUMENTS:
            yield pa.Table.from_batches(waiting)
            waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting)


def _search(spark: SparkSession, docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``query`` (position in ``texts``), ``doc_id`` and ``score`` of at least the ``k`` best documents of each query."""
    wanted = [count_terms(text) for text in texts]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts, ends = [], [], [], [0]
            for text in batch.column("text"):
                found = count_terms(text.as_py())
                lengths.append(found.total())
                common = [(numbers[term], n) for term, n in found.items() if term in numbers]
                terms += [term for term, _ in common]
                counts += [n for _, n in common]
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], ["doc_id", "length", "terms", "counts"])

    indexed = materialize(spark, docs.mapInArrow(index, "doc_id long, length long, terms array<int>, counts array<long>"),
                          f"{new_run_dir(spark, 'ranked-search')}/term-counts")
    size = indexed.agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("terms")).first()
    documents, all_terms = size["documents"], size["terms"]
    frequency = dict(indexed.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row per query term at most
    queries = []
    for terms in wanted:
        rarest_first = sorted((frequency[numbers[t]], numbers[t], n) for t, n in terms.items() if numbers[t] in frequency)
        queries.append([(term, n * term_weight(documents, df)) for df, term, n in rarest_first])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            doc_ids, lengths = block["doc_id"].to_numpy(), block["length"].to_numpy()
            terms = block["terms"].combine_chunks()
            rows = np.repeat(np.arange(len(doc_ids)), terms.value_lengths().to_numpy())
            terms, counts = terms.flatten().to_numpy(), block["counts"].combine_chunks().flatten().to_numpy()
            norm = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents // max(1, all_terms)
            gains = SCALE * counts // (SATURATION * counts + 12 * norm[rows])
            order = np.argsort(terms, kind="stable")
            names, starts = np.unique(terms[order], return_index=True)
            postings = {name: (rows[own], gains[own]) for name, own in zip(names.tolist(), np.split(order, starts[1:]), strict=True)} if len(names) else {}
            for number, query in enumerate(queries):
                found, scores = best_of_block(query, postings, doc_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), number, np.int32)), pa.array(doc_ids[found]), pa.array(scores)],
                                                 ["query", "doc_id", "score"])

    return indexed.mapInArrow(search, "query int, doc_id long, score long")


def top_documents(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id",
                  text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each query, equal scores by id.

    Documents and queries without an id take no part; null texts have no terms. Rows that
    share an id are ranked one by one, and queries that repeat whole count once. Only
    documents with a term of the query are listed, so a query may have fewer rows or none.
    Queries are taken ``QUERIES_AT_ONCE`` at a time; each such group reads the documents once.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = (queries.where(F.col(query_id_col).isNotNull())
             .select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).alias("text")).distinct())
    groups = -(-asked.count() // QUERIES_AT_ONCE)
    item_type, results = asked.schema["item_id"].dataType, []
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"query int, item_id {item_type.simpleString()}")
        found = _search(spark, docs, [row["text"] for row in rows], k)
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        results.append(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                       .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
