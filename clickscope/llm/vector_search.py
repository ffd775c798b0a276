"""Exact top-k search by inner product with M-trees.

Vectors hold integers. With one more coordinate that evens out their lengths, a larger
inner product is a smaller Euclidean distance, so a metric tree can search for it
(Ciaccia et al., "M-tree", 1997). Nodes are pages of entries with a covering radius and
the distance to their parent entry. A group of queries goes through the tree together:
the most promising page comes first, each query skips pages and entries that the
triangle inequality rules out, and one matrix product scores a page for all queries left.

Vectors are dealt to blocks, queries to groups, and each pair of a block and a group
is a task of fixed size that builds the block's tree and searches it; the best of each
block are then merged per query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE_ENTRIES = 128
BLOCK_VECTORS = 8192
GROUP_QUERIES = 4096
# Slack for rounding in bounds; distances between integer vectors differ by far more.
SLACK = 1e-6
# Doubles hold integers exactly up to this; larger products are summed as whole numbers.
EXACT = 2**53
LONGS = np.iinfo(np.int64)
PAIRS_KEPT = 1 << 20


@dataclass
class Page:
    """Entries of one node: rows of the tree's vectors, distances to the parent entry, radii and child pages."""

    rows: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    children: list[Page] | None


class Best:
    """The ``k`` best scores of each query so far, and the pairs that were among them."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.pairs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Take in a score for each of ``queries`` and ``rows``; minus infinity is none."""
        fit = (scores >= self.scores[queries, :1]) & (scores > -np.inf)
        some = np.flatnonzero(fit.any(axis=1))
        query, row = np.nonzero(fit[some])
        self.pairs.append((queries[some][query], rows[row], scores[some][query, row]))
        both, k = np.concatenate((self.scores[queries[some]], scores[some]), axis=1), self.scores.shape[1]
        self.scores[queries[some]] = np.partition(both, -k, axis=1)[:, -k:]  # the least comes first
        if sum(len(rows) for _, rows, _ in self.pairs) > PAIRS_KEPT:
            self.pairs = [self.result()]

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and score of the best pairs, ties to the smaller row."""
        query, row, score = (np.concatenate(column) for column in zip(*self.pairs, strict=True))
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < self.scores.shape[1]
        return query[top], row[top], score[top]


class MTree:
    """A tree over integer vectors with ids; equal vectors are welcome."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        squares = (self.vectors**2).sum(axis=1)
        self.square = squares.max()
        self.even = np.sqrt(self.square - squares)
        self.root = self._build(np.arange(len(ids)), np.zeros(len(ids)))

    def _distances(self, row: int, rows: np.ndarray) -> np.ndarray:
        inner = self.vectors[rows] @ self.vectors[row] + self.even[rows] * self.even[row]
        return np.sqrt(np.maximum(0, 2 * self.square - 2 * inner))

    def _build(self, rows: np.ndarray, to_parent: np.ndarray) -> Page:
        if len(rows) <= PAGE_ENTRIES:
            return Page(rows, to_parent, np.zeros(len(rows)), None)
        pivots = np.linspace(0, len(rows) - 1, min(PAGE_ENTRIES, -(-len(rows) // (PAGE_ENTRIES // 2)))).astype(int)
        table = np.stack([self._distances(rows[p], rows) for p in pivots])
        nearest = table.argmin(axis=0)
        if np.bincount(nearest).max() == len(rows):  # all alike: any even split will do
            nearest = np.arange(len(rows)) * len(pivots) // len(rows)
        used = np.unique(nearest)
        members = [np.flatnonzero(nearest == g) for g in used]
        near = [table[g, m] for g, m in zip(used, members, strict=True)]
        return Page(rows[pivots[used]], to_parent[pivots[used]], np.array([d.max() for d in near]),
                    [self._build(rows[m], d) for m, d in zip(members, near, strict=True)])

    def search(self, queries: np.ndarray, k: int, own_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of each query's ``k`` largest inner products, ties to the smaller id, its own id left out."""
        queries, best = queries.astype(np.float64), Best(len(queries), k)
        base = (queries**2).sum(axis=1) + self.square
        waiting = [(self.root, np.arange(len(queries)), None, np.zeros(len(queries)))]
        while waiting:
            page, asking, to_parent, bound = waiting.pop()
            worst = np.sqrt(np.maximum(0, base - 2 * best.scores[:, 0])) + SLACK
            left = bound <= worst[asking]
            asking, entries = asking[left], np.arange(len(page.rows))
            if to_parent is not None:
                to_parent = to_parent[left]
                skipped = np.abs(to_parent[:, None] - page.to_parent) - page.radii > worst[asking, None]
                entries = np.flatnonzero(~skipped.all(axis=0))
            if not len(asking) or not len(entries):
                continue
            rows = page.rows[entries]
            inner = queries[asking] @ self.vectors[rows].T
            if page.children is None:
                inner[self.ids[rows] == own_ids[asking, None]] = -np.inf
                best.add(asking, rows, inner)
                continue
            distances = np.sqrt(np.maximum(0, base[asking, None] - 2 * inner))
            bounds = np.maximum(0, distances - page.radii[entries])
            for entry in np.argsort(-bounds.mean(axis=0)):  # the nearest goes last and is taken up first
                waiting.append((page.children[entries[entry]], asking, distances[:, entry], bounds[:, entry]))
        query, row, score = best.result()
        return query, self.ids[row], score.astype(np.int64)


def search_whole_numbers(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, k: int,
                         own_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``MTree.search``, for components of any size: every pair is compared in exact arithmetic.

    Scores beyond 64 bits are ranked exactly and returned as the nearest 64-bit number.
    """
    found, vectors = [], vectors.astype(object)
    for number, (query, own) in enumerate(zip(queries.astype(object), own_ids, strict=True)):
        scored = sorted((-score, vec_id) for score, vec_id in zip(vectors @ query, ids.tolist(), strict=True) if vec_id != own)
        found += [(number, vec_id, min(max(-score, LONGS.min), LONGS.max)) for score, vec_id in scored[:k]]
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def scaled_vectors(table: DataFrame, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector`` with components ``floor(scale * x)``.

    Rows with a null id, no vector, an empty one, or a null or non-finite component are left out.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & whole)
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products among ``vectors``.

    Both tables are ``vec_id, vector``. Ties go to the smaller id; a query's own id is
    no candidate; vectors meet only queries of the same length; fewer candidates give
    fewer rows. Rows that repeat an id with the same vector count once.
    """
    vectors, queries = vectors.dropDuplicates(["vec_id", "vector"]), queries.dropDuplicates(["vec_id", "vector"])
    blocks, groups = vectors.count() // BLOCK_VECTORS + 1, queries.count() // GROUP_QUERIES + 1
    cell = ["length", "block", "group"]
    stored = vectors.select("vec_id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))
    asked = queries.select("vec_id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def search(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(group):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        rows, asked_rows = np.stack(block["vector"].to_list()), np.stack(group["vector"].to_list())
        ids, own_ids = block["vec_id"].to_numpy(), group["vec_id"].to_numpy()
        largest = [float(np.abs(x.astype(np.float64)).max()) for x in (rows, asked_rows)]
        if max(largest) * max(largest) * rows.shape[1] < EXACT:
            query, vec_id, score = MTree(ids, rows).search(asked_rows, k, own_ids)
        else:
            query, vec_id, score = search_whole_numbers(ids, rows, asked_rows, k, own_ids)
        return pd.DataFrame({"query_id": own_ids[query], "vec_id": vec_id, "score": score})

    found = (stored.groupBy(cell).cogroup(asked.groupBy(cell))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
