"""Near-duplicate documents: links between similar shingle sets and their components.

1. Each text's set of word shingles is summarised in SetSketch registers (Ertl, 2021):
   minima of exponentially distributed hashes on a logarithmic scale, truncated to 16
   bits. Registers of parts merge by their maximum, and equal ones are about as likely
   as the sets are similar.
2. Texts with the same set are one node from here on.
3. Bands of registers are hashed; a band's nodes are tied to its smallest node, which
   costs one row per node. Ties between texts that the registers show to be unlike are
   dropped. Nodes whose tie is dropped, or so weak that a near duplicate may have lost
   its own, are compared with each other by their registers, band by band. The
   components of all ties are clusters.
4. Inside a cluster, a joint likelihood estimate from registers and set sizes rules out
   clearly dissimilar pairs, and full sets decide the others. Only pairs that could
   still connect two components are looked at, and only links that did are returned.
   Large clusters, like large bands before, are dealt in tiles of bounded size to many tasks.
5. The components of the links are the groups of near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from clickscope.llm.components import connected_components
from clickscope.llm.shingles import shingle_sets
from clickscope.llm.text_arrays import mix, random_words, slices_by_size
from clickscope.plans.common import materialize
from clickscope.session import new_run_dir

BANDS = 32
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
REGISTER_BASE = 1.001
SLICE_BYTES = 1 << 21
TILE_SHINGLES = 1_000_000
# Nodes of a band's tile; two tiles are compared pair by pair.
TILE_NODES = 2048
# What a document weighs in a tile besides its shingles: about one per register.
DOCUMENT_WEIGHT = 250
# Bytes of a shingle hash that are kept for comparing two sets.
SHINGLE_BYTES = 6
STANDARD_ERRORS = 5
# A tie between less similar texts is a chance hit of one band; similar texts share many more.
LEAST_TIE = 0.25


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of one set of 64-bit hashes."""
    factors = (random_words(REGISTERS, 17) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    values, lowest = (shingles >> np.uint64(32)).astype(np.uint32), np.full(REGISTERS, 2**32 - 1, np.uint32)
    for start in range(0, len(values), 1024):
        hashed = values[start:start + 1024] * factors[:, None]
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        np.minimum(lowest, hashed.min(axis=1), out=lowest)
    exponential = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2**32)
    steps = np.floor(1 - np.log(exponential / 32) / math.log(REGISTER_BASE))
    return np.clip(steps, 0, 65535).astype("<u2")


def may_reach(similarity: float, own: np.ndarray, own_size, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the likeliest Jaccard similarity of one set, or of each of several, to each other is at least ``similarity``.

    The log-likelihood of the register comparisons is concave in the similarity,
    so its slope at ``similarity`` tells on which side the maximum lies.
    """
    larger, equal = (own > others).sum(axis=1), (own == others).sum(axis=1)
    u = own_size / (own_size + sizes)
    v = 1 - u
    possible = np.minimum(u, v) > similarity * np.maximum(u, v)
    with np.errstate(divide="ignore", invalid="ignore"):
        slope = (equal / similarity - larger * v / (u - v * similarity)
                 - (REGISTERS - larger - equal) * u / (v - u * similarity))
    return possible & (slope >= 0)


def least_estimate(percent: int) -> float:
    """An estimate that sets sharing ``percent`` of their union practically always reach."""
    threshold = percent / 100
    return threshold - STANDARD_ERRORS * math.sqrt(threshold * (1 - threshold) / REGISTERS)


def joining_links(n: int, partners: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the components among ``n`` nodes; one per pair of components that it joins.

    ``partners`` gives the nodes linked with one node among those that a mask allows.
    """
    component, tested, links = np.arange(n), np.zeros(n, bool), []
    while True:
        largest = np.bincount(component).argmax()
        rest = np.flatnonzero(~tested & (component != largest))
        if not len(rest):
            return links
        x = rest[0]
        tested[x] = True
        linked = partners(x, component != component[x])
        if len(linked):
            joined, first = np.unique(component[linked], return_index=True)
            links += [(int(x), int(linked[i])) for i in first]
            component[np.isin(component, joined)] = component[x]


def likely_links(sizes: np.ndarray, sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Joining links between sets that may share ``percent`` of their union, as far as registers tell."""
    least = least_estimate(percent)
    return joining_links(len(sizes), lambda x, allowed: np.flatnonzero(
        allowed & may_reach(least, sketches[x], sizes[x], sketches, sizes)))


def cell_links(sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Joining links among a few thousand sets."""
    sizes, least = np.array([len(s) for s in sets]), least_estimate(percent)
    _, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    starts, marked = np.concatenate(([0], np.cumsum(sizes))), np.zeros(shingles.max() + 1, bool)

    def partners(x: int, allowed: np.ndarray) -> np.ndarray:
        likely = np.flatnonzero(allowed & may_reach(least, sketches[x], sizes[x], sketches, sizes))
        own = shingles[starts[x]:starts[x + 1]]
        marked[own] = True
        common = np.array([np.count_nonzero(marked[shingles[starts[y]:starts[y + 1]]]) for y in likely], np.int64)
        marked[own] = False
        return likely[100 * common >= percent * (sizes[x] + sizes[likely] - common)]

    return joining_links(len(sets), partners)


def _sketch_texts(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices_by_size(batch, "text", SLICE_BYTES):
            sets = shingle_sets(part.column("text"), words)
            keys = np.array([(s.sum(), mix(s).sum()) for s in sets], np.uint64).view(np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                 pa.array([registers(s).tobytes() for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "key_1", "key_2", "registers"])


def _collect_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices_by_size(batch, "text", SLICE_BYTES):
            short = [s.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES].tobytes() for s in shingle_sets(part.column("text"), words)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(short, pa.binary())], ["doc_id", "shingles"])


def _unpack(shingles: bytes) -> np.ndarray:
    full = np.zeros((len(shingles) // SHINGLE_BYTES, 8), np.uint8)
    full[:, 8 - SHINGLE_BYTES:] = np.frombuffer(shingles, np.uint8).reshape(-1, SHINGLE_BYTES)
    return full.view(">u8").ravel().astype(np.uint64)


def _registers(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<u2").reshape(-1, REGISTERS)


def _band(number: int, registers: str) -> Column:
    width = 2 * BAND_REGISTERS
    return F.xxhash64(F.lit(number), F.substring(registers, width * number + 1, width))


def _cells(members: DataFrame, tiles: DataFrame, group: str) -> DataFrame:
    """Members of each ``group`` dealt to its number of ``tiles``; a cell (``low``, ``high``) has those of two tiles."""
    tile = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")
    return (members.join(tiles, group).withColumn("tile", tile)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select(*members.columns, F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))


def _ties(spark: SparkSession, nodes: DataFrame, percent: int, path: str) -> DataFrame:
    """``a, b``: ties that put any two nodes which share a band and ``percent`` of their shingles into one component."""
    bands = nodes.select("doc_id", F.posexplode(F.array(*[_band(i, "registers") for i in range(BANDS)])).alias("number", "band"))
    lowest = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    ties = (bands.join(lowest, "band").where("doc_id != b").groupBy(F.col("doc_id").alias("a"), "b")
            .agg(F.expr("bit_or(shiftleft(1L, number))").alias("shared")))
    for end in ("a", "b"):
        ties = ties.join(nodes.select(F.col("doc_id").alias(end), F.col("n_shingles").alias(f"size_{end}"),
                                      F.col("registers").alias(f"registers_{end}")), end)
    # A near duplicate of a node this close to the smallest one is tied to that as well: their distances
    # to it differ by no more than the distance between them.
    close = LEAST_TIE + 1 - least_estimate(percent)

    @F.pandas_udf(IntegerType())
    def strength(own: pd.Series, own_size: pd.Series, other: pd.Series, size: pd.Series) -> pd.Series:
        pairs = _registers(own), own_size.to_numpy(), _registers(other), size.to_numpy()
        return pd.Series(may_reach(LEAST_TIE, *pairs).astype(np.int32) + may_reach(close, *pairs))

    shared = F.array_compact(F.array(*[F.when(F.col("shared").bitwiseAND(F.lit(1 << i)) != 0, _band(i, "registers_a")) for i in range(BANDS)]))
    ties = materialize(spark, ties.withColumn("strength", strength("registers_a", "size_a", "registers_b", "size_b"))
                       .select("a", "b", "strength", F.when(F.col("strength") < 2, shared).alias("bands")), path)

    def tie(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        return _named(likely_links(cell["n_shingles"].to_numpy(), _registers(cell["registers"]), percent), cell["doc_id"])

    rest = ties.select(F.col("a").alias("doc_id"), F.explode("bands").alias("band"))
    tiles = rest.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band", F.ceil(F.col("n") / TILE_NODES).cast("int").alias("tiles"))
    cells = _cells(rest, tiles, "band").join(nodes.select("doc_id", "n_shingles", "registers"), "doc_id")
    return ties.where("strength > 0").select("a", "b").unionByName(
        cells.groupBy("band", "low", "high").applyInPandas(tie, "a long, b long"))


def _named(links: list[tuple[int, int]], ids: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two texts are linked when their sets of ``words``-word shingles share at least
    ``percent`` of their union; a component is named by its smallest id, whose
    document is the one kept. Texts without words (null ones too) are linked with
    nothing. Ids must be integers; rows with a null id stand alone, rows that repeat
    an id count as one document. Other columns are ignored.
    """
    run = new_run_dir(spark, "near-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketches = materialize(spark, texts.mapInArrow(
        lambda batches: _sketch_texts(batches, words), "doc_id long, n_shingles long, key_1 long, key_2 long, registers binary"), f"{run}/sketches")
    with_words = sketches.where("n_shingles > 0 and doc_id is not null")
    same_set = ["n_shingles", "key_1", "key_2"]
    nodes = with_words.groupBy(same_set).agg(F.min("doc_id").alias("doc_id"), F.min_by("registers", "doc_id").alias("registers"))
    nodes = materialize(spark, nodes, f"{run}/nodes")

    clusters = connected_components(_ties(spark, nodes, percent, f"{run}/ties")).withColumnRenamed("node", "doc_id")

    members = clusters.join(nodes.select("doc_id", "registers"), "doc_id")
    weight = F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT)
    tiles = clusters.join(nodes.select("doc_id", "n_shingles"), "doc_id").groupBy("component").agg(
        F.ceil(weight / TILE_SHINGLES).cast("int").alias("tiles"))

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        return _named(cell_links([_unpack(s) for s in cell["shingles"]], _registers(cell["registers"]), percent), cell["doc_id"])

    sets = texts.where("doc_id is not null").mapInArrow(lambda batches: _collect_sets(batches, words), "doc_id long, shingles binary")
    links = _cells(members, tiles, "component").join(sets, "doc_id").groupBy("component", "low", "high").applyInPandas(link, "a long, b long")
    groups = connected_components(links)

    named = (nodes.select(*same_set, "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select(*same_set, F.coalesce("component", "doc_id").alias("component_id")))
    joined = with_words.select("doc_id", *same_set).join(named, same_set).select("doc_id", "n_shingles", "component_id")
    alone = sketches.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
