"""Toxicity by held-out accuracy, vector search by brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickscope.llm import toxicity, vector_search


def test_toxicity_on_held_out_texts(spark):
    # Made-up words stand for insults; every third text has one.
    rng = np.random.default_rng(5)
    plain, insults = [f"w{i}x{i * 7 % 31}" for i in range(400)], ["grumblosh", "snarkwit", "blunderoof"]
    rows = [(i, " ".join([*rng.choice(plain, 60), insults[i % 9 // 3]] if i % 3 == 0 else rng.choice(plain, 60)), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame([*rows, (600, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where(~toxicity.held_out()).select("doc_id", "toxic"))
    scored = table.where(toxicity.held_out()).select("toxic", toxicity.toxicity_score(spark, model)("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == (r.toxic == 1) for r in scored]) > 0.97
    assert all(0 <= r.score <= 1 for r in table.select(toxicity.toxicity_score(spark, model)("text").alias("score")).collect())


def test_toxicity_without_labels(spark):
    table = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = toxicity.train(table, spark.createDataFrame([], "doc_id long, toxic int"))
    assert table.select(toxicity.toxicity_score(spark, model)(F.col("text"))).first()[0] < 0.01


@pytest.mark.parametrize("copies", [0, 300])
def test_top_k_matches_brute_force(spark, monkeypatch, copies):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 400)
    rng = np.random.default_rng(3)
    table = rng.normal(size=(900, 8))
    table[:copies] = table[0]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(table)]
    odd = [(2000, None, 1), (2001, [1.0, None], 1), (2002, [float("nan")] * 8, 1), (2003, [], 1), (None, [1.0] * 8, 1)]
    vectors = vector_search.scaled_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, block int"))
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 7).orderBy("query_id", "rank").collect()
    scaled = np.floor(table * 64).astype(int)
    expected = []
    for query in range(0, 900, 50):
        scores = scaled @ scaled[query]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:7]
        expected += [(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert list(map(tuple, found)) == expected


@pytest.mark.parametrize("kept", [1 << 20, 50])
def test_top_k_of_large_components_and_ties(spark, monkeypatch, kept):
    monkeypatch.setattr(vector_search, "PAIRS_KEPT", kept)
    rng = np.random.default_rng(4)
    for scale in (1, 2**22):
        table = rng.integers(-3, 4, (300, 4)) * scale
        rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)]
        vectors = vector_search.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        found = vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 9).orderBy("query_id", "rank").collect()
        scores = (table * 64).astype(object) @ (table * 64).astype(object).T
        expected = [(q, rank, i, scores[q, i]) for q in range(0, 300, 20)
                    for rank, i in enumerate(sorted((i for i in range(300) if i != q), key=lambda i: (-scores[q, i], i))[:9], 1)]
        assert list(map(tuple, found)) == expected


def test_top_k_of_nothing(spark):
    none = vector_search.scaled_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert vector_search.top_k(none, none).collect() == []
