"""Toxicity scores from a linear classifier over character n-grams.

A text's features are its distinct hashed n-grams, each scaled by its naive Bayes
log-count ratio (Wang and Manning, "Baselines and Bigrams", 2012); a logistic
regression on top learns their weights. It is fitted on a bounded sample of labelled
texts, up to ``TRAINING_TEXTS`` per class, and scores every text in one pass.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.text_arrays import pack_sorted, release_memory, unpack_sorted

NGRAM_SIZES = (4, 5, 6)
FEATURE_BITS = 20
TRAINING_TEXTS = 3000
# These settings found the most toxic texts in a four-fold cross-validation with at most one false alarm in
# 1,000 clean texts. An n-gram counts as evidence when it is in this many training texts and this one-sided.
LEAST_TEXTS = 5
LEAST_LOG_RATIO = 2.0
RIDGE = 2.0
STEPS = 200
SCAN_CHARS = 1 << 15


@dataclass
class ToxicityModel:
    """Log-odds of a text: ``bias`` plus the weights of its distinct n-grams."""

    weights: np.ndarray
    bias: float

    @functools.cached_property
    def known(self) -> np.ndarray:
        return self.weights != 0


def ngram_features(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of the lower-cased text between two spaces, white space alike, a stretch at a time."""
    text = f" {text.lower()} "
    for start in range(0, len(text), SCAN_CHARS):
        codes = np.frombuffer(text[start:start + SCAN_CHARS + max(NGRAM_SIZES) - 1].encode("utf-32-le", "replace"), "<u4")
        codes = np.where((codes >= 9) & (codes <= 13), np.uint32(32), codes)
        hashed = np.full(len(codes), 1, np.uint32)
        for size in range(1, min(len(codes), max(NGRAM_SIZES)) + 1):
            hashed = (hashed[:len(codes) - size + 1] ^ codes[size - 1:]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
            if size in NGRAM_SIZES:
                yield hashed >> np.uint32(32 - FEATURE_BITS)


def text_log_odds(text: str, model: ToxicityModel) -> float:
    known = [np.empty(0, np.uint32), *(found[model.known[found]] for found in ngram_features(text))]
    return model.bias + float(model.weights[np.unique(np.concatenate(known))].sum())


def _log_ratios(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of each feature's share of toxic texts to its share of others; 0 for weak evidence."""
    inside, outside = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for features, is_toxic in zip(texts, toxic, strict=True):
        (inside if is_toxic else outside)[features] += 1
    ratio = np.log((inside + 1) / (toxic.sum() + 2)) - np.log((outside + 1) / ((~toxic).sum() + 2))
    ratio[(inside + outside < LEAST_TEXTS) | (np.abs(ratio) < LEAST_LOG_RATIO)] = 0
    return ratio


def fit(texts: list[np.ndarray], toxic: np.ndarray, toxic_share: float) -> ToxicityModel:
    """Fit on the distinct features of each text; ``toxic_share`` is the class's share where texts come from."""
    size = 1 << FEATURE_BITS
    prior = np.log(max(toxic_share, 1e-6) / max(1 - toxic_share, 1e-6))
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(size, np.float32), float(prior))
    ratios = _log_ratios(texts, toxic)
    known = [features[ratios[features] != 0] for features in texts]
    rows = np.repeat(np.arange(len(texts)), [len(features) for features in known])
    used, columns = np.unique(np.concatenate(known), return_inverse=True)
    values = ratios[used][columns]
    weights, bias = np.zeros(len(used)), 0.0
    mean, spread = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, STEPS + 1):
        odds = bias + np.bincount(rows, values * weights[columns], len(texts))
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic
        slope = np.append(np.bincount(columns, values * error[rows], len(used)) + RIDGE * weights, error.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        change = 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    full = np.zeros(size, np.float32)
    full[used] = weights * ratios[used]
    return ToxicityModel(full, float(bias + prior - np.log(toxic.sum() / (~toxic).sum())))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on up to ``training_texts`` labelled documents of each class, chosen by a hash of their id.

    Labels other than 0 and 1 and labels without a document are left out. Without
    texts of both classes, every text gets the share of toxic labels as its score.
    """
    labels = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("label_id"), (F.col(label_col) == 1).alias("is_toxic"))
    count, toxic_count = labels.agg(F.count(F.lit(1)), F.count_if("is_toxic")).first()
    chosen = [labels.where(kind).orderBy(F.xxhash64("label_id"), "label_id").limit(training_texts)
              for kind in (F.col("is_toxic"), ~F.col("is_toxic"))]
    texts = docs.select(F.col(id_col).alias("text_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), F.col("text_id") == F.col("label_id"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pack_sorted(np.unique(np.concatenate([np.empty(0, np.uint32), *ngram_features(text.as_py())])).astype(np.uint64))
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("is_toxic"), pa.array(found, pa.binary())], ["is_toxic", "features"])

    rows = sample.select("is_toxic", "text").mapInArrow(features, "is_toxic boolean, features binary").toArrow()
    texts = [unpack_sorted(packed.as_py()).astype(np.int32) for packed in rows.column("features")]
    is_toxic = rows.column("is_toxic").to_numpy().astype(bool)
    del rows
    release_memory()
    model = fit(texts, is_toxic, toxic_count / count if count else 0.0)
    del texts
    release_memory()
    return model


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function from a text to its score, the estimated chance of a toxic label.

    Null and empty texts get the score of a text without evidence.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = np.array([text_log_odds(text or "", shared.value) for text in texts], np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

    return score


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed third of all ids that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1
