"""Approximate heavy hitters per sliding window from bounded-size sketches.

Rows are summarised once per slide by Spark's own frequent-items sketches, which merge:
a window's sketch is the union of those of its slides. Every estimate is within about
``3.5 / capacity`` of the window's rows of the true count. Memory per slide is bounded by
``capacity``, whatever the number of rows or distinct keys; the shuffle carries sketches, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions import time as t

DEFAULT_CAPACITY = 1000


def approx_window_top_n(rows: DataFrame, key_col: str = "item_id", size_ms: int = 3_600_000,
                        slide_ms: int = 300_000, n: int = 5, capacity: int = DEFAULT_CAPACITY,
                        ts_ms_col: str = "ts_ms") -> DataFrame:
    """Approximate top ``n`` keys per sliding window: ``window_end_ms, rnk, <key_col>, views``.

    At least ``n`` keys are tracked, whatever ``capacity`` says. A window so even that its
    sketch is sure of no key lists one of its keys with a single view.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    tracked = max(capacity, n)
    slides = (rows.select(F.col(key_col).cast("string").alias("key"), t.next_boundary(ts_ms_col, slide_ms).alias("slide_end_ms"))
              .groupBy("slide_end_ms").agg(F.expr(f"approx_top_k_accumulate(key, {tracked})").alias("sketch"), F.max("key").alias("any_key")))
    ends = F.sequence(F.col("slide_end_ms"), F.try_add("slide_end_ms", F.lit(size_ms - slide_ms)), F.lit(slide_ms))
    windows = (slides.select(F.explode(ends).alias("window_end_ms"), "sketch", "any_key").groupBy("window_end_ms")
               .agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {n})").alias("top"), F.max("any_key").alias("any_key")))
    unsure = F.array(F.struct(F.col("any_key").alias("item"), F.lit(1).cast("long").alias("count")))
    ranked = windows.select("window_end_ms", F.posexplode(F.when(F.size("top") > 0, F.col("top")).otherwise(unsure)).alias("position", "found"))
    return ranked.select("window_end_ms", (F.col("position") + 1).cast("long").alias("rnk"), F.col("found.item").alias(key_col),
                         F.col("found.count").alias("views"))
