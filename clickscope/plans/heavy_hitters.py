"""Approximate trending items for logs too large for exact per-item window counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import events as ev
from clickscope.operators.heavy_hitters import DEFAULT_CAPACITY, approx_window_top_n
from clickscope.operators.windows import DEFAULT_SIZE_MS, DEFAULT_SLIDE_MS
from clickscope.sources import tables


def approx_hot_items(spark: SparkSession, data_dir: str, n: int = 5,
                     capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Each sliding hour's top ``n`` items by page views, from bounded sketches.

    With the default capacity a reported count is within 0.4% of the window's views of the true count.
    """
    views = ev.keyed_events(tables.read_user_behavior(spark, data_dir), "item_id", behavior=ev.PAGE_VIEW)
    return approx_window_top_n(views, "item_id", DEFAULT_SIZE_MS, DEFAULT_SLIDE_MS, n, capacity)
