"""Merchandising view of the behaviour log: each item's daily funnel.

For every item and UTC day: how often it was viewed, carted, favourited and
bought, and how many distinct users viewed and bought it. Two aggregations, no
distinct-count expansion: rows are first reduced per (item, day, user), which
also splits a heavily viewed item across its users, then summed per (item, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions import time as t
from clickscope.operators import events as ev
from clickscope.sources import tables

FUNNEL_STEPS = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}


def item_funnel(events: DataFrame) -> DataFrame:
    """``item_id, day_end_ms, views, carts, favs, buys, viewers, buyers`` from timed events.

    Rows need an item and a time; behaviours match exactly. ``viewers`` and
    ``buyers`` count distinct non-null users with at least one view or purchase.
    """
    b = F.col("behavior")
    per_user = (events.groupBy("item_id", t.day_end("ts_ms").alias("day_end_ms"), "user_id")
                .agg(*[F.sum(F.when(b == F.lit(v), 1).otherwise(0)).alias(name)
                       for name, v in FUNNEL_STEPS.items()]))
    user_present = F.col("user_id").isNotNull()
    return (per_user.groupBy("item_id", "day_end_ms")
            .agg(*[F.sum(name).cast("long").alias(name) for name in FUNNEL_STEPS],
                 F.count(F.when(user_present & (F.col("views") > 0), 1)).alias("viewers"),
                 F.count(F.when(user_present & (F.col("buys") > 0), 1)).alias("buyers")))


def item_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's daily views, carts, favourites, purchases, viewers and buyers."""
    timed = ev.keyed_events(tables.read_user_behavior(spark, data_dir), "item_id")
    funnel = item_funnel(timed)
    return funnel.where(sum(F.col(name) for name in FUNNEL_STEPS) > 0)


# DuckDB statement of the result, over a ``user_behavior`` view.
ITEM_DAILY_FUNNEL_SQL = """
SELECT item_id, ts_sec * 1000 - ((ts_sec * 1000 % 86400000) + 86400000) % 86400000 + 86400000 AS day_end_ms,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
FROM user_behavior WHERE item_id IS NOT NULL AND ts_sec IS NOT NULL
GROUP BY 1, 2
HAVING views + carts + favs + buys > 0
"""
