"""How purchases come about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.operators import events as ev
from clickscope.sources import tables


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the buyer's earlier views and carts of the item and the time since the first view.

    Returns ``log_offset, user_id, item_id, ts_ms, views, carts, decision_ms``. Only what buyers did
    with items they bought is shuffled as rows, and it is counted per moment before it is put in order, so a
    window sorts the distinct seconds of one user and item. Repeated deliveries count once; events at
    time 0 come from clocks that were never set and don't count.
    """
    events = (ev.keyed_events(tables.read_user_behavior(spark, data_dir), "user_id", "item_id")
              .where(F.col("behavior").isin("buy", "pv", "cart") & (F.col("ts_sec") != 0))
              .select("log_offset", "user_id", "item_id", "ts_ms", "behavior"))
    purchases = events.where("behavior = 'buy'").drop("behavior").distinct()
    path = events.join(purchases.select("user_id", "item_id"), ["user_id", "item_id"], "left_semi").distinct()
    moments = (path.groupBy("user_id", "item_id", "ts_ms")
               .agg(F.count_if(F.col("behavior") == "pv").alias("pv"), F.count_if(F.col("behavior") == "cart").alias("cart")))
    so_far = Window.partitionBy("user_id", "item_id").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = moments.select("user_id", "item_id", "ts_ms", F.sum("pv").over(so_far).alias("views"), F.sum("cart").over(so_far).alias("carts"),
                            (F.col("ts_ms") - F.min(F.when(F.col("pv") > 0, F.col("ts_ms"))).over(so_far)).alias("decision_ms"))
    return (purchases.join(before, ["user_id", "item_id", "ts_ms"])
            .select("log_offset", "user_id", "item_id", "ts_ms", "views", "carts", "decision_ms"))


# DuckDB statement of the result, over a ``user_behavior`` view.
PURCHASE_PATHS_SQL = """
WITH told AS (
  SELECT DISTINCT log_offset, user_id, item_id, behavior, ts_sec * 1000 AS ts_ms FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts_sec <> 0)
SELECT b.log_offset, b.user_id, b.item_id, b.ts_ms, count(*) FILTER (e.behavior = 'pv') AS views,
       count(*) FILTER (e.behavior = 'cart') AS carts, b.ts_ms - min(e.ts_ms) FILTER (e.behavior = 'pv') AS decision_ms
FROM told b JOIN told e ON e.user_id = b.user_id AND e.item_id = b.item_id AND e.ts_ms <= b.ts_ms
WHERE b.behavior = 'buy' GROUP BY b.log_offset, b.user_id, b.item_id, b.ts_ms
"""
