"""Trending items: every slide, the N items with the most page views in the window ending then.

The job reads the raw behaviour log, parses and validates it, counts page views
per item over sliding windows, ranks each window, renders every leaderboard as
text and appends it to the trending feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions import text
from clickscope.operators import events as ev
from clickscope.operators.parts import parts_for
from clickscope.operators.ranking import top_n
from clickscope.operators.windows import DEFAULT_SIZE_MS, DEFAULT_SLIDE_MS, sliding_counts, slides_per_window, sums_of_slides
from clickscope.plans.common import feed_location, materialize, run_dir
from clickscope.session import new_run_dir
from clickscope.sources import event_log, sinks, tables

RANKED_COLUMNS = ["window_end_ms", "rnk", "item_id", "views"]


def rank_windows(views: DataFrame, key: str = "item_id", size_ms: int = DEFAULT_SIZE_MS,
                 slide_ms: int = DEFAULT_SLIDE_MS, n: int = 5,
                 partition_cols: tuple[str, ...] = (), many_keys: bool = True) -> DataFrame:
    """Top ``n`` keys by views per window end (and per ``partition_cols``).

    When ``n`` keys have at least ``least`` views within one slide, no key with fewer in the
    whole window is among its top ``n``. A key with as many has an even share of them or more
    in one of the window's slides. Most keys never do, so their windows are not summed.
    Counts per slide are written once, as all of these steps read them.
    """
    spark, keys, window = views.sparkSession, [*partition_cols, key], [*partition_cols, "window_end_ms"]
    per_window, folder = slides_per_window(size_ms, slide_ms), new_run_dir(spark, "ranked_windows")
    counted = sliding_counts(views, keys, size_ms=slide_ms, slide_ms=slide_ms, many_keys=many_keys)
    slides = materialize(spark, counted.drop("window_start_ms"), f"{folder}/slides")

    as_many = F.sum("keys").over(Window.partitionBy(*window).orderBy(F.desc("views")))
    nth = (slides.groupBy(*window, "views").agg(F.count(F.lit(1)).alias("keys")).withColumn("as_many", as_many)
           .groupBy(*window).agg(F.max(F.when(F.col("as_many") >= n, F.col("views"))).alias("least")))
    end, others, step = F.col("window_end_ms"), F.lit(size_ms - slide_ms), F.lit(slide_ms)
    least = (nth.select(*partition_cols, F.explode(F.sequence(end, F.try_add(end, others), step)).alias("window_end_ms"), "least")
             .groupBy(*window).agg(F.coalesce(F.max("least"), F.lit(0)).alias("least")))
    least_around = (least.select(*partition_cols, F.explode(F.sequence(F.try_subtract(end, others), end, step)).alias("window_end_ms"), "least")
                    .groupBy(*window).agg(F.min("least").alias("least")))

    # Written, so that Spark knows their size when it plans the join: they are few on a busy log, all on a sparse one.
    able = materialize(spark, slides.join(F.broadcast(least_around), window, "left").where(f"least is null or views * {per_window} >= least")
                       .select(*(F.col(c).alias(f"able_{c}") for c in keys)).distinct(), f"{folder}/able")
    same_key = [F.col(c).eqNullSafe(F.col(f"able_{c}")) for c in keys]
    counts = sums_of_slides(slides.join(able, same_key, "left_semi"), keys, size_ms, slide_ms, parts_for(views))
    ranking = counts.join(F.broadcast(least), window, "left").where("least is null or views >= least")
    return top_n(ranking, window, "views", key, n).select(*partition_cols, "window_end_ms", "rnk", key, "views")


def hot_items(spark: SparkSession, data_dir: str, size_ms: int = DEFAULT_SIZE_MS,
              slide_ms: int = DEFAULT_SLIDE_MS, n: int = 5, display_zone: str = "UTC",
              out_dir: str | None = None, feed_dir: str | None = None) -> DataFrame:
    """The trending-items job over the raw log in ``data_dir``.

    Writes the ranking table and appends the leaderboards to the trending feed
    (default: the shared ``feeds/trending`` folder, kept across runs); returns
    the ranking ``window_end_ms, rnk, item_id, views``.
    """
    out = run_dir(spark, "hot_items", out_dir)
    events = event_log.parse_lines(tables.read_behavior_lines(spark, data_dir))
    views = ev.behavior_filter(events, ev.PAGE_VIEW)
    ranked = materialize(spark, rank_windows(views, "item_id", size_ms, slide_ms, n), f"{out}/ranking")
    boards = text.leaderboards(ranked, zone=display_zone)
    sinks.append_to_feed(boards.orderBy("window_end_ms"), feed_location(spark, "trending", feed_dir),
                         line_col="report")
    return ranked.select(*RANKED_COLUMNS)


def sliding_item_views(spark: SparkSession, data_dir: str, key: str = "item_id",
                       size_ms: int = DEFAULT_SIZE_MS, slide_ms: int = DEFAULT_SLIDE_MS,
                       behavior: str = ev.PAGE_VIEW) -> DataFrame:
    """Views per key in sliding windows over the typed log: ``key, window_start_ms, window_end_ms, views``."""
    views = ev.keyed_events(tables.read_user_behavior(spark, data_dir), key, behavior=behavior)
    return sliding_counts(views, key, size_ms=size_ms, slide_ms=slide_ms, many_keys=True)


def top_n_per_window(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` items by views per sliding window over the typed log."""
    views = ev.keyed_events(tables.read_user_behavior(spark, data_dir), "item_id", behavior=ev.PAGE_VIEW)
    return rank_windows(views, "item_id", n=n)


def hot_items_report(spark: SparkSession, data_dir: str, n: int = 5,
                     display_zone: str = "UTC") -> DataFrame:
    """The leaderboard text of every window over the typed log: ``window_end_ms, report``."""
    return text.leaderboards(top_n_per_window(spark, data_dir, n), zone=display_zone)


def hot_categories(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` categories by page views per sliding hour, categories as written on each row."""
    views = ev.keyed_events(tables.read_user_behavior(spark, data_dir), "category_id", behavior=ev.PAGE_VIEW)
    return rank_windows(views, "category_id", n=n, many_keys=False)


def hot_items_by_behavior(spark: SparkSession, data_dir: str, n: int = 5,
                          behaviors: tuple[str, ...] = ev.BEHAVIORS) -> DataFrame:
    """Top ``n`` items per sliding hour, separately for each exact behaviour value."""
    rows = ev.keyed_events(tables.read_user_behavior(spark, data_dir), "item_id")
    rows = rows.where(F.col("behavior").isin(*behaviors))
    return rank_windows(rows, "item_id", n=n, partition_cols=("behavior",))


def hourly_top_items(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` items by page views per UTC hour (non-overlapping windows)."""
    views = ev.keyed_events(tables.read_user_behavior(spark, data_dir), "item_id", behavior=ev.PAGE_VIEW)
    counts = sliding_counts(views, "item_id", size_ms=DEFAULT_SIZE_MS, slide_ms=DEFAULT_SIZE_MS, many_keys=True)
    ranked = top_n(counts, "window_start_ms", "views", "item_id", n)
    return ranked.select("window_start_ms", "rnk", "item_id", "views")


# DuckDB statements of the results above, over views named after the tables.
# A time's sliding window ends are floor(ts_ms / 300000) * 300000 + 300000 * i
# for i = 1..12; the floor is written with a non-negative modulo.
_TYPED_VIEWS = """
SELECT {key} AS k, ts_sec * 1000 AS ts_ms FROM user_behavior
WHERE behavior = 'pv' AND {key} IS NOT NULL AND ts_sec IS NOT NULL
"""

_SLIDING = """
SELECT k, window_end_ms - 3600000 AS window_start_ms, window_end_ms, count(*) AS views
FROM (SELECT k, ts_ms - ((ts_ms % 300000) + 300000) % 300000 + 300000 * i AS window_end_ms
      FROM ({rows}), range(1, 13) r(i))
GROUP BY k, window_end_ms
"""

_TOP5 = """
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, k) AS rnk,
       k AS {key}, views
FROM ({counts}) QUALIFY rnk <= 5
"""

SLIDING_ITEM_VIEWS_SQL = f"""
SELECT k AS item_id, window_start_ms, window_end_ms, views
FROM ({_SLIDING.format(rows=_TYPED_VIEWS.format(key='item_id'))})
"""

TOP_ITEMS_PER_WINDOW_SQL = _TOP5.format(
    key="item_id", counts=_SLIDING.format(rows=_TYPED_VIEWS.format(key="item_id")))

TOP_CATEGORIES_PER_WINDOW_SQL = _TOP5.format(
    key="category_id", counts=_SLIDING.format(rows=_TYPED_VIEWS.format(key="category_id")))

HOT_ITEMS_FROM_LINES_SQL = _TOP5.format(key="item_id", counts=_SLIDING.format(rows=f"""
SELECT item_id AS k, ts_ms FROM ({event_log.ACCEPTED_LINES_SQL}) WHERE behavior = 'pv'"""))

LEADERBOARD_TEXT_SQL = f"""
SELECT window_end_ms,
       repeat('=', 40) || chr(10) || 'Window End: '
       || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No.' || rnk || ':  ItemID=' || item_id || '  Views=' || views || chr(10), ''
                     ORDER BY rnk)
       || repeat('=', 40) || chr(10) AS report
FROM ({TOP_ITEMS_PER_WINDOW_SQL}) GROUP BY window_end_ms
"""

TOP_ITEMS_PER_BEHAVIOR_SQL = """
WITH c AS (
  SELECT behavior, item_id, window_end_ms, count(*) AS views
  FROM (SELECT behavior, item_id,
               ts_sec * 1000 - ((ts_sec * 1000 % 300000) + 300000) % 300000 + 300000 * i AS window_end_ms
        FROM user_behavior, range(1, 13) r(i)
        WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND item_id IS NOT NULL AND ts_sec IS NOT NULL)
  GROUP BY ALL)
SELECT behavior, window_end_ms,
       row_number() OVER (PARTITION BY behavior, window_end_ms ORDER BY views DESC, item_id) AS rnk,
       item_id, views
FROM c QUALIFY rnk <= 5
"""

TOP_ITEMS_PER_HOUR_SQL = """
WITH c AS (
  SELECT item_id, ts_sec * 1000 - ((ts_sec * 1000 % 3600000) + 3600000) % 3600000 AS window_start_ms,
         count(*) AS views
  FROM user_behavior WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_sec IS NOT NULL
  GROUP BY ALL)
SELECT window_start_ms,
       row_number() OVER (PARTITION BY window_start_ms ORDER BY views DESC, item_id) AS rnk,
       item_id, views
FROM c QUALIFY rnk <= 5
"""
