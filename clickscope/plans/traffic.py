"""Web traffic of the shop front end: URL counts, hot pages and signed-in visitors.

URLs are exact text; case, a trailing ``/``, the query and the fragment all
make different URLs. Every request counts, whatever its method or status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions import time as t
from clickscope.operators.ranking import top_n
from clickscope.operators.windows import DEFAULT_SIZE_MS, DEFAULT_SLIDE_MS, distinct_per_window, sliding_counts
from clickscope.sources import tables


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return (tables.read_page_requests(spark, data_dir)
            .where(F.col("ts_sec").isNotNull() & F.col("url").isNotNull())
            .withColumn("ts_ms", t.seconds_to_ms("ts_sec")))


def sliding_url_views(spark: SparkSession, data_dir: str, size_ms: int = DEFAULT_SIZE_MS,
                      slide_ms: int = DEFAULT_SLIDE_MS) -> DataFrame:
    """Requests per URL in sliding windows: ``url, window_start_ms, window_end_ms, views``."""
    return sliding_counts(_requests(spark, data_dir), "url", size_ms=size_ms, slide_ms=slide_ms)


def rank_urls(counts: DataFrame, n: int = 5) -> DataFrame:
    ranked = top_n(counts, "window_end_ms", "views", "url", n)
    return ranked.select("window_start_ms", "window_end_ms", "rnk", "url", "views")


def hot_pages(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most requested URLs of every sliding hour."""
    return rank_urls(sliding_url_views(spark, data_dir), n)


def hourly_page_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct signed-in users per UTC hour: ``window_start_ms, window_end_ms, visitors``."""
    signed_in = _requests(spark, data_dir).where(F.col("user_id").isNotNull())
    return distinct_per_window(signed_in, "user_id", count_col="visitors")


# DuckDB statements of the results, over a ``page_requests`` view.
SLIDING_URL_VIEWS_SQL = """
SELECT url, window_end_ms - 3600000 AS window_start_ms, window_end_ms, count(*) AS views
FROM (SELECT url, ts_sec * 1000 - ((ts_sec * 1000 % 300000) + 300000) % 300000 + 300000 * i AS window_end_ms
      FROM page_requests, range(1, 13) r(i) WHERE ts_sec IS NOT NULL AND url IS NOT NULL)
GROUP BY url, window_end_ms
"""

TOP_URLS_PER_WINDOW_SQL = f"""
SELECT window_start_ms, window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, url) AS rnk, url, views
FROM ({SLIDING_URL_VIEWS_SQL}) QUALIFY rnk <= 5
"""

HOURLY_PAGE_VISITORS_SQL = """
SELECT ts_sec * 1000 - ((ts_sec * 1000 % 3600000) + 3600000) % 3600000 AS window_start_ms,
       ts_sec * 1000 - ((ts_sec * 1000 % 3600000) + 3600000) % 3600000 + 3600000 AS window_end_ms,
       count(DISTINCT user_id) AS visitors
FROM page_requests WHERE user_id IS NOT NULL AND ts_sec IS NOT NULL GROUP BY 1, 2
"""
