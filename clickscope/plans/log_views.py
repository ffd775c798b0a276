"""Row-level views of the typed behaviour log and its health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import events as ev
from clickscope.operators import watermark
from clickscope.operators.windows import tumbling_counts
from clickscope.sources import tables


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's time as epoch ms and as a timestamp: ``log_offset, ts_ms, ts``."""
    return ev.event_time(tables.read_user_behavior(spark, data_dir))


def behavior_filter(spark: SparkSession, data_dir: str, behavior: str = ev.PAGE_VIEW) -> DataFrame:
    """Rows whose behaviour equals ``behavior`` exactly, all columns unchanged."""
    return ev.behavior_filter(tables.read_user_behavior(spark, data_dir), behavior)


def day_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed row with the next UTC midnight after it: ``log_offset, ts_ms, day_end_ms``."""
    return ev.day_end(tables.read_user_behavior(spark, data_dir))


def hourly_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC hour and exact behaviour value (null is its own group)."""
    timed = ev.keyed_events(tables.read_user_behavior(spark, data_dir))
    return tumbling_counts(timed, "behavior").select("window_start_ms", "behavior", "events")


def late_arrivals(spark: SparkSession, data_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Arrivals more than ``delay_ms`` behind the latest event time seen before them."""
    timed = ev.keyed_events(tables.read_user_behavior(spark, data_dir))
    return watermark.late_arrivals(timed, delay_ms)


# DuckDB statements of the results, over a ``user_behavior`` view.
EVENT_TIME_SQL = """
SELECT log_offset, ts_sec * 1000 AS ts_ms, make_timestamp(ts_sec * 1000000) AS ts FROM user_behavior
"""

PAGE_VIEW_ROWS_SQL = "SELECT * FROM user_behavior WHERE behavior = 'pv'"

DAY_END_SQL = """
SELECT log_offset, ts_sec * 1000 AS ts_ms,
       ts_sec * 1000 - ((ts_sec * 1000 % 86400000) + 86400000) % 86400000 + 86400000 AS day_end_ms
FROM user_behavior WHERE ts_sec IS NOT NULL
"""

HOURLY_BEHAVIOR_COUNTS_SQL = """
SELECT ts_sec * 1000 - ((ts_sec * 1000 % 3600000) + 3600000) % 3600000 AS window_start_ms,
       behavior, count(*) AS events
FROM user_behavior WHERE ts_sec IS NOT NULL GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = """
WITH arrivals AS (
  SELECT DISTINCT log_offset, user_id, ts_sec * 1000 AS ts_ms FROM user_behavior WHERE ts_sec IS NOT NULL),
marked AS (
  SELECT *, max(ts_ms) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS prior_max_ms
  FROM arrivals)
SELECT log_offset, user_id, ts_ms, prior_max_ms, prior_max_ms - ts_ms AS behind_ms
FROM marked WHERE ts_ms < prior_max_ms - 5000
"""
