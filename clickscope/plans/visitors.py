"""Unique visitors: exact and approximate distinct users per hour and per day.

Hourly counts feed the visitor feed, one text line per hour. User ids are exact
text: case, spaces, leading zeros and full-width digits make different users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions import text
from clickscope.functions import time as t
from clickscope.operators import events as ev
from clickscope.operators.windows import approx_distinct_per_window, distinct_per_window
from clickscope.plans.common import feed_location, materialize, run_dir
from clickscope.sources import event_log, sinks, tables

HOURLY_COLUMNS = ["window_start_ms", "window_end_ms", "active_users"]
# Relative standard error of the HyperLogLog++ sketches; the estimates must stay
# within 5% of the exact count, five standard errors away.
APPROX_RELATIVE_SD = 0.01


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.keyed_events(tables.read_user_behavior(spark, data_dir), "user_id", behavior=ev.PAGE_VIEW)


def active_users(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 feed_dir: str | None = None) -> DataFrame:
    """The hourly unique-visitor job over the raw log in ``data_dir``.

    Parses and validates the lines, counts distinct page-viewing users per UTC
    hour, writes the table, and appends one ``Window: ... | Active Users: n``
    line per hour to the visitor feed.
    """
    out = run_dir(spark, "active_users", out_dir)
    parsed = event_log.parse_lines(tables.read_behavior_lines(spark, data_dir))
    views = ev.behavior_filter(parsed, ev.PAGE_VIEW)
    hourly = materialize(spark, distinct_per_window(views, "user_id"), f"{out}/hourly")
    lines = hourly.orderBy("window_start_ms").select(text.active_users_line().alias("line"))
    sinks.append_to_feed(lines, feed_location(spark, "visitors", feed_dir))
    return hourly.select(*HOURLY_COLUMNS)


def hourly_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct page-viewing users per UTC hour of the typed log."""
    return distinct_per_window(_views(spark, data_dir), "user_id")


def active_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visitor-feed line of every hour: ``window_start_ms, line``."""
    return hourly_distinct_users(spark, data_dir).select("window_start_ms", text.active_users_line().alias("line"))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct page-viewing users per UTC day: ``day_start_ms, day_end_ms, active_users``."""
    daily = distinct_per_window(_views(spark, data_dir), "user_id", size_ms=t.DAY_MS)
    return daily.select(F.col("window_start_ms").alias("day_start_ms"),
                        F.col("window_end_ms").alias("day_end_ms"), "active_users")


def approx_hourly_distinct_users(spark: SparkSession, data_dir: str,
                                 relative_sd: float = APPROX_RELATIVE_SD) -> DataFrame:
    """Estimated distinct page-viewing users per UTC hour, in fixed memory per hour."""
    return approx_distinct_per_window(_views(spark, data_dir), "user_id", relative_sd=relative_sd)


def approx_daily_active_users(spark: SparkSession, data_dir: str,
                              relative_sd: float = APPROX_RELATIVE_SD) -> DataFrame:
    """Estimated distinct page-viewing users per UTC day, in fixed memory per day."""
    daily = approx_distinct_per_window(_views(spark, data_dir), "user_id", size_ms=t.DAY_MS,
                                       relative_sd=relative_sd)
    return daily.select(F.col("window_start_ms").alias("day_start_ms"),
                        F.col("window_end_ms").alias("day_end_ms"), "active_users")


# DuckDB statements of the exact results, over views named after the tables.
_HOUR_START = "ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000"

_DISTINCT_HOURLY = f"""
SELECT {_HOUR_START} AS window_start_ms, {_HOUR_START} + 3600000 AS window_end_ms,
       count(DISTINCT user_id) AS active_users
FROM ({{views}}) GROUP BY 1, 2
"""

_TYPED_VIEWS = """
SELECT user_id, ts_sec * 1000 AS ts_ms FROM user_behavior
WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts_sec IS NOT NULL
"""

HOURLY_DISTINCT_USERS_SQL = _DISTINCT_HOURLY.format(views=_TYPED_VIEWS)

ACTIVE_USERS_FROM_LINES_SQL = _DISTINCT_HOURLY.format(
    views=f"SELECT user_id, ts_ms FROM ({event_log.ACCEPTED_LINES_SQL}) WHERE behavior = 'pv'")

ACTIVE_USERS_LINES_SQL = f"""
SELECT window_start_ms,
       'Window: ' || window_start_ms || ' ~ ' || window_end_ms || ' | Active Users: ' || active_users AS line
FROM ({HOURLY_DISTINCT_USERS_SQL})
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS day_start_ms,
       ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 + 86400000 AS day_end_ms,
       count(DISTINCT user_id) AS active_users
FROM ({_TYPED_VIEWS}) GROUP BY 1, 2
"""
