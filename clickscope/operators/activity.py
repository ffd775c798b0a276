"""Per-user activity: daily counts, running numbers and threshold alerts.

Numbering a user's events within a day is an ordered computation, and one user
(a scraper) may own a large share of all rows. No operator here sorts a whole
user-day in one task. Instead rows are first counted per (user, period, second):
a user-day has at most 86,400 distinct seconds whatever its volume, so a running
sum over those counts is a bounded window, and it tells each second how many of
the user's events came before it. Alerts only need that per-second table; the
full per-row numbering adds a join back and a numbering inside each second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions import time as t
from clickscope.operators.parts import parts_for

DEFAULT_THRESHOLD = 20


def _period_start(ts_ms_col: str, period_ms: int):
    return t.floor_to(ts_ms_col, period_ms)


def daily_activity(events: DataFrame, user_col: str = "user_id", ts_ms_col: str = "ts_ms") -> DataFrame:
    """Events per user and UTC day: ``user_id, day_end_ms, event_count``.

    Every row counts, whatever its behaviour; each event counts toward its own day.
    """
    return (events.groupBy(F.col(user_col).alias("user_id"), t.day_end(ts_ms_col).alias("day_end_ms"))
            .agg(F.count(F.lit(1)).alias("event_count")))


def per_second_counts(events: DataFrame, user_col: str = "user_id", ts_ms_col: str = "ts_ms",
                      period_ms: int = t.DAY_MS) -> DataFrame:
    """Rows per user, period and event time, with the count of earlier rows in the period.

    Output: ``user_id, period_start_ms, ts_ms, cnt, before, total`` where
    ``before`` counts the user's rows in the period with a smaller time and
    ``total`` all of them. The running sum is over distinct times only, so its
    group is bounded by the period length in seconds, not by the user's volume.
    """
    parts = parts_for(events)
    # A user seldom has two rows in one second, so counts per input split would fill memory and save little.
    rows = events.select(F.col(user_col).alias("user_id"), _period_start(ts_ms_col, period_ms).alias("period_start_ms"),
                         F.col(ts_ms_col).alias("ts_ms")).repartition(parts, "user_id", "ts_ms")
    counts = (rows.groupBy("user_id", "period_start_ms", "ts_ms").agg(F.count(F.lit(1)).alias("cnt"))
              .repartition(parts, "user_id", "period_start_ms"))
    by_period = Window.partitionBy("user_id", "period_start_ms")
    running = by_period.orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("before", F.coalesce(F.sum("cnt").over(running), F.lit(0)))
            .withColumn("total", F.sum("cnt").over(by_period)))


def threshold_crossings(per_second: DataFrame, threshold: int) -> DataFrame:
    """The time at which each user-period's running count reaches ``threshold``.

    The row numbered ``threshold`` lies in the second where ``before < threshold
    <= before + cnt``; at most one second per user-period qualifies.
    """
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    th = F.lit(threshold)
    return per_second.where((F.col("before") < th) & (F.col("before") + F.col("cnt") >= th))


def threshold_alerts(events: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                     period_ms: int = t.DAY_MS, user_col: str = "user_id",
                     ts_ms_col: str = "ts_ms") -> DataFrame:
    """One alert per user and period whose event count reaches ``threshold``.

    ``ts_ms`` is the time of the event numbered ``threshold`` in time order;
    reaching, not exceeding, triggers, and later events of the period never
    alert again. Output: ``user_id, ts_ms, event_count``.
    """
    crossed = threshold_crossings(per_second_counts(events, user_col, ts_ms_col, period_ms), threshold)
    return crossed.select("user_id", "ts_ms", F.lit(threshold).cast("long").alias("event_count"))


def flagged_user_days(events: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """User-days that reached ``threshold``: ``user_id, day_end_ms, event_count, alert_ts_ms``."""
    crossed = threshold_crossings(per_second_counts(events), threshold)
    return crossed.select("user_id", F.try_add(F.col("period_start_ms"), F.lit(t.DAY_MS)).alias("day_end_ms"),
                          F.col("total").alias("event_count"), F.col("ts_ms").alias("alert_ts_ms"))


def running_count(events: DataFrame, order_tiebreak: str = "log_offset", user_col: str = "user_id",
                  ts_ms_col: str = "ts_ms", period_ms: int = t.DAY_MS) -> DataFrame:
    """Number each user's events from 1 in time order, restarting every period.

    Ties in time are broken by ``order_tiebreak``. Adds ``n`` (bigint). The
    numbering inside one second is the only sort over raw rows, and its group is
    one user's events in one second.
    """
    per_second = per_second_counts(events, user_col, ts_ms_col, period_ms).select(
        F.col("user_id").alias("_user"), F.col("period_start_ms").alias("_period"),
        F.col("ts_ms").alias("_ts"), F.col("before").alias("_before"))
    keyed = events.withColumn("_row_period", _period_start(ts_ms_col, period_ms))
    joined = keyed.join(per_second, (F.col(user_col) == F.col("_user"))
                        & (F.col("_row_period") == F.col("_period")) & (F.col(ts_ms_col) == F.col("_ts")))
    within = Window.partitionBy("_user", "_period", "_ts").orderBy(order_tiebreak)
    return joined.select(*events.columns,
                         (F.col("_before") + F.row_number().over(within)).cast("long").alias("n"))


def behavior_mix(events: DataFrame, behaviors: tuple[str, ...] = ("pv", "cart", "fav", "buy"),
                 user_col: str = "user_id", ts_ms_col: str = "ts_ms") -> DataFrame:
    """Per user and UTC day, rows split by exact behaviour value plus ``other`` and ``total``.

    ``other`` counts every remaining row: null, empty, differently cased or
    padded values. One aggregation with conditional counts; no pivot pass.
    """
    b = F.col("behavior")
    known = [F.sum(F.when(b == F.lit(v), 1).otherwise(0)).cast("long").alias(v) for v in behaviors]
    other = F.sum(F.when(b.isin(*behaviors), 0).otherwise(1)).cast("long").alias("other")
    return (events.groupBy(F.col(user_col).alias("user_id"), t.day_end(ts_ms_col).alias("day_end_ms"))
            .agg(*known, other, F.count(F.lit(1)).alias("total")))
