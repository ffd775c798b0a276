"""Who to address tomorrow: each known user's chance to buy something on a given day."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.sources import tables

DAY_SECONDS = 86_400
HISTORY_DAYS = 6
DAY = datetime.date(2026, 3, 9)


def _activity_band(events: Column) -> Column:
    """0 without events, else 1 more than the base-2 logarithm, rounded down: at most 64 bands."""
    return F.length(F.regexp_replace(F.bin(events), "^0$", ""))


def next_day_buyers(spark: SparkSession, data_dir: str, day: datetime.date = DAY,
                    history_days: int = HISTORY_DAYS) -> DataFrame:
    """``user_id, probability`` for every user with an event before ``day`` (UTC).

    Users are put into bands by their number of events in the ``history_days`` before the
    day. A band's chance is the share of buyers, on the last day of the log so far, among
    those who were in that band then. It leans towards the share among all users by the weight
    of one user, so it is never 0 or 1. Nothing from ``day`` on is read. Repeated deliveries of an
    event count once; events without a user or time, or at time 0 (clocks never set), don't count.
    """
    start = (day - datetime.date(1970, 1, 1)).days * DAY_SECONDS
    last = start - DAY_SECONDS
    span = history_days * DAY_SECONDS
    time = F.col("ts_sec")
    events = (tables.read_user_behavior(spark, data_dir)
              .where(F.col("user_id").isNotNull() & (time != 0) & (time < start))
              .select("user_id", "log_offset", "ts_sec", F.col("behavior").eqNullSafe("buy").alias("is_buy")).distinct())
    users = events.groupBy("user_id").agg(
        _activity_band(F.count_if(time >= start - span)).alias("band"),
        _activity_band(F.count_if((time >= last - span) & (time < last))).alias("band_before"),
        (F.min("ts_sec") < last).alias("known_before"),
        F.max(F.col("is_buy") & (time >= last)).cast("long").alias("bought"))
    everyone = Window.partitionBy(F.lit(0))  # over the bands, one row each
    buyers, members = F.sum("buyers").over(everyone), F.sum("members").over(everyone)
    overall = (buyers + 1) / (members + 2)
    # Every band in use gets a row, also one that nobody was in the day before.
    was_member = F.col("known_before") & F.col("of_before")
    shares = (users.select("known_before", "bought", F.explode(F.array(
                  F.struct(F.col("band").alias("band"), F.lit(False).alias("of_before")),
                  F.struct(F.col("band_before").alias("band"), F.lit(True).alias("of_before")))).alias("place"))
              .select("known_before", "bought", "place.*").groupBy("band")
              .agg(F.count_if(was_member).alias("members"), F.count_if(was_member & (F.col("bought") == 1)).alias("buyers"))
              .select("band", ((F.col("buyers") + overall) / (F.col("members") + 1)).alias("probability")))
    return users.join(F.broadcast(shares), "band").select("user_id", "probability")
