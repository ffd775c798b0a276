"""Which published streaming figures late events have changed since.

A stream reports a window once, when its watermark passes the window's end, and leaves
out rows that arrive later. This nightly check compares what the streams reported with
the complete figures, so that readers of the reports can be told of the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions import time as t
from clickscope.operators import events as ev
from clickscope.operators.parts import parts_for
from clickscope.operators.watermark import with_prior_max
from clickscope.plans.common import materialize
from clickscope.plans.risk import DAILY_USER_ACTIVITY_SQL
from clickscope.plans.visitors import HOURLY_DISTINCT_USERS_SQL
from clickscope.session import new_run_dir
from clickscope.sources import tables
from clickscope.streaming.jobs import (ACTIVE_USERS_DELAY_MS, DAILY_DELAY_MS, STREAM_ACTIVE_USERS_SQL,
                                       STREAM_DAILY_USER_ACTIVITY_SQL)


def report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed visitor and activity figures: ``report, user_id, time_ms, published, final``.

    ``report`` is ``hourly`` (distinct viewers of the hour ending at ``time_ms``, no user) or
    ``daily`` (a user's events of the day ending then). Both come from one table with a row
    per user and hour, which tells how much of it arrived in time.
    """
    rows = ev.keyed_events(tables.read_user_behavior(spark, data_dir))
    parts, arrivals = parts_for(rows), with_prior_max(rows)

    def in_time(end: str, delay_ms: int):
        return F.coalesce(F.col(end) > F.col("prior_max_ms") - delay_ms, F.lit(True))

    viewed = F.col("behavior") == ev.PAGE_VIEW
    hours = (arrivals.where("user_id is not null")
             .select("user_id", "behavior", "prior_max_ms", t.next_boundary("ts_ms", t.HOUR_MS).alias("hour_end_ms"),
                     t.day_end("ts_ms").alias("day_end_ms"))
             .repartition(parts, "user_id", "hour_end_ms")
             .groupBy("user_id", "hour_end_ms", "day_end_ms")
             .agg(F.count(F.lit(1)).alias("events"),
                  F.count_if(in_time("day_end_ms", DAILY_DELAY_MS)).alias("events_in_time"),
                  F.count_if(viewed).alias("views"),
                  F.count_if(viewed & in_time("hour_end_ms", ACTIVE_USERS_DELAY_MS)).alias("views_in_time")))
    hours = materialize(spark, hours, f"{new_run_dir(spark, 'report-corrections')}/user-hours")

    hourly = (hours.groupBy(F.col("hour_end_ms").alias("time_ms"))
              .agg(F.count_if(F.col("views_in_time") > 0).alias("published"), F.count_if(F.col("views") > 0).alias("final"))
              .withColumns({"report": F.lit("hourly"), "user_id": F.lit(None).cast("string")}))
    daily = (hours.withColumnRenamed("day_end_ms", "time_ms").repartition(parts, "user_id", "time_ms").groupBy("user_id", "time_ms")
             .agg(F.sum("events_in_time").alias("published"), F.sum("events").alias("final"))
             .withColumn("report", F.lit("daily")))
    return (hourly.unionByName(daily).where("published != final")
            .select("report", "user_id", "time_ms", "published", "final"))


# DuckDB statement of the result: the streams' figures against the complete ones.
REPORT_CORRECTIONS_SQL = f"""
SELECT 'hourly' AS report, NULL::varchar AS user_id, window_end_ms AS time_ms,
       coalesce(s.active_users, 0) AS published, f.active_users AS final
FROM ({HOURLY_DISTINCT_USERS_SQL}) f LEFT JOIN ({STREAM_ACTIVE_USERS_SQL}) s USING (window_end_ms)
WHERE published <> final
UNION ALL
SELECT 'daily', user_id, day_end_ms, coalesce(s.event_count, 0) AS published, f.event_count AS final
FROM ({DAILY_USER_ACTIVITY_SQL}) f LEFT JOIN ({STREAM_DAILY_USER_ACTIVITY_SQL}) s USING (user_id, day_end_ms)
WHERE published <> final
"""
