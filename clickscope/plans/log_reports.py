"""Every text that the jobs over a raw log publish, in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions import text
from clickscope.plans import hot_items, risk, visitors
from clickscope.sources import sinks


def log_reports(spark: SparkSession, path: str) -> DataFrame:
    """Run the trending, visitor and risk jobs on a raw log; returns their feed and report texts: ``output, text``.

    ``path`` is a text file or folder, or a data folder with ``behavior_lines``. Each job
    also appends to its feeds and replaces its report as it does alone.
    """
    boards = text.leaderboards(hot_items.hot_items(spark, path)).select("report")
    visits = visitors.active_users(spark, path).select(text.active_users_line())
    both = risk.risk_and_daily_report(spark, path)
    alerts = both.where("kind = 'alert'").select(sinks.labelled(text.alert_line("time_ms"), sinks.ALERT_LABEL))
    daily = both.where("kind = 'daily'").select(text.daily_line())
    parts = {"hot_items": boards, "active_users": visits, "alert": alerts, "daily": daily}
    named = [part.toDF("text").select(F.lit(name).alias("output"), "text") for name, part in parts.items()]
    return named[0].unionByName(named[1]).unionByName(named[2]).unionByName(named[3])
