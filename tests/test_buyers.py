"""Chances to buy on the next day: learned from the past only, and better than one share for all."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from clickscope.plans.buyers import DAY, DAY_SECONDS, next_day_buyers
from clickscope.sources.tables import read_user_behavior
from tests.helpers import data_dir

START = (DAY - datetime.date(1970, 1, 1)).days * DAY_SECONDS
SCHEMA = "log_offset long, user_id string, behavior string, ts_sec long"


def chances(df):
    rows = df.collect()
    found = {row.user_id: row.probability for row in rows}
    assert len(found) == len(rows) and all(0 < chance < 1 for chance in found.values())
    return found


def test_beats_the_true_share_of_buyers(spark):
    path = data_dir("sf0.01")
    found = chances(next_day_buyers(spark, path))
    events = read_user_behavior(spark, path).where("user_id is not null and ts_sec <> 0")
    assert set(found) == {row.user_id for row in events.where(F.col("ts_sec") < START).select("user_id").distinct().collect()}
    buyers = {row.user_id for row in events.where((F.col("behavior") == "buy") & F.col("ts_sec").between(START, START + DAY_SECONDS - 1))
              .select("user_id").distinct().collect()}
    share = len(buyers & set(found)) / len(found)
    loss = -sum(math.log(p if user in buyers else 1 - p) for user, p in found.items()) / len(found)
    assert loss <= 0.9 * -(share * math.log(share) + (1 - share) * math.log(1 - share))


@pytest.fixture
def write(spark, tmp_path):
    def written(name, rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/user_behavior.parquet")
        return f"{tmp_path}/{name}"
    return written


def test_small_logs(spark, write):
    last, before = START - 10, START - DAY_SECONDS - 10
    rows = [(1, "a", "pv", before), (2, "a", "buy", last), (3, "b", "pv", before), (3, "b", "pv", before),
            (4, "new", None, last), (5, None, "buy", last), (6, "unset", "buy", 0), (7, "untimed", "pv", None),
            (8, "old", "pv", START - 30 * DAY_SECONDS)]
    found = chances(next_day_buyers(spark, write("past", rows)))
    # Of three users known a day before, two had one event and one of those bought; "old" had none.
    overall = (1 + 1) / (3 + 2)
    assert found == pytest.approx({"a": overall, "b": (1 + overall) / 3, "new": (1 + overall) / 3, "old": overall / 2})
    later = rows + [(9, "b", "buy", START), (10, "later", "buy", START + 5)]
    assert chances(next_day_buyers(spark, write("later", later))) == found
    assert chances(next_day_buyers(spark, write("none", []))) == {}
