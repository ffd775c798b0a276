"""Boundaries, ties, parsing rules and text layouts on small rows built here.

All rows are made up for the tests. 1511658000 is 2017-11-26 01:00:00 UTC and
1511740800 the following midnight.
"""

import os

import pytest
from helpers import write_table

from clickscope import schemas
from clickscope.functions import text
from clickscope.operators import activity, events as ev
from clickscope.operators.windows import distinct_per_window, sliding_counts
from clickscope.plans import ingest

# user, item, category, behavior, epoch seconds
BOUNDARY_ROWS = [
    ("u1", "i1", "c1", "pv", 1511658000),
    ("u2", "i1", "c1", "pv", 1511658010),
    ("u1", "i2", "c1", "pv", 1511658299),
    ("u1", "i2", "c1", "pv", 1511658300),
    ("u3", "i3", "c2", "buy", 1511658400),
    ("u1", "i2", "c1", "cart", 1511659000),
    ("u2", "i10", "c2", "pv", 1511661599),
    ("u2", "i2", "c1", "pv", 1511661600),
    ("u4", "i1", "c1", "PV", 1511661700),
    ("u1", "i1", "c1", "pv", 1511740799),
    ("u1", "i1", "c1", "pv", 1511740800),
]


def typed_events(spark, rows=BOUNDARY_ROWS):
    data = [(i, u, it, c, b, s) for i, (u, it, c, b, s) in enumerate(rows)]
    return ev.with_event_time(spark.createDataFrame(data, schemas.USER_BEHAVIOR))


def test_pane_and_direct_sliding_counts_agree(spark):
    views = ev.behavior_filter(typed_events(spark))
    assert sorted(sliding_counts(views, "item_id").collect()) == \
        sorted(sliding_counts(views, "item_id", pre_aggregate_panes=False).collect())


def test_active_users_by_hour(spark):
    views = ev.behavior_filter(typed_events(spark))
    got = {r.window_start_ms: r.active_users for r in distinct_per_window(views, "user_id").collect()}
    assert got == {1511658000000: 2, 1511661600000: 1, 1511737200000: 1, 1511740800000: 1}


def test_daily_activity_counts_each_event_in_its_own_day(spark):
    got = {(r.user_id, r.day_end_ms): r.event_count
           for r in activity.daily_activity(typed_events(spark)).collect()}
    assert got == {("u1", 1511740800000): 5, ("u2", 1511740800000): 3, ("u3", 1511740800000): 1,
                   ("u4", 1511740800000): 1, ("u1", 1511827200000): 1}


def test_alerts_fire_once_on_reaching_threshold(spark):
    got = sorted(tuple(r) for r in activity.threshold_alerts(typed_events(spark), 3).collect())
    assert got == [("u1", 1511658300000, 3), ("u2", 1511661600000, 3)]


def test_alert_order_breaks_time_ties_by_offset(spark):
    rows = [("u", "i", "c", "pv", 100)] * 3 + [("u", "i", "c", "pv", 50)]
    numbered = activity.running_count(typed_events(spark, rows)).orderBy("n").collect()
    assert [(r.log_offset, r.n) for r in numbered] == [(3, 1), (0, 2), (1, 3), (2, 4)]
    assert [tuple(r) for r in activity.threshold_alerts(typed_events(spark, rows), 2).collect()] == \
        [("u", 100000, 2)]


def test_leaderboard_layout(spark):
    ranked = spark.createDataFrame([(1511658300000, 1, "i1", 2), (1511658300000, 2, "i2", 1)],
                                   "window_end_ms long, rnk long, item_id string, views long")
    expected = ("========================================\n"
                "Window End: 2017-11-26 01:05:00.0\n"
                "No.1:  ItemID=i1  Views=2\n"
                "No.2:  ItemID=i2  Views=1\n"
                "========================================\n")
    assert text.leaderboards(ranked).first().report == expected
    local = text.leaderboards(ranked, zone="America/New_York").first().report
    assert "Window End: 2017-11-25 20:05:00.0\n" in local


def test_strict_ingest_fails_before_writing(spark, scratch):
    write_table(scratch, "behavior_lines", {"line_id": [1, 2], "line": ["u,i,c,pv,1", "bad"]})
    root = os.path.join(scratch, "out")
    with pytest.raises(ingest.RejectedLineError):
        ingest.ingest_behavior_log(spark, scratch, out_root=root, strict=True)
    assert not os.path.exists(root)
    events = ingest.ingest_behavior_log(spark, scratch, out_root=root)
    assert [tuple(r) for r in events.collect()] == [(1, "u", "i", "c", "pv", 1000)]
    assert [tuple(r) for r in ingest.read_rejects(spark, root).collect()] == [(2, "bad", "no_time")]
    assert {r.day.isoformat() for r in ingest.read_events(spark, root).select("day").collect()} == {"1970-01-01"}


def test_invariants_on_odd_tables(spark):
    from helpers import data_dir
    from clickscope.sources import tables

    events = ev.keyed_events(tables.read_user_behavior(spark, data_dir("odd")), "user_id")
    views = ev.keyed_events(tables.read_user_behavior(spark, data_dir("odd")), "item_id", behavior="pv")
    assert sliding_counts(views, "item_id").agg({"views": "sum"}).first()[0] == 12 * views.count()
    assert activity.daily_activity(events).agg({"event_count": "sum"}).first()[0] == events.count()
    reshuffled = events.repartition(7, "log_offset")
    assert sorted(activity.threshold_alerts(events, 5).collect()) == \
        sorted(activity.threshold_alerts(reshuffled, 5).collect())
    flagged = activity.daily_activity(events).where("event_count >= 5").count()
    assert activity.threshold_alerts(events, 5).count() == flagged


def test_command_line_runs_a_job(spark, scratch):
    from helpers import data_dir
    from clickscope.__main__ import main

    out = os.path.join(scratch, "visitors")
    main(["visitors.hourly_distinct_users", data_dir("sf0.001"), out, "--master", "local[2]"])
    written = spark.read.parquet(out)
    assert written.columns == ["window_start_ms", "window_end_ms", "active_users"]
    assert written.count() == 192
    main(["hot_items.top_n_per_window", data_dir("sf0.001"), os.path.join(scratch, "top3"),
          "--master", "local[2]", "--param", "n=3"])
    assert spark.read.parquet(os.path.join(scratch, "top3")).agg({"rnk": "max"}).first()[0] == 3


def test_wall_clock_past_year_9999(spark):
    times = spark.createDataFrame([(1511658000000,), (1772409600000000,), (-1,), (253402300800000,)], "ts_ms long")
    assert [r[0] for r in times.select(text.wall_clock("ts_ms")).collect()] == [
        "2017-11-26 01:00:00.0", "58135-06-05 00:00:00.0", "1969-12-31 23:59:59.999", "10000-01-01 00:00:00.0"]
