"""Tasks get small shares of a log however large it is: the number of parts follows the input."""

import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickscope.operators import parts, watermark
from clickscope.plans import hot_items
from clickscope.streaming import jobs
from clickscope.streaming import windows as stream_windows

ROWS = 60


def write_log(folder: str, files: int) -> str:
    """A made-up log: each file has 30 views by one user within a minute, and 30 by users seen once."""
    os.makedirs(f"{folder}/user_behavior.parquet")
    for k in range(files):
        seconds = [1_772_409_600 + 3_600 * k + i for i in range(ROWS)]
        pq.write_table(pa.table({
            "log_offset": pa.array([ROWS * k + i for i in range(ROWS)], pa.int64()),
            "user_id": [f"u{k}" if i < 30 else f"u{k}-{i}" for i in range(ROWS)],
            "item_id": [f"i{i % 7}" for i in range(ROWS)], "category_id": ["c"] * ROWS, "behavior": ["pv"] * ROWS,
            "ts_sec": pa.array(seconds, pa.int64())}), f"{folder}/user_behavior.parquet/part-{k:03d}.parquet")
    return folder


def most_parts(df, capsys) -> int:
    capsys.readouterr()
    df.explain()
    return max((int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)), default=0)


def test_parts_follow_a_known_count(spark):
    rows = spark.range(0, 10, 1, 2)
    assert parts.parts_for(rows, 10) == 8
    assert parts.parts_for(rows, 100 * parts.ROWS_PER_PART) == 100


@pytest.mark.parametrize("query", [jobs.stream_daily_user_activity, jobs.stream_risk_and_daily_report], ids=lambda q: q.__name__)
def test_parts_of_a_large_micro_batch_grow_too(spark, scratch, monkeypatch, query):
    made = []
    monkeypatch.setattr(parts, "ROWS_PER_PART", 1)
    monkeypatch.setattr(stream_windows, "parts_for", lambda *rows: made.append(parts.parts_for(*rows)) or made[-1])
    assert query(spark, write_log(f"{scratch}/log", 5)).where("event_count = 30").count() == 5
    assert made == [200]


def test_pane_counts_are_stored_as_they_are_dealt(spark, capsys):
    """No second shuffle lies between the rows of a micro-batch and the stored counts."""
    rows = spark.range(0, 100, 1, 4).selectExpr("cast(id % 3 as string) as k", "id * 60000 as ts_ms", "cast(null as long) as wm_ms")
    counts = watermark.open_pane_counts(rows, "k", 3_600_000, 300_000, period_ms=3_600_000, parts=12, slices=2)
    capsys.readouterr()
    counts.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert counts.agg({"n": "sum"}).first()[0] == 100


@pytest.mark.parametrize("size_ms", [300_000, 3_600_000])
def test_closed_windows_are_summed_in_parts(spark, capsys, size_ms):
    panes = spark.range(0, 100, 1, 10).selectExpr("cast(id % 3 as string) as k", "id * 300000 as pane_end_ms", "id * 300000 as open_from_ms", "1L as n")
    sums = watermark.closed_window_counts(panes, "k", size_ms, 300_000, None, None)
    assert most_parts(sums, capsys) > 10
    assert sums.agg({"n": "sum"}).first()[0] == 100 * (size_ms // 300_000)


def test_rows_get_their_watermark_in_parts(spark, capsys):
    log = spark.range(0, 100, 1, 10).selectExpr("id as log_offset", "id * 1000 as ts_ms")
    stamped = watermark.with_prior_max(log, rows_per_block=5)
    assert most_parts(stamped, capsys) > 10
    assert stamped.where("prior_max_ms = ts_ms - 1000").count() == 99


def test_only_items_that_can_rank_are_sorted(spark, scratch):
    """Five items with two views in one slide rule out an item with one view in each of the hour's windows."""
    views = spark.createDataFrame([(f"i{i}", t) for i in range(5) for t in (0, 1)] + [("j", 2), ("k", 3_000_000), ("k", 3_000_001), ("k", 3_000_002)],
                                  "item_id string, ts_ms long")
    ranked = {(r.window_end_ms, r.rnk): (r.item_id, r.views) for r in hot_items.rank_windows(views).collect()}
    assert [ranked[300_000, k] for k in range(1, 6)] == [(f"i{i}", 2) for i in range(5)]
    assert [ranked[3_300_000, k] for k in range(1, 6)] == [("k", 3), *((f"i{i}", 2) for i in range(4))]
    assert ranked[3_900_000, 1] == ("k", 3) and (3_900_000, 2) not in ranked


def test_the_ranking_counts_a_log_once(spark, scratch, capsys):
    views = hot_items.top_n_per_window(spark, write_log(f"{scratch}/log", 2))
    capsys.readouterr()
    views.explain()
    assert len(re.findall(r"FileScan .*ts_sec", capsys.readouterr().out)) <= 1


def test_items_with_an_even_share_in_each_slide_rank(spark):
    """One view in each of an hour's twelve slides ties with twelve in one slide; one in eleven slides does not."""
    busy = [(f"i{i}", k) for i in range(5) for k in range(12)]
    even = [("a", 300_000 * k) for k in range(12)] + [("b", 300_000 * k) for k in range(11)]
    views = spark.createDataFrame(busy + even, "item_id string, ts_ms long")
    ranked = {(r.window_end_ms, r.rnk): (r.item_id, r.views) for r in hot_items.rank_windows(views).collect()}
    assert [ranked[3_600_000, k] for k in range(1, 6)] == [(item, 12) for item in ("a", "i0", "i1", "i2", "i3")]
    assert [ranked[3_900_000, k] for k in range(1, 3)] == [("a", 11), ("b", 10)]
