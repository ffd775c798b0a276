"""Streaming jobs stopped between two writes and started again give the result and feed of a clean run."""

import os

import pytest
from helpers import write_table

from clickscope.sources import folders
from clickscope.streaming import jobs

DAY = 86_400


def write_log(folder, name, times, first=0, user="u"):
    n = len(times)
    write_table(folder, name, {"log_offset": list(range(first, first + n)), "user_id": [user] * n, "item_id": ["i"] * n,
                               "category_id": ["c"] * n, "behavior": ["pv"] * n, "ts_sec": times})


@pytest.mark.parametrize("job,output,feed", [
    
    (jobs.stream_hot_items, "result", "feed")])
@pytest.mark.parametrize("stopped_at", ["output", "feed"])
@pytest.mark.parametrize("committed", [False, True])
def test_stop_between_writes(spark, scratch, monkeypatch, job, output, feed, stopped_at, committed):
    write_log(scratch, "user_behavior-1", [DAY * 20_000 + 60 * i for i in range(25)])
    clean = sorted(map(tuple, job(spark, scratch, root=os.path.join(scratch, "clean")).collect()))
    root, real = os.path.join(scratch, "stopped"), folders.move
    target = {"output": output, "feed": feed}[stopped_at]
    stops = []

    def stop_once(session, source, to):
        if f"/{target}/" in to and not stops:
            stops.append(to)
            if committed:
                real(session, source, to)
            raise RuntimeError("made-up stop")
        real(session, source, to)

    monkeypatch.setattr(folders, "move", stop_once)
    with pytest.raises(Exception, match="made-up stop"):
        job(spark, scratch, root=root)
    assert sorted(map(tuple, job(spark, scratch, root=root).collect())) == clean
    lines = [sorted(r.value for r in spark.read.text(f"{scratch}/{run}/{feed}/batch-*").collect()) for run in ("clean", "stopped")]
    assert lines[0] == lines[1] and lines[0]


@pytest.mark.parametrize("batches", [1, 3])
def test_old_rows_still_alert(spark, scratch, batches):
    write_log(scratch, "user_behavior-0", [DAY * 20_000], user="recent")
    times = [0] * 25 + [DAY * 19_990] * 25
    for k in range(batches):
        write_log(scratch, f"user_behavior-{k + 1}", times[k::batches], first=100 * (k + 1))
    found = jobs.stream_risk_alerts(spark, scratch, max_files_per_trigger=1 if batches > 1 else None)
    assert sorted(map(tuple, found.collect())) == [("u", 0, 20), ("u", DAY * 19_990_000, 20)]


def test_table_stored_as_a_folder(spark, scratch):
    write_log(scratch, "user_behavior-1", [DAY * 20_000 + i for i in range(30)])
    folder = os.path.join(scratch, "folder")
    spark.read.parquet(f"{scratch}/user_behavior-1.parquet").repartition(3).write.parquet(f"{folder}/user_behavior.parquet")
    assert sorted(map(tuple, jobs.stream_daily_user_activity(spark, folder).collect())) == [("u", DAY * 20_001_000, 30)]
