"""Operators against brute-force Python on random small logs made up by hypothesis.

The generated logs are dense in the cases that matter: many events in the same
second, copies of an arrival, late rows, hour and day boundaries.
"""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickscope import schemas
from clickscope.operators import activity, events as ev, watermark
from clickscope.operators.windows import sliding_counts

BASE = 1772409600  # a UTC midnight, in seconds

event = st.tuples(st.sampled_from(["a", "b", "A", "", "700007"]),
                  st.sampled_from(["i1", "i2", "i3"]),
                  st.sampled_from(["pv", "buy", "PV"]),
                  st.one_of(st.integers(0, 3), st.integers(3500, 3700), st.integers(86390, 86410)))
logs = st.lists(st.tuples(event, st.booleans()), min_size=1, max_size=40)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def as_rows(log):
    """Arrival-ordered rows; a flagged event is delivered twice under one offset."""
    rows = []
    for offset, ((user, item, behavior, second), copied) in enumerate(log):
        row = (offset * 10, user, item, "c", behavior, BASE + second)
        rows.extend([row, row] if copied else [row])
    return rows


def frame(spark, rows):
    return ev.with_event_time(spark.createDataFrame(rows, schemas.USER_BEHAVIOR))


@SETTINGS
@given(log=logs, threshold=st.integers(1, 4))
def test_numbering_and_alerts(spark, log, threshold):
    rows = as_rows(log)
    groups = defaultdict(list)
    for offset, user, _, _, _, sec in rows:
        groups[(user, sec * 1000 // 86_400_000)].append((sec * 1000, offset))
    expected_n = Counter()
    expected_alerts = set()
    for (user, _), members in groups.items():
        for n, (ts, offset) in enumerate(sorted(members), start=1):
            expected_n[(offset, user, ts, n)] += 1
            if n == threshold:
                expected_alerts.add((user, ts, threshold))
    df = frame(spark, rows)
    got_n = Counter(tuple(r) for r in activity.running_count(df.select("log_offset", "user_id", "ts_ms"))
                    .select("log_offset", "user_id", "ts_ms", "n").collect())
    assert got_n == expected_n
    assert {tuple(r) for r in activity.threshold_alerts(df, threshold).collect()} == expected_alerts


@SETTINGS
@given(log=logs)
def test_sliding_counts(spark, log):
    rows = as_rows(log)
    expected = Counter()
    for _, _, item, _, behavior, sec in rows:
        if behavior == "pv":
            ms = sec * 1000
            first = ms - ms % 300_000 + 300_000
            for i in range(12):
                expected[(item, first + i * 300_000)] += 1
    got = {(r.item_id, r.window_end_ms): r.views
           for r in sliding_counts(ev.behavior_filter(frame(spark, rows)), "item_id").collect()}
    assert got == dict(expected)


@SETTINGS
@given(log=logs, delay=st.sampled_from([0, 5_000, 3_600_000]))
def test_prior_max_and_late_rows(spark, log, delay):
    rows = as_rows(log)
    expected = {}
    for offset, user, _, _, _, sec in rows:
        earlier = [s * 1000 for o, _, _, _, _, s in rows if o < offset]
        prior = max(earlier) if earlier else None
        if prior is not None and sec * 1000 < prior - delay:
            expected[offset] = (offset, user, sec * 1000, prior, prior - sec * 1000)
    df = frame(spark, rows)
    got = {r.log_offset: tuple(r) for r in watermark.late_arrivals(df, delay).collect()}
    assert got == expected
    small_blocks = watermark.with_prior_max(df, rows_per_block=2).select("log_offset", "prior_max_ms")
    one_block = watermark.with_prior_max(df).select("log_offset", "prior_max_ms")
    assert sorted(small_blocks.collect()) == sorted(one_block.collect())
