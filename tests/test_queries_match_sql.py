"""Every batch query against an independent DuckDB statement of its result."""

import pytest

from helpers import assert_same_result, data_dir, duck

from clickscope.plans import ( heavy_hitters, hot_items,
                              visitors)


def test_sliding_counts_without_panes_match(spark):
    from clickscope.operators import events as ev
    from clickscope.operators.windows import sliding_counts
    from clickscope.sources import tables

    path = data_dir("odd")
    views = ev.keyed_events(tables.read_user_behavior(spark, path), "item_id", behavior="pv")
    direct = sliding_counts(views, "item_id", pre_aggregate_panes=False)
    assert_same_result(direct, duck(path), hot_items.SLIDING_ITEM_VIEWS_SQL)


def test_approx_hot_items_within_error(spark):
    from approx_checks import top_n_violations

    path = data_dir("odd")
    rows = [tuple(r) for r in heavy_hitters.approx_hot_items(spark, path).collect()]
    assert top_n_violations(rows, duck(path)) == []


def test_approx_hot_items_checker_catches_small_summaries(spark):
    # A three-counter summary is too small for the allowed error; the check must notice.
    from approx_checks import top_n_violations

    path = data_dir("sf0.001")
    rows = [tuple(r) for r in heavy_hitters.approx_hot_items(spark, path, capacity=3).collect()]
    assert top_n_violations(rows, duck(path))


@pytest.mark.parametrize("query,exact_sql", [
    (visitors.approx_hourly_distinct_users, visitors.HOURLY_DISTINCT_USERS_SQL),
    (visitors.approx_daily_active_users, visitors.DAILY_ACTIVE_USERS_SQL),
])
def test_approx_distinct_within_five_percent(spark, query, exact_sql):
    path = data_dir("odd")
    got = {r[0]: r[2] for r in query(spark, path).collect()}
    exact = {r[0]: r[2] for r in duck(path).execute(exact_sql).fetchall()}
    assert set(got) == set(exact)
    for start, count in exact.items():
        assert abs(got[start] - count) <= 0.05 * count, (start, got[start], count)
