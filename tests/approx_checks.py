"""Checks of approximate results against exact counts computed by DuckDB."""

from __future__ import annotations

from collections import defaultdict

EXACT_WINDOW_COUNTS_SQL = """
SELECT item_id, ts_sec * 1000 - ((ts_sec * 1000 % 300000) + 300000) % 300000 + 300000 * i AS window_end_ms,
       count(*) AS views
FROM user_behavior, range(1, 13) r(i)
WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_sec IS NOT NULL
GROUP BY ALL
"""


def top_n_violations(approx_rows, con, n: int = 5, value_tol: float = 0.01, rank_tol: float = 0.02):
    """Every way the approximate leaderboard breaks the allowed error, as readable strings."""
    exact = defaultdict(dict)
    for item, end, views in con.execute(EXACT_WINDOW_COUNTS_SQL).fetchall():
        exact[end][item] = views
    got = defaultdict(list)
    for end, rnk, item, views in approx_rows:
        got[end].append((rnk, item, views))
    problems = []
    if set(got) != set(exact):
        problems.append(f"windows differ: {len(set(got) ^ set(exact))}")
    for end, counts in exact.items():
        rows = sorted(got.get(end, []))
        total = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        fifth = ranked[n - 1] if len(ranked) >= n else 0
        sixth = ranked[n] if len(ranked) > n else 0
        if [r for r, _, _ in rows] != list(range(1, len(rows) + 1)) or len(rows) > min(n, len(counts)):
            problems.append(f"{end}: ranks {[r for r, _, _ in rows]}")
        if len({i for _, i, _ in rows}) != len(rows):
            problems.append(f"{end}: repeated item")
        views = [v for _, _, v in rows]
        if views != sorted(views, reverse=True):
            problems.append(f"{end}: views increase with rank")
        listed = {i for _, i, _ in rows}
        for _, item, v in rows:
            c = counts.get(item, 0)
            if abs(v - c) > value_tol * total:
                problems.append(f"{end}: {item} views {v} vs exact {c}")
            if c < fifth - rank_tol * total:
                problems.append(f"{end}: {item} listed with {c} < fifth {fifth}")
        for item, c in counts.items():
            if c > sixth + rank_tol * total and item not in listed:
                problems.append(f"{end}: {item} with {c} missing")
    return problems
