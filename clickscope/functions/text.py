"""Text renderings of results, as the result feeds and report files print them.

Results stay typed until this last step; every renderer is a column expression
(``format_string``, ``concat``, ``array_join``), so rendering runs in the JVM.
Numbers print as plain decimal integers and IDs verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Layouts of the three one-line reports and of the leaderboard block.
ACTIVE_USERS_FORMAT = "Window: %d ~ %d | Active Users: %d"
ALERT_FORMAT = "[RISK DETECTED] Time:%d | User:%s | Action: Threshold Exceeded (%d)"
DAILY_FORMAT = "%s,%d"
# 400 years of the Gregorian calendar, and the starts of the years 1 and 9900.
CYCLE_MS = 146_097 * 86_400_000
YEAR_1_MS, YEAR_9900_MS = -62_135_596_800_000, 250_246_022_400_000
LEADERBOARD_RULE = "=" * 40
LEADERBOARD_LINE_FORMAT = "No.%d:  ItemID=%s  Views=%d\n"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def active_users_line(start_ms="window_start_ms", end_ms="window_end_ms",
                      users="active_users") -> Column:
    return F.format_string(ACTIVE_USERS_FORMAT, _col(start_ms), _col(end_ms), _col(users))


def alert_line(ts_ms="ts_ms", user_id="user_id", count="event_count") -> Column:
    return F.format_string(ALERT_FORMAT, _col(ts_ms), _col(user_id), _col(count))


def daily_line(user_id="user_id", count="event_count") -> Column:
    # concat, not format_string: a user id is written verbatim even if it holds '%'.
    return F.concat(_col(user_id), F.lit(","), _col(count).cast("string"))


def wall_clock(ts_ms: str | Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` of an epoch-ms instant in ``zone``.

    Computed on a zone-less timestamp, so the session time zone plays no part.
    The fraction prints like ``java.sql.Timestamp``: ``.0`` for whole seconds,
    otherwise the milliseconds without trailing zeros. The calendar repeats every
    400 years, so times past 9999, which a timestamp may not hold, are formatted in
    an equivalent year and get their own year in full.
    """
    ms = _col(ts_ms)
    cycles = F.when((ms >= F.lit(YEAR_1_MS)) & (ms < F.lit(YEAR_9900_MS)), F.lit(0).cast("long")).otherwise(
        F.round((ms - F.pmod(ms, F.lit(CYCLE_MS))) / F.lit(CYCLE_MS)).cast("long"))
    near = ms - cycles * F.lit(CYCLE_MS)
    utc = F.timestamp_add("MILLISECOND", near, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local = utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    year = (F.year(local) + cycles * F.lit(400)).cast("string")
    frac = F.pmod(ms, F.lit(1000))
    frac_text = F.when(frac == 0, F.lit("0")).otherwise(
        F.regexp_replace(F.lpad(frac.cast("string"), 3, "0"), "0+$", ""))
    return F.concat(F.when(F.length(year) < 4, F.lpad(year, 4, "0")).otherwise(year),
                    F.date_format(local, "-MM-dd HH:mm:ss"), F.lit("."), frac_text)


def leaderboards(ranked: DataFrame, window_col: str = "window_end_ms", rank_col: str = "rnk",
                 key_col: str = "item_id", value_col: str = "views",
                 zone: str = "UTC") -> DataFrame:
    """One multi-line leaderboard per window: rule, window end, ranked lines, rule.

    ``ranked`` holds at most N rows per window (the output of ``top_n``), so the
    per-window array is bounded by N.
    """
    entries = F.array_sort(F.collect_list(F.struct(
        F.col(rank_col).alias("r"), F.col(key_col).cast("string").alias("k"), F.col(value_col).alias("v"))))
    body = F.array_join(F.transform("entries", lambda e: F.format_string(
        LEADERBOARD_LINE_FORMAT, e["r"], e["k"], e["v"])), "")
    return (ranked.groupBy(window_col).agg(entries.alias("entries"))
            .select(window_col, F.concat(
                F.lit(f"{LEADERBOARD_RULE}\nWindow End: "), wall_clock(window_col, zone), F.lit("\n"),
                body, F.lit(f"{LEADERBOARD_RULE}\n")).alias("report")))
