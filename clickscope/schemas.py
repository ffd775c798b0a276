"""Explicit schemas of the stored logs.

Streams need them (a file stream never infers), and batch reads use them to fail
early when a table drifts.
"""

from pyspark.sql import types as T

# The typed behaviour log: one row per event as the collector delivers it.
USER_BEHAVIOR = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts_sec", T.LongType()),
])

# The raw text export of the same log, one row per line before any parsing.
BEHAVIOR_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The web access log of the shop front end.
PAGE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts_sec", T.LongType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("user_agent", T.StringType()),
])

TABLES = {
    "user_behavior": USER_BEHAVIOR,
    "behavior_lines": BEHAVIOR_LINES,
    "page_requests": PAGE_REQUESTS,
}

# Typed events after parsing raw lines.
PARSED_EVENTS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])
