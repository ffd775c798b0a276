"""Accounts behind which one person may stand, for risk control."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.groups import connected_members
from clickscope.sources import tables


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts linked by shared client addresses: ``user_id, group_id, accounts, addresses``.

    Chains of shared addresses join accounts into one group, named after its smallest
    account. An account that shares no address is a group of its own.
    """
    uses = tables.read_page_requests(spark, data_dir).where("user_id is not null and client_ip is not null").select("user_id", "client_ip").distinct()
    roots = connected_members(spark, uses, "user_id", "client_ip")
    accounts = roots.groupBy("root").agg(F.count(F.lit(1)).alias("accounts"))
    # All users of an address are in one group, so any of them tells the group.
    addresses = (uses.groupBy("client_ip").agg(F.min("user_id").alias("user_id")).join(roots, "user_id")
                 .groupBy("root").agg(F.count(F.lit(1)).alias("addresses")))
    return (roots.join(accounts, "root").join(addresses, "root")
            .select("user_id", F.col("root").alias("group_id"), "accounts", "addresses"))


# DuckDB statement of the result, over a ``page_requests`` view.
LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE uses AS (SELECT DISTINCT user_id, client_ip FROM page_requests WHERE user_id IS NOT NULL),
links AS (SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM uses a JOIN uses b USING (client_ip)),
reach AS (SELECT one, other FROM links UNION SELECT r.one, l.other FROM reach r JOIN links l ON r.other = l.one),
groups AS (SELECT one AS user_id, min(other) AS group_id, count(*) AS accounts FROM reach GROUP BY one)
SELECT user_id, group_id, accounts, addresses
FROM groups JOIN (SELECT group_id, count(DISTINCT client_ip) AS addresses FROM groups JOIN uses USING (user_id) GROUP BY group_id)
USING (group_id)
"""
