"""Groups of members through long chains, hubs and rings."""

import random

from clickscope.operators.groups import connected_members


def test_chains_hubs_and_loners(spark):
    chain = [(f"c{i:03d}", f"link{j}") for i in range(60) for j in (i, i + 1)]
    hub = [(f"h{i:03d}", "office") for i in range(200)]
    ring = [(f"r{i}", f"ring{j % 9}") for i in range(9) for j in (i, i + 1)]
    pairs = chain + hub + hub + ring + [("alone", "home")]
    random.Random(3).shuffle(pairs)
    found = connected_members(spark, spark.createDataFrame(pairs, "account string, address string"), "account", "address").collect()
    first = {"c": "c000", "h": "h000", "r": "r0", "a": "alone"}
    assert {row.account: row.root for row in found} == {account: first[account[0]] for account, _ in pairs}
    assert len(found) == len({account for account, _ in pairs})


def test_no_members(spark):
    assert connected_members(spark, spark.createDataFrame([], "account string, address string"), "account", "address").count() == 0
