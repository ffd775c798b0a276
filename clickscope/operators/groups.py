"""Groups of members that share something, through chains of any length.

Members and what they share form a graph; its connected components are found by
lowering each member's root in rounds, as in FastSV (Zhang, Azad and Hu, 2020). Every
step takes the minimum of a group, which Spark combines before it shuffles, so an
address that a third of all members share costs one row per task. Roots are written
after each round, which cuts the lineage at shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.plans.common import materialize
from clickscope.session import new_run_dir


def connected_members(spark: SparkSession, uses: DataFrame, member: str, shared: str) -> DataFrame:
    """The smallest member of each member's group: ``member, root``. ``uses`` holds non-null pairs; repeats add nothing."""
    folder = new_run_dir(spark, "groups")
    uses = materialize(spark, uses.select(F.col(member).alias("member"), F.col(shared).alias("shared")).distinct(), f"{folder}/uses")
    roots = materialize(spark, uses.select("member", F.col("member").alias("root")).distinct(), f"{folder}/roots-0")
    for number in range(1, 1000):
        above = roots.select(F.col("member").alias("root"), F.col("root").alias("top"))
        lifted = roots.join(above, "root")  # member, its root, and the root's root
        least_of_shared = uses.join(lifted, "member").groupBy("shared").agg(F.min("top").alias("least"))
        least = uses.join(least_of_shared, "shared").groupBy("member").agg(F.min("least").alias("least"))
        # The member and its root both take the least root in reach, so whole groups merge at once.
        offers = lifted.join(least, "member").select(F.explode(F.array("member", "root")).alias("member"), F.least("top", "least").alias("root"))
        lower = materialize(spark, offers.groupBy("member").agg(F.min("root").alias("root")), f"{folder}/roots-{number}")
        changed = not lower.join(roots, ["member", "root"], "left_anti").isEmpty()
        roots = lower
        if not changed:
            return roots.withColumnRenamed("member", member)
    raise RuntimeError("groups did not settle")
