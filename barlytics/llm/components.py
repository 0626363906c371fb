"""Connected components of a large, sparse graph by repeated local contraction.

In each round every node joins the neighbour (or itself) whose hash is
smallest, and the links between the joined nodes form the next, smaller graph.
The hashes change from round to round, so long chains also shrink by a
constant factor each time.
"""

from __future__ import annotations

from functools import reduce

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from barlytics.sources.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``): equal roots mean one component.

    Links may repeat, point either way or join a node to itself; null ends are
    ignored.  A node without a link to another one may be missing.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
    links = materialize(links.distinct(), "links")
    joined: list[DataFrame] = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(F.lit(len(joined)), c), c.alias("node"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min(order(F.col("b"))).alias("other"))
        step = materialize(nearest.select("node", F.least("other", order(F.col("node")))["node"].alias("root")), "joined-nodes")
        joined.append(step)
        for end in ("a", "b"):
            links = links.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        links = materialize(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        onward = later.select(F.col("node").alias("root"), F.col("root").alias("end"))
        return earlier.join(onward, "root", "left").select("node", F.coalesce("end", "root").alias("root"))

    return reduce(follow, reversed(joined))
