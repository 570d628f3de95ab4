"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftline.session import checkpoint_root

#: A key is hot if it holds more than this part of all rows, so fewer than this many keys are.
HOT_PARTS = 1000


def join_hot(rows: DataFrame, single: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined to ``single``, which has one row a key and in ``uses`` the number of ``rows`` under it.

    The few keys that hold more than a thousandth of all ``total`` rows are broadcast, so no task gathers their rows.
    """
    hot = F.col("uses") * HOT_PARTS > total
    few, many = F.broadcast(single.where(hot)).drop("uses"), single.where(~hot).drop("uses")
    rare = rows.join(few.select(key), key, "left_anti").join(many, key)
    return rows.join(few, key).unionByName(rare)


def component_ids(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: id, component_id. Ids without a link are not in the result.

    Alternates large-star and small-star steps: each node hooks its greater neighbours, then its smaller ones, to the
    smallest node it knows, until every component is a star around its smallest id. That takes a number of rounds
    that grows with the logarithm of the component's size, and no step gathers a component into one task.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).where("child != parent").distinct().checkpoint()
    state = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first()) != state:
        state = now
        ends = edges.select(F.col("parent").alias("node"), "parent", F.lit(1).alias("use"))
        ends = ends.union(edges.select("child", "parent", F.lit(0)))
        lowest = ends.groupBy("node").agg(F.min("parent").alias("lowest"), F.sum("use").alias("uses")).where("uses > 0")
        large = join_hot(edges.withColumnRenamed("parent", "node"), lowest, "node", now[0]).select("child", F.col("lowest").alias("parent")).distinct().checkpoint()
        near = large.groupBy("child").agg(F.min("parent").alias("lowest"), F.count("*").alias("uses"))
        hooked = join_hot(large, near, "child", now[0]).select(F.col("parent").alias("child"), F.col("lowest").alias("parent")).where("child != parent")
        edges = hooked.union(near.select("child", "lowest")).distinct().checkpoint()
    roots = edges.select("parent").distinct().select(F.col("parent").alias("id"), F.col("parent").alias("component_id"))
    return edges.select(F.col("child").alias("id"), F.col("parent").alias("component_id")).union(roots)
