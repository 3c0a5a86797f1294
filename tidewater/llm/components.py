"""Connected components of a graph whose edges are a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """(id, component_id) for every node of ``edges`` (a, b): the smallest id that links reach.

    Each round hangs all larger neighbours of a node, and then all smaller
    ones, below its smallest neighbour. A component becomes a star after few
    rounds, however long its chains are. All steps are joins and aggregations
    that Spark spreads; nothing gathers the neighbours of a node.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(below, "a")
        small = joined.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x")).select("x.*")
        new = written(small.where("a <> b").distinct(), "links")
        if new.count() == edges.count() and new.exceptAll(edges).isEmpty():
            ids = new.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            return ids.unionByName(new.select(F.col("b").alias("id"), F.col("b").alias("component_id"))).distinct()
        edges = new
