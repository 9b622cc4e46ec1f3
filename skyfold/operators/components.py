"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.session import new_run_dir
from skyfold.sources.storage import materialize


def _stored(edges: DataFrame) -> DataFrame:
    return materialize(edges, new_run_dir(edges.sparkSession, "components"))


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the node's smallest neighbour, or to the node itself."""
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _gather_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) of all nodes that have an edge.

    ``edges`` has two columns of one sortable type; loops are ignored. Both steps keep the
    components and shorten the paths until every node links to its smallest one, which takes about
    the logarithm of the longest path. Each round's edges are written to the shared folder, so that
    a lost executor costs one round at most, and nothing but a row count reaches the driver.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links, before = _stored(links.distinct()), None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return links.union(links.select("b", "b").distinct()).toDF("node", "component")
        links, before = _stored(_gather_smaller(_to_smallest(links))), mark
