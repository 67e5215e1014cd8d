"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictally.llm.tables import keep


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point neighbours to the smallest node around each node.

    ``edges`` has (a, b) with a > b. The large star of a node links its larger neighbours,
    the small star its smaller neighbours and itself, to the smallest node of them all.
    The smallest is found by an aggregate and joined back, so no node's neighbours are gathered.
    """
    if large:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        pairs = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        pairs = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = pairs.union(least.toDF("a", "b"))
    return pairs.where("a <> b").distinct()


def connect(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another; the component is its smallest node.

    ``links`` has two columns of node numbers, in any order, with repeats and loops. Each
    step's edges are written to the shared checkpoint folder. The steps end when the edges
    no longer change, which takes logarithmically many of them.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    before = None
    while True:
        edges = keep(_star(_star(edges, large=True), large=False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "component")
        before = now
