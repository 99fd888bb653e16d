"""Distributed connected components by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and component of every node of ``edges`` (columns a and b, of one type).

    The component is named by its smallest node. In each pass every node joins
    the neighbour, or itself, that comes first in some order, and the edges
    move to the nodes that were joined. The first pass puts nodes with many
    edges first, which settles stars at once. Later passes order by a fresh
    hash: each removes a constant share of the nodes on average, whatever the
    shape of the graph, so the number of passes grows with the logarithm of the
    largest component. NULL ends of edges are left out; repeated edges and loops
    do no harm.
    """
    spark = edges.sparkSession
    rest = saved(edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct(), "edges")
    # Every node and the node that stands for it so far.
    names = saved(rest.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("top")), "nodes")
    turn = 0
    while True:
        rest = rest.where("a <> b")
        if rest.isEmpty():
            break
        turn += 1
        both = rest.union(rest.select("b", "a"))
        if turn == 1:
            edges_of = both.groupBy("a").agg((-F.count("*")).alias("_few"))
            both = both.join(edges_of.toDF("b", "_few_b"), "b").join(edges_of.toDF("a", "_few_a"), "a")
        else:
            both = both.withColumns({"_few_a": F.lit(0), "_few_b": F.lit(0)})
        order = lambda c: F.struct(F.col(f"_few_{c}").alias("few"), F.xxhash64(c, F.lit(turn)).alias("order"), F.col(c).alias("to"))
        joined = both.groupBy("a").agg(F.least(F.min(order("b")), F.min(order("a"))).alias("first"))
        joined = saved(joined.select(F.col("a").alias("from"), F.col("first.to").alias("to")), "joined")
        names = saved(
            names.join(joined, F.col("top") == F.col("from"), "left").select("node", F.coalesce("to", "top").alias("top")), "nodes"
        )
        a, b = joined.select(F.col("from").alias("a"), F.col("to").alias("a2")), joined.select(F.col("from").alias("b"), F.col("to").alias("b2"))
        rest = saved(rest.join(a, "a").join(b, "b").select(F.col("a2").alias("a"), F.col("b2").alias("b")).distinct(), "edges")
    smallest = names.groupBy("top").agg(F.min("node").alias("component"))
    return names.join(smallest, "top").select("node", "component")
