"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.joins import join_spread
from riskframe.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Each step moves every node to the smallest neighbour's own smallest neighbour and joins what has
    met, so that the graph shrinks until no edge is left. Nodes and edges stay distributed.
    """
    edges = cut_lineage(edges.select("a", "b").filter("a <> b").distinct())
    nodes = cut_lineage(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                        .withColumn("component", F.col("node")))
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("at"), F.least("a", "b").alias("to"))
        step = cut_lineage(step)
        far = step.select(F.col("at").alias("to"), F.col("to").alias("further"))
        step = cut_lineage(join_spread(step, far, ["to"], "at", 16).select("at", F.col("further").alias("to")))

        def moved(df: DataFrame, column: str, row_id: str) -> DataFrame:
            to = step.select(F.col("at").alias(column), F.col("to").alias("_to"))
            return join_spread(df, to, [column], row_id, 16).withColumn(column, F.coalesce("_to", column)).drop("_to")

        nodes = cut_lineage(moved(nodes, "component", "node"))
        edges = moved(moved(edges, "a", "b"), "b", "a")
        edges = cut_lineage(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return nodes
