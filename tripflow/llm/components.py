"""Connected components of a large table of links.

Works by contraction: every node moves to its neighbour (or itself) with the smallest
hash, links are rewritten to the nodes moved to, and the rounds go on until no link is
left. The hash differs in each round, so even a long chain shrinks by a constant share
a round. Every step is an aggregate or an equi-join; only a row count reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.shared import stored


def _ranked(node: str, round_no: int) -> Column:
    return F.struct(F.xxhash64(F.lit(round_no), node).alias("place"), F.col(node).alias("node"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; connected nodes share a root.

    The root is one of the component's nodes, but which one has no meaning. Links in
    either direction, repeated links and links of a node to itself are fine; a link
    with a null end is ignored.
    """
    links = stored(links.where("a IS NOT NULL AND b IS NOT NULL").distinct(), "component-links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    placed = stored(nodes.withColumn("root", F.col("node")), "component-nodes")
    links = links.where("a <> b")
    round_no = 0
    while not links.isEmpty():
        round_no += 1
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        nearest = both.groupBy("a").agg(F.least(F.min(_ranked("b", round_no)), F.min(_ranked("a", round_no))).alias("m"))
        moves = stored(nearest.select(F.col("a").alias("node"), F.col("m.node").alias("target")), "component-moves")
        to = {end: moves.select(F.col("node").alias(end), F.col("target").alias(f"{end}_to")) for end in ("a", "b")}
        moved = links.join(to["a"], "a").join(to["b"], "b")
        links = stored(
            moved.where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct(),
            "component-links",
        )
        moves = moves.select(F.col("node").alias("root"), "target")
        placed = stored(
            placed.join(moves, "root", "left").select("node", F.coalesce("target", "root").alias("root")),
            "component-nodes",
        )
    return placed
