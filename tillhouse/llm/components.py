"""Connected components of a large graph of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """node and component_id (its smallest node) for the nodes of ``links`` (a, b).

    Each round hangs a node and all its neighbours on the smallest of them, which
    keeps them connected and shortens paths by about half, until every component
    is a star.  Rounds are written to the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select("a", "b").where("a <> b").distinct().checkpoint()
    while True:
        arcs = edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        lowest = arcs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = (
            arcs.join(lowest, "a")
            .selectExpr("inline(array(struct(b AS a, low AS b), struct(a, low AS b)))")
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        # A star has one arc per leaf, and no centre that is a leaf.
        ends = edges.selectExpr("inline(array(struct(a AS node, 1 AS arcs, 0 AS centre), struct(b AS node, 0 AS arcs, 1 AS centre)))")
        nodes = ends.groupBy("node").agg(F.sum("arcs").alias("arcs"), F.max("centre").alias("centre"))
        if not nodes.agg(F.count_if(F.expr("arcs > 0 and arcs + centre > 1"))).first()[0]:
            break
    return edges.selectExpr("inline(array(struct(a AS node, b AS component_id), struct(b AS node, b AS component_id)))").distinct()
