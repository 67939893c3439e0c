"""Market-basket analysis: frequent product pairs and the co-purchase graph.

Pairs are counted the a-priori way: a pair can only reach the support
threshold if each of its products does, so baskets are first reduced to
their frequent products and only pairs among those are formed.  No basket
emits all pairs of its products, and the candidate pairs are exactly the
ones whose count decides the answer.

The co-purchase graph (frequent pairs as weighted edges) is small: its nodes
are frequent products.  Connected components and PageRank iterate over it
with joins and aggregations, checkpointing each round to keep plans short.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_small
from tillhouse.plans.cleaning import clean_transactions
from tillhouse.session import checkpoint_root

MIN_SHARE = 0.01
MIN_BASKETS = 2


def basket_items(clean: DataFrame) -> DataFrame:
    """Distinct (invoice_no, stock_code) of the clean lines with a code."""
    return clean.where(F.col("stock_code").isNotNull()).select("invoice_no", "stock_code").distinct()


def frequent_pairs(clean: DataFrame, min_share: float = MIN_SHARE, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Product pairs a < b bought together in at least ``min_share`` of all
    baskets and at least ``min_baskets`` baskets, with support, confidence
    in both directions and lift.  The distinct (invoice, product) table is
    materialised once; the basket count, the product counts and the pairs
    all read it."""
    checkpoint_root(clean.sparkSession)
    pairs_seen = clean.select("invoice_no", "stock_code").distinct().checkpoint(eager=True)
    n = pairs_seen.select("invoice_no").distinct().count()
    threshold = max(min_baskets, math.ceil(Fraction(str(min_share)) * n))
    items = pairs_seen.where(F.col("stock_code").isNotNull())
    item_counts = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = item_counts.where(F.col("baskets") >= threshold)
    kept = join_small(items, frequent.select("stock_code"), ["stock_code"], "left_semi")
    a = kept.select("invoice_no", F.col("stock_code").alias("product_a"))
    b = kept.select("invoice_no", F.col("stock_code").alias("product_b"))
    pairs = a.join(b, "invoice_no").where(F.col("product_a") < F.col("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_baskets")).where(
        F.col("pair_baskets") >= threshold
    )
    fa = frequent.select(F.col("stock_code").alias("product_a"), F.col("baskets").alias("_na"))
    fb = frequent.select(F.col("stock_code").alias("product_b"), F.col("baskets").alias("_nb"))
    joined = join_small(join_small(counts, fa, ["product_a"]), fb, ["product_b"])
    total = F.lit(float(n))
    return joined.select(
        "product_a",
        "product_b",
        F.col("pair_baskets").cast("bigint"),
        (F.col("pair_baskets") / total).alias("support"),
        (F.col("pair_baskets") / F.col("_na")).alias("confidence_ab"),
        (F.col("pair_baskets") / F.col("_nb")).alias("confidence_ba"),
        ((F.col("pair_baskets") / total) / ((F.col("_na") / total) * (F.col("_nb") / total))).alias("lift"),
    )


def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Frequent product pairs of the clean lines."""
    return frequent_pairs(clean_transactions(spark, root))


def copurchase_edges(spark: SparkSession, root: str) -> DataFrame:
    """Undirected co-purchase edges (a < b) weighted by shared baskets."""
    return basket_pairs(spark, root).select(
        F.col("product_a").alias("a"), F.col("product_b").alias("b"), F.col("pair_baskets").alias("w")
    )


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )


CHECKPOINT_EVERY = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    Each round replaces a node's label by the smallest label among itself
    and its neighbours, then jumps to the label of that label (pointer
    jumping), which shortens long chains; it stops when no label changes.  Rounds are cached
    and every tenth is checkpointed, so the plan stays short and a lost
    executor recomputes at most ten rounds.
    """
    checkpoint_root(edges.sparkSession)
    arcs = _both_directions(edges).select("src", "dst").checkpoint(eager=True)
    labels = arcs.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_m")).select(
        "node", F.least("_m", "node").alias("label")
    ).checkpoint(eager=True)
    rounds = 0
    while True:
        spread = arcs.join(labels, arcs["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        new = labels.unionByName(spread).groupBy("node").agg(F.min("label").alias("label"))
        hop = new.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        new = new.join(hop, new["label"] == hop["_n"], "left").select(
            "node", F.least(F.col("label"), F.coalesce("_l", F.col("label"))).alias("label")
        )
        rounds += 1
        new = new.checkpoint(eager=True) if rounds % CHECKPOINT_EVERY == 0 else new.cache()
        changed = new.join(labels.withColumnRenamed("label", "_old"), "node").where(F.col("label") != F.col("_old")).count()
        labels.unpersist()
        labels = new
        if changed == 0:
            return labels


def product_copurchase_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the co-purchase graph, named by their
    smallest stock code, with their sizes."""
    labels = connected_components(copurchase_edges(spark, root))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("stock_code"), F.col("label").alias("component"), F.col("component_size").cast("bigint")
    )


PAGERANK_STEPS_PER_CHECK = 20


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """Weighted PageRank over an undirected weighted graph.

    Every edge is used in both directions; a node passes its score to its
    neighbours in proportion to edge weights; teleport is uniform.  Power
    iteration runs until the largest relative change of a score in one step
    falls below ``tol``; the distance to the fixed point is then below
    ``tol * damping / (1 - damping)``.  Steps are cached, convergence is
    checked every few steps and those steps are checkpointed.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    arcs = _both_directions(edges)
    out_w = arcs.groupBy("src").agg(F.sum("w").alias("_wsum"))
    shares = arcs.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_wsum")).alias("share")).checkpoint(eager=True)
    nodes = out_w.select(F.col("src").alias("node")).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, score double")

    def step(ranks: DataFrame) -> DataFrame:
        contrib = shares.join(ranks, shares["src"] == ranks["node"]).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("share") * F.col("score")).alias("_in")
        )
        return nodes.join(contrib, "node", "left").select(
            "node", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score")
        )

    ranks = nodes.select("node", F.lit(1.0 / n).alias("score")).checkpoint(eager=True)
    while True:
        for _ in range(PAGERANK_STEPS_PER_CHECK - 1):
            ranks = step(ranks)
        prev = ranks.checkpoint(eager=True)
        ranks = step(prev).checkpoint(eager=True)
        delta = ranks.join(prev.withColumnRenamed("score", "_old"), "node").agg(
            F.max(F.abs(F.col("score") - F.col("_old")) / F.col("_old"))
        ).first()[0]
        if delta is None or delta < tol:
            return ranks


def product_rank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank of products on the co-purchase graph."""
    return pagerank(copurchase_edges(spark, root)).select(F.col("node").alias("stock_code"), "score")


BASKET_PAIRS_SQL_TEMPLATE = """
WITH {clean},
items AS (SELECT DISTINCT invoice_no, stock_code FROM clean_lines WHERE stock_code IS NOT NULL),
n AS (SELECT count(DISTINCT invoice_no) AS n FROM clean_lines),
ic AS (SELECT stock_code, count(*) AS baskets FROM items GROUP BY 1),
pc AS (SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS pair_baskets
       FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY 1, 2)
SELECT product_a, product_b, pair_baskets, pair_baskets / n AS support,
       pair_baskets / ia.baskets AS confidence_ab, pair_baskets / ib.baskets AS confidence_ba,
       (pair_baskets / n) / ((ia.baskets / n) * (ib.baskets / n)) AS lift
FROM pc, n, ic ia, ic ib
WHERE ia.stock_code = product_a AND ib.stock_code = product_b
  AND pair_baskets >= 2 AND pair_baskets >= 0.01 * n"""


def _basket_pairs_sql() -> str:
    from tillhouse.plans.cleaning import CLEAN_LINES_SQL

    return BASKET_PAIRS_SQL_TEMPLATE.format(clean=CLEAN_LINES_SQL)


BASKET_PAIRS_SQL = _basket_pairs_sql()
