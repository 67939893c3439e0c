"""Link nearly equal embeddings with a forest of random-projection trees.

Every node of a tree projects its vectors on a random direction and splits them
at the median.  Vectors near the split go to both sides (spill), so a close pair
is rarely torn apart, and never in all trees but by a tiny chance.  Vectors are
then compared exactly within leaves only.

Splits are learnt on a bounded sample; all vectors pass through them.  Equal
vectors are one row with a weight.  A crowded leaf is cut into blocks, and each
pair of blocks is a task of its own, so no task holds a whole crowd.  Tasks
return a count per vector and a spanning set of links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.llm.vectors import is_comparable, matrix
from tillhouse.session import checkpoint_root

SIMILARITY = 0.98
TREES = 4
LEAF_ROWS = 4096
BLOCK_ROWS = 1024
#: Vectors that the splits are learnt on, at most; each leaf gets about 20 of them.
SAMPLE = 20_000
MAX_DEPTH = 10


@dataclass(frozen=True)
class Forest:
    """Directions (tree, node, dimension), split points and the half width of the spill."""

    directions: np.ndarray
    splits: np.ndarray
    spill: float
    depth: int

    def leaves(self, unit: np.ndarray) -> np.ndarray:
        """Which leaves hold each unit vector: (vector, tree, leaf) booleans."""
        held = np.zeros((len(unit), len(self.splits), 1 << self.depth), bool)
        for tree in range(len(self.splits)):
            self._descend(unit, tree, 0, 0, np.arange(len(unit)), held[:, tree])
        return held

    def _descend(self, unit: np.ndarray, tree: int, level: int, place: int, rows: np.ndarray, held: np.ndarray) -> None:
        if level == self.depth:
            held[rows, place] = True
        elif len(rows):
            node = (1 << level) - 1 + place
            at = unit[rows] @ self.directions[tree, node] - self.splits[tree, node]
            self._descend(unit, tree, level + 1, 2 * place, rows[at <= self.spill], held)
            self._descend(unit, tree, level + 1, 2 * place + 1, rows[at > -self.spill], held)


def grow_forest(unit: np.ndarray, rows: int, similarity: float, trees: int = TREES, seed: int = 7) -> Forest:
    """Grow trees on a sample of unit vectors so that ``rows`` vectors fill leaves of
    some thousands."""
    depth = int(min(MAX_DEPTH, max(0, np.ceil(np.log2(max(1, rows) / LEAF_ROWS)))))
    size = unit.shape[1]
    directions = np.random.default_rng(seed).normal(size=(trees, (1 << depth) - 1, size))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    # The farthest linked pair differs by sqrt(2 - 2 similarity); along a random direction that is its
    # length times 1 / sqrt(size) on average, and a pair is torn only beyond twice the half width.
    spill = float(np.sqrt(max(0.0, 2 - 2 * similarity) / size))
    splits = np.zeros(directions.shape[:2])
    for tree in range(trees):
        members = {0: np.arange(len(unit))}
        for node in range((1 << depth) - 1):
            own = members.pop(node)
            at = unit[own] @ directions[tree, node]
            splits[tree, node] = np.median(at) if len(at) else 0.0
            members[2 * node + 1] = own[at <= splits[tree, node] + spill]
            members[2 * node + 2] = own[at > splits[tree, node] - spill]
    return Forest(directions, splits, spill, depth)


def _merge(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of n rows by links (a, b)."""
    label = np.arange(n)
    while True:
        new = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors``
    (vec_id, embedding, label).

    Rows link when their labels are equal and the cosine of their embeddings is
    ``similarity`` or more.  Rows without a label, and vectors that are null, zero
    or hold null or non-finite components, link with nothing.  All vectors must
    have one length.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select("vec_id", "embedding", "label")
    usable = rows.where(is_comparable() & F.col("label").isNotNull())
    distinct = (
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    )
    n = distinct.count()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not n:
        return alone
    sample = matrix(distinct.orderBy(F.xxhash64("node")).limit(SAMPLE).select("embedding").toPandas()["embedding"])
    forest = grow_forest(sample / np.linalg.norm(sample, axis=1, keepdims=True), n, similarity)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                unit = matrix(part["embedding"])
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                held = forest.leaves(unit)
                row, tree, leaf = np.nonzero(held)
                bits = np.packbits(held.reshape(len(part), -1), axis=1)
                yield pd.DataFrame(
                    {
                        "label": part["label"].to_numpy()[row],
                        "leaf": tree * held.shape[2] + leaf,
                        "node": part["node"].to_numpy()[row],
                        "copies": part["copies"].to_numpy()[row],
                        "unit": [unit[r].tobytes() for r in row],
                        "held": [bits[r].tobytes() for r in row],
                    }
                )

    label_type = distinct.schema["label"].dataType.simpleString()
    routed = distinct.mapInPandas(
        route, f"label {label_type}, leaf int, node long, copies long, unit binary, held binary"
    ).checkpoint()
    # Deal crowded leaves into blocks; a row goes to every pair of blocks that has its own.
    crowd = routed.groupBy("label", "leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        routed.join(crowd, ["label", "leaf"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("blocks", "other")
    )

    def compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        leaf, low, high = int(key[1]), int(key[2]), int(key[3])
        part = part.sort_values("node")
        unit = np.frombuffer(b"".join(part["unit"]), np.float64).reshape(len(part), -1)
        held = np.frombuffer(b"".join(part["held"]), np.uint8).reshape(len(part), -1)
        own, node = part["own"].to_numpy(), part["node"].to_numpy()
        first, second = np.flatnonzero(own == low), np.flatnonzero(own == high)
        close = unit[first] @ unit[second].T >= similarity
        a, b = np.nonzero(close & (first[:, None] < second) if low == high else close)
        a, b = first[a], second[b]
        # Count a pair only in the first leaf that both share.
        earlier = np.packbits(np.arange(held.shape[1] * 8) < leaf)
        fresh = np.concatenate(
            [~(held[a[k : k + 65536]] & held[b[k : k + 65536]] & earlier).any(axis=1) for k in range(0, len(a), 65536)]
            or [np.zeros(0, bool)]
        )
        a, b = a[fresh], b[fresh]
        copies = part["copies"].to_numpy()
        links = np.bincount(a, copies[b], minlength=len(part)) + np.bincount(b, copies[a], minlength=len(part))
        root, linked = _merge(len(part), a, b), links > 0
        return pd.DataFrame({"node": node[linked], "links": links[linked].astype(np.int64), "root": node[root[linked]]})

    found = dealt.groupBy("label", "leaf", "low", "high").applyInPandas(compare, "node long, links long, root long").checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = distinct.join(counts, "node", "left").join(components, "node", "left")
    linked = usable.join(classes, ["label", "embedding"]).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    rest = alone.join(linked.select("vec_id"), "vec_id", "left_anti")
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id")).unionByName(rest)


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings of a data folder."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
