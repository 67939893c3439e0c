"""Approximate nearest neighbours with early abandoning of candidates.

Vectors are rotated at random, so that every group of dimensions holds its fair
share of a distance, and stored in lists around centres.  A query visits as many
of its nearest lists as a sample needs to find nearly all neighbours: few where
vectors form clusters, most where they do not.  Candidates there are scanned some columns at a time: once the
distance over the columns read, scaled up to all of them, is significantly above
the best found so far, a candidate is abandoned.  What remains is measured
exactly on the original vectors.

Rotation and centres are learnt on a bounded sample; every vector is indexed.
Lists lie one after another on shelves of equal size, one task each, so a crowded
list is spread over several, and a query's vector is sent once per shelf, not per
list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.vectors import is_comparable, matrix
from tillhouse.session import checkpoint_root

NEIGHBOURS = 10
#: Vectors that the centres are learnt on, at most.
SAMPLE = 20_000
MAX_LISTS = 1024
#: Share of the true neighbours in the sample that lie in the lists visited.
RECALL = 0.97
#: Sampled vectors whose true neighbours are looked up for that.
PROBES = 400
COLUMNS = 16
#: Standard errors above the best distance at which a candidate is abandoned.
SIGNIFICANCE = 2.1
#: Rows of a shelf, at most; fewer where that would leave less than SHELVES of them.
SHELF_ROWS = 16_384
SHELVES = 16
#: Queries that a task answers, at most.
QUERY_ROWS = 16_384


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] - 2 * x @ y.T + (y**2).sum(axis=1)


def centres(x: np.ndarray, lists: int, rounds: int = 10, seed: int = 13) -> np.ndarray:
    """k-means centres of a sample."""
    found = x[np.random.default_rng(seed).choice(len(x), lists, replace=False)]
    for _ in range(rounds):
        near = _squares(x, found).argmin(axis=1)
        counts = np.bincount(near, minlength=lists)
        sums = np.zeros_like(found)
        np.add.at(sums, near, x)
        found = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], found)
    return found


def visits_needed(x: np.ndarray, middle: np.ndarray, k: int, recall: float) -> int:
    """How many of its nearest lists a query has to visit to find ``recall`` of its
    ``k`` nearest, measured between vectors of a sample."""
    probes = x[:PROBES]
    apart = _squares(probes, x)
    apart[np.arange(len(probes)), np.arange(len(probes))] = np.inf
    k = min(k, len(x) - 1)
    if not k:
        return len(middle)
    found = np.argpartition(apart, k - 1, axis=1)[:, :k]
    place = _squares(probes, middle).argsort(axis=1, kind="stable").argsort(axis=1)
    own = _squares(x, middle).argmin(axis=1)
    return int(np.quantile(np.take_along_axis(place, own[found], axis=1), recall, method="higher")) + 1


def scan(query: np.ndarray, columns: np.ndarray, left: np.ndarray, best: float) -> np.ndarray:
    """Which of the candidates ``left`` (columns of a matrix) may be within ``best`` of a query.

    After m of d dimensions the distance is estimated as sqrt(d / m) times the
    partial one, with a relative error of about 1 / sqrt(m).
    """
    size = len(query)
    partial = np.zeros(len(left))
    for at in range(0, size, COLUMNS):
        upto = min(size, at + COLUMNS)
        partial += ((columns[at:upto, left] - query[at:upto, None]) ** 2).sum(axis=0)
        # The last test is exact, but for rounding.
        slack = 1 + SIGNIFICANCE / np.sqrt(upto) if upto < size else 1 + 1e-9
        kept = partial * (size / upto) <= (best * slack) ** 2
        left, partial = left[kept], partial[kept]
    return left


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (Euclidean distance) of the ``k``
    nearest found for every row of ``queries``; both tables have vec_id and embedding.

    A query's own vec_id is no candidate; ties go to the smaller vec_id.  Vectors
    that are null, zero or hold null or non-finite components take no part.  All
    vectors must have one length.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    usable = vectors.select("vec_id", "embedding").where(is_comparable())
    n = usable.count()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = matrix(usable.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toPandas()["embedding"])
    turn = rotation(sample.shape[1])
    lists = int(min(MAX_LISTS, max(1, np.sqrt(n)), len(sample)))
    middle = centres(sample @ turn, lists)
    visits = visits_needed(sample @ turn, middle, k, recall)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                yield part.assign(list=_squares(matrix(part["embedding"]) @ turn, middle).argmin(axis=1).astype(np.int32))

    vector = usable.schema["embedding"].dataType.simpleString()
    stored = usable.mapInPandas(assign, f"vec_id long, embedding {vector}, list int").checkpoint()
    sizes = np.zeros(lists, np.int64)
    for number, size in stored.groupBy("list").count().collect():
        sizes[number] = size
    ends = np.cumsum(sizes)
    rows = int(min(SHELF_ROWS, -(-n // SHELVES)))
    shelves = int((ends[-1] - 1) // rows) + 1
    first, last = (ends - sizes) // rows, (ends - 1) // rows

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.iloc[at : at + 100]
                near = np.argsort(_squares(matrix(part["embedding"]) @ turn, middle), axis=1, kind="stable")[:, :visits]
                seen = np.zeros((len(part), lists), bool)
                np.put_along_axis(seen, near, True, axis=1)
                bits = np.packbits(seen, axis=1)
                # A visited list opens its first shelf and closes after its last.
                opened = np.zeros((len(part), shelves + 1), np.int32)
                row, number = np.nonzero(seen & (sizes > 0))
                np.add.at(opened, (row, first[number]), 1)
                np.add.at(opened, (row, last[number] + 1), -1)
                row, shelf = np.nonzero(np.cumsum(opened, axis=1)[:, :-1])
                for cut in range(0, len(row), 10_000):
                    own = row[cut : cut + 10_000]
                    yield part.iloc[own].assign(shelf=shelf[cut : cut + 10_000], seen=[bits[r].tobytes() for r in own])

    asking = queries.select("vec_id", "embedding").where(is_comparable())
    blocks = max(1, -(-asking.count() // QUERY_ROWS))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    asked = asking.mapInPandas(ask, f"vec_id long, embedding {vector}, shelf long, seen binary").select("*", block)
    starts = spark.createDataFrame(
        [(i, int(end - size), int(size)) for i, (end, size) in enumerate(zip(ends, sizes)) if size],
        "list int, start long, size long",
    )
    place = F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
    stored = stored.join(F.broadcast(starts), "list").select(
        "vec_id",
        "embedding",
        "list",
        F.floor(place / rows).alias("shelf"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(wanted):
            rows = rows.sort_values("vec_id")
            ids, own, x = rows["vec_id"].to_numpy(), rows["list"].to_numpy(), matrix(rows["embedding"])
            columns = np.ascontiguousarray((x @ turn).T)
            for query_id, query, bits in zip(wanted["vec_id"], matrix(wanted["embedding"]), wanted["seen"]):
                seen, turned = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool), query @ turn
                left = np.flatnonzero(seen[own] & (ids != query_id))
                best = np.inf
                if len(left) > 4 * k:
                    # The nearest by the first columns set the bar for the others.
                    partial = ((columns[:COLUMNS, left] - turned[:COLUMNS, None]) ** 2).sum(axis=0)
                    some = left[np.argpartition(partial, 4 * k)[: 4 * k]]
                    best = np.partition(np.sqrt(((x[some] - query) ** 2).sum(axis=1)), k - 1)[k - 1]
                left = scan(turned, columns, left, best)
                score = np.sqrt(((x[left] - query) ** 2).sum(axis=1))
                top = np.lexsort((ids[left], score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[left[top]], "score": score[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    hits = stored.groupBy("shelf", "block").cogroup(asked.groupBy("shelf", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one in a data folder."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
