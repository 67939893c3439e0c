"""Link texts whose sets of word shingles have a high Jaccard similarity.

An exact set-similarity join that uses how sets relate to each other:

* Two similar sets share one of their first few elements in any common order, so
  only those are indexed.  Rare shingles come first, by counts over all texts.
* An entry's position bounds how much its set can share with another one.
  Entries of one shingle with equal size, position and class form a block, and
  pairs of blocks that cannot reach the similarity are skipped whole.
* A set that is highly similar to one already answered takes over its class:
  first every set is compared with the most central set of each of its lists,
  then only pairs of different classes are left to compare.
* Pairs are first held against outlines, counts of each set's elements per hash
  range.  The smaller counts add up to the most that two sets can share, so only
  pairs that may be similar have their whole sets sent and compared.

Equal sets are one.  No list is gathered in a task and no pairs within a class
are formed, so thousands of near copies cost about as much as they are many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.llm.text import flat, shingle_sets, slices
from tillhouse.operators.joins import join_small
from tillhouse.session import checkpoint_root

#: Shingles are counted in so many buckets; the counts only order them.
COUNT_BITS = 18
_CHUNKS = 64
#: An outline has a count for each of so many hash ranges; 255 stands for that many or more.
OUTLINE_BITS = 7
#: Up to so many ids of texts to compare are sent to every task; more are joined by shuffling.
BROADCAST_IDS = 1_000_000


def shingle_levels(texts: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each hash bucket are, on a logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in slices(batches):
            found = np.concatenate(shingle_sets(*flat(batch.column("text")), words))
            total += np.bincount((found >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        parts = [part.astype("<i8").tobytes() for part in np.split(total, _CHUNKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_CHUNKS), pa.int32()), pa.array(parts, pa.binary())], ["chunk", "counts"])

    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << COUNT_BITS) // _CHUNKS, np.int64)
        for table in tables:
            for counts in table.column("counts").to_pylist():
                total += np.frombuffer(counts, "<i8")
        level = (8 * np.log2(1 + total)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([level.tobytes()])], ["chunk", "level"])

    rows = texts.select("text").mapInArrow(count, "chunk int, counts binary")
    levels = dict(rows.groupBy("chunk").applyInArrow(add, "chunk int, level binary").collect())
    empty = bytes((1 << COUNT_BITS) // _CHUNKS)
    return np.frombuffer(b"".join(bytes(levels.get(k, empty)) for k in range(_CHUNKS)), np.uint8)


def _first_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, size, set_id and outline of every text's shingle set and its first
    elements, enough to share one with any other set that is ``percent`` similar."""
    levels = shingle_levels(texts, words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, ids, outlines, first = [], [], [], []
            for own in shingle_sets(*flat(batch.column("text")), words):
                n = len(own)
                sizes.append(n)
                ids.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if n else None)
                counts = np.bincount((own >> np.uint64(64 - OUTLINE_BITS)).astype(np.int64), minlength=1 << OUTLINE_BITS)
                outlines.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
                # A set so small that one more element is too many only has equal partners.
                most = n - -(-percent * n // 100) + 1 if n * 100 >= percent * (n + 1) else 0
                if most:
                    level = levels[(own >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64)
                    own = level << np.uint64(55) | own & np.uint64((1 << 55) - 1)
                    own = np.sort(np.partition(own, most - 1)[:most])
                first.append(own[:most].view(np.int64))
            offsets = np.cumsum([0, *map(len, first)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(first)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(outlines, pa.binary()), lists],
                ["doc_id", "size", "set_id", "outline", "first"],
            )

    return texts.mapInArrow(index, "doc_id long, size long, set_id binary, outline binary, first array<long>")


def _with_both_ends(pairs: DataFrame, of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``pairs`` (a, b) with the columns that ``of`` returns for the documents of each end."""
    # One table serves both ends, so its documents are looked up and sent to the tasks once.
    own = of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    for end in ("a", "b"):
        pairs = pairs.join(own.select(F.col("doc_id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in own.columns[1:])), end)
    return pairs


def _possible_pairs(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose outlines allow them to be similar enough."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (flat(batch.column(c))[0].reshape(-1, 1 << OUTLINE_BITS) for c in ("outline_a", "outline_b"))
            least = np.minimum(x, y)
            total = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            shared = least.sum(axis=1, dtype=np.int64)
            kept = (least == 255).any(axis=1) | (100 * shared >= percent * (total - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    outlines = sets.select("doc_id", "size", "outline")
    joined = _with_both_ends(pairs, lambda wanted: join_small(outlines, wanted, ["doc_id"], "left_semi", BROADCAST_IDS))
    return joined.select("a", "b", "size_a", "size_b", "outline_a", "outline_b").mapInArrow(bound, "a long, b long")


def _similar_pairs(texts: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose whole shingle sets are similar enough."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = [s.tobytes() for s in shingle_sets(*flat(batch.column("text")), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.binary())], ["doc_id", "own"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("own_a"), batch.column("own_b")):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((x, y)))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                kept.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def sets_of(wanted: DataFrame) -> DataFrame:
        return join_small(texts, wanted, ["doc_id"], "left_semi", BROADCAST_IDS).mapInArrow(shingles, "doc_id long, own binary")

    possible = _possible_pairs(sets, pairs, percent).checkpoint()
    return _with_both_ends(possible, sets_of).select("a", "b", "own_a", "own_b").mapInArrow(compare, "a long, b long")


def link_similar_texts(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links).

    Texts link when their sets of ``words``-word shingles have a Jaccard similarity
    of ``percent`` / 100 or more; A-Z count as lower case.  A text of fewer words is
    one shingle; a text without words, or none, links with nothing.  doc_id must be
    unique; other columns are not read.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sets = _first_shingles(texts, words, percent).checkpoint()
    nodes = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("node"))

    def in_reach(size_a: str, at_a: str, size_b: str, at_b: str) -> Column:
        # Sets share nothing before the first common element, so at most what follows it.
        shared = F.least(F.col(size_a) - F.col(at_a), F.col(size_b) - F.col(at_b))
        return shared * (100 + percent) >= (F.col(size_a) + F.col(size_b)) * percent

    entries = (
        sets.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("node"), "size", F.posexplode("first").alias("at", "shingle"))
    )
    shared = entries.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    lists = entries.join(shared, "shingle").checkpoint()
    heads = lists.groupBy("shingle").agg(F.min(F.struct("at", "size", "node")).alias("head"))
    central = (
        lists.join(heads.select("shingle", *(F.col(f"head.{c}").alias(f"head_{c}") for c in ("node", "size", "at"))), "shingle")
        .where((F.col("node") != F.col("head_node")) & in_reach("size", "at", "head_size", "head_at"))
        .select(F.col("node").alias("a"), F.col("head_node").alias("b"))
        .distinct()
        .checkpoint()
    )
    links = _similar_pairs(texts, sets, central, words, percent).checkpoint()
    classes = connected_components(links)

    # What is left: pairs of different classes in lists of three sets or more.
    members = (
        lists.where("sets > 2").select("shingle", "node", "size", "at")
        .join(classes, "node", "left")
        .withColumn("class", F.coalesce("component_id", "node"))
        .drop("component_id")
    )
    mixed = members.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    members = members.join(mixed.select("shingle"), "shingle", "left_semi").checkpoint()
    block = ["shingle", "size", "at", "class"]
    blocks = members.select(block).distinct()
    side = lambda table, end: table.select("shingle", *(F.col(c).alias(c + end) for c in table.columns if c != "shingle"))
    reachable = (
        side(blocks, "_a").join(side(blocks, "_b"), "shingle")
        .where((F.col("class_a") < F.col("class_b")) & in_reach("size_a", "at_a", "size_b", "at_b"))
    )
    rest = (
        reachable.join(side(members, "_a"), ["shingle", "size_a", "at_a", "class_a"])
        .join(side(members, "_b"), ["shingle", "size_b", "at_b", "class_b"])
        .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
        .distinct()
        .join(central.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
        .checkpoint()
    )
    if not rest.isEmpty():
        classes = connected_components(links.union(_similar_pairs(texts, sets, rest, words, percent)))
    answers = nodes.join(classes, "node", "left").select("set_id", F.coalesce("component_id", "node").alias("component_id"))
    return sets.join(answers, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents of a data folder that share nine tenths of their three-word shingles."""
    return link_similar_texts(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=90)
