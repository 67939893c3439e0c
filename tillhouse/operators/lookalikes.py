"""Classes of texts that share most of their character trigrams.

Every pair of texts that may be similar is compared exactly, but no list of pairs is
kept: tasks compare blocks of texts with each other and return only enough links to
connect what is similar.  Texts of one vocabulary, such as long notes, may nearly all be
similar.  So texts first meet in random blocks, which finds the large classes at the
cost of one comparison per text and block, and texts of one large class are not
compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.session import checkpoint_root

#: Texts of a block; two blocks are compared in the memory of one task.
BLOCK = 2048
#: Trigrams that are compared at once.
_TERMS = 2048
#: Random blocks that every text is in.
_MEETINGS = 2
#: Sizes of a band lie within this factor.
_BAND = 1.15


def trigrams(text: str) -> np.ndarray:
    """The distinct trigrams of a text with two spaces around it, as sorted numbers."""
    codes = np.frombuffer(f"  {text}  ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])


def _incidence(sets: list[np.ndarray], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Set and term number of every element that is one of the sorted ``terms``, by term."""
    rows, found = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    known = terms[at] == found
    order = np.argsort(at[known], kind="stable")
    return rows[known][order], at[known][order]


def similar_sets(a: list[np.ndarray], b: list[np.ndarray], max_distance: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of all pairs whose Jaccard distance is below ``max_distance``."""
    shared = np.zeros((len(a), len(b)), np.float32)
    terms = np.intersect1d(np.concatenate(a), np.concatenate(b))
    if len(terms):
        sides = [_incidence(a, terms), _incidence(b, terms)]
        for start in range(0, len(terms), _TERMS):
            slices = []
            for sets, (rows, at) in zip((a, b), sides):
                low, high = np.searchsorted(at, [start, start + _TERMS])
                part = np.zeros((len(sets), min(_TERMS, len(terms) - start)), np.float32)
                part[rows[low:high], at[low:high] - start] = 1
                slices.append(part)
            shared += slices[0] @ slices[1].T
    total = np.add.outer([len(s) for s in a], [len(s) for s in b]) - shared
    return np.nonzero(1.0 - shared.astype(np.float64) / total < max_distance)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``n`` numbers is linked with, over any number of links."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, new[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linker(max_distance: float):
    """Compares the texts of a group: those of ``side`` 0 with those of 1, or with each other if all are of 0."""

    def link(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        order = np.argsort(side, kind="stable")
        ids = table.column("id").to_numpy()[order]
        sets = [trigrams(t) for t in table.column("text").take(pa.array(order)).to_pylist()]
        cut = int((side == 0).sum())
        first = 0 if cut == len(sets) else cut
        a, b = similar_sets(sets[:cut], sets[first:], max_distance) if cut else (np.zeros(0, np.int64),) * 2
        root = _roots(len(sets), a, b + first)
        linked = root != np.arange(len(sets))
        return pa.table({"a": ids[root[linked]], "b": ids[linked]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return link


def lookalike_classes(texts: DataFrame, max_distance: float) -> DataFrame:
    """text and cluster: the smallest text that links lead to, where texts link when the
    Jaccard distance of their trigram sets is below ``max_distance``.  Texts must be distinct."""
    checkpoint_root(texts.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(trigrams(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("text"), pa.array(sizes, pa.int32())], ["text", "size"])

    sized = texts.select("text").mapInArrow(measure, "text string, size int")
    known = sized.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    link = _linker(max_distance)

    groups = max(1, -(-known.count() // BLOCK))
    meetings = known.withColumn("meeting", F.explode(F.array(*map(F.lit, range(_MEETINGS)))))
    meetings = meetings.withColumn("group", F.pmod(F.xxhash64("meeting", "id"), F.lit(groups)))
    links = meetings.select("meeting", "group", "id", "text", F.lit(0).alias("side")).groupBy("meeting", "group").applyInArrow(
        link, "a long, b long"
    ).checkpoint()
    if groups > 1:
        links = links.union(_links_between_classes(known, connected_components(links), max_distance)).checkpoint()
    named = known.join(connected_components(links), known["id"] == F.col("node"), "left").select(
        "text", F.coalesce("component_id", "id").alias("component_id")
    )
    names = named.groupBy("component_id").agg(F.min("text").alias("cluster"))
    return named.join(names, "component_id").select("text", "cluster")


def _links_between_classes(known: DataFrame, classes: DataFrame, max_distance: float) -> DataFrame:
    """Links of all similar texts but those within one large class."""
    large = classes.groupBy("component_id").count().where(F.col("count") > BLOCK).select("component_id")
    members = classes.join(F.broadcast(large), "component_id").select(F.col("node").alias("id"), F.col("component_id").alias("class"))
    dealt = known.join(members, "id", "left").select(
        "id", "text", "size", F.coalesce("class", F.lit(-1)).alias("class"), F.floor(F.log("size") / float(np.log(_BAND))).alias("band")
    ).checkpoint()
    cells = dealt.groupBy("class", "band").agg(
        F.ceil(F.count("*") / BLOCK).alias("parts"), F.min("size").alias("low"), F.max("size").alias("high")
    ).checkpoint()
    blocks = cells.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    place = F.struct("class", "band", "part")
    a, b = (blocks.select(place.alias(x), F.col("low").alias(f"low_{x}"), F.col("high").alias(f"high_{x}")) for x in "ab")
    least = 1.0 - max_distance
    pairs = a.crossJoin(b).where("a <= b and (a.class <> b.class or a.class = -1)").where(
        (F.col("high_a") >= F.col("low_b") * least) & (F.col("high_b") >= F.col("low_a") * least)
    )
    ends = F.when(F.col("a") == F.col("b"), F.array(F.struct(F.lit(0).alias("side"), F.col("a").alias("at")))).otherwise(
        F.array(F.struct(F.lit(0).alias("side"), F.col("a").alias("at")), F.struct(F.lit(1).alias("side"), F.col("b").alias("at")))
    )
    wanted = pairs.select("a", "b", F.explode(ends).alias("end")).select("a", "b", "end.side", "end.at.*")
    placed = dealt.join(F.broadcast(cells.select("class", "band", "parts")), ["class", "band"]).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts"))
    )
    sent = placed.join(F.broadcast(wanted), ["class", "band", "part"]).select("a", "b", "id", "text", "side")
    return sent.groupBy("a", "b").applyInArrow(_linker(max_distance), "a long, b long")
