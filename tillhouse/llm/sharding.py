"""Deal documents into shards of nearly equal size, equal texts together.

Documents are put in the order of their text's hash and cut into consecutive
shards so that the largest shard is as small as possible.  The smallest feasible
capacity is found by binary search: a capacity is feasible if filling shard after
shard up to it needs no more shards than there are.

The units that are never split are the values of the hash's leading bits.  Equal
texts share one, and there are at most 65,536, so their sizes are a small table
however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.session import checkpoint_root

SHARDS = 24
GROUP_BITS = 16
ROW_BYTES = 8


def cuts(sizes: list[int], shards: int) -> list[int]:
    """The shard of every group, for group sizes in order.

    A group larger than the capacity fills a shard alone, so one huge group of
    copies does not widen the other shards.
    """

    def fill(capacity: int) -> list[int]:
        shard, held, found = -1, capacity + 1, []
        for size in sizes:
            if held + size > capacity:
                shard, held = shard + 1, 0
            held += size
            found.append(shard)
        return found

    low, high = 0, max(1, sum(sizes))
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if fill(middle)[-1] < shards else (middle, high)
    return fill(high)


def shard_documents(documents: DataFrame, shards: int = SHARDS, size: Column | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (0, 1, ... within its shard) of every row.

    ``size`` defaults to the UTF-8 bytes of the text and eight more.  Null texts
    are one group and have no checksum.  Fewer groups than shards leave shards
    empty.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    size = size if size is not None else F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    hashed = documents.select(
        "doc_id",
        size.cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    ).checkpoint()
    group = F.shiftrightunsigned("text_hash", 64 - GROUP_BITS).cast("int")
    sizes = sorted(hashed.groupBy(group.alias("text_group")).agg(F.sum("size")).collect())
    if not sizes:
        return hashed.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    found = cuts([r[1] for r in sizes], shards)
    starts = [r[0] for k, r in enumerate(sizes) if k and found[k] != found[k - 1]]
    shard = F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= group)) if starts else F.lit(0)

    # Number the rows of a shard without gathering them: the place within a sorted
    # partition, and the rows of the same shard in the partitions before.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        hashed.withColumn("shard", shard)
        .repartitionByRange(parts, "shard", "text_hash", "doc_id")
        .sortWithinPartitions("shard", "text_hash", "doc_id")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("row", 33))
        .checkpoint()
    )
    runs = placed.groupBy("shard", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("shard", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") + F.col("shift")).alias("slot")
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a data folder in 24 shards of nearly equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
