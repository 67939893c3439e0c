"""Pack tokenised documents into training sequences of a fixed length.

Every document becomes its token ids and an end token.  Documents longer than
a sequence are cut into full pieces and a shorter last one; nothing else is
cut.  Pieces are then placed by the sum-of-squares rule: a piece goes where the
sum over all gap sizes of (open sequences with that gap) squared becomes
smallest.  That keeps a spread of gaps open, so later pieces find an exact fit.

Pieces are dealt by a hash into groups of some thousands, each packed by one
task.  A group leaves a handful of sequences partly filled, whatever its size,
so the number of sequences stays close to the least possible.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.text import slices
from tillhouse.llm.tokens import word_ids
from tillhouse.session import checkpoint_root

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
GROUP_PIECES = 8192


def cut_pieces(
    documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN
) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start, length, ids_crc32, ids.

    ``ids`` holds little-endian unsigned 32-bit token ids.  A null or empty text
    is its end token alone.
    """
    end = end_token.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer).encode
        for batch in slices(batches):
            doc, piece, start, length, crc, ids = [], [], [], [], [], []
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encode(texts)):
                all_ids = found + end
                for k, at in enumerate(range(0, len(all_ids), 4 * capacity)):
                    own = all_ids[at : at + 4 * capacity]
                    doc.append(doc_id)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(own) // 4)
                    crc.append(zlib.crc32(own))
                    ids.append(own)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc, pa.int64()),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    )


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, by the sum-of-squares rule.

    Pieces are placed longest first, ties in the given order.
    """
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)  # open sequences per gap; 0 and capacity stay 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum by 2 (count[g - size] - count[g] + 1);
        # a full one leaves the sum, a new one only joins it.
        change = 2 * (count[: capacity + 1 - size] - count[size:] + 1)
        change[0] = 1 - 2 * count[size]
        change[-1] = 2 * count[capacity - size] + 1 if size < capacity else 0
        change[:-1][count[size:-1] == 0] = np.iinfo(np.int64).max
        gap = int(np.argmin(change)) + size
        if gap == capacity:
            own, used = used, used + 1
        else:
            own = open_by_gap[gap].pop()
            count[gap] -= 1
        left = gap - size
        if left:
            open_by_gap[left].append(own)
            count[left] += 1
        sequence[i], offset[i] = own, capacity - gap
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The rows of ``pieces`` with sequence_id and offset added."""
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))

    def place_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable")
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="pack_group").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("pack_group").applyInPandas(place_group, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset.

    Null texts count as empty.  An empty table gives no rows.  Other columns are
    not read.
    """
    checkpoint_root(documents.sparkSession)
    return pack(cut_pieces(documents, tokenizer, capacity).drop("ids").checkpoint(), capacity)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the documents of a data folder into sequences of 4096 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
