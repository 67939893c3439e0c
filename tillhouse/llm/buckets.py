"""Rule out what is rare before it leaves its task.

Things fall into billions of buckets by their hash.  Tasks add up their buckets and
hand on compressed counts.  What occurs often enough lies in a bucket that does; these
buckets reach all tasks as a bitmap of fixed size.  A rare thing may share a bucket or
a bit with a frequent one, so what passes still has to be counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.text import slices

#: The bitmap has two to this power bits, 16 MB.
BITMAP_BITS = 27
#: A task adds up two to this power buckets at once.
CHUNK_BITS = 20
#: Bucket numbers that a task holds before it hands on their counts.
HELD = 4_000_000


def _planes(values: np.ndarray) -> bytes:
    """Numbers below 2 ** 32, byte by byte, as their high bytes repeat."""
    return pa.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _numbers(planes: bytes, n: int) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(planes, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(4, n).T).view("<u4").ravel()


def frequent(texts: DataFrame, least: int, hashes_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]]) -> np.ndarray:
    """A bitmap for ``has``, of all that ``hashes_of`` finds in the rows of ``texts``."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(52, max(BITMAP_BITS, int(size).bit_length() + 2))
    per_bit = 1 << (bits - BITMAP_BITS)

    def rows(found: list[np.ndarray]) -> pa.RecordBatch:
        buckets, times = np.unique(np.concatenate(found), return_counts=True)
        chunk = buckets >> np.uint64(CHUNK_BITS)
        cut = np.append(np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1])[: len(chunk)]), len(chunk))
        low = (buckets & np.uint64((1 << CHUNK_BITS) - 1)).astype(np.int64)
        spans = list(zip(cut[:-1].tolist(), cut[1:].tolist()))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(chunk[cut[:-1]].astype(np.int64)),
                pa.array([b - a for a, b in spans], pa.int32()),
                pa.array([_planes(np.diff(low[a:b], prepend=0)) for a, b in spans], pa.binary()),
                pa.array([_planes(times[a:b]) for a, b in spans], pa.binary()),
            ],
            ["chunk", "entries", "steps", "times"],
        )

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in slices(batches):
            for hashes in hashes_of(batch):
                found.append(hashes >> np.uint64(64 - bits))
                held += len(hashes)
            if held > HELD:
                yield rows(found)
                found, held = [], 0
        if held:
            yield rows(found)

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CHUNK_BITS, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                total[np.cumsum(_numbers(row["steps"], row["entries"]), dtype=np.int64)] += _numbers(row["times"], row["entries"])
        some = (total >= least).reshape(-1, per_bit).any(axis=1) if per_bit <= len(total) else (total >= least).any(keepdims=True)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([np.flatnonzero(some).astype("<u4").tobytes()])], ["chunk", "set"])

    counted = texts.mapInArrow(collect, "chunk long, entries int, steps binary, times binary")
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for chunk, found in counted.groupBy("chunk").applyInArrow(add, "chunk long, set binary").where("set <> X''").toLocalIterator():
        at = (int(chunk) << CHUNK_BITS) // per_bit + np.frombuffer(found, "<u4").astype(np.int64)
        np.bitwise_or.at(bitmap, at >> 3, (1 << (at & 7)).astype(np.uint8))
    return bitmap


def has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be of something frequent."""
    bit = (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
