"""Find and remove passages that an earlier document holds, byte for byte.

A passage is any string of ``length`` bytes that also starts in a document with a
smaller doc_id.  All of them are found:

1. Every window of ``length`` bytes is filed under its smallest hashed 16-byte
   string, so equal windows have equal anchors.  Neighbouring windows mostly
   share theirs and form one segment.
2. Only segments whose anchor occurs in several documents go on.  Of equal ones
   within a few MB of text, those in later documents are settled on the spot; the
   first goes to a shard given by the anchor.
3. Each shard sorts its suffixes (``suffixes``) and compares neighbours: equal
   windows are next to each other, and the smallest doc_id owns them.

Shards grow in number with the input, not in size, and a passage that a third of
all documents hold reaches its shard once per some thousand documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.suffixes import common_prefixes, suffix_array
from tillhouse.llm.text import powers_up_to, flat, mix, slices
from tillhouse.session import checkpoint_root

LENGTH = 50
ANCHOR = 16
#: Bytes of input text per shard.
SHARD_BYTES = 2 << 20
#: Equal segments within so many bytes of text are settled before they reach a shard.
SETTLED_BYTES = 4 << 20

_RAW_VALUE = mix(np.arange(256, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """anchor, row, start and end of every segment: a run of windows with one anchor
    and all their bytes.  The start is a position in ``data``."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none
    load = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    low = mix(load[: len(data) - ANCHOR + 1] * np.uint64(0x9E3779B97F4A7C15) + load[ANCHOR - 8 :])
    width, step = length - ANCHOR + 1, 1
    while 2 * step <= width:
        low, step = np.minimum(low[:-step], low[step:]), 2 * step
    if step < width:
        low = np.minimum(low[: len(low) - (width - step)], low[width - step :])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = row[: len(low)] == row[length - 1 :]
    new = (low[1:] != low[:-1]) | (whole[1:] != whole[:-1]) | (row[1 : len(low)] != row[: len(low) - 1])
    start = np.concatenate(([0], np.flatnonzero(new) + 1))
    end = np.append(start[1:], len(low)) + length - 1
    kept = whole[start]
    return low[start][kept], row[start][kept], start[kept], end[kept]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal values in all columns starts."""
    n = len(columns[0])
    return np.flatnonzero(np.append(True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns]))[:n])


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def _shared_anchors(texts: DataFrame, length: int, shards: int) -> DataFrame:
    """doc_id and the anchors (their upper halves) that other documents have too."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            anchor, row, _, _ = segments(*flat(batch.column("text")), length)
            shard = (anchor % np.uint64(shards)).astype(np.int32)
            order = np.lexsort((row, shard))
            shard, half = shard[order], (anchor[order] >> np.uint64(32)).astype(np.uint32)
            doc = batch.column("doc_id").to_numpy()[row[order]]
            cut = np.append(_runs(shard), len(shard))
            rows = [(int(shard[a]), doc[a:b], half[a:b]) for a, b in zip(cut[:-1], cut[1:])]
            docs, counts = [], []
            for _, own, _ in rows:  # ids as steps and counts, which compress well
                at = _runs(own)
                docs.append(np.diff(own[at], prepend=0).astype("<i8").tobytes())
                counts.append(np.diff(np.append(at, len(own))).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in rows], pa.int32()),
                    pa.array(docs, pa.binary()),
                    pa.array(counts, pa.binary()),
                    pa.array([r[2].tobytes() for r in rows], pa.binary()),
                ],
                ["shard", "docs", "counts", "anchors"],
            )

    def shared(group: pa.Table) -> pa.Table:
        doc = np.concatenate(
            [
                np.repeat(np.cumsum(np.frombuffer(d, "<i8")), np.frombuffer(c, "<u4"))
                for d, c in zip(group["docs"].to_pylist(), group["counts"].to_pylist())
            ]
        )
        anchor = np.frombuffer(b"".join(group["anchors"].to_pylist()), np.uint32)
        order = np.lexsort((doc, anchor))
        doc, anchor = doc[order], anchor[order]
        at = _runs(anchor)
        size = np.diff(np.append(at, len(anchor)))
        several = np.repeat(doc[at] != doc[at + size - 1], size)
        doc, anchor = doc[several], anchor[several]
        order = np.argsort(doc, kind="stable")
        doc, anchor = doc[order], anchor[order]
        at = _runs(doc)
        own = [part.tobytes() for part in np.split(anchor, at[1:])] if len(at) else []
        return pa.table({"doc_id": pa.array(doc[at], pa.int64()), "anchors": pa.array(own, pa.binary())})

    found = texts.mapInArrow(collect, "shard int, docs binary, counts binary, anchors binary")
    return found.groupBy("shard").applyInArrow(shared, "doc_id long, anchors binary")


def _contents(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of every byte range."""
    up, down = powers_up_to(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_RAW_VALUE[data] * up[: len(data)], dtype=np.uint64)))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def _gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Byte ranges in a row."""
    place = np.cumsum(size) - size
    return data[np.arange(size.sum()) + np.repeat(start - place, size)]


def _segment_rows(batches: Iterator[pa.RecordBatch], length: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Segments with shared anchors for their shards, as arrays per shard: doc_id, place
    in its text, size, and the compressed bytes.  A row without bytes holds ranges
    that are already known to repeat."""
    for number, batch in enumerate(slices(batches, most=SETTLED_BYTES)):
        data, offsets = flat(batch.column("text"))
        anchor, row, start, end = segments(data, offsets, length)
        shared = [np.frombuffer(b"".join(parts), np.uint32) for parts in batch.column("anchors").to_pylist()]
        wanted = np.concatenate([np.uint64(k << 32) | s.astype(np.uint64) for k, s in enumerate(shared)])
        wanted.sort()
        own = row.astype(np.uint64) << np.uint64(32) | anchor >> np.uint64(32)
        at = np.minimum(np.searchsorted(wanted, own), max(0, len(wanted) - 1))
        kept = np.flatnonzero(wanted[at] == own) if len(wanted) else np.zeros(0, np.int64)
        anchor, row, start, end = anchor[kept], row[kept], start[kept], end[kept]
        doc, content = batch.column("doc_id").to_numpy()[row], _contents(data, start, end)
        order = np.lexsort((doc, content))
        first = _runs(content[order])
        least = np.repeat(doc[order][first], np.diff(np.append(first, len(order))))
        later = np.zeros(len(order), bool)
        later[order] = doc[order] > least
        # Text order within a shard compresses best; settled ranges may go to any shard.
        shard = np.where(later, (number + doc) % shards, (anchor % np.uint64(shards)).astype(np.int64))
        order = np.lexsort((start, later, shard))
        shard, later, doc, start, size = shard[order], later[order], doc[order], start[order], (end - start)[order]
        place = start - offsets[row[order]]
        cut = np.append(_runs(shard, later), len(order))
        spans = list(zip(cut[:-1].tolist(), cut[1:].tolist()))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(shard[cut[:-1]].astype(np.int32)),
                *(pa.array([_pressed(c[a:b]) for a, b in spans], pa.binary()) for c in (doc, place, size)),
                pa.array([None if later[a] else _pressed(_gather(data, start[a:b], size[a:b])) for a, b in spans], pa.binary()),
                pa.array([b - a for a, b in spans], pa.int32()),
            ],
            ["shard", "docs", "places", "sizes", "bytes", "entries"],
        )


def _pressed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpressed(value: bytes, items: int, dtype: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(value, items * np.dtype(dtype).itemsize, "zstd", asbytes=True), dtype)


def _repeated_ranges(group: pa.Table, length: int) -> pa.Table:
    """Per document of a shard, the byte ranges that documents with smaller ids hold."""
    docs, places, sizes, texts, known = [], [], [], [], []
    for row in group.to_pylist():
        own = [_unpressed(row[c], row["entries"], "<i8") for c in ("docs", "places", "sizes")]
        if row["bytes"] is None:
            known.append(np.stack((own[0], own[1], own[1] + own[2])))
        else:
            for column, values in zip((docs, places, sizes), own):
                column.append(values)
            texts.append(_unpressed(row["bytes"], int(own[2].sum()), "u1"))
    if docs:
        doc, place, size, data = map(np.concatenate, (docs, places, sizes, texts))
        start = np.cumsum(size) - size
        # Equal segments are sorted once, under the smallest doc_id that holds them.
        content = _contents(data, start, start + size)
        order = np.lexsort((doc, content))
        at = _runs(content[order])
        first, kind = order[at], np.zeros(len(order), np.int64)
        kind[order] = np.repeat(np.arange(len(at)), np.diff(np.append(at, len(order))))
        later = doc > doc[first][kind]
        known.append(np.stack((doc[later], place[later], (place + size)[later])))
        owner, begin, end = _owned_elsewhere(_gather(data, start[first], size[first]), size[first], doc[first], length)
        # Every place of an owner's segment has the same ranges.
        held = np.flatnonzero(~later)
        held = held[np.argsort(kind[held], kind="stable")]
        low, high = np.searchsorted(kind[held], owner), np.searchsorted(kind[held], owner, side="right")
        times = high - low
        holder = held[np.arange(times.sum()) + np.repeat(low - (np.cumsum(times) - times), times)]
        known.append(np.stack((doc[holder], place[holder] + np.repeat(begin, times), place[holder] + np.repeat(end, times))))
    found = np.concatenate(known, axis=1)
    found = found[:, np.lexsort((found[1], found[0]))]
    at = _runs(found[0])
    return pa.table({"doc_id": found[0, at], "ranges": _lists(found[1:].T.ravel(), 2 * at)})


def _owned_elsewhere(data: np.ndarray, size: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """segment, begin and end of the ranges whose windows a smaller owner's segment has."""
    offsets = np.concatenate(([0], np.cumsum(size)))
    segment = np.repeat(np.arange(len(size)), size)
    suffixes = suffix_array(data, length)
    # Windows that end in their segment; equal ones stay neighbours.
    suffixes = suffixes[suffixes + length <= offsets[1:][segment[suffixes]]]
    at = np.flatnonzero(common_prefixes(data, suffixes, length)[suffixes] < length)
    holder = owner[segment[suffixes]]
    least = np.repeat(np.minimum.reduceat(holder, at), np.diff(np.append(at, len(holder))))
    covered = np.zeros(len(data) + 1, bool)
    covered[suffixes[least < holder]] = True
    begin = np.flatnonzero(covered[:-1] & ~np.append(False, covered[:-2]))
    end = np.flatnonzero(covered[:-1] & ~covered[1:]) + length
    return segment[begin], begin - offsets[segment[begin]], end - offsets[segment[begin]]


def _with_repeats(documents: DataFrame, length: int, finish: Callable, schema: str) -> DataFrame:
    """Apply ``finish(data, removed)`` to the bytes of every text and a mask of those to remove."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    texts = texts.where("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    shared = _shared_anchors(texts, length, shards).groupBy("doc_id").agg(F.collect_list("anchors").alias("anchors")).checkpoint()
    rows = texts.join(shared, "doc_id").mapInArrow(
        lambda batches: _segment_rows(batches, length, shards),
        "shard int, docs binary, places binary, sizes binary, bytes binary, entries int",
    )
    found = (
        rows.groupBy("shard")
        .applyInArrow(lambda group: _repeated_ranges(group, length), "doc_id long, ranges array<long>")
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, ranges in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ranges"))):
                data = np.frombuffer(text or b"", np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, ranges[::2] if ranges else [], 1)
                np.add.at(change, ranges[1::2] if ranges else [], -1)
                rows.append((doc_id, *finish(data, np.cumsum(change)[:-1] > 0)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = [part.split()[0] for part in schema.split(", ")]
    return texts.join(found, "doc_id", "left").mapInArrow(remove, schema)


def measure_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept_sha256 of the bytes that are left.

    A null text is empty and texts shorter than ``length`` keep everything.  doc_id
    must be unique and not null; other columns are not read.
    """

    def digest(data: np.ndarray, removed: np.ndarray) -> tuple:
        spans = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].sum())
        return len(data), int(removed.sum()), spans, hashlib.sha256(data[~removed].tobytes()).hexdigest()

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _with_repeats(documents, length, digest, schema)


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id and the text without repeated passages; characters are removed whole or kept."""

    def strip(data: np.ndarray, removed: np.ndarray) -> tuple:
        if not removed.any():
            return (data.tobytes().decode("utf-8", "replace"),)
        leads = np.flatnonzero((data & 0xC0) != 0x80)  # first bytes of characters
        whole = np.logical_and.reduceat(removed, leads) if len(leads) else removed[:0]
        gone = np.repeat(whole, np.diff(np.append(leads, len(data))))
        return (data[len(data) - len(gone) :][~gone].tobytes().decode("utf-8", "replace"),)

    return _with_repeats(documents, length, strip, "doc_id long, text string")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What 50-byte passages of earlier documents make up in the documents of a data folder."""
    return measure_repeats(spark.read.parquet(f"{root}/documents.parquet"))
