"""Arrow text columns as flat byte arrays, and hashed words and shingles.

Everything works on whole texts.  A batch is cut into slices of up to a MB, so a
task's memory does not grow with its input.  A longer text is a slice of its own,
and is hashed a block at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Bytes that are hashed at once.
BLOCK_BYTES = 1 << 18

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = ~np.isin(np.arange(256), list(WHITE_SPACE))
#: Bytes of letters: A-Z, a-z and those of characters beyond ASCII.
LETTERS = np.arange(256) >= 128
LETTERS[65:91] = LETTERS[97:123] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def name_hash(name: str) -> int:
    """64 bits that stand for a name, such as a language."""
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


_BYTE_VALUE = mix(_LOWER.astype(np.uint64) + np.uint64(1)) | np.uint64(1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(n, b, np.uint64), dtype=np.uint64) for b in (_BASE, _BASE_INVERSE))


_block_powers = lru_cache(_powers)


def powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers of an odd number and of its inverse modulo 2 ** 64, for hashes
    of byte ranges.  Those for a block are kept."""
    return _block_powers(BLOCK_BYTES + 1) if n <= BLOCK_BYTES + 1 else _powers(n)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.binary()), b"").cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold up to ``most`` bytes, or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(batch):
            held = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, held + most, side="right")))
            yield batch.slice(at, end - at)
            at = end


def _blocks(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Position, bytes and row offsets of parts that no word crosses, a block long or as
    long as a single word."""
    at = 0
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data):
            row = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
            gaps = np.flatnonzero(~word_bytes[data[at:end]])
            cut = max(row, at + int(gaps[-1]) + 1 if len(gaps) else at)
            if cut > at:
                end = cut
                break
            end += end - at
        end = min(end, len(data))
        low, high = np.searchsorted(offsets, at), np.searchsorted(offsets, end, side="right")
        yield at, data[at:end], offsets[low:high] - at
        at = end


def _spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.concatenate(([False], inside[:-1])), np.concatenate((inside[1:], [False]))
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: a run of bytes for which ``word_bytes`` is true
    (by default all but white space), within one row."""
    found = [(np.zeros(0, np.int64),) * 2]
    for at, part, rows in _blocks(data, offsets, word_bytes):
        starts, ends = _spans(part, rows, word_bytes)
        found.append((starts + at, ends + at))
    return tuple(map(np.concatenate, zip(*found)))


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, A-Z lower-cased, and the number of words before each row."""
    hashes, first = word_starts(data, offsets, (), word_bytes)
    return hashes[0], first


def word_starts(
    data: np.ndarray, offsets: np.ndarray, lengths: tuple[int, ...], word_bytes: np.ndarray = _IS_WORD
) -> tuple[np.ndarray, np.ndarray]:
    """As ``words``, with a row of hashes for the first bytes of every word per
    length, 0 where the word is not longer, and a last row for the whole words."""
    hashes, starts, _ = located_words(data, offsets, lengths, word_bytes)
    return hashes, np.searchsorted(starts, offsets)


def located_words(
    data: np.ndarray, offsets: np.ndarray, lengths: tuple[int, ...], word_bytes: np.ndarray = _IS_WORD
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of ``word_starts``, and where every word starts and ends."""
    found = [(np.zeros((len(lengths) + 1, 0), np.uint64), *(np.zeros(0, np.int64),) * 2)]
    for at, part, rows in _blocks(data, offsets, word_bytes):
        starts, ends = _spans(part, rows, word_bytes)
        up, down = powers_up_to(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[part] * up[: len(part)], out=sums[1:])
        hashes = np.zeros((len(lengths) + 1, len(starts)), np.uint64)
        for k, length in enumerate(lengths):
            longer = np.flatnonzero(ends - starts > length)
            hashes[k, longer] = mix((sums[starts[longer] + length] - sums[starts[longer]]) * down[starts[longer]])
        hashes[-1] = mix((sums[ends] - sums[starts]) * down[starts])
        found.append((hashes, starts + at, ends + at))
    hashes, starts, ends = zip(*found)
    return np.concatenate(hashes, axis=1), np.concatenate(starts), np.concatenate(ends)


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte ranges as a column of texts, A-Z lower-cased."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    taken = _LOWER[data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]]
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken)]
    return pa.Array.from_buffers(pa.string(), len(starts), buffers)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``size`` words.

    A row of fewer words has its whole sequence as one shingle, a row without
    words has none.
    """
    hashes, first = words(data, offsets)
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + hashes[k : k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            own = np.sort(rolled[a : b - size + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = np.uint64((int(whole) * int(_BASE) + int(h)) & 0xFFFFFFFFFFFFFFFF)
            sets.append(mix(np.array([whole])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
