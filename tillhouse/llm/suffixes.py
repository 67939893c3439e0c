"""Suffix arrays of byte strings by induced sorting, as array operations."""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` bytes from each position on, as rows; the text must go on that far."""
    return np.lib.stride_tricks.sliding_window_view(text, depth)[at]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of a byte string in the order of their first ``depth`` bytes or more.

    A suffix is small if it sorts before the next one, else large.  Only the
    leftmost ones of each run of small suffixes are sorted; going through the
    first bytes upwards puts every large suffix in place behind its successor,
    going downwards every small one.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    rises, differs = np.append(text[:-1] < text[1:], False), np.append(text[:-1] != text[1:], True)
    ahead = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    small = rises[ahead]
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    padded = np.concatenate((text, np.zeros(depth, np.uint8)))
    keys = np.ascontiguousarray(words_at(padded, leftmost, depth)).view(f"S{depth}").ravel()
    leftmost = leftmost[np.argsort(keys, kind="stable")]

    def deal(before: np.ndarray, into: list[list[np.ndarray]]) -> None:
        """Append positions to the lists of their first bytes, in the order given."""
        byte = text[before]
        order = np.argsort(byte, kind="stable")
        present, start = np.unique(byte[order], return_index=True)
        for b, part in zip(present.tolist(), np.split(before[order], start[1:])):
            into[b].append(part)

    def pass_over(byte: int, start: list[np.ndarray], wanted: np.ndarray, into: list[list[np.ndarray]]) -> None:
        """Deal the predecessors of placed suffixes; those of the same byte are placed in turn."""
        at = 0
        while at < len(start):
            before = start[at] - 1
            at += 1
            before = before[before >= 0]
            before = before[wanted[before]]
            if len(before):
                deal(before, into)

    empty = np.zeros(0, np.int64)
    large: list[list[np.ndarray]] = [[] for _ in range(256)]
    starts: list[list[np.ndarray]] = [[] for _ in range(256)]
    deal(leftmost, starts)
    large[text[-1]].append(np.array([n - 1]))  # the last suffix is large, and the first of its byte
    is_large = ~small
    for byte in range(256):
        pass_over(byte, large[byte], is_large, large)
        pass_over(byte, starts[byte], is_large, large)
    smalls: list[list[np.ndarray]] = [[] for _ in range(256)]  # largest first
    for byte in range(255, -1, -1):
        pass_over(byte, smalls[byte], small, smalls)
        down = [np.concatenate(large[byte])[::-1]] if large[byte] else []
        pass_over(byte, down, small, smalls)
    parts = []
    for byte in range(256):
        parts += large[byte] or [empty]
        parts.append(np.concatenate(smalls[byte])[::-1] if smalls[byte] else empty)
    return np.concatenate(parts)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Per position of the text, how many of the first ``depth`` bytes its suffix shares
    with the one before it in ``order``; 0 for the first."""
    shared = np.zeros(len(text), np.int64)
    for at in range(1, len(order), 1 << 16):
        own, before = order[at : at + (1 << 16)], order[at - 1 : at - 1 + (1 << 16)][: len(order) - at]
        same = words_at(text, own, depth) == words_at(text, before, depth)
        shared[own] = np.where(same.all(axis=1), depth, same.argmin(axis=1))
    return shared
