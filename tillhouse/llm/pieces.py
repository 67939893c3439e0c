"""Encode texts with a SentencePiece model file, and decode them again.

The model is compiled into one weighted transducer over characters.  It joins
three: the normaliser, which reads a blank as a mark; the pieces, as a trie whose
arcs write an id where a piece ends, at no weight; and byte fallback, an arc of
weight 1 that writes the bytes of any character.  Composing it with a text gives a
lattice of positions, and the path of least weight (sums along a path, the minimum
over paths) is the segmentation.

In a byte-pair model a piece may only follow another if merging would have kept
the boundary between them; other arcs weigh infinitely much.  A prefix then has
just one path of pieces, so one state per position is enough, and the ids are
those of the ``sentencepiece`` library.  No piece holds a mark after another
character, so a text falls apart before its marks, and repeated words are
composed once per worker.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.text import slices

MARK = "▁"
WORDS = re.compile(f"[{MARK} ]+[^{MARK} ]*")
#: What the normaliser changes.
NORMAL = {" ": MARK}

BYTES_WEIGHT = 1

#: A model that encodes this text otherwise has another normaliser or another way to choose pieces.
PROBE = "  Two  words,\ttwo\u00a0lines\n \uff21\ufb01 e\u0301 1234 \u2581 internationalisation "

#: Words a worker remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 400_000


def _words(text: str) -> list[str]:
    """A text cut before its runs of blanks and marks, each word without the first of its run."""
    marked = " " + text
    if "  " in marked or MARK in marked:
        return [word[1:] for word in WORDS.findall(marked)]
    return text.split(" ")


class PieceTransducer:
    """Text to ids and back for a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.text = [model.id_to_piece(i) for i in ids]
        self.byte_id = {int(self.text[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.output = [b"" if model.is_control(i) or model.is_unknown(i) else self.text[i].encode() for i in ids]
        for byte, i in self.byte_id.items():
            self.output[i] = bytes([byte])
        self.id = {self.text[i]: i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if len(self.byte_id) < 256 or any(MARK in p.lstrip(MARK) for p in self.id):
            raise ValueError("this encoder needs byte fallback and pieces with marks at the start only")
        order = sorted(self.id.values(), key=lambda i: (-model.get_score(i), i))
        self.rank = {i: r for r, i in enumerate(order)}
        self.halves = {i: self._last_merge(self.text[i]) for i in order}
        self.keeps: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.arcs = self._compile()
        if np.frombuffer(self.encode(PROBE), np.int32).tolist() != model.encode(PROBE):
            raise ValueError("this encoder needs a byte-pair model that changes nothing but blanks")

    def _compile(self) -> dict:
        """The arcs of the first state: per character read, the arcs of the next state and
        the id written, -1 for none."""
        first: dict = {}
        for piece, i in self.id.items():
            arcs = first
            for char in piece[:-1]:
                arcs = arcs.setdefault(char, ({}, -1))[0]
            arcs[piece[-1]] = (arcs.get(piece[-1], ({}, -1))[0], i)
        waiting = [first]
        while waiting:  # read what the normaliser reads
            arcs = waiting.pop()
            waiting += [after for after, _ in arcs.values()]
            arcs.update({char: arcs[normal] for char, normal in NORMAL.items() if normal in arcs})
        return first

    def _last_merge(self, text: str) -> tuple[int, int] | None:
        """The two pieces that merging joins last to make a piece; None for one character."""
        parts = list(text)
        while len(parts) > 2:
            joined = [self.rank.get(self.id.get(a + b, -1), inf) for a, b in zip(parts, parts[1:])]
            at = joined.index(min(joined))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.id.get(parts[0], -1), self.id.get(parts[1], -1)) if len(parts) == 2 else None

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces leaves the boundary between them.

        Undo the merges next to the boundary, latest first; a merge across it
        that ranks before the one just undone would have come first.
        """
        if left < 0 or right < 0:  # bytes never merge
            return True
        if (left, right) in self.keeps:
            return self.keeps[left, right]
        a, b, before = left, right, inf
        while True:
            across = self.id.get(self.text[a] + self.text[b])
            if across is not None and self.rank[across] < before:
                break
            later_left = self.halves[a] and (not self.halves[b] or self.rank[a] > self.rank[b])
            if later_left:
                before, a = self.rank[a], self.halves[a][1]
            elif self.halves[b]:  # of equal merges the leftmost comes first
                before, b = self.rank[b] + 1, self.halves[b][0]
            else:
                break
            if a < 0 or b < 0:
                across = None
                break
        if len(self.keeps) > 2_000_000:
            self.keeps.clear()
        self.keeps[left, right] = kept = across is None or self.rank[across] >= before
        return kept

    def _shortest_path(self, word: str) -> bytes:
        """The ids on the lightest path through the lattice of a word."""
        first, keeps, n = self.arcs, self.keeps, len(word)
        weight: list[float] = [0] + [inf] * n
        piece, origin = [-1] * (n + 1), [0] * (n + 1)  # of the last arc; -1: the start, or bytes
        for start in range(n):  # every position is reached, if only by bytes
            before, so_far, arcs, end = piece[start], weight[start], first, start
            while end < n and (arc := arcs.get(word[end])):
                arcs, own = arc
                end += 1
                if own >= 0 and so_far < weight[end]:
                    kept = keeps.get((before, own))
                    if self.may_follow(before, own) if kept is None else kept:
                        weight[end], piece[end], origin[end] = so_far, own, start
            if so_far + BYTES_WEIGHT < weight[start + 1]:
                weight[start + 1], piece[start + 1], origin[start + 1] = so_far + BYTES_WEIGHT, -1, start
        ids, end = array("i"), n
        while end:
            if piece[end] >= 0:
                ids.append(piece[end])
            else:
                char = word[end - 1]
                ids.extend([self.byte_id[b] for b in reversed(NORMAL.get(char, char).encode())])
            end = origin[end]
        ids.reverse()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as native 32-bit integers."""
        if not text:
            return b""
        words, known = _words(text), self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._shortest_path(MARK + word)
        return b"".join([known[w] for w in words])

    def decode(self, ids: list[int]) -> str:
        """The text of ids; a mark in the original comes back as a blank."""
        text = b"".join([self.output[i] for i in ids]).decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def piece_transducer(path: str) -> PieceTransducer:
    return PieceTransducer(path)


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """doc_id and the ids of every whole text; a null or empty text has none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = piece_transducer(model)
        for batch in slices(batches):
            found = [transducer.encode((t or b"").decode("utf-8", "replace")) for t in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and the text of every row of ids; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = piece_transducer(model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [None if ids is None else transducer.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ids of the documents of a data folder with the number of ids of each."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{root}/documents.parquet"), model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids")
