"""Count word pieces without building them.

Greedy longest-match segmentation restarts after every piece, which reads some
letters again and again.  Here the vocabulary is a trie with failure links:
where no longer piece can match, a node says how many pieces its letters make up
and where matching goes on, so every byte of a word is read once.  Only the
numbers are kept, as a token budget needs no pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.text import slices

#: Words a worker remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 500_000

#: The split pattern of byte-level vocabularies: a word takes the blank before it.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class PieceCounter:
    """Greedy longest-match piece counts over a set of pieces with all single bytes."""

    def __init__(self, pieces: list[bytes]):
        self.next: dict[int, int] = {}  # node * 256 + byte -> node; node 0 is the root
        parents, ends = [(0, 0)], {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.next:
                    self.next[key] = len(parents)
                    parents.append((node, byte))
                node = self.next[key]
            ends[node] = True
        if missing := [b for b in range(256) if not ends.get(self.next.get(b, -1))]:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes, so some words have no pieces")
        # Shorter strings first, as links lead to them.
        self.link, self.popped = [0] * len(parents), [0] * len(parents)
        depth = [0] * len(parents)
        for node in range(1, len(parents)):
            depth[node] = depth[parents[node][0]] + 1
        for node in sorted(range(1, len(parents)), key=depth.__getitem__):
            parent, byte = parents[node]
            if ends.get(node):
                self.popped[node] = 1
            else:
                popped, at = self.popped[parent], self.link[parent]
                while at << 8 | byte not in self.next:
                    popped, at = popped + self.popped[at], self.link[at]
                self.link[node], self.popped[node] = self.next[at << 8 | byte], popped
        self.known: dict[str, int] = {}

    def count(self, word: bytes) -> int:
        """The number of pieces of one word."""
        step, link, popped = self.next, self.link, self.popped
        node = total = 0
        for byte in word:
            while (to := step.get(node << 8 | byte)) is None:
                total += popped[node]
                node = link[node]
            node = to
        while node:
            total += popped[node]
            node = link[node]
        return total

    def count_text(self, text: str) -> int:
        """The number of pieces of all words of a text, white space included."""
        known, words = self.known, WORDS.findall(text)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.count(word.encode())
        return sum([known[w] for w in words])


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The counter for a byte-level vocabulary file of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters, special = byte_letters(), {t["content"] for t in content.get("added_tokens", [])}
    return PieceCounter([bytes(letters[c] for c in p) for p in content["model"]["vocab"] if p not in special])


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every whole text.

    Null and empty texts have no tokens; repeated rows are counted each; other
    columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for batch in slices(batches):
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            counts = pa.array([counter.count_text(t.decode("utf-8", "replace")) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, counts], ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word-piece counts of the documents of a data folder."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
