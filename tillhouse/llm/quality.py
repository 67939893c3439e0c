"""Tell clean texts from junk without labels.

Several rules of thumb vote on every text: clean, junk or no opinion.  They
overlap and err.  Expectation-maximisation over all documents' votes estimates
how accurate each rule is and from that how likely a text is clean.  These
posteriors then train a linear scorer on hashed features, which also judges
texts on which the rules have no opinion or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from tillhouse.llm.text import BLOCK_BYTES, LETTERS, flat, slices, spans, words

#: Documents that the scorer is fitted on, at most.
EXAMPLES = 8000
BUCKETS = 1024

#: Per rule: at most this much counts as clean, at least that much as junk.
RULES = {
    "symbols": (0.02, 0.06),  # share of bytes that are signs other than common punctuation
    "tails": (0.1, 0.3),  # share of words that end in such a sign
    "capitals": (0.15, 0.5),  # share of letters A-Z among a-z and A-Z
    "repeats": (0.01, 0.05),  # share of words equal to the word before
    "top_word": (0.12, 0.3),  # share of the most frequent word, in texts of 20 words or more
    "bare_signs": (0.05, 0.2),  # share of words without a letter or digit
    "again": (0.35, 0.6),  # share of five-word runs seen before in the text
}

RULE = {name: k for k, name in enumerate(RULES)}

_SIGNS = np.isin(np.arange(256), list(b"#$%&*+<=>@\\^_`{|}~!"))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_PLAIN = LETTERS & (np.arange(256) < 128)
_WORDY = LETTERS | ((np.arange(256) >= 48) & (np.arange(256) <= 57))


def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """What the rules look at, per row; texts too short for a rule give NaN."""
    sizes = np.diff(offsets)
    running = lambda true: np.concatenate((np.zeros(1, np.int32), np.cumsum(true, dtype=np.int32)))
    total = lambda table: np.diff(running(table[data])[offsets])
    hashes, first = words(data, offsets)
    n_words = np.diff(first)
    out = np.full((len(sizes), len(RULES)), np.nan)
    with np.errstate(invalid="ignore", divide="ignore"):
        out[:, RULE["symbols"]] = total(_SIGNS) / sizes
        out[:, RULE["capitals"]] = total(_CAPITALS) / total(_PLAIN)
    # A word has a letter or digit if the running number of such bytes grows in it.
    inside = running(_WORDY[data])
    starts, ends = spans(data, offsets)
    among = lambda true: np.diff(running(true)[first])
    with np.errstate(invalid="ignore", divide="ignore"):
        out[:, RULE["bare_signs"]] = among(inside[ends] == inside[starts]) / n_words
        out[:, RULE["tails"]] = among(_SIGNS[data[ends - 1]]) / n_words
    for row, (a, b) in enumerate(zip(first[:-1], first[1:])):
        own = hashes[a:b]
        if len(own) >= 20:
            out[row, RULE["repeats"]] = np.mean(own[1:] == own[:-1])
            out[row, RULE["top_word"]] = np.unique(own, return_counts=True)[1].max() / len(own)
            runs = own[:-4] * np.uint64(3) + own[1:-3] * np.uint64(5) + own[2:-2] * np.uint64(7)
            runs = runs + own[3:-1] * np.uint64(11) + own[4:] * np.uint64(13)
            out[row, RULE["again"]] = 1 - len(np.unique(runs)) / len(runs)
    return out


def vote(measures: np.ndarray) -> np.ndarray:
    """1 clean, 0 junk, 2 no opinion, per row and rule."""
    clean, junk = np.array(list(RULES.values())).T
    return np.where(measures <= clean, 1, np.where(measures >= junk, 0, 2)).astype(np.int64)


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """The share of clean texts and P(junk vote | truth) per rule for junk (0) and
    clean (1) texts, by expectation-maximisation over vote patterns and their counts."""
    clean, chance = 0.8, np.tile([0.5, 0.02], (votes.shape[1], 1))
    for _ in range(rounds):
        good = posterior(votes, clean, chance)
        clean = float((good * counts).sum() / counts.sum())
        for truth, weight in ((0, (1 - good) * counts), (1, good * counts)):
            junk, cast = weight @ (votes == 0), weight @ (votes != 2)
            chance[:, truth] = (junk + 0.5) / (cast + 1)
    return clean, chance


def posterior(votes: np.ndarray, clean: float, chance: np.ndarray) -> np.ndarray:
    """P(clean | votes), the rules being independent given the truth; no opinion
    is no evidence."""
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    for_clean = np.log(chance[:, 1] / chance[:, 0]) * (votes == 0)
    for_clean = for_clean + np.log((1 - chance[:, 1]) / (1 - chance[:, 0])) * (votes == 1)
    odds = np.log(max(clean, 1e-9)) - np.log(max(1 - clean, 1e-9)) + for_clean.sum(axis=1)
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def features(data: np.ndarray, offsets: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """Hashed features: how common each pair of neighbouring bytes is within the row, and
    the level of each measure."""
    rows = len(offsets) - 1
    counts = np.zeros(rows * BUCKETS, np.int64)
    for at in range(0, len(data) - 1, BLOCK_BYTES):
        part = data[at : at + BLOCK_BYTES + 1].astype(np.int64)
        pair = (part[:-1] * 259 + part[1:]) * 40503 >> 4 & (BUCKETS - 1)
        low, high = np.searchsorted(offsets, at, side="right") - 1, np.searchsorted(offsets, at + len(pair), side="right")
        edges = np.clip(offsets[low : high + 1], at, at + len(pair))
        place = np.repeat(np.arange(len(edges) - 1) * BUCKETS, np.diff(edges)) + pair[: edges[-1] - at]
        whole = np.ones(len(place), bool)
        whole[edges[(edges > at) & np.isin(edges, offsets)] - at - 1] = False  # pairs across a border
        found = np.bincount(place[whole], minlength=(len(edges) - 1) * BUCKETS)
        counts[low * BUCKETS : low * BUCKETS + len(found)] += found
    counts = counts.reshape(rows, BUCKETS)
    x = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    clean, junk = np.array(list(RULES.values())).T
    level = np.nan_to_num(np.clip((measures - clean) / (junk - clean), 0, 1) * 4, nan=5).astype(np.int64)
    x[np.arange(rows)[:, None], (np.arange(len(RULES)) * 6 + level) * 40503 >> 2 & (BUCKETS - 1)] += 1
    return x


@dataclass(frozen=True)
class Scorer:
    """A fitted linear scorer."""

    weights: np.ndarray
    intercept: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.intercept, -50, 50)))


def fit_scorer(x: np.ndarray, clean: np.ndarray, steps: int = 400, ridge: float = 1e-4) -> Scorer:
    """Logistic regression on soft labels, by gradient descent (Adam).

    Products are taken in the precision of ``x``, so that it is never copied.
    """
    theta, n = np.zeros(x.shape[1] + 1), max(1, len(x))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        off = (1 / (1 + np.exp(-np.clip(x @ theta[:-1].astype(x.dtype) + theta[-1], -50, 50))) - clean) / n
        slope = np.append(off.astype(x.dtype) @ x + ridge * theta[:-1], off.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return Scorer(theta[:-1], float(theta[-1]))


def learn_quality(documents: DataFrame, examples: int = EXAMPLES) -> Scorer:
    """Estimate the rules on all documents, then fit the scorer on at most
    ``examples`` of them, picked by a hash of doc_id."""
    base = 3 ** np.arange(len(RULES))

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3 ** len(RULES), np.int64)
        for batch in slices(batches):
            total += np.bincount(vote(measure(*flat(batch.column("text")))) @ base, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pattern", "rows"])

    counted = documents.select("text").mapInArrow(patterns, "pattern long, rows long")
    found = np.array(sorted(counted.groupBy("pattern").agg(F.sum("rows")).collect()), np.int64).reshape(-1, 2)
    if not len(found):
        return Scorer(np.zeros(BUCKETS), 0.0)
    clean, chance = estimate(found[:, :1] // base % 3, found[:, 1])
    # The ids are picked first, so that only the examples' texts leave their tasks.
    picked = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
    x, good = [], []
    for batch in slices(iter(texts.toArrow().sort_by("doc_id").select(["text"]).to_batches())):
        data, offsets = flat(batch.column("text"))
        measures = measure(data, offsets)
        x.append(features(data, offsets, measures).astype(np.float32))
        good.append(posterior(vote(measures), clean, chance))
    return fit_scorer(np.concatenate(x), np.concatenate(good))


def score_quality(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """The rows of ``documents`` with quality (0 junk to 1 clean) and clean (0.5 or more).

    A null or empty text is not clean and has quality 0.  Columns of those names
    are replaced.
    """
    documents = documents.drop("quality", "clean")
    schema = StructType([*documents.schema, StructField("quality", DoubleType()), StructField("clean", BooleanType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = flat(batch.column("text"))
            quality = scorer.score(features(data, offsets, measure(data, offsets))) * (np.diff(offsets) > 0)
            columns = [*batch.columns, pa.array(quality), pa.array(quality >= 0.5)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "quality", "clean"])

    return documents.mapInArrow(score, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality and verdict for every document of a data folder."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return score_quality(documents.select("doc_id", "text"), learn_quality(documents)).drop("text")
