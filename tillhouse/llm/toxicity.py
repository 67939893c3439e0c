"""Grade how toxic texts are, with ordinal regression on sparse word features.

A cumulative-link model has one weight per word and ordered thresholds:
P(grade > k) = sigmoid(weights . words - threshold k).  All thresholds share the
weights, so the rare high grades learn from the frequent low ones.  The score of
a text is its expected grade.

Labels only say toxic or not.  The grade of a toxic example is how many of its
words are typical of toxic examples: one, a few, or many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from tillhouse.llm.text import LETTERS, flat, shingle_sets, slices, word_starts

#: Besides whole words, their first bytes are features, which finds inflected forms.
STEMS = (4, 5, 6, 7)
#: Labelled documents that the model is fitted on, at most.
EXAMPLES = 6000
#: Fewest typical words of each grade from 1 up.
GRADES = (1, 3, 6)
#: A word is typical if chance would give so many toxic examples this rarely.
CHANCE = 1e-5


@dataclass(frozen=True)
class Severity:
    """A fitted model: sorted hashes of words and stems, their weights, ordered thresholds."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, counts: np.ndarray) -> np.ndarray:
        """P(grade > k) per row (typical words with their counts) and threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - (_scale(counts) @ self.weights)[:, None], -50, 50)))


def _scale(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts)


def _count(data: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> np.ndarray:
    """How often each row holds each known feature; a word counts for its shortest one."""
    counts = np.zeros((len(offsets) - 1, len(known)))
    if len(known):
        hashes, first = word_starts(data, offsets, STEMS, LETTERS)
        open_words = np.ones(hashes.shape[1], bool)
        for level in hashes:
            at = np.minimum(np.searchsorted(known, level), len(known) - 1)
            hit = np.flatnonzero((known[at] == level) & open_words)
            open_words[hit] = False
            np.add.at(counts, (np.searchsorted(first, hit, side="right") - 1, at[hit]), 1)
    return counts


def _in_slices(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts as flat bytes and offsets, a few MB at a time, to bound the memory of a fit."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    return (flat(part.column("text")) for part in slices(iter([batch])))


def _features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct features of every text."""
    for data, offsets in _in_slices(texts):
        hashes, first = word_starts(data, offsets, STEMS, LETTERS)
        for a, b in zip(first[:-1], first[1:]):
            own = np.unique(hashes[:, a:b])
            yield own[own > 0]


def _typical_words(texts: list[str | None], toxic: np.ndarray) -> np.ndarray:
    """The sorted features that are typical of toxic texts; only those seen there are counted."""
    found = [own for own in _features([t for t, bad in zip(texts, toxic) if bad])]
    if not found:
        return np.zeros(0, np.uint64)
    known, seen_toxic = np.unique(np.concatenate(found), return_counts=True)
    if not len(known):
        return known
    seen = seen_toxic.copy()
    for own in _features([t for t, bad in zip(texts, toxic) if not bad]):
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        seen[at[known[at] == own]] += 1
    share = min(max(float(toxic.mean()), 1e-9), 1 - 1e-9)
    # Chernoff bound on the chance of so many toxic texts among those with the word.
    rate = np.clip(seen_toxic / seen, 1e-12, 1 - 1e-12)
    surprise = seen * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
    return known[(rate > max(0.8, share)) & (surprise > -np.log(CHANCE))]


def _without_copies(texts: list[str | None]) -> np.ndarray:
    """The first of all texts that share their smallest shingle hash, as near copies
    mostly do; else the words of a text copied many times would look typical."""
    least = [int(s[0]) if len(s) else 0 for part in _in_slices(texts) for s in shingle_sets(*part, 3)]
    return np.sort(np.unique(np.array(least, np.uint64), return_index=True)[1]).astype(np.int64)


def fit(texts: list[str | None], toxic: np.ndarray) -> Severity:
    """Fit the model to texts labelled toxic (1) or not (0)."""
    kept = _without_copies(texts)
    texts, toxic = [texts[k] for k in kept], toxic[kept] == 1
    typical = _typical_words(texts, toxic)
    counts = np.concatenate([np.zeros((0, len(typical))), *(_count(*part, typical) for part in _in_slices(texts))])
    grade = np.where(toxic, np.maximum(1, np.searchsorted(GRADES, counts.sum(axis=1), side="right")), 0)
    return Severity(typical, *_descend(_scale(counts), grade, len(GRADES)))


def _descend(x: np.ndarray, grade: np.ndarray, levels: int, steps: int = 1500, ridge: float = 1e-4) -> tuple:
    """Weights and ordered thresholds by gradient descent (Adam) on the likelihood.

    Thresholds are the first one and positive steps, so they stay in order.
    """
    above = grade[:, None] > np.arange(levels)
    n, d = len(x), x.shape[1]
    theta = np.concatenate([np.full(d, 5.0), [2.5], np.zeros(levels - 1)])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1 if n else 1):
        gaps = np.exp(theta[d + 1 :])
        thresholds = theta[d] + np.concatenate([[0.0], np.cumsum(gaps)])
        p = 1 / (1 + np.exp(np.clip(thresholds - (x @ theta[:d])[:, None], -50, 50)))
        off = (p - above) / n
        to_thresholds = -off.sum(axis=0)
        after = np.cumsum(to_thresholds[::-1])[::-1]
        slope = np.concatenate([x.T @ off.sum(axis=1) + ridge * theta[:d], [after[0]], after[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return theta[:d], theta[d] + np.concatenate([[0.0], np.cumsum(np.exp(theta[d + 1 :]))])


def learn_severity(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Severity:
    """Fit on at most ``examples`` labelled documents, picked by a hash of doc_id."""
    known = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(examples)
    rows = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic").collect()
    return fit([r[0] for r in rows], np.array([r[1] for r in rows]))


def score_severity(documents: DataFrame, model: Severity) -> DataFrame:
    """The rows of ``documents`` with severity (expected grade, 0 to 3) and toxic
    (more likely than not above grade 0).

    Null and empty texts have no typical words.  Columns of those names are
    replaced.
    """
    documents = documents.drop("severity", "toxic")
    schema = StructType([*documents.schema, StructField("severity", DoubleType()), StructField("toxic", BooleanType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            above = model.above(_count(*flat(batch.column("text")), model.words))
            columns = [*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, 0] > 0.5)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "severity", "toxic"])

    return documents.mapInArrow(score, schema)


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """Severity and verdict for every document of a data folder."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = learn_severity(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return score_severity(documents.select("doc_id", "text"), model).drop("text")
