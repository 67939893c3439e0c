"""From raw documents to packed training sequences.

Every stage takes (spark, docs, root), where root is the folder of the stored
tables, and returns the documents that it keeps, with the columns of
``documents``; the last returns the packed pieces.  Stages are written as Parquet
in between, so a lost machine costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import learn_quality, score_quality
from tillhouse.llm.repeated_passages import without_repeats
from tillhouse.llm.similar_texts import link_similar_texts
from tillhouse.llm.toxicity import learn_severity, score_severity
from tillhouse.session import scratch_folder

#: Passages to remove are at least this long, in bytes: short of any 50 words, but no common phrase.
PASSAGE_BYTES = 100


def keep_clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality scorer takes for clean text."""
    return score_quality(docs, learn_quality(docs)).where("clean").select(docs.columns)


def keep_civil(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not toxic."""
    model = learn_severity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_severity(docs, model).where("not toxic").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    first = link_similar_texts(docs, words=5, percent=80).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; one may end up empty."""
    texts = without_repeats(docs, PASSAGE_BYTES).withColumn("n_chars", F.char_length("text").cast("long"))
    rest = [c for c in docs.columns if c not in ("text", "n_chars")]
    return docs.select(rest).join(texts, "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document goes in sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_clean),
    ("toxicity", keep_civil),
    ("similar texts", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
