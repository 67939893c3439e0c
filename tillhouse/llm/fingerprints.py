"""Fingerprints of documents whose agreement tells how alike the documents are.

A text is a set of words weighted by their number of occurrences.  Consistent
weighted sampling picks one word of it at random, more likely a heavy one, such that
two texts pick the same with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.  For word
k of weight w, with r and c drawn from gamma(2, 1) and b uniformly by a hash of k,

    t = floor(ln w / r + b),   ln a = ln c - r (t - b + 1),

and the word of the smallest a is picked.  Words are dealt by their hash into eight
parts with eight samples each, so a word takes part in eight of the 64 draws.

All of it is DataFrame expressions: one shuffle brings a text and the start of its
successor together, and counts and samples are taken where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.warehouse import assign_ids
from tillhouse.session import checkpoint_root

PARTS = 8
SAMPLES = 8
#: Hexadecimal digits for each sample; a part without words has dashes.
DIGITS = 3
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _sample(number: int) -> Column:
    """The smallest ln a of a part's words, above bits of the word that has it."""
    h = F.xxhash64("word", F.lit(number))
    uniform = lambda shift: (F.shiftright(h, shift).bitwiseAND(4095) + 0.5) / 4096.0
    r = -F.log(uniform(0) * uniform(12))
    log_c = F.log(-F.log(uniform(24) * uniform(36)))
    at = F.col("log_weight") / r + F.shiftrightunsigned(h, 48) / 65536.0
    # r (t - b + 1) is ln w + r (1 - the fraction that rounding down takes off).
    log_a = log_c - F.col("log_weight") - r * (1 - (at - F.floor(at)))
    picked = F.shiftrightunsigned(F.col("word"), 8).bitwiseAND(16**DIGITS - 1)
    return F.min(F.shiftleft(((log_a + 128) * float(1 << 40)).cast("long"), 4 * DIGITS).bitwiseOR(picked)).alias(f"s{number}")


def fingerprint(texts: DataFrame, by: list[str]) -> DataFrame:
    """The ``by`` columns, which tell rows apart, and the fingerprint of their ``text``.

    Words are runs of anything but white space, in lower case.  A text without words
    has no row.
    """
    words = texts.select(*by, F.explode(F.split(F.lower("text"), _WHITE_SPACE)).alias("word")).where("word <> ''")
    weights = words.select(*by, F.xxhash64("word").alias("word")).groupBy(*by, "word").agg(F.log(F.count("*")).alias("log_weight"))
    part = F.col("word").bitwiseAND(PARTS - 1).cast("int").alias("part")
    drawn = weights.groupBy(*by, part).agg(*(_sample(k) for k in range(SAMPLES)))
    digits = [F.lpad(F.hex(F.col(f"s{k}").bitwiseAND(16**DIGITS - 1)), DIGITS, "0") for k in range(SAMPLES)]
    parts = drawn.select(*by, "part", F.lower(F.concat(*digits)).alias("drawn"))
    found = parts.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("part", "drawn"))).alias("parts"))
    none = "-" * DIGITS * SAMPLES
    return found.select(*by, F.concat(*(F.coalesce(F.col("parts")[k], F.lit(none)) for k in range(PARTS))).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """The share of samples on which two fingerprints agree, of those that either has."""
    x, y = (f"substring({name}, {DIGITS} * k + 1, {DIGITS})" for name in (a, b))
    samples, none = f"sequence(0, {PARTS * SAMPLES - 1})", f"'{'-' * DIGITS}'"
    same = f"size(filter({samples}, k -> {x} = {y} and {x} <> {none}))"
    either = f"size(filter({samples}, k -> {x} <> {none} or {y} <> {none}))"
    return F.expr(f"case when {a} = {b} then 1D else {same} / cast({either} as double) end")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited ones, and how alike they are.

    The edited text has the start of the next document, by doc_id, in place of its
    second half; after the last document comes the first.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.

    A null text is empty.  Texts without words are alike and unlike all others.  Of rows
    with one doc_id the smallest text counts, and rows without a doc_id are left out.
    Other columns are not read.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = rows.groupBy("doc_id").agg(F.min("text").alias("text"))
    ids = assign_ids(rows.groupBy("doc_id").agg(F.max(F.char_length("text")).alias("most")), 0, "doc_id").checkpoint()
    after = ids.select("doc_id", "most", (F.col("transaction_id") % F.lit(max(1, ids.count())) + 1).alias("place"))
    order = after.join(ids.select(F.col("transaction_id").alias("place"), F.col("doc_id").alias("next_id")), "place").drop("place").checkpoint()

    starts = texts.withColumnRenamed("doc_id", "next_id").join(order, "next_id").select(
        "doc_id", F.substring("text", F.lit(1), F.floor(F.col("most") / 2).cast("int")).alias("start")
    )
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("start", F.lit(1), half))
    both = texts.join(starts, "doc_id").select("doc_id", "text", edited.alias("edited"))
    sides = both.select("doc_id", F.posexplode(F.array("text", "edited")).alias("side", "text"))
    facts = both.select("doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    # One job for both, so that texts are shuffled once.
    prints = fingerprint(sides, ["doc_id", "side"]).unionByName(facts, allowMissingColumns=True).checkpoint()

    none = F.lit("-" * DIGITS * SAMPLES * PARTS)
    side = lambda k, key, name: prints.where(F.col("side") == k).select(F.col("doc_id").alias(key), F.col("fingerprint").alias(name))
    found = (
        prints.where("side is null").select("doc_id", "n_chars", "edited_sha256")
        .join(order.select("doc_id", "next_id"), "doc_id")
        .join(side(0, "doc_id", "fingerprint"), "doc_id", "left")
        .join(side(1, "doc_id", "edited_fingerprint"), "doc_id", "left")
        .join(side(0, "next_id", "next_fingerprint"), "next_id", "left")
        .withColumns({c: F.coalesce(c, none) for c in ("fingerprint", "edited_fingerprint", "next_fingerprint")})
    )
    return found.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the documents of a data folder, held against edited and next ones."""
    return compare_with_edits(spark.read.parquet(f"{root}/documents.parquet"))
