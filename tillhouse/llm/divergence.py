"""How far the vocabularies of a language's sources lie apart, exactly.

Every source of a language uses each term with a price: its smoothed share, in
billionths.  Two sources differ by the sum of their price differences over all
terms.  A source has far fewer prices than terms, as most terms are rare, so terms
are described by indicator columns, one for each (source, price).  The product of
those columns with their transpose counts, for any two sources, how many terms have
which pair of prices; these joint tables are then multiplied by the differences.

Products run on blocks of some hundred terms of like frequency, which have few
prices, and of some dozen sources.  Blocks only add up, so no task sees a whole
vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm import buckets
from tillhouse.llm.text import LETTERS, cut_out, flat, located_words, mix, name_hash, slices
from tillhouse.session import checkpoint_root

#: A term is kept if so many documents of its language have it.
LEAST_DOCUMENTS = 30
#: Added to every count, so that unseen terms have a share too.
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
BLOCK_TERMS = 256
BLOCK_SOURCES = 32
#: Rows that a task combines before it hands them on.
COMBINED_ROWS = 1_000_000

_GROUP = ["lang", "source"]


def _hashed_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Of every term in the texts: a hash that includes the language, row, start and end."""
    data, offsets = flat(batch.column("text"))
    hashes, starts, ends = located_words(data, offsets, (), LETTERS)
    row = np.searchsorted(offsets, starts, side="right") - 1
    langs = batch.column("lang").dictionary_encode()
    lang = np.array([name_hash(name) for name in langs.dictionary.to_pylist()], np.uint64)
    return mix(hashes[0] ^ lang[langs.indices.to_numpy()[row]]), row, starts, ends


def term_counts(documents: DataFrame, least: int) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with it) of all terms that
    occur ``least`` times in their language, and some others."""
    bitmap = buckets.frequent(documents, least, lambda batch: _hashed_terms(batch)[:1])
    frequent = documents.sparkSession.sparkContext.broadcast(bitmap)

    def combine(parts: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(parts).group_by([*_GROUP, "term"]).aggregate([("n", "sum"), ("docs", "sum")])
        return found.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select([*_GROUP, "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for batch in slices(batches, most=4 << 20):
            parts.append(_count_terms(batch, frequent.value))
            rows += len(parts[-1])
            if rows > COMBINED_ROWS:
                parts = [combine(parts)]
                rows = len(parts[0])
                if rows > COMBINED_ROWS // 2:
                    yield from parts.pop().to_batches()
                    rows = 0
        if parts:
            yield from combine(parts).to_batches()

    schema = "lang string, source string, term string, n long, docs long"
    return documents.mapInArrow(count, schema).groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _count_terms(batch: pa.RecordBatch, frequent: np.ndarray) -> pa.Table:
    found = _hashed_terms(batch)
    kept = buckets.has(frequent, found[0])
    hashes, row, starts, ends = (column[kept] for column in found)
    # Rows of one source are numbered in a row, so that sorting by term and row keeps them together.
    keys = pc.binary_join_element_wise(batch.column("lang"), batch.column("source"), "\0").dictionary_encode().indices.to_numpy()
    by_source = np.argsort(keys, kind="stable")
    number = np.empty(len(keys), np.int64)
    number[by_source] = np.arange(len(keys))
    row = number[row]
    order = np.lexsort((row, hashes))
    term, row = hashes[order], row[order]
    source = keys[by_source][row]
    new_term = np.append(True, term[1:] != term[:-1])[: len(term)]
    new = new_term | np.append(True, source[1:] != source[:-1])[: len(term)]
    at = np.flatnonzero(new)
    in_row = np.cumsum(new_term | np.append(True, row[1:] != row[:-1])[: len(term)])
    docs = np.diff(np.append(in_row[at], in_row[-1] + 1 if len(in_row) else 0)) if len(at) else at
    columns = [*(batch.column(c).take(pa.array(by_source[row[at]])) for c in _GROUP), cut_out(flat(batch.column("text"))[0], starts[order[at]], ends[order[at]])]
    return pa.table([*columns, pa.array(np.diff(np.append(at, len(term)))), pa.array(docs)], [*_GROUP, "term", "n", "docs"])


def differences(prices: np.ndarray) -> np.ndarray:
    """For every two columns of ``prices`` (terms by sources), the sum of absolute
    differences, by way of joint tables.  Sums stay far below 2 ** 53, so they are exact."""
    levels, columns = [], []
    for own in prices.T:
        level, at = np.unique(own, return_inverse=True)
        column = np.zeros((len(own), len(level)), np.float32)
        column[np.arange(len(own)), at] = 1
        levels.append(level.astype(np.float64))
        columns.append(column)
    every, indicators = np.concatenate(levels), np.concatenate(columns, axis=1)
    first = np.cumsum([0, *map(len, levels[:-1])])
    out = np.zeros((len(levels),) * 2, np.int64)
    for k, (level, column) in enumerate(zip(levels, columns)):
        joint = column.T @ indicators
        out[k] = np.add.reduceat((joint * np.abs(level[:, None] - every)).sum(axis=0), first)
    return out


def _price(n: str, total: str, terms: str = "terms") -> F.Column:
    """The smoothed share of a count in billionths, in decimals as products may pass 64 bits."""
    return F.expr(
        f"1 + (cast({SCALE} as decimal(10,0)) * cast({n} + {SMOOTHING} as decimal(20,0)))"
        f" div cast({total} + {SMOOTHING} * {terms} as decimal(20,0))"
    )


def _source_distances(cells: DataFrame, groups: DataFrame, terms: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value, summed over the language's terms."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        a, b = key[2].as_py(), key[3].as_py()
        heads = table.filter(pc.is_null(table["term"]))
        names, block = heads["source"].to_pylist(), heads["source_block"].to_numpy()
        rest = table.filter(pc.is_valid(table["term"])).combine_chunks()
        term = rest["term"].combine_chunks().dictionary_encode() if len(rest) else pa.array([], pa.string()).dictionary_encode()
        prices = np.tile(heads["price"].to_numpy(), (heads["block_terms"][0].as_py(), 1))
        place = {name: k for k, name in enumerate(names)}
        prices[term.indices.to_numpy(), [place[s] for s in rest["source"].to_pylist()]] = rest["price"].to_numpy()
        found = differences(prices)
        x, y = np.nonzero((block[:, None] == a) & (block == b) | (block[:, None] == b) & (block == a))
        x, y = x[x != y], y[x != y]
        columns = [pa.array([key[0].as_py()] * len(x), pa.string()), *(pa.array([names[k] for k in side], pa.string()) for side in (x, y))]
        return pa.table([*columns, pa.array(found[x, y])], ["lang", "source", "item", "value"])

    blocks = terms.groupBy("lang", "term_block").agg(F.count("*").alias("block_terms"))
    columns = ["lang", "term_block", "source", "price", "source_block", "source_blocks"]
    # Every source starts with the price of an unseen term.
    unseen = groups.withColumnRenamed("zero", "price").join(blocks, "lang").select(*columns, "block_terms")
    dealt = (
        cells.select(*columns, "term").unionByName(unseen, allowMissingColumns=True)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
        .withColumns({"low": F.least("source_block", "other"), "high": F.greatest("source_block", "other")})
    )
    found = dealt.groupBy("lang", "term_block", "low", "high").applyInArrow(compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` holds the distance to every other source of the language, part
    ``term`` the ``top_terms`` terms that the source uses most beyond the language's
    share.  Terms are runs of letters and characters beyond ASCII, A-Z lower-cased,
    that ``least_documents`` documents of the language have.  Null text, lang and
    source count as empty; repeated rows count each time; an empty table gives no
    rows.  Other columns are not read.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*_GROUP, "text")))
    counts = term_counts(texts, least_documents).checkpoint()
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all_n")).where(F.col("docs") >= least_documents)
    # Terms of like frequency share blocks.
    kept = kept.withColumn("frequency", F.floor(2 * F.log2("all_n")).cast("int"))
    crowd = kept.groupBy("lang", "frequency").agg(F.ceil(F.count("*") / BLOCK_TERMS).alias("parts"))
    part = F.pmod(F.xxhash64("term"), F.col("parts"))
    terms = kept.join(crowd, ["lang", "frequency"]).select(
        "lang", "term", "all_n", F.concat_ws("-", "frequency", part).alias("term_block")
    ).checkpoint()
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_n").alias("lang_total"))
    cells = counts.join(terms, ["lang", "term"]).drop("docs").checkpoint()

    groups = texts.select(*_GROUP).distinct()
    groups = groups.join(groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).cast("int").alias("source_blocks")), "lang")
    groups = groups.join(cells.groupBy(*_GROUP).agg(F.sum("n").alias("total")), _GROUP, "left").join(langs, "lang", "left")
    groups = groups.withColumn("total", F.coalesce("total", F.lit(0))).withColumns(
        {"zero": _price("0L", "total"), "source_block": F.pmod(F.xxhash64("source"), F.col("source_blocks")).cast("int")}
    ).checkpoint()
    priced = cells.join(groups, _GROUP).withColumns({"price": _price("n", "total"), "usual": _price("all_n", "lang_total")})

    distances = _source_distances(priced, groups.where("terms > 0"), terms)
    pairs = groups.select(*_GROUP).join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(distances, [*_GROUP, "item"], "left").select(
        *_GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")
    )
    telling = priced.where("price > usual").select(
        *_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("price") - F.col("usual")).alias("value")
    )
    first = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", first).unionByName(telling.withColumn("rank", first).where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all sources in a data folder's documents."""
    return audit_sources(spark.read.parquet(f"{root}/documents.parquet"))
