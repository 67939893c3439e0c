"""Profiling the raw lines: defect counts, missing values, repeats and lag.

Profiles run on the current raw lines (the latest landing of each file).  The
whole-row duplicate count needs every distinct line once, told by a short digest;
all other metrics are plain counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillhouse.functions import as_number, integer_part, is_number, parse_timestamp
from tillhouse.operators.joins import join_small
from tillhouse.plans.cleaning import CLEAN_LINES_SQL, CURRENT_LINES_SQL, clean_transactions, current_lines
from tillhouse.schema import BATCH_COLUMNS, RAW_COLUMNS
from tillhouse.sources import tables

PROFILE_METRICS = [
    "total_rows",
    "negative_quantity",
    "missing_customer",
    "duplicate_rows",
    "distinct_countries",
    "negative_price",
]


def _weighted(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("_n")).otherwise(0)), F.lit(0)).cast("bigint")


def row_digest(columns: list[str]) -> Column:
    """Half of the SHA-256 of some text columns, nulls told from empty texts: equal rows can
    be found by these 16 bytes without holding their texts."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.substring(F.sha2(F.concat(*parts).cast("binary"), 256), 1, 32))


def profile_lines(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The raw profile of ``lines``, overall or per ``by`` group.

    total_rows, negative_quantity (numeric quantity below zero),
    missing_customer, duplicate_rows (copies beyond the first of identical
    CSV values, nulls equal), distinct_countries (raw text) and
    negative_price (numeric price below zero).
    """
    by = by or []
    counts = lines.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(as_number("quantity") < 0).alias("negative_quantity"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer"),
        F.count(F.lit(1)).alias("duplicate_rows"),
        F.count_distinct("country").alias("distinct_countries"),
        F.count_if(as_number("price") < 0).alias("negative_price"),
    )
    # Distinct lines are held in memory, so only digests are kept, and they are dealt by
    # value before that: a task then holds its share of them, not all lines of a file.
    # What the distinct lines leave of all lines are the copies.
    rows = lines.select(*by, row_digest(RAW_COLUMNS).alias("_row")).repartition("_row", *by)
    firsts = rows.distinct().groupBy(*by).agg((-F.count(F.lit(1))).alias("duplicate_rows"))
    both = counts.unionByName(firsts, allowMissingColumns=True)
    return both.groupBy(*by).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in PROFILE_METRICS])


def count_rows(lines: DataFrame) -> DataFrame:
    """Total lines."""
    return lines.agg(F.count(F.lit(1)).alias("total_rows"))


def count_returns(lines: DataFrame) -> DataFrame:
    """Lines whose quantity, read as a number, is below zero."""
    return lines.agg(F.count_if(as_number("quantity") < 0).alias("negative_quantity"))


def count_missing_customer(lines: DataFrame) -> DataFrame:
    """Lines without a customer (guest checkouts)."""
    return lines.agg(F.count_if(F.col("customer_id").isNull()).alias("missing_customer"))


def count_duplicate_rows(lines: DataFrame) -> DataFrame:
    """Copies beyond the first of identical CSV values, nulls equal."""
    groups = lines.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def count_distinct_countries(lines: DataFrame) -> DataFrame:
    """Distinct non-null raw country texts."""
    return lines.agg(F.count_distinct("country").alias("distinct_countries"))


def count_negative_price(lines: DataFrame) -> DataFrame:
    """Lines whose price, read as a number, is below zero."""
    return lines.agg(F.count_if(as_number("price") < 0).alias("negative_price"))


def raw_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the current raw lines."""
    return profile_lines(current_lines(spark, root))


def profile_by_batch_date(spark: SparkSession, root: str) -> DataFrame:
    """The raw profile within each batch date, to track quality over time."""
    return profile_lines(current_lines(spark, root), ["dt"])


def findings_report(spark: SparkSession, root: str) -> DataFrame:
    """Each defect count with its share of raw rows, plus the clean count.

    pct is 100 x rows / total_rows, rounded half-up to two places in exact
    integer arithmetic; null when there are no rows.
    """
    profile = raw_profile(spark, root)
    counts = profile.unpivot([], PROFILE_METRICS, "metric", "rows")
    clean = clean_transactions(spark, root).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("clean_rows").alias("metric"), "rows"
    )
    report = counts.unionByName(clean)
    total = F.max(F.when(F.col("metric") == "total_rows", F.col("rows"))).over(Window.partitionBy())
    half_up = F.expr("(rows * 20000 + _total) div (_total * 2)")
    return report.withColumn("_total", total).select(
        "metric",
        F.col("rows").cast("bigint").alias("rows"),
        F.when(F.col("_total") > 0, half_up / 100.0).alias("pct"),
    )


def column_null_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per raw column; a column with any fails.  Empty or
    blank text is a value, not a missing one."""
    cols = [*RAW_COLUMNS, *BATCH_COLUMNS]
    lines = current_lines(spark, root)
    counts = lines.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "missing").select(
        "column_name", F.col("missing").cast("bigint").alias("missing"), (F.col("missing") == 0).alias("passed")
    )


def duplicate_rows_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Repeated lines inside each landed file and their number of copies."""
    lines = current_lines(spark, root)
    groups = lines.groupBy("dt", "source_file", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select(
        "dt", "source_file", "invoice", "stock_code", "customer_id", F.col("copies").cast("bigint")
    )


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch date, lines that arrived more than a day after their sale.

    lag_days runs from the sale's calendar date to the batch date; lines whose
    date does not parse are ignored.
    """
    lines = current_lines(spark, root)
    sale = F.to_date(parse_timestamp("invoice_date"))
    batch = F.to_date(F.try_to_timestamp(F.col("dt"), F.lit("yyyy-MM-dd")))
    lagged = lines.select("dt", F.datediff(batch, sale).alias("lag")).where(F.col("lag").isNotNull())
    return lagged.groupBy("dt").agg(
        F.count(F.lit(1)).alias("parsed_rows"),
        F.count_if(F.col("lag") > 1).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag") < 0).alias("early_rows"),
    )


def relanded_file_diff(spark: SparkSession, root: str) -> DataFrame:
    """For files landed more than once, the latest copy against the one before.

    Rows are compared as multisets of the CSV values: added are copies in the
    latest landing without a partner in the previous one, removed the reverse.
    The ranking of landings runs on a table with one row per landing.
    """
    lines = tables.invoice_lines(spark, root)
    landings = lines.select(*BATCH_COLUMNS, "landed_at").distinct()
    ranked = landings.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*BATCH_COLUMNS).orderBy(F.col("landed_at").desc()))
    ).where(F.col("_rank") <= 2)
    relanded = ranked.groupBy(*BATCH_COLUMNS).agg(
        F.max(F.when(F.col("_rank") == 1, F.col("landed_at"))).alias("latest_landed_at"),
        F.max(F.when(F.col("_rank") == 2, F.col("landed_at"))).alias("previous_landed_at"),
    ).where(F.col("previous_landed_at").isNotNull())
    pairs = relanded.unpivot(BATCH_COLUMNS, ["latest_landed_at", "previous_landed_at"], "_which", "landed_at")
    rows = join_small(lines, pairs, [*BATCH_COLUMNS, "landed_at"], "inner")
    per_value = rows.groupBy(*BATCH_COLUMNS, *RAW_COLUMNS).agg(
        F.count_if(F.col("_which") == "latest_landed_at").alias("_latest"),
        F.count_if(F.col("_which") == "previous_landed_at").alias("_previous"),
    )
    diff = per_value.groupBy(*BATCH_COLUMNS).agg(
        F.sum("_previous").cast("bigint").alias("previous_rows"),
        F.sum("_latest").cast("bigint").alias("latest_rows"),
        F.sum(F.greatest(F.col("_latest") - F.col("_previous"), F.lit(0))).cast("bigint").alias("added"),
        F.sum(F.greatest(F.col("_previous") - F.col("_latest"), F.lit(0))).cast("bigint").alias("removed"),
    )
    out = relanded.join(diff, BATCH_COLUMNS, "left")
    return out.select(
        *BATCH_COLUMNS,
        "previous_landed_at",
        "latest_landed_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["previous_rows", "latest_rows", "added", "removed"]],
    )


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """A quick look: the first ``n`` current raw lines, values unchanged."""
    return current_lines(spark, root).select(*RAW_COLUMNS, "dt").limit(n)


def pos_feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the typed register feed.

    Identical rows (nulls equal, NaN equal to NaN) are grouped first, so the
    repeat count and every other metric come from one shuffle.
    """
    feed = tables.pos_lines(spark, root)
    cols = ["InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID"]
    g = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    price = F.col("UnitPrice")
    return g.agg(
        F.sum("_n").cast("bigint").alias("total_rows"),
        _weighted(F.col("InvoiceNo").isNull()).alias("null_invoice"),
        _weighted(F.col("CustomerID").isNull()).alias("null_customer"),
        _weighted(F.col("Quantity").isNull()).alias("null_quantity"),
        _weighted(price.isNull()).alias("null_price"),
        _weighted(F.col("InvoiceDate").isNull()).alias("null_date"),
        _weighted(F.col("Quantity") < 0).alias("negative_quantity"),
        _weighted(F.col("Quantity") == 0).alias("zero_quantity"),
        _weighted(F.isnan(price)).alias("nan_price"),
        _weighted(~F.isnan(price) & (price <= 0)).alias("non_positive_price"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows"),
        _weighted(F.col("InvoiceNo").startswith("C")).alias("cancelled"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in [
        "total_rows", "null_invoice", "null_customer", "null_quantity", "null_price", "null_date",
        "negative_quantity", "zero_quantity", "nan_price", "non_positive_price", "duplicate_rows", "cancelled",
    ]])


# Tokens that stand for a missing value in exported text, as pandas reads them.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "-", "?"]


def infer_types(lines: DataFrame, cols: list[str], tokens: list[str] | None = None) -> DataFrame:
    """Infer a type per text column and profile it, as a reader with type
    inference would: one row per column with the inferred type (bigint,
    double, timestamp or string), present and missing values (nulls and
    missing-value tokens), and the values that do not fit the type.

    An aggregation counts, per column, the values that parse as each candidate
    type; the narrowest type every present value fits wins.  Columns become rows
    first, so that one short test serves all of them.
    """
    tokens = MISSING_TOKENS if tokens is None else tokens
    text = F.trim("value")
    values = lines.unpivot([], cols, "column_name", "value").withColumn("present", F.col("value").isNotNull() & ~text.isin(tokens))
    whole = text.rlike(r"^[+-]?[0-9]+$") & (text.try_cast("bigint").isNotNull() | integer_part("value", "bigint").isNotNull())
    counts = values.groupBy("column_name").agg(
        F.count_if("present").alias("present"),
        F.count_if(~F.col("present")).alias("missing"),
        F.count_if(F.col("present") & whole).alias("n_bigint"),
        F.count_if(F.col("present") & is_number("value")).alias("n_double"),
        F.count_if(F.col("present") & parse_timestamp(text).isNotNull()).alias("n_timestamp"),
    )
    names = lines.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    stacked = names.join(counts, "column_name", "left").fillna(0)
    inferred = (
        F.when((F.col("present") > 0) & (F.col("n_bigint") == F.col("present")), "bigint")
        .when((F.col("present") > 0) & (F.col("n_double") == F.col("present")), "double")
        .when((F.col("present") > 0) & (F.col("n_timestamp") == F.col("present")), "timestamp")
        .otherwise("string")
    )
    fitting = (
        F.when(inferred == "bigint", F.col("n_bigint"))
        .when(inferred == "double", F.col("n_double"))
        .when(inferred == "timestamp", F.col("n_timestamp"))
        .otherwise(F.col("present"))
    )
    return stacked.select(
        "column_name",
        inferred.alias("inferred_type"),
        F.col("present").cast("bigint").alias("present"),
        F.col("missing").cast("bigint").alias("missing"),
        (F.col("present") - fitting).cast("bigint").alias("not_fitting"),
        F.col("n_double").cast("bigint").alias("numeric_values"),
    )


def profile_inferred_types(spark: SparkSession, root: str) -> DataFrame:
    """Type inference with missing-value tokens over the current raw lines."""
    return infer_types(current_lines(spark, root), RAW_COLUMNS)


def sample_lines(lines: DataFrame, fraction: float, seed: int, cols: list[str]) -> DataFrame:
    """Keep each line with probability ``fraction``, decided by a seeded hash
    of its CSV values, so the sample does not depend on how the
    data is partitioned and a retried task keeps the same lines.  Identical
    lines are kept or dropped together, which keeps repeat counts unbiased.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    u = (F.abs(h % 1_000_000_007) / F.lit(1_000_000_007.0))
    return lines.where(u < fraction)


def sampled_findings_report(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Estimate the findings report from a sample of the current raw lines.

    rows_estimate is the sample count divided by the fraction; pct_estimate
    is the share within the sample.
    """
    lines = current_lines(spark, root)
    sample = sample_lines(lines, fraction, seed, RAW_COLUMNS)
    metrics = ["total_rows", "negative_quantity", "missing_customer", "duplicate_rows", "negative_price"]
    prof = profile_lines(sample).select(*metrics)
    long = prof.unpivot([], metrics, "metric", "n")
    size = F.max(F.when(F.col("metric") == "total_rows", F.col("n"))).over(Window.partitionBy())
    return long.withColumn("_size", size).select(
        "metric",
        F.round(F.col("n") / F.lit(fraction)).cast("bigint").alias("rows_estimate"),
        F.when(F.col("_size") > 0, F.col("n") * 100.0 / F.col("_size")).alias("pct_estimate"),
    )


# Reference SQL (DuckDB) for the profiles.
RAW_PROFILE_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE TRY_CAST(trim(quantity, ' ') AS DOUBLE) < 0) AS negative_quantity,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date,
                                                         price, customer_id, country FROM current_lines)) AS duplicate_rows,
       count(DISTINCT country) AS distinct_countries,
       count(*) FILTER (WHERE TRY_CAST(trim(price, ' ') AS DOUBLE) < 0) AS negative_price
FROM current_lines"""

COLUMN_NULL_REPORT_SQL = "WITH " + CURRENT_LINES_SQL + ", c AS (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in [*RAW_COLUMNS, *BATCH_COLUMNS]
) + " FROM current_lines)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS missing, {c} = 0 AS passed FROM c" for c in [*RAW_COLUMNS, *BATCH_COLUMNS]
)

DUPLICATE_ROWS_BY_FILE_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT dt, source_file, invoice, stock_code, customer_id, count(*) AS copies
FROM current_lines
GROUP BY dt, source_file, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
HAVING count(*) > 1"""

LATE_ROWS_REPORT_SQL = "WITH " + CURRENT_LINES_SQL + """,
l AS (SELECT dt, date_diff('day', CAST(try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS DATE), CAST(dt AS DATE)) AS lag
      FROM current_lines)
SELECT dt, count(*) AS parsed_rows, count(*) FILTER (WHERE lag > 1) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag < 0) AS early_rows
FROM l WHERE lag IS NOT NULL GROUP BY dt"""

PROFILE_BY_BATCH_DATE_SQL = "WITH " + CURRENT_LINES_SQL + """,
g AS (SELECT dt, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, count(*) AS n
      FROM current_lines GROUP BY ALL)
SELECT dt, sum(n) AS total_rows,
       coalesce(sum(n) FILTER (WHERE TRY_CAST(trim(quantity, ' ') AS DOUBLE) < 0), 0) AS negative_quantity,
       coalesce(sum(n) FILTER (WHERE customer_id IS NULL), 0) AS missing_customer,
       sum(n - 1) AS duplicate_rows,
       count(DISTINCT country) AS distinct_countries,
       coalesce(sum(n) FILTER (WHERE TRY_CAST(trim(price, ' ') AS DOUBLE) < 0), 0) AS negative_price
FROM g GROUP BY dt"""

POS_FEED_PROFILE_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE InvoiceNo IS NULL) AS null_invoice,
       count(*) FILTER (WHERE CustomerID IS NULL) AS null_customer,
       count(*) FILTER (WHERE Quantity IS NULL) AS null_quantity,
       count(*) FILTER (WHERE UnitPrice IS NULL) AS null_price,
       count(*) FILTER (WHERE InvoiceDate IS NULL) AS null_date,
       count(*) FILTER (WHERE Quantity < 0) AS negative_quantity,
       count(*) FILTER (WHERE Quantity = 0) AS zero_quantity,
       count(*) FILTER (WHERE isnan(UnitPrice)) AS nan_price,
       count(*) FILTER (WHERE NOT isnan(UnitPrice) AND UnitPrice <= 0) AS non_positive_price,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_lines)) AS duplicate_rows,
       count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS cancelled
FROM pos_lines"""

FINDINGS_REPORT_SQL = "WITH " + CLEAN_LINES_SQL + """,
p AS (""" + RAW_PROFILE_SQL.split("WITH " + CURRENT_LINES_SQL, 1)[1] + """),
m AS (
  SELECT 'total_rows' AS metric, total_rows AS rows FROM p
  UNION ALL SELECT 'negative_quantity', negative_quantity FROM p
  UNION ALL SELECT 'missing_customer', missing_customer FROM p
  UNION ALL SELECT 'duplicate_rows', duplicate_rows FROM p
  UNION ALL SELECT 'distinct_countries', distinct_countries FROM p
  UNION ALL SELECT 'negative_price', negative_price FROM p
  UNION ALL SELECT 'clean_rows', (SELECT count(*) FROM clean_lines))
SELECT metric, rows,
       CASE WHEN t > 0 THEN ((rows * 20000 + t) // (2 * t)) / 100.0 END AS pct
FROM m, (SELECT total_rows AS t FROM p)"""

RELANDED_FILE_DIFF_SQL = """
WITH land AS (SELECT DISTINCT dt, source_file, landed_at FROM invoice_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY dt, source_file ORDER BY landed_at DESC) AS rn FROM land),
f AS (SELECT dt, source_file, max(landed_at) FILTER (WHERE rn = 1) AS latest, max(landed_at) FILTER (WHERE rn = 2) AS prev
      FROM r GROUP BY dt, source_file HAVING max(landed_at) FILTER (WHERE rn = 2) IS NOT NULL),
v AS (SELECT l.dt, l.source_file, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
             count(*) FILTER (WHERE l.landed_at = f.latest) AS nl, count(*) FILTER (WHERE l.landed_at = f.prev) AS np
      FROM invoice_lines l JOIN f ON l.dt = f.dt AND l.source_file = f.source_file
      WHERE l.landed_at = f.latest OR l.landed_at = f.prev
      GROUP BY l.dt, l.source_file, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country)
SELECT f.dt, f.source_file, f.prev AS previous_landed_at, f.latest AS latest_landed_at,
       coalesce(sum(np), 0) AS previous_rows, coalesce(sum(nl), 0) AS latest_rows,
       coalesce(sum(greatest(nl - np, 0)), 0) AS added, coalesce(sum(greatest(np - nl, 0)), 0) AS removed
FROM f LEFT JOIN v ON f.dt = v.dt AND f.source_file = v.source_file
GROUP BY f.dt, f.source_file, f.prev, f.latest"""
