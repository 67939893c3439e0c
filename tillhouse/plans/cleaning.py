"""Cleaning jobs over a retail data folder.

``clean_transactions`` is the standard job: all current raw lines, cleaned
and deduplicated on the business key across dates.  ``clean_one_date``
cleans the current files of one batch date on their own and replaces that
date in the processed zone.  Both only read the raw columns they need, and
the cleaning itself costs one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import clean_lines, current_rows, raw_to_canonical
from tillhouse.schema import RAW_COLUMNS
from tillhouse.sources import tables


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current raw lines: those of the latest landing of each (dt, source_file)."""
    return current_rows(tables.invoice_lines(spark, root))


def canonical_current_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current raw lines, still text, under canonical names, with dt."""
    return raw_to_canonical(current_lines(spark, root).select(*RAW_COLUMNS, "dt"))


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed, filtered lines, one per (invoice, stock code, customer) text,
    with line totals."""
    return clean_lines(canonical_current_lines(spark, root))


def clean_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Every batch date cleaned on its own, as the daily job cleans it."""
    return clean_lines(canonical_current_lines(spark, root), per_date=True)


def latest_batch_date(spark: SparkSession, root: str) -> str | None:
    """The most recent batch date in the raw lines (a one-row aggregate)."""
    row = tables.invoice_lines(spark, root).agg(F.max("dt").alias("d")).first()
    return row["d"] if row else None


def next_batch_date(spark: SparkSession, root: str) -> str | None:
    """The batch date a scheduler would run next: the oldest date with a
    landed file that has no successful load since its latest landing, or the
    latest date when every file is loaded."""
    from tillhouse.plans.runlog import pending_files

    row = pending_files(spark, root).agg(F.min("dt").alias("d")).first()
    if row and row["d"]:
        return row["d"]
    return latest_batch_date(spark, root)


def clean_one_date_lines(spark: SparkSession, root: str, d: str) -> DataFrame:
    """Current lines of batch date ``d`` cleaned on their own."""
    raw = tables.invoice_lines(spark, root).where(F.col("dt") == d)
    return clean_lines(raw_to_canonical(current_rows(raw).select(*RAW_COLUMNS, "dt")), per_date=True)


# Reference SQL (DuckDB) for the cleaning job over the stored tables, used by
# the tests.  CURRENT_LINES_SQL and CLEAN_LINES_SQL are WITH-clause bodies
# that other reference queries build on.
CURRENT_LINES_SQL = """
current_lines AS (
  SELECT l.* FROM invoice_lines l
  JOIN (SELECT dt, source_file, max(landed_at) AS landed_at FROM invoice_lines GROUP BY dt, source_file) m
    ON l.dt = m.dt AND l.source_file = m.source_file AND l.landed_at = m.landed_at
)"""

TYPED_LINES_SQL = CURRENT_LINES_SQL + """,
typed_lines AS (
  SELECT invoice AS invoice_no, stock_code,
         trim(description, ' ') AS description,
         TRY_CAST(NULLIF(regexp_extract(trim(quantity, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS quantity,
         try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS invoice_date,
         CASE WHEN isfinite(TRY_CAST(price AS DOUBLE))
              THEN CAST(round(TRY_CAST(CAST(TRY_CAST(price AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)
              ELSE TRY_CAST(price AS DOUBLE) END AS unit_price,
         customer_id,
         upper(trim(country, ' ')) AS country,
         dt, source_file,
         invoice AS raw_invoice, quantity AS raw_quantity, price AS raw_price, invoice_date AS raw_invoice_date,
         description AS raw_description, country AS raw_country
  FROM current_lines
)"""

CLEAN_LINES_SQL = TYPED_LINES_SQL + """,
valid_lines AS (
  SELECT * FROM typed_lines
  WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
    AND customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C')
),
clean_lines AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
         TRY_CAST(CAST(quantity AS DECIMAL(10, 0)) * TRY_CAST(unit_price AS DECIMAL(20, 2)) AS DECIMAL(12, 2)) AS total_amount,
         dt
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY invoice_no, stock_code, customer_id
      ORDER BY invoice_date ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
               description ASC NULLS LAST, country ASC NULLS LAST, dt ASC NULLS LAST) AS rn
    FROM valid_lines)
  WHERE rn = 1
)"""

CLEAN_TRANSACTIONS_SQL = "WITH " + CLEAN_LINES_SQL + "\nSELECT * FROM clean_lines"


# ----------------------------------------------------------- register feed


def clean_with_totals(spark: SparkSession, root: str) -> DataFrame:
    """The typed register feed cleaned: rows missing invoice or customer go,
    quantity and price must be positive, and each line gets its total.
    Repeats and cancellations stay."""
    from tillhouse.operators.cleaning import clean_feed

    return clean_feed(tables.pos_lines(spark, root))


def conform_feed_columns(spark: SparkSession, root: str) -> DataFrame:
    """The typed register feed under canonical names, values unchanged."""
    from tillhouse.operators.cleaning import conform_columns

    return conform_columns(tables.pos_lines(spark, root)).select(
        "invoice_no", "stock_code", "quantity", "invoice_date", "unit_price", "customer_id"
    )


def unified_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean landed lines and the cleaned register feed as one set of
    canonical lines, tagged with their source; no deduplication across feeds."""
    from tillhouse.functions import integer_part

    landed = clean_transactions(spark, root).select(
        F.lit("landed").alias("source"),
        "invoice_no",
        "stock_code",
        "quantity",
        "invoice_date",
        F.col("unit_price").try_cast("decimal(10,2)").alias("unit_price"),
        integer_part("customer_id", "bigint").alias("customer_id"),
        "total_amount",
    )
    register = clean_with_totals(spark, root).select(
        F.lit("register").alias("source"),
        "invoice_no",
        "stock_code",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "total_amount",
    )
    return landed.unionByName(register)


def flag_wholesale(df: DataFrame, min_units: int = 100) -> DataFrame:
    """An example of a user step: mark lines of at least ``min_units`` units
    as wholesale."""
    return df.withColumn("is_wholesale", F.col("quantity") >= min_units)


def custom_step_on_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """The clean lines passed through a user-supplied step (here
    :func:`flag_wholesale`)."""
    from tillhouse.operators.cleaning import custom_step

    return custom_step(clean_transactions(spark, root), flag_wholesale)


def typed_valid_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning steps applied in sequence as one lazy plan: casts,
    standardisation and the validity filters, without deduplication."""
    from tillhouse.operators.cleaning import cast_types, keep_valid_rows, standardize, step_pipeline

    return step_pipeline([cast_types, standardize, keep_valid_rows])(canonical_current_lines(spark, root))


CLEAN_WITH_TOTALS_SQL = """
WITH p AS (
  SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Quantity, InvoiceDate, CustomerID,
         CASE WHEN isfinite(UnitPrice) THEN CAST(round(TRY_CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)
              ELSE UnitPrice END AS price
  FROM pos_lines WHERE InvoiceNo IS NOT NULL AND CustomerID IS NOT NULL)
SELECT invoice_no, stock_code, TRY_CAST(Quantity AS INTEGER) AS quantity,
       try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS invoice_date,
       TRY_CAST(price AS DECIMAL(10, 2)) AS unit_price, CustomerID AS customer_id,
       TRY_CAST(TRY_CAST(Quantity AS DECIMAL(10, 0)) * TRY_CAST(price AS DECIMAL(20, 2)) AS DECIMAL(12, 2)) AS total_amount
FROM p WHERE Quantity > 0 AND price > 0 AND isfinite(price)"""

CONFORM_COLUMNS_SQL = """
SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Quantity AS quantity, InvoiceDate AS invoice_date,
       UnitPrice AS unit_price, CustomerID AS customer_id FROM pos_lines"""

COUNT_CLEAN_ROWS_SQL = "WITH " + CURRENT_LINES_SQL.replace("current_lines AS", "cur AS") + """,
current_lines AS (SELECT * FROM cur)""" + TYPED_LINES_SQL[len(CURRENT_LINES_SQL):] + """,
valid_lines AS (
  SELECT * FROM typed_lines
  WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
    AND customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C')),
per_date AS (SELECT DISTINCT dt, invoice_no, stock_code, customer_id FROM valid_lines),
r AS (SELECT dt, count(*) AS raw_rows FROM current_lines GROUP BY dt),
c AS (SELECT dt, count(*) AS clean_rows FROM per_date GROUP BY dt)
SELECT r.dt, raw_rows, coalesce(clean_rows, 0) AS clean_rows FROM r LEFT JOIN c USING (dt)"""

CLEAN_LINES_BY_DATE_SQL = CLEAN_LINES_SQL.replace(
    "PARTITION BY invoice_no, stock_code, customer_id\n", "PARTITION BY invoice_no, stock_code, customer_id, dt\n"
)

UNIFIED_CLEAN_LINES_SQL = "WITH " + CLEAN_LINES_SQL + """,
reg AS (""" + CLEAN_WITH_TOTALS_SQL + """)
SELECT 'landed' AS source, invoice_no, stock_code, quantity, invoice_date, TRY_CAST(unit_price AS DECIMAL(10, 2)) AS unit_price,
       TRY_CAST(NULLIF(regexp_extract(trim(customer_id, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT) AS customer_id,
       total_amount
FROM clean_lines
UNION ALL
SELECT 'register', invoice_no, stock_code, quantity, invoice_date, unit_price, customer_id, total_amount FROM reg"""
