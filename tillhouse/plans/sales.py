"""Sales analytics over the clean lines.

Each report is a grouped aggregation over the clean lines, sometimes with the
stored facts.  Aggregations combine map-side before their shuffle, so a hot
customer or product costs one partial row per task; windows run only on
tables that are already reduced to one row per customer, product or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillhouse.functions import (
    integer_part,
    is_cancellation,
    is_valid_price,
    line_total,
    month_text,
    normalize_country,
    parse_timestamp,
    round_price,
    wall_time,
)
from tillhouse.operators.joins import join_small, null_safe_on
from tillhouse.operators.runs import carry_last, number_runs
from tillhouse.plans.cleaning import CLEAN_LINES_SQL, CURRENT_LINES_SQL, TYPED_LINES_SQL, clean_transactions, current_lines
from tillhouse.session import checkpoint_root
from tillhouse.sources import tables

MONEY = "decimal(22,2)"


def _customer_lines(clean: DataFrame, need_date: bool = True) -> DataFrame:
    """Clean lines with an integer customer id (``customer``); lines whose id
    text does not parse, and optionally lines without a date, are left out."""
    df = clean.withColumn("customer", integer_part("customer_id", "bigint")).where(F.col("customer").isNotNull())
    return df.where(F.col("invoice_date").isNotNull()) if need_date else df


def _fact_key(clean: DataFrame) -> DataFrame:
    """Clean lines with the warehouse key's integer customer id."""
    return clean.withColumn("customer", integer_part("customer_id", "bigint"))


def _not_stored(spark: SparkSession, root: str, clean: DataFrame) -> DataFrame:
    """Clean lines whose (invoice_no, stock_code, integer customer id) is not
    already a stored fact, nulls matching."""
    facts = tables.fact_sales(spark, root).select(
        F.col("invoice_no").alias("_f_invoice"), F.col("stock_code").alias("_f_stock"), F.col("customer_id").alias("_f_customer")
    )
    keyed = _fact_key(clean)
    cond = null_safe_on(keyed, facts, ["invoice_no", "stock_code", "customer"], ["_f_invoice", "_f_stock", "_f_customer"])
    return keyed.join(facts, cond, "left_anti")


def _scalar(df: DataFrame):
    row = df.first()
    return row[0] if row else None


# ----------------------------------------------------------------- reports


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and lines per normalised country, null country included."""
    return clean_transactions(spark, root).groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount").cast(MONEY).alias("revenue")
    )


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, lines, units, customers and revenue per sale date."""
    clean = clean_transactions(spark, root).where(F.col("invoice_date").isNotNull())
    return clean.groupBy(F.to_date("invoice_date").alias("sale_date")).agg(
        F.count_distinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct(integer_part("customer_id", "bigint")).alias("customers"),
        F.sum("total_amount").cast(MONEY).alias("revenue"),
    )


def monthly_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, lines and distinct customers per month and country."""
    df = _customer_lines(clean_transactions(spark, root)).where(F.col("country").isNotNull())
    return df.groupBy(month_text("invoice_date").alias("month"), "country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer").alias("customers"),
        F.sum("total_amount").cast(MONEY).alias("revenue"),
    )


def top_products_by_revenue(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue (ties by stock code).

    The ordered limit runs as a per-partition top-n merged on one task, so
    only n rows per partition travel."""
    clean = clean_transactions(spark, root).where(F.col("stock_code").isNotNull())
    per_product = clean.groupBy("stock_code").agg(
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    top = per_product.orderBy(F.col("revenue").desc(), F.col("stock_code").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("stock_code").asc()))
    return top.select(rank.cast("int").alias("rank"), "stock_code", "revenue", "units", "lines")


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency (days before the last sale in the data), frequency and
    monetary value per customer.  The per-customer table is materialised
    once, and the last sale is read from it."""
    df = _customer_lines(clean_transactions(spark, root))
    checkpoint_root(spark)
    per_customer = df.groupBy(F.col("customer").alias("customer_id")).agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("total_amount").cast(MONEY).alias("monetary"),
    ).checkpoint(eager=True)
    as_of = _scalar(per_customer.agg(F.max("last_purchase")))
    return per_customer.select(
        "customer_id",
        "last_purchase",
        F.datediff(F.to_date(wall_time(as_of)), F.to_date("last_purchase")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def returns_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Units sold, units returned and the return rate per product, from all
    current raw lines (repeats kept)."""
    lines = current_lines(spark, root).select(
        "stock_code", "invoice", integer_part("quantity").alias("q")
    ).where(F.col("q").isNotNull() & F.col("stock_code").isNotNull())
    sold = F.sum(F.when((F.col("q") > 0) & ~is_cancellation("invoice"), F.col("q")).otherwise(0)).cast("bigint")
    returned = (-F.sum(F.when(F.col("q") < 0, F.col("q")).otherwise(0))).cast("bigint")
    per = lines.groupBy("stock_code").agg(sold.alias("units_sold"), returned.alias("units_returned"))
    return per.withColumn(
        "return_rate", F.when(F.col("units_sold") != 0, F.col("units_returned") / F.col("units_sold"))
    )


def cancellation_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct invoices that are cancellations, per country."""
    lines = current_lines(spark, root).where(F.col("invoice").isNotNull() & F.col("country").isNotNull())
    per = lines.groupBy(normalize_country("country").alias("country")).agg(
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct(F.when(is_cancellation("invoice"), F.col("invoice"))).alias("cancelled"),
    )
    return per.withColumn("rate", F.col("cancelled") / F.col("invoices"))


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per clean (invoice, customer text) with lines, units, total."""
    return clean_transactions(spark, root).groupBy("invoice_no", "customer_id").agg(
        F.min("invoice_date").alias("first_line_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").cast(MONEY).alias("total"),
    )


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue by weekday (1 = Monday) and hour of day."""
    clean = clean_transactions(spark, root).where(F.col("invoice_date").isNotNull())
    return clean.groupBy(
        (F.weekday("invoice_date") + 1).cast("int").alias("weekday"), F.hour("invoice_date").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").cast(MONEY).alias("revenue"))


def valid_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current raw lines that are genuine sales (positive quantity, valid
    price, an invoice that is not a cancellation), guests included and not
    deduplicated."""
    lines = current_lines(spark, root)
    q = integer_part("quantity")
    p = round_price("price")
    return lines.where(
        (q > 0) & is_valid_price(p) & F.col("invoice").isNotNull() & ~is_cancellation("invoice")
    )


def guest_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of valid sale lines that come from guest checkouts, per country."""
    lines = valid_sale_lines(spark, root).where(F.col("country").isNotNull())
    per = lines.groupBy(normalize_country("country").alias("country")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("customer_id").isNull()).alias("guest_lines")
    )
    return per.withColumn("guest_share", F.col("guest_lines") / F.col("lines"))


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-purchase month still buying n months later.

    Lines are reduced to distinct (customer, month) first, so the window that
    finds each customer's first month sees a handful of rows per customer.
    """
    df = _customer_lines(clean_transactions(spark, root))
    months = df.select("customer", F.trunc("invoice_date", "month").alias("m")).distinct()
    first = F.min("m").over(Window.partitionBy("customer"))
    active = months.withColumn("cohort_m", first)
    counts = active.groupBy("cohort_m", (_month_index("m") - _month_index("cohort_m")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_m"))
    return counts.withColumn("cohort_size", size).select(
        F.date_format("cohort_m", "yyyy-MM").alias("cohort"),
        "months_since",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per month, customers buying for the first time (counting stored
    history) versus returning ones."""
    df = _customer_lines(clean_transactions(spark, root))
    history = tables.fact_sales(spark, root).where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("customer"), "invoice_date"
    )
    first = df.select("customer", "invoice_date").unionByName(history).groupBy("customer").agg(
        F.min("invoice_date").alias("first_purchase")
    )
    months = df.select("customer", month_text("invoice_date").alias("month")).distinct()
    joined = months.join(first, "customer", "left")
    per = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(month_text("first_purchase") == F.col("month")).alias("new_customers"),
    )
    return per.withColumn("returning_customers", F.col("customers") - F.col("new_customers"))


def _next_start(starts: DataFrame, group: str, at: str) -> DataFrame:
    """For numbered run starts, the ``at`` of the next run of the same group,
    found by joining run n with run n + 1 (an equi-join on a unique number)."""
    nxt = starts.select(F.col("_run").alias("_prev_run"), F.col(group).alias("_g"), F.col(at).alias("_next_at"))
    joined = starts.join(nxt, (starts["_run"] + 1 == nxt["_prev_run"]) & (starts[group] == nxt["_g"]), "left")
    return joined.drop("_prev_run", "_g")


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods over which each product sold at one unit price.

    Lines at the same product, time and price are merged first; runs of equal
    price along each product's (time, price) order are then numbered with a
    range-partitioned scan, so a product with a huge history is spread over
    many tasks, and each period's end is the start of the next run.
    """
    clean = clean_transactions(spark, root).where(F.col("invoice_date").isNotNull() & F.col("stock_code").isNotNull())
    points = clean.groupBy("stock_code", "invoice_date", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    numbered = number_runs(points, ["stock_code"], ["invoice_date", "unit_price"], "unit_price")
    periods = numbered.groupBy("stock_code", "_run").agg(
        F.min("unit_price").alias("unit_price"),
        F.min("invoice_date").alias("valid_from"),
        F.sum("n").cast("bigint").alias("lines"),
    )
    linked = _next_start(periods, "stock_code", "valid_from")
    return linked.select("stock_code", "unit_price", "valid_from", F.col("_next_at").alias("valid_to"), "lines")


def customer_country_history(spark: SparkSession, root: str) -> DataFrame:
    """A versioned history (valid_from, valid_to) of each customer's country,
    starting from the stored dimension row as version 1 and opening a version
    at the first sale seen in each new country (sales walked by time, ties
    by country).  Versions are runs of equal country, numbered with a
    range-partitioned scan, so no customer becomes a single task."""
    df = _customer_lines(clean_transactions(spark, root)).where(F.col("country").isNotNull())
    sales = df.select(F.col("customer").alias("customer_id"), F.col("invoice_date").alias("at"), "country").distinct()
    sales = sales.withColumn("_src", F.lit(1))
    stored = tables.dim_customers(spark, root).select(
        "customer_id", F.col("created_at").alias("at"), "country", F.lit(0).alias("_src")
    )
    events = sales.unionByName(stored)
    numbered = number_runs(events, ["customer_id"], ["_src", "at", "country"], "country")
    starts = numbered.where(F.col("_start"))
    linked = _next_start(starts, "customer_id", "at")
    return linked.select(
        "customer_id",
        "country",
        F.col("at").alias("valid_from"),
        F.col("_next_at").alias("valid_to"),
        F.col("_next_at").isNull().alias("is_current"),
    )


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value per customer over stored facts plus clean lines that
    are not stored yet."""
    clean = _not_stored(spark, root, clean_transactions(spark, root)).where(F.col("customer").isNotNull())
    new = clean.select(F.col("customer").alias("customer_id"), "invoice_no", "invoice_date", "total_amount")
    stored = tables.fact_sales(spark, root).where(F.col("customer_id").isNotNull()).select(
        "customer_id", "invoice_no", "invoice_date", "total_amount"
    )
    per = new.unionByName(stored).groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("total_amount").cast(MONEY).alias("revenue"),
    )
    return per.withColumn("avg_invoice", (F.col("revenue") / F.col("invoices")).cast("double"))


def product_first_last_sale(spark: SparkSession, root: str) -> DataFrame:
    """First and last sale of every product, and stored products that never
    sold."""
    clean = clean_transactions(spark, root).where(F.col("invoice_date").isNotNull())
    sold = clean.groupBy("stock_code").agg(
        F.min("invoice_date").alias("first_sale"),
        F.max("invoice_date").alias("last_sale"),
        F.count(F.lit(1)).alias("lines"),
    )
    dim = tables.dim_products(spark, root).select("stock_code", F.lit(True).alias("in_dimension")).distinct()
    joined = sold.join(dim, null_safe_on(sold, dim, ["stock_code"]), "full")
    return joined.select(
        F.coalesce(sold["stock_code"], dim["stock_code"]).alias("stock_code"),
        F.coalesce(F.col("in_dimension"), F.lit(False)).alias("in_dimension"),
        "first_sale",
        "last_sale",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def top_customer_share(spark: SparkSession, root: str) -> DataFrame:
    """Each month's largest customer by revenue and its share of the month."""
    df = _customer_lines(clean_transactions(spark, root))
    per = df.groupBy(month_text("invoice_date").alias("month"), "customer").agg(
        F.sum("total_amount").cast(MONEY).alias("rev")
    )
    best = F.max(F.struct(F.col("rev"), (-F.col("customer")).alias("neg_customer")))
    monthly = per.groupBy("month").agg(F.sum("rev").cast(MONEY).alias("revenue"), best.alias("_b"))
    return monthly.select(
        "month",
        "revenue",
        (-F.col("_b.neg_customer")).alias("top_customer"),
        F.col("_b.rev").alias("top_revenue"),
        F.when(F.col("revenue") != 0, (F.col("_b.rev") / F.col("revenue")).cast("double")).alias("top_share"),
    )


def monthly_sales_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lines, units and revenue over stored facts plus clean lines
    not stored yet."""
    clean = _not_stored(spark, root, clean_transactions(spark, root).where(F.col("invoice_date").isNotNull()))
    new = clean.select("invoice_date", F.col("quantity").cast("bigint").alias("quantity"), "total_amount", F.lit(0).alias("_h"))
    stored = tables.fact_sales(spark, root).select(
        "invoice_date", F.col("quantity").cast("bigint").alias("quantity"), "total_amount", F.lit(1).alias("_h")
    )
    return new.unionByName(stored).groupBy(month_text("invoice_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        F.sum("_h").cast("bigint").alias("from_history"),
    )


def price_outliers(spark: SparkSession, root: str, k: float = 10.0) -> DataFrame:
    """Clean lines sold above k times or below 1/k of their product's median
    unit price.  The exact median keeps a count per distinct price, which
    stays small per product, and merges map-side.  The lines are read for the
    medians and again for the join, so they are cleaned once and written."""
    checkpoint_root(spark)
    clean = clean_transactions(spark, root).where(F.col("stock_code").isNotNull())
    clean = clean.select("invoice_no", "stock_code", "customer_id", "unit_price").checkpoint()
    medians = clean.groupBy("stock_code").agg(F.median("unit_price").alias("median_price"))
    joined = join_small(clean, medians, ["stock_code"])
    return joined.where(
        (F.col("unit_price") > F.lit(k) * F.col("median_price")) | (F.col("unit_price") < F.col("median_price") / F.lit(k))
    ).select("invoice_no", "stock_code", "customer_id", "unit_price", "median_price")


def price_vs_list_price(spark: SparkSession, root: str) -> DataFrame:
    """Actual selling prices against the stored list price per product."""
    clean = clean_transactions(spark, root).select("stock_code", "unit_price")
    dim = tables.dim_products(spark, root).select("stock_code", F.col("unit_price").alias("list_price"))
    joined = join_small(clean, dim, ["stock_code"])
    return joined.groupBy("stock_code", "list_price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("unit_price").alias("avg_price"),
        F.count_if(F.col("unit_price") < F.col("list_price")).alias("below_list"),
        F.count_if(F.col("unit_price") > F.col("list_price")).alias("above_list"),
    )


def invoice_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Raw invoices whose lines disagree on customer, country or sale time."""
    lines = current_lines(spark, root).where(F.col("invoice").isNotNull())
    per = lines.groupBy("invoice").agg(
        F.count_distinct(integer_part("customer_id", "bigint")).alias("customers"),
        F.count_distinct(normalize_country("country")).alias("countries"),
        F.count_distinct(parse_timestamp("invoice_date")).alias("dates"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per.where((F.col("customers") > 1) | (F.col("countries") > 1) | (F.col("dates") > 1))


def match_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Link each cancellation line to the sale it most likely reverses.

    A cancellation (invoice starting with C, negative quantity) is matched to
    the latest earlier sale line of the same customer and product (a sale at
    the same minute counts as earlier).  Sales and cancellations form one time
    line per (customer, product); the last sale seen is carried along it with
    a range-partitioned scan, so no pair of sales and cancellations is formed
    and a customer with a huge history is spread over many tasks.
    """
    lines = current_lines(spark, root)
    typed = lines.select(
        F.col("invoice").alias("invoice_no"),
        "stock_code",
        integer_part("customer_id", "bigint").alias("customer_id"),
        integer_part("quantity").alias("quantity"),
        parse_timestamp("invoice_date").alias("at"),
        round_price("price").alias("unit_price"),
    ).where(F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("at").isNotNull())
    is_cancel = is_cancellation("invoice_no") & (F.col("quantity") < 0)
    is_sale = ~is_cancellation("invoice_no") & (F.col("quantity") > 0) & is_valid_price("unit_price")
    events = typed.where(is_cancel | is_sale).distinct().withColumn("_cancel", is_cancellation("invoice_no"))
    events = events.withColumn("_sale", ~F.col("_cancel"))
    carried = carry_last(
        events, ["customer_id", "stock_code"], ["at", "_cancel", "invoice_no"], "_sale", ["invoice_no", "at"]
    )
    cancels = carried.where(F.col("_cancel"))
    return cancels.select(
        F.col("invoice_no").alias("cancel_invoice"),
        "stock_code",
        "customer_id",
        F.col("at").alias("cancelled_at"),
        (-F.col("quantity")).alias("cancelled_units"),
        (-line_total("quantity", "unit_price")).alias("refunded_value"),
        F.col("_last_invoice_no").alias("sale_invoice"),
        F.col("_last_at").alias("sold_at"),
        ((F.unix_micros(F.col("at").cast("timestamp")) - F.unix_micros(F.col("_last_at").cast("timestamp"))) / 3.6e9).alias(
            "hours_to_cancel"
        ),
    )


# --------------------------------------------------------- reference SQL

_CUSTOMER = "TRY_CAST(NULLIF(regexp_extract(trim(customer_id, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS BIGINT)"

REVENUE_BY_COUNTRY_SQL = "WITH " + CLEAN_LINES_SQL + """
SELECT country, count(*) AS lines, sum(total_amount) AS revenue FROM clean_lines GROUP BY country"""

DAILY_REVENUE_SQL = "WITH " + CLEAN_LINES_SQL + f"""
SELECT CAST(invoice_date AS DATE) AS sale_date, count(DISTINCT invoice_no) AS invoices, count(*) AS lines,
       sum(quantity) AS units, count(DISTINCT {_CUSTOMER}) AS customers, sum(total_amount) AS revenue
FROM clean_lines WHERE invoice_date IS NOT NULL GROUP BY 1"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = "WITH " + CLEAN_LINES_SQL + f"""
, c AS (SELECT *, {_CUSTOMER} AS customer FROM clean_lines)
SELECT strftime(invoice_date, '%Y-%m') AS month, country, count(*) AS lines, count(DISTINCT customer) AS customers,
       sum(total_amount) AS revenue
FROM c WHERE customer IS NOT NULL AND invoice_date IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2"""

TOP_PRODUCTS_BY_REVENUE_SQL = "WITH " + CLEAN_LINES_SQL + """
, p AS (SELECT stock_code, sum(total_amount) AS revenue, sum(quantity) AS units, count(*) AS lines
        FROM clean_lines WHERE stock_code IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code) AS INTEGER) AS rank, stock_code, revenue, units, lines
FROM p ORDER BY revenue DESC, stock_code LIMIT 10"""

CUSTOMER_RFM_SQL = "WITH " + CLEAN_LINES_SQL + f"""
, c AS (SELECT *, {_CUSTOMER} AS customer FROM clean_lines WHERE invoice_date IS NOT NULL),
k AS (SELECT * FROM c WHERE customer IS NOT NULL)
SELECT customer AS customer_id, max(invoice_date) AS last_purchase,
       CAST(date_diff('day', CAST(max(invoice_date) AS DATE), (SELECT CAST(max(invoice_date) AS DATE) FROM k)) AS INTEGER) AS recency_days,
       count(DISTINCT invoice_no) AS frequency, sum(total_amount) AS monetary
FROM k GROUP BY customer"""

RETURNS_BY_PRODUCT_SQL = "WITH " + CURRENT_LINES_SQL + """
, q AS (SELECT stock_code, invoice,
               TRY_CAST(NULLIF(regexp_extract(trim(quantity, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS q
        FROM current_lines),
p AS (SELECT stock_code,
             coalesce(sum(q) FILTER (WHERE q > 0 AND NOT starts_with(invoice, 'C')), 0) AS units_sold,
             -coalesce(sum(q) FILTER (WHERE q < 0), 0) AS units_returned
      FROM q WHERE q IS NOT NULL AND stock_code IS NOT NULL GROUP BY stock_code)
SELECT stock_code, units_sold, units_returned,
       CASE WHEN units_sold <> 0 THEN units_returned / units_sold END AS return_rate FROM p"""

CANCELLATION_RATE_BY_COUNTRY_SQL = "WITH " + CURRENT_LINES_SQL + """
SELECT upper(trim(country, ' ')) AS country, count(DISTINCT invoice) AS invoices,
       count(DISTINCT invoice) FILTER (WHERE starts_with(invoice, 'C')) AS cancelled,
       count(DISTINCT invoice) FILTER (WHERE starts_with(invoice, 'C')) / count(DISTINCT invoice) AS rate
FROM current_lines WHERE invoice IS NOT NULL AND country IS NOT NULL GROUP BY 1"""

INVOICE_TOTALS_SQL = "WITH " + CLEAN_LINES_SQL + """
SELECT invoice_no, customer_id, min(invoice_date) AS first_line_at, count(*) AS lines, sum(quantity) AS units,
       sum(total_amount) AS total
FROM clean_lines GROUP BY invoice_no, customer_id"""

HOURLY_SALES_PROFILE_SQL = "WITH " + CLEAN_LINES_SQL + """
SELECT CAST(isodow(invoice_date) AS INTEGER) AS weekday, CAST(hour(invoice_date) AS INTEGER) AS hour, count(*) AS lines,
       sum(total_amount) AS revenue
FROM clean_lines WHERE invoice_date IS NOT NULL GROUP BY 1, 2"""

GUEST_SHARE_BY_COUNTRY_SQL = "WITH " + TYPED_LINES_SQL + """
SELECT country, count(*) AS lines, count(*) FILTER (WHERE customer_id IS NULL) AS guest_lines,
       count(*) FILTER (WHERE customer_id IS NULL) / count(*) AS guest_share
FROM typed_lines
WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price) AND invoice_no IS NOT NULL
  AND NOT starts_with(invoice_no, 'C') AND country IS NOT NULL
GROUP BY country"""

COHORT_RETENTION_SQL = "WITH " + CLEAN_LINES_SQL + f"""
, c AS (SELECT DISTINCT {_CUSTOMER} AS customer, date_trunc('month', invoice_date) AS m
        FROM clean_lines WHERE invoice_date IS NOT NULL),
k AS (SELECT customer, m, min(m) OVER (PARTITION BY customer) AS cm FROM c WHERE customer IS NOT NULL),
g AS (SELECT cm, CAST(date_diff('month', cm, m) AS INTEGER) AS months_since, count(*) AS customers FROM k GROUP BY 1, 2)
SELECT strftime(cm, '%Y-%m') AS cohort, months_since, customers,
       max(customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cm) AS cohort_size,
       customers / max(customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cm) AS retention
FROM g"""

INVOICE_CONSISTENCY_SQL = "WITH " + CURRENT_LINES_SQL + f"""
, g AS (SELECT invoice, count(DISTINCT {_CUSTOMER}) AS customers, count(DISTINCT upper(trim(country, ' '))) AS countries,
               count(DISTINCT try_strptime(invoice_date, '%m/%d/%Y %H:%M')) AS dates, count(*) AS lines
        FROM current_lines WHERE invoice IS NOT NULL GROUP BY invoice)
SELECT * FROM g WHERE customers > 1 OR countries > 1 OR dates > 1"""

PRICE_VS_LIST_PRICE_SQL = "WITH " + CLEAN_LINES_SQL + """
SELECT c.stock_code, d.unit_price AS list_price, count(*) AS lines, avg(c.unit_price) AS avg_price,
       count(*) FILTER (WHERE c.unit_price < d.unit_price) AS below_list,
       count(*) FILTER (WHERE c.unit_price > d.unit_price) AS above_list
FROM clean_lines c JOIN dim_products d ON c.stock_code = d.stock_code GROUP BY 1, 2"""

PRICE_OUTLIERS_SQL = "WITH " + CLEAN_LINES_SQL + """
, m AS (SELECT stock_code, median(unit_price) AS median_price FROM clean_lines WHERE stock_code IS NOT NULL GROUP BY 1)
SELECT c.invoice_no, c.stock_code, c.customer_id, c.unit_price, m.median_price
FROM clean_lines c JOIN m ON c.stock_code = m.stock_code
WHERE c.unit_price > 10 * m.median_price OR c.unit_price < m.median_price / 10"""

_NOT_STORED_SQL = f"""
, keyed AS (SELECT *, {_CUSTOMER} AS customer FROM clean_lines),
new_lines AS (
  SELECT k.* FROM keyed k
  WHERE NOT EXISTS (SELECT 1 FROM fact_sales f
                    WHERE f.invoice_no IS NOT DISTINCT FROM k.invoice_no AND f.stock_code IS NOT DISTINCT FROM k.stock_code
                      AND f.customer_id IS NOT DISTINCT FROM k.customer))"""

CUSTOMER_LIFETIME_VALUE_SQL = "WITH " + CLEAN_LINES_SQL + _NOT_STORED_SQL + """
, u AS (SELECT customer AS customer_id, invoice_no, invoice_date, total_amount FROM new_lines WHERE customer IS NOT NULL
        UNION ALL
        SELECT customer_id, invoice_no, invoice_date, total_amount FROM fact_sales WHERE customer_id IS NOT NULL)
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       count(DISTINCT invoice_no) AS invoices, sum(total_amount) AS revenue,
       CAST(sum(total_amount) / count(DISTINCT invoice_no) AS DOUBLE) AS avg_invoice
FROM u GROUP BY customer_id"""

MONTHLY_SALES_WITH_HISTORY_SQL = "WITH " + CLEAN_LINES_SQL + _NOT_STORED_SQL + """
, u AS (SELECT invoice_date, quantity, total_amount, 0 AS h FROM new_lines WHERE invoice_date IS NOT NULL
        UNION ALL SELECT invoice_date, quantity, total_amount, 1 FROM fact_sales)
SELECT strftime(invoice_date, '%Y-%m') AS month, count(*) AS lines, sum(quantity) AS units, sum(total_amount) AS revenue,
       sum(h) AS from_history
FROM u GROUP BY 1"""

NEW_VS_RETURNING_CUSTOMERS_SQL = "WITH " + CLEAN_LINES_SQL + f"""
, c AS (SELECT {_CUSTOMER} AS customer, invoice_date FROM clean_lines WHERE invoice_date IS NOT NULL),
k AS (SELECT * FROM c WHERE customer IS NOT NULL),
f AS (SELECT customer, min(invoice_date) AS fp FROM (
        SELECT customer, invoice_date FROM k UNION ALL
        SELECT customer_id, invoice_date FROM fact_sales WHERE customer_id IS NOT NULL) GROUP BY customer),
m AS (SELECT DISTINCT customer, strftime(invoice_date, '%Y-%m') AS month FROM k)
SELECT month, count(*) AS customers, count(*) FILTER (WHERE strftime(fp, '%Y-%m') = month) AS new_customers,
       count(*) - count(*) FILTER (WHERE strftime(fp, '%Y-%m') = month) AS returning_customers
FROM m JOIN f USING (customer) GROUP BY month"""

PRODUCT_FIRST_LAST_SALE_SQL = "WITH " + CLEAN_LINES_SQL + """
, s AS (SELECT stock_code, min(invoice_date) AS first_sale, max(invoice_date) AS last_sale, count(*) AS lines
        FROM clean_lines WHERE invoice_date IS NOT NULL GROUP BY stock_code),
d AS (SELECT DISTINCT stock_code FROM dim_products)
SELECT coalesce(s.stock_code, d.stock_code) AS stock_code, d.stock_code IS NOT NULL AS in_dimension,
       s.first_sale, s.last_sale, coalesce(s.lines, 0) AS lines
FROM s FULL OUTER JOIN d ON s.stock_code IS NOT DISTINCT FROM d.stock_code"""

TOP_CUSTOMER_SHARE_SQL = "WITH " + CLEAN_LINES_SQL + f"""
, c AS (SELECT {_CUSTOMER} AS customer, strftime(invoice_date, '%Y-%m') AS month, total_amount
        FROM clean_lines WHERE invoice_date IS NOT NULL),
p AS (SELECT month, customer, sum(total_amount) AS rev FROM c WHERE customer IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY rev DESC, customer) AS rn,
             sum(rev) OVER (PARTITION BY month) AS revenue FROM p)
SELECT month, revenue, customer AS top_customer, rev AS top_revenue,
       CASE WHEN revenue <> 0 THEN CAST(rev AS DOUBLE) / CAST(revenue AS DOUBLE) END AS top_share
FROM r WHERE rn = 1"""

PRODUCT_PRICE_HISTORY_SQL = "WITH " + CLEAN_LINES_SQL + """
, c AS (SELECT stock_code, invoice_date, unit_price FROM clean_lines WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(unit_price) OVER w IS NULL OR lag(unit_price) OVER w <> unit_price THEN 1 ELSE 0 END AS st
      FROM c WINDOW w AS (PARTITION BY stock_code ORDER BY invoice_date, unit_price)),
r AS (SELECT *, sum(st) OVER (PARTITION BY stock_code ORDER BY invoice_date, unit_price
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s),
p AS (SELECT stock_code, run, min(unit_price) AS unit_price, min(invoice_date) AS valid_from, count(*) AS lines
      FROM r GROUP BY 1, 2)
SELECT stock_code, unit_price, valid_from, lead(valid_from) OVER (PARTITION BY stock_code ORDER BY run) AS valid_to, lines
FROM p"""

CUSTOMER_COUNTRY_HISTORY_SQL = "WITH " + CLEAN_LINES_SQL + f"""
, e AS (SELECT DISTINCT {_CUSTOMER} AS customer_id, invoice_date AS ts, country, 1 AS src
        FROM clean_lines WHERE invoice_date IS NOT NULL AND country IS NOT NULL
          AND {_CUSTOMER} IS NOT NULL
        UNION ALL SELECT customer_id, created_at, country, 0 FROM dim_customers),
s AS (SELECT *, lag(country) OVER (PARTITION BY customer_id ORDER BY src, ts, country) AS prev FROM e),
v AS (SELECT * FROM s WHERE prev IS NULL OR prev <> country)
SELECT customer_id, country, ts AS valid_from,
       lead(ts) OVER (PARTITION BY customer_id ORDER BY src, ts, country) AS valid_to,
       lead(ts) OVER (PARTITION BY customer_id ORDER BY src, ts, country) IS NULL AS is_current
FROM v"""
