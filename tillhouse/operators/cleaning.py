"""Cleaning steps: table-to-table functions composed into one lazy plan.

Every step is a plain ``DataFrame -> DataFrame`` function, the library's only
extension point: any such callable can join a :func:`step_pipeline`.  The
standard recipe (:func:`clean_lines`) casts, standardises, filters and then
deduplicates, so an invalid line never displaces a valid one, and it costs a
single shuffle (the deduplication).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import (
    ascending_nulls_last,
    integer_part,
    is_cancellation,
    is_valid_price,
    line_total,
    normalize_country,
    parse_timestamp,
    round_price,
    trim_text,
)
from tillhouse.operators.joins import join_small
from tillhouse.schema import (
    BUSINESS_KEY,
    CLEAN_COLUMNS,
    EXPORT_DATE_FORMAT,
    FEED_DATE_FORMAT,
    FEED_TO_CANONICAL,
    RAW_TO_CANONICAL,
    SURVIVOR_ORDER,
)

Step = Callable[[DataFrame], DataFrame]


# ---------------------------------------------------------------- composition


def step_pipeline(steps: Iterable[Step]) -> Step:
    """Apply ``steps`` in order.  The result is one lazy plan, which Catalyst
    optimises as a whole; an empty list is the identity."""
    steps = list(steps)

    def run(df: DataFrame) -> DataFrame:
        for step in steps:
            df = df.transform(step)
        return df

    return run


def custom_step(df: DataFrame, step: Step) -> DataFrame:
    """Apply a user-supplied table-to-table step."""
    out = df.transform(step)
    if not isinstance(out, DataFrame):
        raise TypeError("a step must return a DataFrame")
    return out


# ---------------------------------------------------------- landing selection


def current_rows(lines: DataFrame, file_cols: list[str] | None = None, landed_col: str = "landed_at") -> DataFrame:
    """Rows of the latest landing of each file.

    A re-landed file replaces its earlier copy.  The latest landing time per
    file is a small table (one row per file), computed with a partial
    aggregation and joined back broadcast when its size allows, so the lines
    themselves are not shuffled and a very large file does not become one task.
    """
    file_cols = file_cols or ["dt", "source_file"]
    latest = lines.groupBy(*file_cols).agg(F.max(landed_col).alias(landed_col))
    return join_small(lines, latest, [*file_cols, landed_col], "left_semi")


# ----------------------------------------------------------------- vocabulary


def conform_columns(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename a source vocabulary to the canonical warehouse names.

    Matching is exact and case-sensitive; values and types are unchanged.
    Raises when two input columns would end up with the same name.
    """
    mapping = dict(FEED_TO_CANONICAL if mapping is None else mapping)
    present = {src: dst for src, dst in mapping.items() if src in df.columns}
    final = [present.get(c, c) for c in df.columns]
    clashes = sorted({n for n in final if final.count(n) > 1})
    if clashes:
        raise ValueError(f"columns {clashes} would appear more than once after renaming")
    return df.withColumnsRenamed(present) if present else df


def raw_to_canonical(df: DataFrame) -> DataFrame:
    """Raw zone names (``invoice``, ``price``) to canonical names."""
    return conform_columns(df, RAW_TO_CANONICAL)


# ---------------------------------------------------------------- type casts


def cast_types(df: DataFrame, date_format: str = EXPORT_DATE_FORMAT) -> DataFrame:
    """Parse the date, take the integer part of the quantity and round the
    price; text that does not parse becomes null."""
    return df.withColumns(
        {
            "invoice_date": parse_timestamp("invoice_date", date_format),
            "quantity": integer_part("quantity"),
            "unit_price": round_price("unit_price"),
        }
    )


def standardize(df: DataFrame) -> DataFrame:
    """Upper-case trimmed countries and trimmed descriptions."""
    return df.withColumns(
        {
            "country": normalize_country("country"),
            "description": trim_text("description"),
        }
    )


# ------------------------------------------------------------------- filters
# A predicate that evaluates to null removes the row, so each filter also
# removes nulls in its column.


def filter_quantity(df: DataFrame) -> DataFrame:
    """Keep sales: quantity above zero (returns and zeros go)."""
    return df.where(F.col("quantity") > 0)


def filter_price(df: DataFrame) -> DataFrame:
    """Keep finite prices above zero after rounding (0.004 goes, 0.005 stays)."""
    return df.where(is_valid_price("unit_price"))


def filter_known_customer(df: DataFrame) -> DataFrame:
    """Drop guest checkouts."""
    return df.where(F.col("customer_id").isNotNull())


def filter_not_cancelled(df: DataFrame) -> DataFrame:
    """Drop cancellations (invoice starting with upper-case C) and lines
    without an invoice."""
    return df.where(~is_cancellation("invoice_no"))


def drop_null_critical(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any critical column."""
    return df.dropna(subset=cols or ["invoice_no", "customer_id"])


def keep_valid_rows(df: DataFrame) -> DataFrame:
    return step_pipeline([filter_quantity, filter_price, filter_known_customer, filter_not_cancelled])(df)


# ------------------------------------------------------------- deduplication


def deduplicate(
    df: DataFrame,
    keys: list[str] | None = None,
    order: list[str] | None = None,
) -> DataFrame:
    """One row per key (nulls match): the first by ``order``, ascending with
    nulls last; remaining ties go to the smallest other values.

    Written as ``min`` over a struct of (order, payload) per key, so the
    map side already keeps one row per key and partition: a key repeated
    millions of times shuffles a handful of rows.
    """
    keys = keys or BUSINESS_KEY
    order = order or SURVIVOR_ORDER
    payload = [c for c in df.columns if c not in keys and c not in order]
    fields = [ascending_nulls_last(*order).alias("o"), *([F.struct(*payload).alias("p")] if payload else [])]
    # The order holds the values of its columns already; they are not sent twice.
    place = {c: F.col(f"_best.o.v{order.index(c)}" if c in order else f"_best.p.{c}").alias(c) for c in df.columns if c not in keys}
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*[place.get(c, F.col(c)) for c in df.columns])


def with_total(df: DataFrame) -> DataFrame:
    """Add ``total_amount`` = quantity x unit price as decimal(12,2)."""
    return df.withColumn("total_amount", line_total("quantity", "unit_price"))


# ------------------------------------------------------------------- recipes


def clean_lines(raw: DataFrame, date_format: str = EXPORT_DATE_FORMAT, per_date: bool = False) -> DataFrame:
    """The standard cleaning recipe over raw lines in canonical names.

    Cast, standardise, filter, deduplicate on the business key, then add the
    line total.  With ``per_date`` the deduplication runs within each batch
    date, as when one date is cleaned on its own.
    """
    keys = [*BUSINESS_KEY, "dt"] if per_date else BUSINESS_KEY
    cols = [c for c in CLEAN_COLUMNS if c != "total_amount"]
    steps = [
        lambda df: df.select(*cols),
        lambda df: cast_types(df, date_format),
        standardize,
        keep_valid_rows,
        lambda df: deduplicate(df, keys),
        with_total,
        lambda df: df.select(*CLEAN_COLUMNS),
    ]
    return step_pipeline(steps)(raw)


def clean_feed(feed: DataFrame) -> DataFrame:
    """Cleaning recipe for the typed register feed.

    Rows missing an invoice or a customer go, quantity and price must be
    positive (price finite, after half-up rounding to two places); repeats and
    cancellations stay.  Dates are ``yyyy-MM-dd HH:mm:ss``.
    """
    df = conform_columns(feed)
    df = drop_null_critical(df, ["invoice_no", "customer_id"])
    df = df.withColumns(
        {
            "unit_price": F.round(F.col("unit_price").try_cast("double"), 2),
            "invoice_date": parse_timestamp("invoice_date", FEED_DATE_FORMAT),
        }
    )
    df = df.where((F.col("quantity") > 0) & is_valid_price("unit_price"))
    return df.select(
        "invoice_no",
        "stock_code",
        F.col("quantity").try_cast("int").alias("quantity"),
        "invoice_date",
        F.col("unit_price").try_cast("decimal(10,2)").alias("unit_price"),
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        line_total("quantity", "unit_price").alias("total_amount"),
    )


def customer_number(c: str = "customer_id", type_name: str = "bigint"):
    """Integer customer id of raw customer text (``20904.0`` gives 20904)."""
    return integer_part(c, type_name)
