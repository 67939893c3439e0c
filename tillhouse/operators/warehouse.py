"""The star schema: customer and product dimensions and the sales fact.

A warehouse table is a Parquet dataset.  It may start from stored snapshots
(read-only Parquet written by earlier loads) and grows by appending new
Parquet files to its own folder; reading a table unions both, cast to the
table's declared schema.  Loads only append: stored rows never change.

The loaders compute the rows to append as DataFrames.  They pick one row per
new key with a ``min``/``max`` over a struct, which aggregates map-side, and
screen against stored keys with anti-joins whose small side is broadcast
only behind a size check.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.functions import ascending_nulls_last, integer_part, wall_time
from tillhouse.operators.joins import join_small, null_safe_on
from tillhouse.schema import STAR_SCHEMA
from tillhouse.session import checkpoint_root, path_exists, stored_rows


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Warehouse:
    """Parquet star schema under ``location``, optionally on top of stored
    snapshots (``seeds``: table name -> list of Parquet paths)."""

    spark: SparkSession
    location: str
    seeds: dict[str, list[str]] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"

    def create_star_tables(self) -> None:
        """Create the three tables if absent (an empty dataset with the
        declared schema), like CREATE TABLE IF NOT EXISTS."""
        for name, schema in STAR_SCHEMA.items():
            if not path_exists(self.spark, self.path(name)):
                self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        schema = STAR_SCHEMA[name]
        parts = [_conform(self.spark.read.parquet(p), schema) for p in self.seeds.get(name, [])]
        if path_exists(self.spark, self.path(name)):
            parts.append(_conform(self.spark.read.schema(schema).parquet(self.path(name)), schema))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows (already validated) to a table's folder."""
        _conform(rows, STAR_SCHEMA[name]).write.mode("append").option("compression", "snappy").parquet(self.path(name))


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None, partitions: int | None = None) -> None:
    """Append rows to a database table over JDBC, one connection per
    partition.  Validate first: a failed load can leave some partitions
    committed."""
    if partitions:
        rows = rows.repartition(partitions)
    rows.write.mode("append").jdbc(url, table, properties=properties or {})


def load_time(at: _dt.datetime | None = None) -> Column:
    """The load time as a zoneless timestamp (fixed when ``at`` is given)."""
    if at is not None:
        return wall_time(at)
    return F.current_timestamp().cast("timestamp_ntz")


def _latest_first(ts: Column) -> list[Column]:
    """Sort fields giving the latest timestamp first and nulls last."""
    return [ts.isNull(), -F.unix_micros(ts.cast("timestamp"))]


def pick_customer_country(lines: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group of lines (with the 32-bit ``customer_id``), the
    country of the latest line (nulls last, ties to the smallest country)."""
    order = F.struct(*_latest_first(F.col("invoice_date")), F.col("country").isNull(), F.col("country"))
    best = lines.groupBy(*by).agg(F.min(F.struct(order.alias("o"), F.col("country").alias("country"))).alias("_b"))
    return best.select(*by, F.col("_b.country").alias("country"))


def pick_product(lines: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group of lines, description and price of the latest line
    (nulls last, ties to the smallest price, then the smallest description),
    with the price as decimal(10,2) (null when it does not fit)."""
    order = F.struct(*_latest_first(F.col("invoice_date")), ascending_nulls_last("unit_price", "description"))
    best = lines.groupBy(*by).agg(
        F.min(F.struct(order.alias("o"), F.struct("description", "unit_price").alias("p"))).alias("_b")
    )
    return best.select(
        *by,
        F.col("_b.p.description").alias("description"),
        F.col("_b.p.unit_price").try_cast("decimal(10,2)").alias("unit_price"),
    )


def storable_product(max_code_length: int = 50) -> Column:
    """Whether the product dimension can hold a line's code and price."""
    return (F.length("stock_code") <= max_code_length) & F.col("unit_price").try_cast("decimal(10,2)").isNotNull()


def new_customers(clean: DataFrame, stored: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Customers of the clean lines not yet in the dimension.

    The id is the 32-bit integer part of the customer text; the country is
    that of the customer's latest line (nulls last, ties to the smallest
    country).  Customers whose chosen country is null cannot be stored and
    are left out.
    """
    lines = clean.select(
        integer_part("customer_id", "int").alias("customer_id"), "invoice_date", "country"
    ).where(F.col("customer_id").isNotNull())
    picked = pick_customer_country(lines, ["customer_id"]).where(F.col("country").isNotNull())
    keys = stored.select(F.col("customer_id").cast("int").alias("customer_id"))
    fresh = join_small(picked, keys, ["customer_id"], "left_anti")
    return fresh.select("customer_id", "country", load_time(at).alias("created_at"))


def new_products(clean: DataFrame, stored: DataFrame, max_code_length: int = 50) -> DataFrame:
    """Products of the clean lines not yet in the dimension, described by
    their latest line (nulls last, ties to the smallest price, then the
    smallest description).  Lines whose code is too long for the key column, or
    whose price is too large for decimal(10,2), are left for the bounds report."""
    lines = clean.select("stock_code", "invoice_date", "unit_price", "description").where(storable_product(max_code_length))
    picked = pick_product(lines, ["stock_code"])
    keys = stored.select("stock_code")
    return join_small(picked, keys, ["stock_code"], "left_anti")


def fact_candidates(clean: DataFrame) -> DataFrame:
    """Clean lines that can become facts: a sale time and a 32-bit integer
    customer id, mapped to the fact columns."""
    return clean.select(
        "invoice_no",
        "stock_code",
        integer_part("customer_id", "int").alias("customer_id"),
        F.col("customer_id").alias("_customer_text"),
        F.col("quantity").cast("int").alias("quantity"),
        "invoice_date",
        "total_amount",
    ).where(F.col("invoice_date").isNotNull() & F.col("customer_id").isNotNull())


def not_in_facts(candidates: DataFrame, facts: DataFrame) -> DataFrame:
    """Candidates whose (invoice_no, stock_code, customer_id) is not stored,
    nulls matching.  A shuffle anti-join on the key: both sides grow with
    the data and the key has no hot value."""
    stored = facts.select(
        F.col("invoice_no").alias("_fi"), F.col("stock_code").alias("_fs"), F.col("customer_id").cast("int").alias("_fc")
    )
    cond = null_safe_on(candidates, stored, ["invoice_no", "stock_code", "customer_id"], ["_fi", "_fs", "_fc"])
    return candidates.join(stored, cond, "left_anti")


def assign_ids(
    rows: DataFrame,
    start_after: int,
    order_cols: str | list[str] = "invoice_date",
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Give each row a distinct id above ``start_after`` that increases with
    ``order_cols``.

    A global row number would move every row to one task.  Instead the rows are
    sorted by range over all tasks, and each task's rows are numbered after those
    of the tasks before it.  Ranges take the ``tiebreak`` columns into account, so
    a busy sale minute is split too.  Places are written to the checkpoint folder:
    a retried task gives the same ids.
    """
    spark = rows.sparkSession
    order = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    by = [F.col(c).asc_nulls_first() for c in [*order, *(tiebreak or [])]]
    # The lower 33 bits of this number are a row's place in its task, those above are the task.
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
    placed = stored_rows(placed.withColumn("_task", F.shiftright("_at", 33)))
    starts, before = [], int(start_after)
    for task, size in sorted(tuple(r) for r in placed.groupBy("_task").count().collect()):
        starts.append((task, before))
        before += size
    joined = placed.join(F.broadcast(spark.createDataFrame(starts, "_task long, _start long")), "_task")
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return joined.withColumn("transaction_id", F.col("_start") + place + 1).drop("_at", "_task", "_start")


def new_facts(
    clean: DataFrame,
    facts: DataFrame,
    start_after: int,
    at: _dt.datetime | None = None,
) -> DataFrame:
    """Fact rows to append: candidates not yet stored, with new ids above
    ``start_after`` increasing with invoice_date, and the load time.  The
    candidates are materialised once, since numbering reads them twice."""
    checkpoint_root(clean.sparkSession)
    fresh = not_in_facts(fact_candidates(clean), facts).checkpoint()
    ided = assign_ids(fresh, start_after, "invoice_date", ["invoice_no", "stock_code", "customer_id", "_customer_text"])
    return ided.select(
        "transaction_id",
        "invoice_no",
        "stock_code",
        "customer_id",
        "quantity",
        "invoice_date",
        F.col("total_amount").cast("decimal(12,2)").alias("total_amount"),
        load_time(at).alias("created_at"),
    )


def max_id(facts: DataFrame) -> int:
    """The largest stored transaction id (0 for an empty table)."""
    row = facts.agg(F.max("transaction_id")).first()
    return int(row[0]) if row and row[0] is not None else 0
