"""Reading the stored tables of a retail data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
the raw invoice lines as landed (``invoice_lines``), the typed register feed
(``pos_lines``), the star schema (``dim_customers``, ``dim_products``,
``fact_sales``), the batch-run log (``batch_runs``), lines added to invoices after
their export (``followup_lines``), the exporter's manifest (``export_manifest``) and
list prices over time (``list_prices``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import pin_utc

TABLES = [
    "invoice_lines", "pos_lines", "dim_customers", "dim_products", "fact_sales", "batch_runs",
    "followup_lines", "export_manifest", "list_prices",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of a data folder.  Scans are lazy; Catalyst prunes
    columns and pushes filters into the Parquet reader."""
    pin_utc(spark)
    return spark.read.parquet(table_path(root, name))


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoice_lines")


def pos_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pos_lines")


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_customers")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_products")


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_sales")


def batch_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "batch_runs")


def followup_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "followup_lines")


def export_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_manifest")


def list_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "list_prices")
