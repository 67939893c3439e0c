"""Column vocabularies, formats and warehouse table definitions.

Three vocabularies describe the same invoice line: the landed CSV export,
the typed register feed, and the warehouse.  Everything inside the library
uses the canonical (warehouse) names; the mappings below translate at the
boundary.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one landed CSV line, in file order (raw zone names).
RAW_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]

# Header line written to and expected in landed export files.
CSV_HEADER = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}

# Raw zone partition columns: the batch date given at landing, the file name.
BATCH_COLUMNS = ["dt", "source_file"]

# Raw zone name -> canonical name.
RAW_TO_CANONICAL = {
    "invoice": "invoice_no",
    "stock_code": "stock_code",
    "description": "description",
    "quantity": "quantity",
    "invoice_date": "invoice_date",
    "price": "unit_price",
    "customer_id": "customer_id",
    "country": "country",
}

# CSV header name -> canonical name.
EXPORT_TO_CANONICAL = {
    "Invoice": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "unit_price",
    "Customer ID": "customer_id",
    "Country": "country",
}

# Register feed (and quality check) name -> canonical name.
FEED_TO_CANONICAL = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "TotalAmount": "total_amount",
}

# Columns the pre-load quality gate requires, and those it checks for nulls.
REQUIRED_FEED_COLUMNS = ["InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID"]
NOT_NULL_FEED_COLUMNS = ["InvoiceNo", "CustomerID"]

# Date formats: landed exports and the typed feed.
EXPORT_DATE_FORMAT = "M/d/yyyy H:mm"
FEED_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Text encoding of landed export files.
EXPORT_ENCODING = "ISO-8859-1"

# Business key of an invoice line.
BUSINESS_KEY = ["invoice_no", "stock_code", "customer_id"]

# Order that picks the surviving line among lines sharing a business key.
SURVIVOR_ORDER = ["invoice_date", "quantity", "unit_price", "description", "country", "dt"]

# Clean line layout.
CLEAN_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "total_amount",
    "dt",
]
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("dt", T.StringType()),
    ]
)

# Batch stages in run order.
STAGES = ["land", "clean", "check", "load"]

DIM_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.IntegerType(), False),
        T.StructField("country", T.StringType(), False),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

DIM_PRODUCTS = T.StructType(
    [
        T.StructField("stock_code", T.StringType(), False),
        T.StructField("description", T.StringType(), True),
        T.StructField("unit_price", T.DecimalType(10, 2), False),
    ]
)

FACT_SALES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("invoice_no", T.StringType(), False),
        T.StructField("stock_code", T.StringType(), True),
        T.StructField("customer_id", T.IntegerType(), True),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("invoice_date", T.TimestampNTZType(), False),
        T.StructField("total_amount", T.DecimalType(12, 2), False),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

STAR_SCHEMA = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_sales": FACT_SALES,
}

# Primary keys of the star tables.
PRIMARY_KEYS = {
    "dim_customers": "customer_id",
    "dim_products": "stock_code",
    "fact_sales": "transaction_id",
}

# Foreign keys of the fact table: column -> (dimension, key).
FOREIGN_KEYS = {
    "stock_code": ("dim_products", "stock_code"),
    "customer_id": ("dim_customers", "customer_id"),
}

# Warehouse column bounds: VARCHAR lengths and NUMERIC precisions.
VARCHAR_LIMITS = {
    ("fact_sales", "invoice_no"): 50,
    ("fact_sales", "stock_code"): 50,
    ("dim_products", "stock_code"): 50,
    ("dim_customers", "country"): 100,
}

# Not-null warehouse columns filled from clean lines: (table, column).
NOT_NULL_COLUMNS = [
    ("fact_sales", "invoice_no"),
    ("fact_sales", "quantity"),
    ("fact_sales", "invoice_date"),
    ("fact_sales", "total_amount"),
    ("dim_customers", "country"),
    ("dim_products", "unit_price"),
]
