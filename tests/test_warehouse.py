"""Loading the star schema: idempotence, ids, ordering and the checks."""

import datetime as dt
import decimal
import time

import pytest
from tillhouse.operators.warehouse import load_time

FEED_SCHEMA = "InvoiceNo string, StockCode string, Quantity bigint, InvoiceDate string, UnitPrice double, CustomerID bigint"
FEED_ROWS = [
    ("9001", "KX10", 7, "2026-02-11 16:05:00", 1.15, 41),
    ("9002", "KX11", -3, "2026-02-11 16:20:00", 4.80, 42),
    (None, "KX12", 5, "2026-02-12 09:00:00", 0.95, 43),
    ("9003", "KX13", 1, "2026-02-12 09:45:00", 0.00, 44),
]


LANDED = ", ".join(
    f"{c} string"
    for c in ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country", "dt", "source_file"]
) + ", landed_at timestamp_ntz"
AT = dt.datetime(2026, 3, 2, 2, 0)


def test_load_time_does_not_depend_on_the_local_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert spark.range(1).select(load_time(AT).cast("string")).first()[0] == "2026-03-02 02:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()
