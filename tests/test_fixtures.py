"""Hand-built inputs: the register-feed case and an edge-case export file."""

import datetime as dt
import decimal

from tillhouse.operators.cleaning import clean_feed, conform_columns, step_pipeline
from tillhouse.schema import RAW_COLUMNS

FEED_SCHEMA = "InvoiceNo string, StockCode string, Quantity bigint, InvoiceDate string, UnitPrice double, CustomerID bigint"

# Edge cases of an export file: repeats, a rescan, cancellations in both
# cases, a missing invoice, a guest, float-like text, a quoted comma, sub-cent,
# negative, zero and junk values, an ISO date and a NaN price.
EDGE_CSV = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1001,A1, blue mug ,4,3/7/2011 9:05,1.25,501, france
1001,A1, blue mug ,4,3/7/2011 9:05,1.25,501, france
1001,A1,blue mug,9,3/7/2011 9:05,1.25,501,France
C1002,A1,blue mug,-4,3/8/2011 10:00,1.25,501,France
C1003,A2,tea tin,2,3/8/2011 10:05,3.00,502,Spain
c1004,A2,tea tin,2,3/8/2011 10:10,3.00,502,Spain
,A2,tea tin,1,3/8/2011 10:15,3.00,502,Spain
1005,A2,tea tin,1,3/8/2011 10:20,3.00,,Spain
1006,A3,café tray,6.9,3/9/2011 11:00,1.005,503.0,Réunion
1007,A4,"7"" frame, red",1,3/9/2011 11:05,8.50,504,Italy
1008,A5,sticker,1,3/9/2011 11:10,0.004,504,Italy
1009,A5,sticker,1,3/9/2011 11:15,-2.00,504,Italy
1010,A5,sticker,0,3/9/2011 11:20,0.50,504,Italy
1011,A5,sticker,bad,3/9/2011 11:25,0.50,504,Italy
1012,A5,sticker,3,2011-03-09 11:30:00,0.50,504,Italy
1013,A5,sticker,1,3/9/2011 11:35,NaN,504,Italy
"""


def test_feed_case_keeps_one_row_with_exact_total(spark):
    rows = [
        ("9001", "KX10", 7, "2026-02-11 16:05:00", 1.15, 41),
        ("9002", "KX11", -3, "2026-02-11 16:20:00", 4.80, 42),
        (None, "KX12", 5, "2026-02-12 09:00:00", 0.95, 43),
        ("9003", "KX13", 1, "2026-02-12 09:45:00", 0.00, 44),
    ]
    out = clean_feed(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    assert len(out) == 1
    assert out[0]["invoice_no"] == "9001"
    assert out[0]["total_amount"] == decimal.Decimal("8.05")
    assert out[0]["invoice_date"] == dt.datetime(2026, 2, 11, 16, 5)


def test_feed_price_noise_rounds_half_up(spark):
    rows = [("1", "A", 1, "2026-01-01 00:00:00", 2.5500000000000003, 1), ("2", "A", 1, None, 1.005, 1),
            ("3", "A", 1, "junk", float("nan"), 1), ("4", "A", 1, None, float("inf"), 1)]
    out = {r["invoice_no"]: r for r in clean_feed(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert set(out) == {"1", "2"}
    assert out["1"]["unit_price"] == decimal.Decimal("2.55")
    assert out["2"]["unit_price"] == decimal.Decimal("1.01")


def test_conform_rejects_clashing_names(spark):
    df = spark.createDataFrame([("x", "y")], "InvoiceNo string, invoice_no string")
    try:
        conform_columns(df)
    except ValueError:
        return
    raise AssertionError("expected a clash")


def test_empty_step_list_is_identity(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert step_pipeline([])(df) is df


def test_type_inference_with_missing_tokens(spark):
    from tillhouse.plans.profiling import infer_types

    rows = [("1", "1.5", "3/1/2026 9:00", "x"), ("NA", "2", "3/2/2026 10:30", "y"), (" 3", "n/a", None, "z"), (None, "4.25", "3/3/2026 1:05", "NA")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    got = {r["column_name"]: r for r in infer_types(df, ["a", "b", "c", "d"]).collect()}
    assert got["a"]["inferred_type"] == "bigint" and got["a"]["missing"] == 2
    assert got["b"]["inferred_type"] == "double" and got["b"]["missing"] == 1
    assert got["c"]["inferred_type"] == "timestamp" and got["c"]["missing"] == 1
    assert got["d"]["inferred_type"] == "string" and got["d"]["present"] == 3


def test_profile_tells_rows_apart_without_holding_their_texts(spark):
    from tillhouse.plans.profiling import profile_lines
    from tillhouse.schema import RAW_COLUMNS

    row = dict.fromkeys(RAW_COLUMNS, "1") | {"country": "UK"}
    rows = [row, row, row | {"invoice": None}, row | {"invoice": ""}, row | {"invoice": "-"}, row | {"invoice": None},
            row | {"invoice": "11", "stock_code": ""}, row | {"invoice": "", "stock_code": "11"}, row | {"country": None}]
    lines = spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    profile = profile_lines(lines)
    got = profile.first()
    assert (got["total_rows"], got["duplicate_rows"], got["distinct_countries"]) == (9, 2, 1)
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert not any("description#" in line for line in plan.splitlines() if "Aggregate" in line)
