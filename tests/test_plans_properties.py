"""Plan shape of the cleaning job, and properties of deduplication."""

from oracle import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import clean_lines, deduplicate
from tillhouse.plans import cleaning


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_shuffles_once_for_dedup_and_stays_in_jvm(spark):
    df = cleaning.clean_transactions(spark, data_dir("0.01"))
    plan = _plan(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    keys = [line for line in exchanges if "invoice" in line]
    assert len(keys) == 1, plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert all("landed_at" in line for line in scan)
    assert any("ReadSchema: struct<dt:string,source_file:string,landed_at:timestamp_ntz>" in line for line in scan)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


INVOICES = st.sampled_from(["1", "2", "C3", None])
CODES = st.sampled_from(["A", "B", None])
CUSTOMERS = st.sampled_from(["7", "7.0", "8", None])
QTY = st.sampled_from(["1", "2", "0", "-1", "bad", None, " 3"])
PRICE = st.sampled_from(["1.00", "0.004", "2.5", "NaN", None, "1.005"])
DATES = st.sampled_from(["1/1/2026 9:05", "1/2/2026 10:00", "2026-01-01 09:00:00", None])
TEXT = st.sampled_from([" mug", "mug", None, ""])
LINE = st.tuples(INVOICES, CODES, TEXT, QTY, DATES, PRICE, CUSTOMERS, TEXT, st.sampled_from(["2026-01-02", "2026-01-03"]))
SCHEMA = ", ".join(f"{c} string" for c in ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                                           "unit_price", "customer_id", "country", "dt"])


@settings(max_examples=15, deadline=None)
@given(st.lists(LINE, min_size=0, max_size=40), st.randoms(use_true_random=False))
def test_dedup_unique_idempotent_and_order_free(spark, lines, rnd):
    df = spark.createDataFrame(lines, SCHEMA)
    clean = clean_lines(df)
    got = _sorted(clean.collect())
    keys = [(r[0], r[1], r[6]) for r in got]
    assert len(keys) == len(set(keys))
    again = deduplicate(clean)
    assert _sorted(again.collect()) == got
    shuffled = list(lines)
    rnd.shuffle(shuffled)
    other = clean_lines(spark.createDataFrame(shuffled, SCHEMA).repartition(3))
    assert _sorted(other.collect()) == got
