"""Run numbering when one group dominates and spans many partitions."""

import datetime as dt
import random

from tillhouse.operators.joins import fits_broadcast


def test_cancellations_match_a_window_over_each_customer_product(spark):
    from oracle import data_dir
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    from tillhouse.functions import integer_part, is_valid_price, parse_timestamp, round_price
    from tillhouse.plans import cleaning, sales

    root = data_dir("0.01")
    got = sales.match_cancellations(spark, root)
    typed = cleaning.current_lines(spark, root).select(
        F.col("invoice").alias("invoice_no"), "stock_code", integer_part("customer_id", "bigint").alias("customer_id"),
        integer_part("quantity").alias("quantity"), parse_timestamp("invoice_date").alias("at"),
        round_price("price").alias("unit_price"),
    ).where(F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("at").isNotNull())
    cancel = F.col("invoice_no").startswith("C") & (F.col("quantity") < 0)
    sale = ~F.col("invoice_no").startswith("C") & (F.col("quantity") > 0) & is_valid_price("unit_price")
    events = typed.where(cancel | sale).distinct().withColumn("_cancel", F.col("invoice_no").startswith("C"))
    w = Window.partitionBy("customer_id", "stock_code").orderBy("at", "_cancel", "invoice_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    last = F.last(F.when(~F.col("_cancel"), F.col("invoice_no")), ignorenulls=True).over(w)
    want = events.withColumn("sale_invoice", last).where("_cancel").select(
        F.col("invoice_no").alias("cancel_invoice"), "stock_code", "customer_id", F.col("at").alias("cancelled_at"),
        (-F.col("quantity")).alias("cancelled_units"), "sale_invoice",
    )
    mine = got.select("cancel_invoice", "stock_code", "customer_id", "cancelled_at", "cancelled_units", "sale_invoice")
    assert mine.count() == want.count() > 0
    assert mine.exceptAll(want).count() == 0


def test_broadcast_is_limited_by_rows_and_bytes(spark):
    table = spark.createDataFrame([(1, "x" * 1000), (2, None)], "id int, text string")
    assert fits_broadcast(table, 2, 1064)
    assert not fits_broadcast(table, 1) and not fits_broadcast(table, 2, 1063)
    assert fits_broadcast(table.limit(0), 0, 0)
