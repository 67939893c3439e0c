"""Reports compared with reference SQL run by DuckDB over the same tables."""

import pytest
from oracle import data_dir
from oracle import assert_same

from tillhouse.plans import profiling, sales

CASES = {
    "raw_profile": (profiling.raw_profile, profiling.RAW_PROFILE_SQL),
    "column_null_report": (profiling.column_null_report, profiling.COLUMN_NULL_REPORT_SQL),
    "duplicate_rows_by_file": (profiling.duplicate_rows_by_file, profiling.DUPLICATE_ROWS_BY_FILE_SQL),
    "late_rows_report": (profiling.late_rows_report, profiling.LATE_ROWS_REPORT_SQL),
    "profile_by_batch_date": (profiling.profile_by_batch_date, profiling.PROFILE_BY_BATCH_DATE_SQL),
    "pos_feed_profile": (profiling.pos_feed_profile, profiling.POS_FEED_PROFILE_SQL),
    "revenue_by_country": (sales.revenue_by_country, sales.REVENUE_BY_COUNTRY_SQL),
    "daily_revenue": (sales.daily_revenue, sales.DAILY_REVENUE_SQL),
    "monthly_revenue_by_country": (sales.monthly_revenue_by_country, sales.MONTHLY_REVENUE_BY_COUNTRY_SQL),
    "top_products_by_revenue": (sales.top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    "customer_rfm": (sales.customer_rfm, sales.CUSTOMER_RFM_SQL),
    "returns_by_product": (sales.returns_by_product, sales.RETURNS_BY_PRODUCT_SQL),
    "cancellation_rate_by_country": (sales.cancellation_rate_by_country, sales.CANCELLATION_RATE_BY_COUNTRY_SQL),
    "invoice_totals": (sales.invoice_totals, sales.INVOICE_TOTALS_SQL),
    "hourly_sales_profile": (sales.hourly_sales_profile, sales.HOURLY_SALES_PROFILE_SQL),
    "guest_share_by_country": (sales.guest_share_by_country, sales.GUEST_SHARE_BY_COUNTRY_SQL),
    "cohort_retention": (sales.cohort_retention, sales.COHORT_RETENTION_SQL),
    "invoice_consistency": (sales.invoice_consistency, sales.INVOICE_CONSISTENCY_SQL),
    "price_vs_list_price": (sales.price_vs_list_price, sales.PRICE_VS_LIST_PRICE_SQL),
    "price_outliers": (sales.price_outliers, sales.PRICE_OUTLIERS_SQL),
    "customer_lifetime_value": (sales.customer_lifetime_value, sales.CUSTOMER_LIFETIME_VALUE_SQL),
    "monthly_sales_with_history": (sales.monthly_sales_with_history, sales.MONTHLY_SALES_WITH_HISTORY_SQL),
    "new_vs_returning_customers": (sales.new_vs_returning_customers, sales.NEW_VS_RETURNING_CUSTOMERS_SQL),
    "product_first_last_sale": (sales.product_first_last_sale, sales.PRODUCT_FIRST_LAST_SALE_SQL),
    "top_customer_share": (sales.top_customer_share, sales.TOP_CUSTOMER_SHARE_SQL),
    "product_price_history": (sales.product_price_history, sales.PRODUCT_PRICE_HISTORY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, folder):
    fn, sql = CASES[name]
    root = data_dir(folder)
    assert_same(fn(spark, root), root, sql)
