from oracle import data_dir
from oracle import assert_same

from tillhouse.plans import cleaning


def test_clean_transactions_matches_reference_sql(spark):
    root = data_dir("0.01")
    assert_same(cleaning.clean_transactions(spark, root), root, cleaning.CLEAN_TRANSACTIONS_SQL)
