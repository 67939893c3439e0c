"""Raw and processed zones: exact round trips, replacement of one file or date."""

import datetime as dt

from pyspark.sql import functions as F

from tillhouse.schema import RAW_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in [*RAW_COLUMNS, "dt", "source_file"]) + ", landed_at timestamp_ntz"
T1 = dt.datetime(2026, 1, 2, 2, 0)
T2 = dt.datetime(2026, 1, 2, 5, 0)


def _line(inv, file, day="2026-01-02", at=T1, desc=" mug ", price="1.25"):
    return (inv, "A1", desc, "2", "1/1/2026 9:05", price, "7", " france", day, file, at)


def test_star_tables_created_once_and_empty(spark, scratch):
    from tillhouse.operators.warehouse import Warehouse
    from tillhouse.schema import STAR_SCHEMA

    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create_star_tables()
    wh.create_star_tables()
    for name, schema in STAR_SCHEMA.items():
        t = wh.table(name)
        assert t.count() == 0
        assert [f.name for f in t.schema.fields] == [f.name for f in schema.fields]
