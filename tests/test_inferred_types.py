"""Type inference over text columns that mostly do not parse."""

from pyspark.sql import functions as F

from tillhouse.functions import is_number, parse_timestamp
from tillhouse.plans.profiling import infer_types

# Made up for the test: texts near the edge of what reads as a double.
TEXTS = [
    "1", " -2.50 ", "+.5", "5.", "1e3", "1E-3f", "7d", "0x1.8p1", "NaN", "-inf", "Infinity", "+infinity", "\t3\n", "1 2", "85123A",
    "1e", ".", "", " ", "e5", "0x12", "nano", "12/1/2010 8:26", "MUG 1", "--1", "1,5", None,
]


def test_numbers_are_those_that_a_cast_reads(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    cast = F.trim("t").try_cast("double").isNotNull()
    got = rows.select("t", F.coalesce(is_number("t"), F.lit(False)).alias("got"), cast.alias("want")).collect()
    assert [r.t for r in got if r.got != r.want] == []
    assert sum(r.want for r in got) == 13


def test_dates_keep_their_meaning(spark):
    rows = spark.createDataFrame([("12/1/2010 8:26",), ("12-1-2010 8:26",), ("12/1/2010",), ("MUG",), (None,)], "t string")
    assert [str(r[0]) for r in rows.select(parse_timestamp("t")).collect()] == ["2010-12-01 08:26:00", *["None"] * 4]


def test_all_columns_share_one_set_of_tests(spark):
    """Tests written out per column make code too long for the virtual machine to compile."""
    lines = spark.createDataFrame([("1", "x", "1.5", None)], "a string, b string, c string, d string")
    plan = lambda cols: infer_types(lines, cols)._jdf.queryExecution().optimizedPlan().toString()
    assert plan(["a", "b", "c", "d"]).count("RLIKE") == plan(["a"]).count("RLIKE") > 0


def test_a_table_without_lines_has_a_row_per_column(spark):
    rows = infer_types(spark.createDataFrame([], "a string, b string"), ["a", "b"]).collect()
    assert sorted((r.column_name, r.inferred_type, r.present, r.missing, r.not_fitting) for r in rows) == [
        ("a", "string", 0, 0, 0), ("b", "string", 0, 0, 0)
    ]
