"""What a profile holds of every distinct line."""

from tillhouse.plans.profiling import profile_lines, row_digest
from tillhouse.schema import RAW_COLUMNS


def test_digests_are_short_and_tell_nulls_from_empty_texts(spark):
    rows = [("a", None), ("a", ""), (None, "a"), ("", "a"), ("a", "a")]
    digests = [bytes(r[0]) for r in spark.createDataFrame(rows, "x string, y string").select(row_digest(["x", "y"])).collect()]
    assert {len(d) for d in digests} == {16}
    assert len(set(digests)) == len(rows)


def test_lines_are_dealt_by_digest_before_any_task_holds_them(spark):
    lines = spark.createDataFrame([("1",) * 8, ("1",) * 8, ("2",) * 7 + (None,)], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    profile = profile_lines(lines)
    assert (profile.first()["total_rows"], profile.first()["duplicate_rows"]) == (3, 1)
    plan = profile._jdf.queryExecution().sparkPlan().toString().splitlines()
    holding = next(i for i, line in enumerate(plan) if "HashAggregate(keys=[_row" in line)
    below = [line for line in plan[holding:] if "HashAggregate(keys=[_row" not in line]
    assert "Exchange hashpartitioning(_row" in below[0]
