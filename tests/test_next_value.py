"""The next value of a key, against a plain search through all of its rows.  All rows are made up."""

from __future__ import annotations

import random

import pytest

from gradewise.operators.deliveries import with_next


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_next_value_crosses_the_ranges(spark, span):
    rng = random.Random(span)
    rows = [(key, no, rng.choice([None, None, None, no * 10])) for key, n in ((1, 300), (2, 5), (3, 1)) for no in rng.sample(range(-20, 500), n)]
    got = with_next(spark.createDataFrame(rows, "assay_id long, delivery_no int, grade int"), "grade", span=span).collect()
    graded = sorted((k, n, g) for k, n, g in rows if g is not None)
    wanted = [(k, n, g, next((h for i, m, h in graded if i == k and m > n), None)) for k, n, g in rows]
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


def test_a_key_with_most_rows_is_spread_over_tasks(spark):
    rows = spark.range(20_000).selectExpr("1L as assay_id", "cast(id as int) as delivery_no", "if(id % 5000 = 0, 1, null) as grade")
    matched = with_next(rows, "grade", span=500)
    sizes = [r["count"] for r in matched.selectExpr("spark_partition_id() as part").groupBy("part").count().collect()]
    assert matched.where("next_grade is not null").count() == 15_000 and max(sizes) < 12_000
