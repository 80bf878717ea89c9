from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewise.functions.columns import FEATURES
from gradewise.operators import prepare
from gradewise.plans import jobs
from helpers import assay, assays


def test_clean_headers_removes_quotes_only_and_is_idempotent(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5)], ['"""fixed acidity"""', '"pH"', "quality"])
    once = prepare.clean_headers(df)
    assert once.columns == ["fixed acidity", "pH", "quality"]
    assert prepare.clean_headers(once).columns == once.columns


def test_clean_headers_rejects_a_collision(spark):
    df = spark.createDataFrame([(1.0, 2.0)], ["a", '"a"'])
    with pytest.raises(ValueError, match="both clean to 'a'"):
        prepare.clean_headers(df)


def test_exclude_classes_drops_excluded_and_null_grades(spark):
    df = assays(spark, [assay(1, 3), assay(2, None), assay(3, 5), assay(3, 5), assay(4, 9)])
    kept = sorted((r.assay_id, r.quality) for r in prepare.exclude_classes(df).collect())
    assert kept == [(3, 5), (3, 5), (4, 9)]


def test_select_features_default_and_explicit(spark):
    df = assays(spark, [assay(1, 5)])
    assert prepare.select_features(df, features=FEATURES) == list(FEATURES)
    default = prepare.select_features(df)
    assert default[:4] == ["assay_id", "winery_id", "lot_code", "color"] and "quality" not in default
    with pytest.raises(ValueError, match="lot_code"):
        prepare.check_numeric_features(df, default)


def test_validate_schemas_names_each_problem(spark):
    good = assays(spark, [assay(1, 5)])
    bad = good.drop("ph").withColumn("quality", good.quality.cast("double"))
    report = {(r.table_name, r.column): r for r in prepare.validate_schemas(spark, {"good": good, "bad": bad}).collect()}
    assert report[("good", "ph")].ok and report[("good", "quality")].spark_type == "int"
    assert not report[("bad", "ph")].present and report[("bad", "ph")].spark_type is None
    assert not report[("bad", "quality")].ok
    with pytest.raises(ValueError, match="bad.ph is missing; bad.quality has type double"):
        prepare.require_valid_schemas({"good": good, "bad": bad})


def test_quarantine_reason_is_the_first_bad_feature(spark):
    vals = [1.0] * len(FEATURES)
    nan_then_null = list(vals)
    nan_then_null[1] = math.nan
    nan_then_null[4] = None
    rows = [assay(1, 5, vals), assay(2, 5, nan_then_null), assay(3, None, vals), assay(4, None, [None] + vals[1:])]
    out = {r.assay_id: (r.reason, r.bad_column)
           for r in prepare.with_quarantine_reason(assays(spark, rows)).collect()}
    assert out == {1: (None, None), 2: ("nan_feature", "volatile_acidity"), 3: ("null_label", None),
                   4: ("null_feature", "fixed_acidity")}


def test_quarantine_split_writes_two_tables(spark, scratch):
    vals = [1.0] * len(FEATURES)
    rows = [assay(1, 5, vals), assay(1, 5, vals), assay(2, None, vals)]
    path = f"{scratch}/split"
    df = assays(spark, rows)
    prepare.write_quarantine_split(df, path)
    assert prepare.read_quarantine_split(spark, path, "usable", df.schema).count() == 2
    assert [r.reason for r in prepare.read_quarantine_split(spark, path, "quarantined", df.schema).collect()] == ["null_label"]
    prepare.write_quarantine_split(df.limit(0), f"{scratch}/empty")
    assert prepare.read_quarantine_split(spark, f"{scratch}/empty", "usable", df.schema).count() == 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet='ab "é_', min_size=1, max_size=6), min_size=1, max_size=4, unique=True))
def test_cleaning_is_idempotent_and_removes_every_quote(names):
    cleaned = [prepare.clean_name(n) for n in names]
    assert all('"' not in c for c in cleaned)
    assert [prepare.clean_name(c) for c in cleaned] == cleaned
    assert [c for c in cleaned] == [n.replace('"', "") for n in names]


def test_assembling_reports_the_rows_it_leaves_out(spark, scratch):
    good = [float(i) for i in range(len(FEATURES))]
    rows = [assay(1, 5, good), assay(2, None, good), assay(3, 5, [None, *good[1:]]), assay(4, 5, [None, float("nan"), *good[2:]]), assay(5, 5, [*good[:-1], float("nan")])]
    table = jobs.assemble_table(spark, assays(spark, rows), f"{scratch}/rows", f"{scratch}/dropped")
    assert sorted(map(tuple, table.collect())) == [(1, good), (2, good)]
    report = {tuple(r) for r in spark.read.parquet(f"{scratch}/dropped").collect()}
    assert report == {("null_feature", FEATURES[0], 2), ("nan_feature", FEATURES[-1], 1)}
