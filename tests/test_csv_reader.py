"""Spark's CSV reader path: quoted and over-quoted headers, reordered columns, no label."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gradewise.functions.columns import FEATURES
from gradewise.operators import model as mdl
from gradewise.operators import prepare
from gradewise.plans import jobs
from gradewise.sources.delimited import read_delimited_table
from helpers import separable_rows

NAMES = [*FEATURES, "quality"]


def write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(";".join(header) + "\n")
        for r in rows:
            fh.write(";".join("" if v is None else f"{v:g}" if isinstance(v, float) else str(v) for v in r) + "\n")


def values(rows, order):
    return [[r[4 + NAMES.index(n)] if n != "quality" else r[15] for n in order] for r in rows]


def test_quoted_headers_and_reordered_holdout_score_the_same(spark, scratch):
    rows = separable_rows()
    write_csv(f"{scratch}/train/t.csv", [f'"{n}"' for n in NAMES], values(rows, NAMES))
    reordered = list(reversed(NAMES))
    write_csv(f"{scratch}/holdout/h.csv", [f'"""{n}"""' for n in reordered], values(rows, reordered))
    train = prepare.clean_headers(read_delimited_table(spark, f"{scratch}/train"))
    assert train.columns == NAMES
    raw_holdout = read_delimited_table(spark, f"{scratch}/holdout")
    assert raw_holdout.columns[0] == '"""quality"""'
    holdout = prepare.clean_headers(raw_holdout)
    assert prepare.clean_headers(holdout).columns == holdout.columns
    model = jobs.fit_model(train)
    a = sorted(r.prediction for r in mdl.score_usable(model, train).collect())
    b = sorted(r.prediction for r in mdl.score_usable(model, holdout).collect())
    assert a == b


def test_declared_schema_parses_without_inference(spark, scratch):
    write_csv(f"{scratch}/x/a.csv", NAMES, [[1.5] * 11 + [5], ["NA"] + [1.0] * 10 + [6]])
    schema = ", ".join(f"`{n}` double" for n in FEATURES) + ", quality int"
    df = read_delimited_table(spark, f"{scratch}/x", schema=schema)
    got = sorted(df.collect(), key=lambda r: r.quality)
    assert got[0].fixed_acidity == 1.5 and got[1].fixed_acidity is None and got[1].quality == 6


def test_scoring_without_a_label_column_exports_and_skips_metrics(spark, scratch):
    rows = separable_rows()
    train = spark.createDataFrame(values(rows, NAMES), ", ".join(f"{n} double" for n in FEATURES) + ", quality int")
    model_path = f"{scratch}/model"
    jobs.train_and_validate(spark, train, train, model_path)
    unlabelled = train.drop("quality")
    report = jobs.score_and_export(spark, unlabelled, model_path, f"{scratch}/out").first()
    assert report.n_scored == len(rows) and report.n_rows == 0 and report.accuracy is None
    exported = spark.read.option("header", True).csv(f"{scratch}/out")
    assert exported.count() == len(rows) and exported.columns[-1] == "prediction"
    assert exported.where(F.col("prediction").isNull()).count() == 0
