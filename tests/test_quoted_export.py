"""Exports that quote every value, write grades as decimals and differ in column order.  All rows are made up."""

from __future__ import annotations

import os

import pytest

from gradewise.functions.columns import FEATURES
from gradewise.plans import jobs
from gradewise.sources import delimited
from gradewise.sources.export import read_predictions
from helpers import separable_rows

LOTS = ['L24;0123;045', ' "A" ;x', "two\nlines", "", None]


def write(path, name, order, rows):
    quoted = lambda v: "" if v is None else '"' + str(v).replace('"', '""') + '"'
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/{name}.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(";".join(quoted(v) for v in row) for row in [order, *[[r[c] for c in order] for r in rows]]) + "\n")


def rows():
    out = []
    for i, r in enumerate(separable_rows()):
        values = {f.replace("_", "."): v for f, v in zip(FEATURES, r[4:15])}
        out.append({"Sample.ID": r[0], "lot": LOTS[i % len(LOTS)], **values, "quality": float(r[15])})
    return out


def test_quoted_files_train_and_score_without_losing_a_row(spark, scratch):
    data = rows()
    order = list(data[0])
    write(f"{scratch}/in", "a", order, data[::2])
    write(f"{scratch}/in", "b", order[::-1], data[1::2])
    report = {r.dataset: r for r in jobs.train_from_csv(spark, f"{scratch}/in", f"{scratch}/in", f"{scratch}/model", features=FEATURES).report.collect()}
    assert report["train"].n_rows == len(data) and report["train"].n_quarantined == 0 and report["train"].accuracy == 0.8
    jobs.score_csv(spark, f"{scratch}/in", f"{scratch}/model", f"{scratch}/out", text=("sample_id", "lot"))
    schema = "sample_id long, lot string, " + ", ".join(f"{f} double" for f in FEATURES) + ", quality int, prediction double"
    got = {r.sample_id: r for r in read_predictions(spark, f"{scratch}/out", schema).collect()}
    assert len(got) == len(data)
    for r in data:
        assert got[r["Sample.ID"]].lot == r["lot"] and got[r["Sample.ID"]].quality == r["quality"] and got[r["Sample.ID"]].alcohol == r["alcohol"]
        assert got[r["Sample.ID"]].prediction == max(r["quality"], 4)


@pytest.mark.parametrize("column, value", [("quality", "good"), ("quality", "5.5"), ("alcohol", "12,5"), ("alcohol", '"')])
def test_text_in_a_number_column_stops_the_job_by_name(spark, scratch, column, value):
    data = rows()[:20]
    data[7][column] = value
    write(f"{scratch}/in", "a", list(data[0]), data)
    with pytest.raises(ValueError, match=column):
        delimited.write_numeric_table(spark, f"{scratch}/in", f"{scratch}/table", FEATURES)


def test_all_columns_are_features_by_cleaned_name(spark, scratch):
    data = [{k: v for k, v in r.items() if k not in ("Sample.ID", "lot")} for r in rows()]
    write(f"{scratch}/in", "a", list(data[0]), data)
    assert delimited.column_names(spark, f"{scratch}/in") == [*FEATURES, "quality"]
    assert jobs.train_from_csv(spark, f"{scratch}/in", f"{scratch}/in", f"{scratch}/model").report.count() == 2
    write(f"{scratch}/twice", "a", ["x.y", "x_y", "quality"], [])
    with pytest.raises(ValueError, match="x_y"):
        delimited.column_names(spark, f"{scratch}/twice")
