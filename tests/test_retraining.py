"""Training from single delimited files, choosing a penalty and replacing a saved model."""

from __future__ import annotations

import datetime as dt

import pytest

from gradewise.functions.columns import FEATURES
from gradewise.operators.model import model_features
from gradewise.plans import cli, jobs
from gradewise.sources.models import load_model, save_model
from helpers import T0, assay, assays, deliveries, delivery, separable_rows


def write_files(folder, text_field="1.5"):
    """A training file with over-quoted names and a holdout file with plain names in another order."""
    rows = [(g * 10 + k % 9 * 0.5, 1 + k % 5 * 0.1, g) for g in (4, 5, 6) for k in range(40)]
    with open(f"{folder}/train.csv", "w", encoding="utf-8") as f:
        f.write('"""Acid Level""";"""body""";"""grade"""\r\n')
        f.writelines(f"{a};{b};{g}\r\n" for a, b, g in rows)
        f.write(f";{text_field};5\n")
    with open(f"{folder}/holdout.csv", "w", encoding="utf-8") as f:
        f.write("grade;body;acid level\n")
        f.writelines(f"{g};{b};{a}\n" for a, b, g in rows[::7])
    return len(rows), len(rows[::7])


def test_train_and_score_two_plain_files_from_the_command_line(spark, scratch):
    n_train, n_holdout = write_files(scratch)
    cli.main(["train-csv", "--train", f"{scratch}/train.csv", "--holdout", f"{scratch}/holdout.csv", "--label", "grade",
              "--model", f"{scratch}/model", "--report", f"{scratch}/report"])
    cli.main(["score-csv", "--input", f"{scratch}/holdout.csv", "--label", "grade", "--model", f"{scratch}/model",
              "--out", f"{scratch}/out", "--report", f"{scratch}/scored"])
    assert model_features(load_model(f"{scratch}/model")) == ["acid_level", "body"]
    report = {r.dataset: (r.n_rows, r.n_quarantined, r.accuracy) for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert report == {"train": (n_train, 1, 1.0), "holdout": (n_holdout, 0, 1.0)}
    assert spark.read.csv(f"{scratch}/out", header=True).count() == n_holdout


def test_a_text_column_stops_the_training_and_is_named(spark, scratch):
    write_files(scratch, text_field="full")
    with pytest.raises(ValueError, match="body"):
        jobs.train_from_csv(spark, f"{scratch}/train.csv", f"{scratch}/holdout.csv", f"{scratch}/model", label="grade")


def test_the_best_penalty_is_chosen_and_its_model_saved(spark, scratch):
    train = assays(spark, separable_rows())
    report = jobs.tune_regularisation(spark, train, f"{scratch}/model", penalties=(0.0, 5.0)).collect()
    assert [r.n_rows for r in report] == [train.count()] * 2
    assert [r.penalty for r in report if r.chosen] == [0.0]
    assert load_model(f"{scratch}/model").stages[-1].getOrDefault("regParam") == 0.0


def first(value):
    return [value] + [1.0] * (len(FEATURES) - 1)


def test_a_better_model_replaces_the_saved_one_and_a_worse_one_does_not(spark, scratch):
    old = assays(spark, [assay(i, 4 + i % 2, first(40.0 + i % 2 * 10 + i % 5 * 0.1)) for i in range(40)])
    holdout = assays(spark, [assay(i, 4 + i % 3, first(40.0 + i % 3 * 10)) for i in range(30)])
    later = T0 + dt.timedelta(days=1)
    # Each assay is first delivered with a wrong grade, then corrected, then resent without one.
    good = deliveries(spark, [delivery(i, no, grade, first(60.0 + i % 5 * 0.1), later)
                              for i in range(40) for no, grade in ((1, 4), (2, 6), (2, 6), (3, None))])
    path = save_model(jobs.fit_model(old), f"{scratch}/model")
    report = {r.model: r for r in jobs.retrain_and_promote(spark, old, holdout, good, path).collect()}
    assert (report["current"].n_fit_rows, report["candidate"].n_fit_rows) == (40, 80)
    assert report["candidate"].promoted and not report["current"].promoted
    assert report["candidate"].accuracy == 1.0
    assert load_model(path).stages[-1].numClasses == 7
    again = {r.model: r.promoted for r in jobs.retrain_and_promote(spark, old, holdout, good.limit(0), path).collect()}
    assert again == {"current": True, "candidate": False}
    assert load_model(path).stages[-1].numClasses == 7
