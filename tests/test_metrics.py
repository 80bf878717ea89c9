from __future__ import annotations

import collections

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewise.operators import metrics as M


def scored(spark, labels, preds, extra=None):
    rows = [(y, None if p is None else float(p), *(extra[i] if extra else ())) for i, (y, p) in enumerate(zip(labels, preds))]
    schema = "quality int, prediction double" + (", g string" if extra else "")
    return spark.createDataFrame(rows, schema)


def brute_force(labels, preds):
    pairs = [(y, p) for y, p in zip(labels, preds) if y is not None and p is not None]
    n = len(pairs)
    if n == 0:
        return 0, None, None
    support = collections.Counter(y for y, _ in pairs)
    predicted = collections.Counter(int(p) for _, p in pairs)
    tp = collections.Counter(y for y, p in pairs if y == p)
    f1 = sum(support[c] / n * 2 * tp[c] / (support[c] + predicted[c]) for c in support)
    return n, sum(tp.values()) / n, f1


def test_accuracy_and_weighted_f1_small_example(spark):
    df = scored(spark, [3, 5, 5, 6], [5, 5, 6, 6])
    acc = M.accuracy(df).first()
    f1 = M.weighted_f1(df).first()
    assert acc.n_rows == 4 and acc.accuracy == pytest.approx(0.5)
    assert f1.f1 == pytest.approx(5 / 12)


def test_empty_input_gives_zero_rows_and_null_metrics(spark):
    df = spark.createDataFrame([], "quality int, prediction double")
    assert tuple(M.accuracy(df).first()) == (0, None)
    assert tuple(M.weighted_f1(df).first()) == (0, None)


def test_rows_without_label_or_prediction_are_not_measured(spark):
    df = scored(spark, [5, None, 6, 6], [5, 5, None, 6])
    r = M.accuracy(df).first()
    assert (r.n_rows, r.accuracy) == (2, 1.0)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(3, 9), st.integers(3, 9)), min_size=1, max_size=40))
def test_metrics_equal_brute_force(spark, pairs):
    labels = [y for y, _ in pairs]
    preds = [p for _, p in pairs]
    n, acc, f1 = brute_force(labels, preds)
    df = scored(spark, labels, preds)
    assert M.accuracy(df).first().accuracy == pytest.approx(acc)
    assert M.weighted_f1(df).first().f1 == pytest.approx(f1)
    per = M.per_class_metrics(df).collect()
    assert sum(r.support * r.f1 for r in per if r.support) / sum(r.support for r in per) == pytest.approx(f1)


def test_per_class_metrics_rows_and_nulls(spark):
    df = scored(spark, [3, 5, 5, 6], [5, 5, 6, 6])
    per = {r.grade: r for r in M.per_class_metrics(df).collect()}
    assert set(per) == {3, 5, 6}
    assert per[3].precision is None and per[3].recall == 0.0 and per[3].f1 == 0.0
    assert (per[5].support, per[5].predicted, per[5].tp) == (2, 2, 1)


def test_metrics_by_group_with_a_hot_group_and_null_key(spark):
    labels = [5] * 300 + [6, 6, 5]
    preds = [5] * 200 + [6] * 100 + [6, 5, 5]
    groups = [("hot",)] * 300 + [(None,), (None,), ("cold",)]
    out = {r.g: r for r in M.metrics_by(scored(spark, labels, preds, groups), ["g"]).collect()}
    assert out["hot"].n_rows == 300 and out["hot"].accuracy == pytest.approx(200 / 300)
    assert out[None].n_rows == 2 and out[None].n_correct == 1
    assert out["cold"].accuracy == 1.0


def test_colour_variants_merge(spark):
    # Made-up colour spellings, including a decomposed accent.
    colours = ["Red", "red ", " RED", "ros\u00e9", "rose\u0301", "Ros\u00e9", None, "white"]
    rows = [(5, 5.0, c) for c in colours]
    df = spark.createDataFrame(rows, "quality int, prediction double, color string")
    out = {r.color: r.n_rows for r in M.metrics_by_colour(df).collect()}
    assert out == {"red": 3, "ros\u00e9": 3, None: 1, "white": 1}


def test_dataset_metrics_keeps_empty_dataset(spark):
    a = scored(spark, [5, 6, None], [5, None, 6])
    empty = spark.createDataFrame([], "quality int, prediction double")
    rep = {r.dataset: r for r in M.dataset_metrics({"a": a, "empty": empty}).collect()}
    assert (rep["a"].n_scored, rep["a"].n_quarantined, rep["a"].n_rows) == (2, 1, 1)
    assert rep["empty"].n_rows == 0 and rep["empty"].accuracy is None and rep["empty"].f1 is None


def test_metrics_equal_sparks_evaluator_on_scored_holdout(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    from conftest import data_dir
    from gradewise.operators import model as mdl
    from gradewise.plans import jobs
    from gradewise.sources.tables import HOLDOUT, TRAINING, read_table

    base = data_dir("sf0.001")
    model = jobs.fit_model(read_table(spark, base, TRAINING))
    scored = mdl.score_usable(model, read_table(spark, base, HOLDOUT).where("quality IS NOT NULL"))
    evaluator = MulticlassClassificationEvaluator(labelCol="quality", predictionCol="prediction")
    assert M.accuracy(scored).first().accuracy == pytest.approx(
        evaluator.evaluate(scored, {evaluator.metricName: "accuracy"}), abs=1e-12)
    assert M.weighted_f1(scored).first().f1 == pytest.approx(
        evaluator.evaluate(scored, {evaluator.metricName: "f1"}), abs=1e-12)
