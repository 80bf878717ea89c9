from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from gradewise.functions.columns import FEATURES
from gradewise.operators import model as mdl
from gradewise.operators import prepare
from gradewise.plans import jobs
from gradewise.sources.models import load_model, save_model
from helpers import assay, assays, separable_rows


@pytest.fixture(scope="module")
def separable(spark):
    return assays(spark, separable_rows())


@pytest.fixture(scope="module")
def fitted(separable):
    return jobs.fit_model(separable)


def test_scaler_is_sample_stddev_without_centring_and_zero_for_constants(spark):
    rows = [assay(i, 5, [float(i), 2.0] + [float(i * i)] * (len(FEATURES) - 2)) for i in range(1, 6)]
    df = assays(spark, rows)
    scaler = mdl.fit_scaler(df)
    std = scaler.std.toArray()
    assert std[0] == pytest.approx(np.std([1, 2, 3, 4, 5], ddof=1))
    assert std[1] == 0.0
    scaled = scaler.transform(mdl.assembler().transform(df)).select(vector_to_array(mdl.SCALED).alias("z"))
    z = [r.z for r in scaled.collect()]
    assert z[0][0] == pytest.approx(1 / std[0]) and all(v[1] == 0.0 for v in z)


def test_separable_fit_predicts_step_function(spark, separable, fitted):
    scored = mdl.score_usable(fitted, separable)
    wrong = scored.where(F.col("prediction") != F.greatest(F.col("quality"), F.lit(4)).cast("double")).count()
    assert wrong == 0
    assert len(fitted.stages[-1].interceptVector) == 8


def test_probabilities_sum_to_one_and_margins_match_formula(spark, separable, fitted):
    out = mdl.with_arrays(mdl.score_usable(fitted, separable)).select(mdl.SCALED, mdl.RAW_PREDICTION, mdl.PROBABILITY)
    lr = fitted.stages[-1]
    w = lr.coefficientMatrix.toArray()
    b = lr.interceptVector.toArray()
    for r in out.collect():
        z = np.array(r[mdl.SCALED])
        raw = b + w @ z
        assert np.allclose(raw, r[mdl.RAW_PREDICTION], rtol=1e-9, atol=1e-9)
        assert sum(r[mdl.PROBABILITY]) == pytest.approx(1.0, abs=1e-9)


def test_score_all_keeps_every_row_and_masks_invalid(spark, fitted):
    vals = [40.0] + [1.0] * (len(FEATURES) - 1)
    bad = list(vals)
    bad[3] = math.nan
    rows = [assay(1, 4, vals), assay(2, 4, bad), assay(3, None, [None] + vals[1:])]
    out = {r.assay_id: r for r in mdl.score_all(fitted, assays(spark, rows)).collect()}
    assert out[1].prediction == 4.0 and out[1].usable
    assert out[2].prediction is None and out[3].prediction is None


def test_column_order_does_not_change_predictions(spark, separable, fitted):
    shuffled = separable.select(*reversed(separable.columns))
    a = {r.assay_id: r.prediction for r in mdl.score_usable(fitted, separable).collect()}
    b = {r.assay_id: r.prediction for r in mdl.score_usable(fitted, shuffled).collect()}
    assert a == b


def test_saved_model_predicts_the_same(spark, scratch, separable, fitted):
    path = save_model(fitted, f"{scratch}/model")
    save_model(fitted, path)
    again = load_model(path)
    a = {r.assay_id: r.prediction for r in mdl.score_usable(fitted, separable).collect()}
    b = {r.assay_id: r.prediction for r in mdl.score_usable(again, separable).collect()}
    assert a == b and mdl.model_features(again) == list(FEATURES)


def test_drop_model_columns_leaves_input_and_prediction(spark, separable, fitted):
    out = mdl.drop_model_columns(mdl.score_usable(fitted, separable), fitted)
    assert out.columns == separable.columns + ["prediction"]


def test_scoring_a_scored_table_is_refused(spark, separable, fitted):
    with pytest.raises(ValueError, match="prediction"):
        mdl.score(fitted, mdl.score_usable(fitted, separable).select(*separable.columns, "prediction"))


def test_labels_that_cannot_be_slots_are_refused(spark):
    rows = [assay(i, 5 if i % 2 else -1) for i in range(10)]
    with pytest.raises(ValueError, match="negative"):
        jobs.fit_model(assays(spark, rows))
    with pytest.raises(ValueError, match="no labelled rows"):
        jobs.fit_model(assays(spark, [assay(1, 3)]))


def test_train_and_validate_counts_quarantine_and_excluded_grade(spark, scratch, separable):
    holdout = assays(spark, [assay(900, 3, [30.0] + [1.0] * 10), assay(901, 5, [None] + [1.0] * 10)])
    result = jobs.train_and_validate(spark, separable, holdout, f"{scratch}/m", f"{scratch}/r")
    rep = {r.dataset: r for r in result.report.collect()}
    assert rep["train"].n_rows == separable.count() and rep["train"].n_quarantined == 0
    # Grade 3 rows are in the training metrics and always count as errors.
    assert rep["train"].accuracy == pytest.approx(1 - 40 / 200)
    assert (rep["holdout"].n_rows, rep["holdout"].n_quarantined, rep["holdout"].accuracy) == (1, 1, 0.0)


def test_fit_rows_never_see_holdout(spark, separable):
    scaler_a = mdl.fit_scaler(prepare.fit_rows(separable))
    scaler_b = mdl.fit_scaler(prepare.fit_rows(separable.unionByName(separable.where("quality = 3"))))
    assert np.allclose(scaler_a.std.toArray(), mdl.fit_scaler(prepare.fit_rows(separable)).std.toArray())
    assert np.allclose(scaler_a.std.toArray(), scaler_b.std.toArray())


def test_default_selection_takes_every_numeric_column_and_names_the_first_other(spark):
    table = assays(spark, separable_rows(5))
    with pytest.raises(ValueError, match="lot_code"):
        jobs.fit_model(table.drop("color"), features=None)
    other = table.selectExpr("fixed_acidity AS size", "ph AS weight", "quality AS kind")
    assert mdl.model_features(jobs.fit_model(other, features=None, label="kind")) == ["size", "weight"]


def test_small_partitions_merge_to_as_many_as_the_rows_need(spark):
    assert mdl.spread_for_fit(spark.range(0, 4_000, numPartitions=100), rows_per_partition=50).rdd.getNumPartitions() == 80


def test_few_passes_reach_the_optimum_of_very_many_rows(spark, monkeypatch):
    """There, each grade's probabilities sum to its rows, and so do its readings weighted by them; also for a fit that starts from another."""
    monkeypatch.setattr(mdl, "NEWTON_ROWS", 100)
    rng = random.Random(5)
    rows = [(rng.gauss(g, 2.0), rng.gauss(300 - g, 1.5), 7.0, g) for g in (4, 5, 5, 7) for _ in range(300)]
    train, names = spark.createDataFrame(rows, "a double, b double, same double, quality int").repartition(3), ["a", "b", "same"]
    first = mdl.fit_grade_model(train, names, max_iter=12)
    for model in (first, mdl.fit_grade_model(train, names, start=first, max_iter=3)):
        scored = [(r[0], r[1], r[2].toArray()) for r in mdl.score(model, train).select("b", "quality", "probability").collect()]
        for slot in range(8):
            assert abs(sum(p[slot] - (g == slot) for _, g, p in scored)) < 0.01
            assert abs(sum((p[slot] - (g == slot)) * (b - 295) for b, g, p in scored)) < 0.05
    penalised = mdl.fit_grade_model(train, names, start=first, penalty=0.1)
    monkeypatch.setattr(mdl, "NEWTON_ROWS", 10_000)
    plain = mdl.fit_grade_model(train, names, penalty=0.1)
    a, b = ([r[0].toArray()[5] for r in mdl.score(m, train.coalesce(1).orderBy("a")).select("probability").collect()] for m in (penalised, plain))
    assert max(abs(x - y) for x, y in zip(a, b)) < 0.005


def test_very_many_rows_are_read_a_few_times_however_many_steps_the_fit_takes(spark, monkeypatch):
    monkeypatch.setattr(mdl, "NEWTON_ROWS", 100)
    rng, read = random.Random(6), spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    rows = [(rng.gauss(g, 1.0), rng.gauss(0, 1.0), g) for g in (4, 5, 6) for _ in range(200)]
    train = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(seen), "a double, b double, quality int")
    mdl.fit_grade_model(train, ["a", "b"])
    assert len(rows) <= read.value <= 4 * len(rows)
