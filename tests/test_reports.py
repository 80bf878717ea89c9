"""Reports over the smallest test tables checked against each other and by brute force."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from gradewise.functions.columns import FEATURES
from gradewise.operators import model as mdl
from gradewise.plans import queries as q
from gradewise.sources.tables import HOLDOUT, read_table
from conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def test_coefficients_reproduce_the_margins(spark, base):
    coef = q.model_coefficients(spark, base).collect()
    slots = sorted({r.slot for r in coef})
    w = np.zeros((len(slots), len(FEATURES)))
    b = np.zeros(len(slots))
    std = np.zeros(len(FEATURES))
    for r in coef:
        w[r.slot, r.position - 1] = r.coefficient
        b[r.slot] = r.intercept
        std[r.position - 1] = r.stddev
    scored = mdl.score_usable(q.grade_model(spark, base), read_table(spark, base, HOLDOUT))
    rows = scored.select(*FEATURES, vector_to_array(mdl.RAW_PREDICTION).alias("raw")).collect()
    for r in rows:
        x = np.array([r[f] for f in FEATURES])
        z = np.where(std > 0, x * (1.0 / np.where(std > 0, std, 1.0)), 0.0)
        assert np.allclose(b + w @ z, r.raw, rtol=1e-9, atol=1e-9)


def test_winery_month_metrics_add_up_to_monthly_metrics(spark, base):
    by_month = {r.month: (r.n_rows, r.n_correct) for r in q.metrics_by_month(spark, base).collect()}
    summed = collections.defaultdict(lambda: [0, 0])
    for r in q.metrics_by_winery_month(spark, base).collect():
        summed[r.month][0] += r.n_rows
        summed[r.month][1] += r.n_correct
    assert {m: tuple(v) for m, v in summed.items()} == by_month


def test_quarantine_summary_matches_quarantined_rows(spark, base):
    rows = q.quarantine_invalid_rows(spark, base)
    expected = collections.Counter((r.table_name, r.reason, r.bad_column) for r in rows.collect())
    summary = {(r.table_name, r.reason, r.bad_column): r.n_rows
               for r in q.quarantine_summary(spark, base).collect() if r.table_name != "incoming_assays"}
    assert summary == dict(expected)


def test_misclassified_rows_are_the_holdout_errors_of_training(spark, base):
    report = {r.dataset: r for r in q.train_and_validate(spark, base).collect()}
    wrong = q.misclassified_rows(spark, base).count()
    assert wrong == report["holdout"].n_rows - round(report["holdout"].accuracy * report["holdout"].n_rows)
    assert q.misclassified_rows(spark, base).where(F.col("quality") == 3).count() == \
        read_table(spark, base, HOLDOUT).where("quality = 3").where(
            " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in FEATURES)).count()
