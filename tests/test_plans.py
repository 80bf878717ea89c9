"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from gradewise.operators import metrics as M
from gradewise.operators import model as mdl
from gradewise.plans import jobs
from gradewise.sources.tables import HOLDOUT, TRAINING, read_table
from conftest import data_dir


def plan(df) -> str:
    """The executed plan; for an adaptive plan that has run, only its final form."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def model(spark):
    return jobs.fit_model(read_table(spark, data_dir("sf0.001"), TRAINING))


def test_scoring_is_one_narrow_jvm_stage(spark, model):
    holdout = read_table(spark, data_dir("sf0.001"), HOLDOUT)
    p = plan(mdl.score_usable(model, holdout).select("assay_id", "prediction"))
    assert "Exchange" not in p
    assert "EvalPython" not in p
    assert "PushedFilters: [IsNotNull(fixed_acidity)" in p


def test_scan_reads_only_needed_columns(spark, model):
    holdout = read_table(spark, data_dir("sf0.001"), HOLDOUT)
    p = plan(M.confusion_counts(mdl.score_all(model, holdout, keep=["quality"])))
    scan = [line for line in p.split("\n") if "FileScan parquet" in line][0]
    assert "lab_note" not in scan and "lot_code" not in scan and "measured_at" not in scan


def test_report_scans_each_input_once(spark, model):
    base = data_dir("sf0.001")
    report = M.dataset_metrics({
        "train": mdl.score_all(model, read_table(spark, base, TRAINING), keep=["quality"]),
        "holdout": mdl.score_all(model, read_table(spark, base, HOLDOUT), keep=["quality"]),
    })
    report.collect()
    assert plan(report).count("FileScan parquet") == 2


def test_model_is_evaluated_once_per_row(spark, model):
    holdout = read_table(spark, data_dir("sf0.001"), HOLDOUT)
    p = plan(M.confusion_counts(mdl.score_all(model, holdout, keep=["quality"])))
    assert p.count("UDF(UDF(UDF(") == 1


def test_colour_normalisation_runs_after_aggregation(spark, model):
    holdout = read_table(spark, data_dir("sf0.001"), HOLDOUT)
    df = M.metrics_by_colour(mdl.score_usable(model, holdout))
    df.collect()
    lines = plan(df).split("\n")
    python_at = next(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    assert any("HashAggregate" in line for line in lines[python_at + 1:])
