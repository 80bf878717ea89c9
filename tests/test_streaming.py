from __future__ import annotations

import datetime as dt
import math

import pytest

from gradewise.functions.columns import FEATURES
from gradewise.operators import metrics as M
from gradewise.operators import model as mdl
from gradewise.plans import jobs
from gradewise.sources.export import read_predictions
from gradewise.sources.models import save_model
from gradewise.sources.tables import INCOMING_SCHEMA, with_prediction
from gradewise.streaming import incoming as S
from helpers import assays, deliveries, delivery, separable_rows

T = dt.datetime(2025, 1, 1, 10, 15, 0, 250000)


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "m")
    return save_model(jobs.fit_model(assays(spark, separable_rows())), path)


def batches():
    """Three arrival batches with resends, an exact copy, a late delivery and dirty readings."""
    v = lambda first: [first] + [1.0] * (len(FEATURES) - 1)
    bad = v(50.0)
    bad[2] = math.nan
    b1 = [delivery(1, 1, 5, v(50.0), T), delivery(2, 1, None, v(60.0), T), delivery(3, 1, 4, bad, T)]
    b2 = [delivery(1, 2, 6, v(60.0), T + dt.timedelta(days=3)), delivery(2, 1, None, v(60.0), T),
          delivery(4, 1, 7, v(70.0), T + dt.timedelta(hours=2), measured=T - dt.timedelta(days=25))]
    b3 = [delivery(3, 2, 4, v(40.0), T + dt.timedelta(days=9)), delivery(5, 1, None, [None] * len(FEATURES), T)]
    return [b1, b2, b3]


def run_in_phases(spark, tmp, start):
    source, checkpoint = f"{tmp}/source", f"{tmp}/checkpoint"
    all_rows = []
    for rows in batches():
        all_rows += rows
        deliveries(spark, rows).coalesce(1).write.mode("append").parquet(source)
        q = start(source, checkpoint)
        q.awaitTermination()
        assert q.exception() is None
    return deliveries(spark, all_rows)


def test_scoring_stream_equals_batch_across_restarts(spark, tmp_path, model_path):
    sink = f"{tmp_path}/sink"
    table = run_in_phases(spark, tmp_path, lambda s, c: S.start_scoring(spark, s, model_path, sink, c, available_now=True))
    got = spark.read.parquet(sink)
    batch = mdl.score_all(mdl_load(model_path), table).select(*S.SCORED_COLUMNS)
    assert got.count() == 8
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def mdl_load(path):
    from gradewise.sources.models import load_model

    return load_model(path)


def test_dedup_passes_each_delivery_once(spark, tmp_path):
    sink = f"{tmp_path}/sink"
    table = run_in_phases(spark, tmp_path, lambda s, c: S.start_dedup(spark, s, sink, c, available_now=True))
    got = spark.read.parquet(sink)
    assert got.count() == 7 and got.exceptAll(table.distinct()).count() == 0


def test_running_metrics_equal_one_batch(spark, tmp_path, model_path):
    path = f"{tmp_path}/confusion"
    table = run_in_phases(spark, tmp_path, lambda s, c: S.start_running_confusion(
        spark, s, model_path, path, c, available_now=True))
    streamed = S.running_metrics(spark, path).first()
    scored = mdl.score_all(mdl_load(model_path), table)
    batch = M.accuracy(scored).first(), M.weighted_f1(scored).first()
    assert streamed.n_rows == batch[0].n_rows == 4
    assert streamed.accuracy == pytest.approx(batch[0].accuracy) and streamed.f1 == pytest.approx(batch[1].f1)


def test_hourly_counts_include_late_deliveries(spark, tmp_path, model_path):
    path = f"{tmp_path}/hourly"
    run_in_phases(spark, tmp_path, lambda s, c: S.start_hourly_counts(spark, s, model_path, path, c, available_now=True))
    got = {(r.hour, r.prediction): r.n_rows for r in spark.read.parquet(path).collect()}
    assert sum(got.values()) == 6
    assert got[(dt.datetime(2024, 12, 7, 10, 0), 7.0)] == 1


def test_export_stream_writes_each_delivery_once(spark, tmp_path, model_path):
    sink = f"{tmp_path}/sink"
    table = run_in_phases(spark, tmp_path, lambda s, c: S.start_export(spark, s, model_path, sink, c, available_now=True))
    got = read_predictions(spark, sink, with_prediction(INCOMING_SCHEMA))
    scored = mdl.score_usable(mdl_load(model_path), table).select(*[f.name for f in INCOMING_SCHEMA.fields], "prediction")
    assert got.count() == 6 and got.exceptAll(scored).count() == 0


def test_latest_predictions_upsert_and_replay(spark, tmp_path, model_path):
    path = f"{tmp_path}/latest"
    table = run_in_phases(spark, tmp_path, lambda s, c: S.start_latest_predictions(
        spark, s, model_path, path, c, merge_every=2, available_now=True))
    got = {r.assay_id: r for r in S.read_latest_predictions(spark, path).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1].delivery_no == 2 and got[1].prediction == 6.0 and got[3].delivery_no == 2
    assert got[5].prediction is None
    before = S.read_latest_predictions(spark, path).collect()
    scored = mdl.score_all(mdl_load(model_path), table).select(*S.SCORED_COLUMNS)
    S.latest_table(spark, path).publish("the same deliveries again", scored)
    assert sorted(S.read_latest_predictions(spark, path).collect()) == sorted(before)


def test_dedup_with_rocksdb_state(tmp_path):
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    old = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    try:
        sink = f"{tmp_path}/sink"
        table = run_in_phases(spark, tmp_path, lambda s, c: S.start_dedup(spark, s, sink, c, available_now=True))
        assert spark.read.parquet(sink).count() == table.distinct().count()
        assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == old
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", old)


def test_a_replayed_batch_adds_nothing_and_a_small_one_little(spark, tmp_path, model_path):
    table = S.latest_table(spark, f"{tmp_path}/latest")
    b1, b2, _ = batches()
    scored = lambda rows: mdl.score_all(mdl_load(model_path), deliveries(spark, rows)).select(*S.SCORED_COLUMNS)
    assert table.publish("q:0", scored(b1)) and table.publish("q:1", scored(b2))
    before = table.state()
    assert not table.publish("q:1", scored(b2)) and table.state() == before
    assert sorted(before.folders.values()) == [3, 3]
    assert {r.assay_id: r.delivery_no for r in table.read().collect()} == {1: 2, 2: 1, 3: 1, 4: 1}


def test_new_checkpoint_on_the_same_table_keeps_newer_deliveries(spark, tmp_path, model_path):
    path = f"{tmp_path}/latest"
    b1, b2, b3 = batches()
    for number, rows in enumerate((b1, b2, b3)):
        source = f"{tmp_path}/source{number}"
        deliveries(spark, rows).write.parquet(source)
        S.start_latest_predictions(spark, source, model_path, path, f"{tmp_path}/checkpoint{number}", merge_every=2, available_now=True).awaitTermination()
    wanted = {}
    for assay_id, delivery_no, *_ in [*b1, *b2, *b3]:
        wanted[assay_id] = max(delivery_no, wanted.get(assay_id, 0))
    assert {r.assay_id: r.delivery_no for r in S.read_latest_predictions(spark, path).collect()} == wanted


def test_small_state_jobs_pin_their_partitions_and_restore_the_session(spark, tmp_path, model_path):
    path = f"{tmp_path}/hourly"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    run_in_phases(spark, tmp_path, lambda s, c: S.start_hourly_counts(
        spark, s, model_path, path, c, available_now=True, state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    import glob
    import os

    state = [d for d in glob.glob(f"{tmp_path}/checkpoint/state/0/*") if os.path.basename(d).isdigit()]
    assert len(state) == 3


@pytest.mark.parametrize("backwards", [False, True])
def test_late_grades_match_the_next_graded_delivery_in_any_order(spark, tmp_path, model_path, backwards):
    good, bad = [50.0] + [1.0] * (len(FEATURES) - 1), [None] * len(FEATURES)
    at = lambda days: T + dt.timedelta(days=days)
    # Assay 1 gets its grade two deliveries later, assay 2 never, assay 3 has an unusable first delivery.
    rows = [delivery(1, 1, None, good, at(1)), delivery(1, 2, None, good, at(2)), delivery(1, 3, 5, bad, at(3)),
            delivery(1, 4, 6, good, at(4)), delivery(1, 4, 6, good, at(4)), delivery(1, 5, None, good, at(5)),
            delivery(2, 1, None, good, at(1)), delivery(3, 1, None, bad, at(1)), delivery(3, 2, 4, good, at(2))]
    source, sink = f"{tmp_path}/source", f"{tmp_path}/sink"
    order = rows[::-1] if backwards else rows
    for part in (order[:4], order[4:6], order[6:] + order[:1]):
        deliveries(spark, part).coalesce(1).write.mode("append").parquet(source)
        query = S.start_late_grades(spark, source, model_path, sink, f"{tmp_path}/checkpoint", available_now=True)
        query.awaitTermination()
        assert query.exception() is None
    got = sorted(tuple(r) for r in S.read_late_grades(spark, sink).collect())
    assert got == [(1, 1, at(1), 5.0, 5, at(3)), (1, 2, at(2), 5.0, 5, at(3))]
