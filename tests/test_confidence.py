"""Metric ranges against a plain bootstrap that draws single assays.  All grades are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gradewise.operators.confidence import metric_ranges
from gradewise.operators.metrics import accuracy, weighted_f1

SCHEMA = "assay_id long, quality int, prediction double"


def scored(seed, assays):
    rng = random.Random(seed)
    rows = []
    for i in range(assays):
        grade = rng.choice([4, 5, 5, 5, 6, 6, 7])
        guess = float(grade if rng.random() < 0.6 else rng.choice([5, 6]))
        rows += [(i, grade, guess)] * rng.choice([1, 1, 1, 2, 9 if i % 50 == 0 else 1])
    return rows


def plain(rows, draws=3000):
    """Accuracy and F1 of resamples, each counted anew from the rows of the drawn assays."""
    by_assay, rng, out = {}, np.random.default_rng(5), []
    for i, grade, guess in rows:
        by_assay.setdefault(i, []).append((grade, guess))
    groups = [np.array(x) for x in by_assay.values()]
    for _ in range(draws):
        drawn = np.concatenate([groups[k] for k in rng.integers(0, len(groups), len(groups))])
        true, guess = drawn.T
        f1 = sum(2 * np.sum((true == c) & (guess == c)) / (np.sum(true == c) + np.sum(guess == c)) * np.mean(true == c) for c in np.unique(true))
        out.append((np.mean(true == guess), f1))
    return np.percentile(out, [2.5, 97.5], axis=0).T


def test_ranges_agree_with_a_plain_bootstrap(spark):
    rows = scored(1, 900)
    table = spark.createDataFrame(rows + [(1, None, 5.0), (2, 5, None)], SCHEMA).repartition(3)
    got = {(r.dataset, r.metric): r for r in metric_ranges({"some": table, "none": table.limit(0)}).collect()}
    for (low, high), metric, estimate in zip(plain(rows), ("accuracy", "f1"), (accuracy, weighted_f1)):
        r = got["some", metric]
        assert r.n_rows == len(rows) and r.low < r.estimate < r.high
        assert r.estimate == pytest.approx(estimate(table).first()[1])
        assert r.estimate - r.low == pytest.approx(r.estimate - low, rel=0.15) and r.high - r.estimate == pytest.approx(high - r.estimate, rel=0.15)
        assert tuple(got["none", metric])[2:] == (0, None, None, None)
