from __future__ import annotations

import math

import numpy as np
import pytest

from gradewise.functions.columns import FEATURES
from gradewise.operators import profile
from gradewise.operators.deliveries import latest_deliveries
from helpers import T0, assay, assays, deliveries, delivery


def rows_with_dirt():
    base = [float(i) for i in range(len(FEATURES))]
    out = []
    for i in range(1, 21):
        vals = [v * i for v in base]
        if i % 5 == 0:
            vals[1] = math.nan
        if i % 7 == 0:
            vals[2] = None
        out.append(assay(i, 5 + i % 3, vals))
    out.append(out[0])
    out.append(out[4])
    return out


def test_feature_profile_matches_brute_force(spark):
    rows = rows_with_dirt()
    got = {r.feature: r for r in profile.feature_profile({"t": assays(spark, rows)}).collect()}
    for j, f in enumerate(FEATURES):
        col = [r[4 + j] for r in rows]
        valid = [v for v in col if v is not None and not math.isnan(v)]
        r = got[f]
        assert r.n_rows == len(rows) and r.n_null == sum(v is None for v in col)
        assert r.n_nan == sum(v is not None and math.isnan(v) for v in col)
        assert r.min == min(valid) and r.max == max(valid)
        assert r.mean == pytest.approx(np.mean(valid)) and r.stddev == pytest.approx(np.std(valid, ddof=1))


def test_quantiles_are_values_within_rank_error(spark):
    rows = [assay(i, 5, [float(i)] * len(FEATURES)) for i in range(1, 1001)]
    (r,) = [x for x in profile.feature_quantiles({"t": assays(spark, rows)}).collect() if x.feature == "ph"]
    for p, q in ((0.01, r.p01), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
        assert q == int(q) and abs(q - p * 1000) <= 10


def test_duplicates_count_null_and_nan_as_equal(spark):
    rows = rows_with_dirt()
    out = profile.exact_duplicate_report({"t": assays(spark, rows)}).first()
    assert (out.n_rows, out.n_distinct_rows, out.n_repeated_rows, out.n_repeated_ids) == (22, 20, 2, 2)


def test_duplicates_tell_apart_nulls_in_different_columns(spark):
    a = [None, 1.0] + [1.0] * (len(FEATURES) - 2)
    b = [1.0, None] + [1.0] * (len(FEATURES) - 2)
    out = profile.exact_duplicate_report({"t": assays(spark, [assay(1, 5, a), assay(1, 5, b)])}).first()
    assert (out.n_distinct_rows, out.n_repeated_ids) == (2, 1)


def test_label_distribution_includes_null_grade(spark):
    rows = [assay(1, 5), assay(2, 5), assay(3, None), assay(4, 3)]
    got = {r.quality: (r.n_rows, r.share) for r in profile.label_distribution({"t": assays(spark, rows)}).collect()}
    assert got == {5: (2, 0.5), None: (1, 0.25), 3: (1, 0.25)}


def test_latest_delivery_wins_even_with_nulls(spark):
    v = [1.0] * len(FEATURES)
    later = T0.replace(day=5)
    rows = [delivery(1, 1, 6, v, T0), delivery(1, 2, None, [None] + v[1:], later), delivery(1, 2, None, [None] + v[1:], later),
            delivery(2, 1, 5, v, T0), delivery(2, 1, 5, v, T0)]
    got = {r.assay_id: r for r in latest_deliveries(deliveries(spark, rows)).collect()}
    assert got[1].delivery_no == 2 and got[1].quality is None and got[1].fixed_acidity is None
    assert got[2].delivery_no == 1 and len(got) == 2


def test_approx_distinct_close_to_exact(spark):
    rows = [assay(i % 5000, 5) for i in range(20000)]
    r = profile.approx_distinct({"t": assays(spark, rows)}).first()
    assert r.n_rows == 20000 and abs(r.approx_distinct - 5000) <= 250
