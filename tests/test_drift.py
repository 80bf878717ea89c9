"""Drift from daily summaries, against distances computed from all rows.  All readings are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from gradewise.functions.columns import FEATURES
from gradewise.operators import drift
from helpers import T0, assay, assays


def rows(seed, shift, n):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        winery = rng.choice([1, 1, 1, 2, None])
        values = [round(rng.gauss(5 + shift * (k % 3), 1), 1) for k in range(len(FEATURES))]
        values[2] = rng.choice([None, math.nan, 3.0, 4.0])
        values[3] = None
        out.append(assay(i, 5, values, winery=winery, at=T0 + dt.timedelta(days=rng.randint(0, 500))))
    return out


def test_distances_match_all_rows(spark):
    new, old = rows(1, 0.4, 9000) + [assay(-1, 5, winery=7)], rows(2, 0.0, 12_000)
    summaries = [drift.daily_summaries(assays(spark, x)) for x in (new, old)]
    got = {(r.winery_id, r.year, r.feature): r for r in drift.yearly_drift(*summaries).collect()}
    assert len(got) == len({(r[1], r[16].year) for r in new}) * len(FEATURES)
    for (winery, year, feature), r in got.items():
        k = 4 + FEATURES.index(feature)
        a, b = (np.sort([x[k] for x in part if x[1] == winery and x[k] is not None and not math.isnan(x[k]) and y in (None, x[16].year)])
                for part, y in ((new, year), (old, None)))
        assert (r.n_incoming, r.n_training) == (len(a), len(b))
        if len(a) and len(b):
            at = np.concatenate([a, b])
            exact = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
            assert abs(r.distance - exact) <= 0.02
        else:
            assert r.distance is None
