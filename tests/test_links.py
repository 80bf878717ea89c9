"""Samples under new ids, against a comparison of all pairs.  All readings are made up."""

from __future__ import annotations

import random

from gradewise.functions.columns import FEATURES
from gradewise.operators.links import groups, samples_under_new_ids
from helpers import T0, deliveries, delivery


def test_groups_of_long_chains_and_circles(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 102), (102, 100), (7, 7), (300, 300), (61, 200), (200, 60)]
    got = dict(map(tuple, groups(spark.createDataFrame(links, "a int, b int")).collect()))
    assert got == {**{i: 1 for i in [*range(1, 62), 200]}, 100: 100, 101: 100, 102: 100}


def test_every_sample_with_ten_equal_readings_is_found(spark):
    rng = random.Random(7)
    samples = [[float(rng.randint(0, 3)) for _ in FEATURES] for _ in range(60)]
    for _ in range(80):
        again = list(rng.choice(samples))
        for _ in range(rng.choice([0, 1, 1, 2])):
            again[rng.randrange(len(FEATURES))] = rng.choice([-0.0, 0.0, 9.5])
        samples.append(again)
    rows = [delivery(rng.randint(1, 10 ** 6), 1 + i % 3, None, v, T0) for i, v in enumerate(samples)]
    dirty = [delivery(5, 1, None, [None, *samples[0][1:]], T0), delivery(6, 1, None, [float("nan"), *samples[0][1:]], T0)]
    first = {(r[0], r[1]): (r[0], r[1]) for r in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if sum(x == y for x, y in zip(a[4:15], b[4:15])) >= 10:
                    first[a[0], a[1]] = min(first[a[0], a[1]], first[b[0], b[1]])
        if all(first[f] == f for f in first.values()):
            break
    wanted = {(*k, *f) for k, f in first.items() if list(first.values()).count(f) > 1}
    got = samples_under_new_ids(deliveries(spark, rows + rows[:9] + dirty)).collect()
    assert sorted(map(tuple, got)) == sorted(wanted) and len(wanted) > 60
