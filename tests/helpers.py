"""Small builders of assay rows for tests.

All readings, grades, wineries and timestamps here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from gradewise.functions.columns import FEATURES
from gradewise.sources.tables import ASSAY_SCHEMA, INCOMING_SCHEMA

T0 = dt.datetime(2025, 3, 1, 12, 30, 0, 123456)


def assay(assay_id, quality, values=None, winery=1, color="red", lot="L1", note=None, at=T0):
    values = list(values) if values is not None else [float(assay_id % 7 + i) for i in range(len(FEATURES))]
    return (assay_id, winery, lot, color, *values, quality, at, note)


def assays(spark, rows):
    return spark.createDataFrame(rows, ASSAY_SCHEMA)


def delivery(assay_id, delivery_no, quality, values, arrived, measured=T0, winery=1, color="red"):
    return (assay_id, delivery_no, winery, color, *values, quality, measured, arrived)


def deliveries(spark, rows):
    return spark.createDataFrame(rows, INCOMING_SCHEMA)


def separable_rows(n_per_grade=40, grades=(3, 4, 5, 6, 7)):
    """Rows whose grade is a step function of the first reading, so a correct
    fit without grade 3 predicts max(grade, 4) exactly."""
    rows = []
    aid = 1
    for g in grades:
        for k in range(n_per_grade):
            first = g * 10.0 + (k % 9) * 0.5
            others = [1.0 + ((aid * (j + 3)) % 11) * 0.1 for j in range(len(FEATURES) - 1)]
            rows.append(assay(aid, g, [first, *others]))
            aid += 1
    return rows
