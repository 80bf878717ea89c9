"""Reports with reference SQL equal it (DuckDB) on the smallest tables and on the odd ones
(NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from gradewise.plans import queries
from gradewise.plans.sql import available, reference_sql
from conftest import data_dir

TABLES = ("wine_assays", "holdout_assays", "incoming_assays", "delimited_lines")


# Reports with columns that a fitted model gives, which SQL leaves out.
MODEL_COLUMNS = {"versioned_predictions": ["prediction"]}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_report_equals_reference_sql(spark, name, scale):
    base = data_dir(scale)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(reference_sql(name))
    expected = rel.fetchall()
    df = getattr(queries, name)(spark, base).drop(*MODEL_COLUMNS.get(name, []))
    assert df.columns == list(rel.columns)
    assert _rows(df.collect()) == _rows(expected)
