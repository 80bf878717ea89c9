"""Incoming deliveries: resends and repeated copies.

A lab may resend an assay with one corrected reading (a higher
``delivery_no``), and a delivery may arrive twice.  The latest delivery of
an assay replaces every earlier one, even when it has NULL readings or no
grade.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions.columns import FEATURES, LABEL


def latest_deliveries(df: DataFrame, key: str = "assay_id", version: str = "delivery_no") -> DataFrame:
    """One row per key: the row with the greatest version, copies collapsed.

    ``max_by`` over a struct of the row is a combinable aggregate: each task
    keeps one candidate per key before the shuffle, so repeated copies of a
    delivery and superseded resends are dropped on the map side.  Because
    the struct holds strings, Spark runs it as a sort-based aggregate, which
    spills to disk instead of needing a whole key in memory.
    """
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def with_next(df: DataFrame, value: str, key: str = "assay_id", order: str = "delivery_no", span: int = 1000) -> DataFrame:
    """``df`` with ``next_<value>``: the value that is not NULL in the nearest row of the same key with a greater ``order``.

    Rows are dealt by key and range of ``span`` orders, so one with very many rows is spread over tasks.  Each range looks up
    its own rows; what no row of it can tell comes from the first value of the next range that has one.  Of
    that, only one small row per range is sorted by key.  Rows of a key must differ in ``order``.
    """
    found = f"next_{value}"
    ranged = df.withColumn("_range", F.floor(F.col(order) / span))

    def after(by: Sequence[str], sorted_by: str, column: str):
        # Backwards, as a running value needs one pass and a look ahead one per row.
        rest = Window.partitionBy(*by).orderBy(F.desc(sorted_by)).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(rest)

    firsts = ranged.groupBy(key, "_range").agg(F.min_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_first"))
    later = firsts.select(key, "_range", after([key], "_range", "_first").alias("_later"))
    own = ranged.withColumn(found, after([key, "_range"], order, value))
    return own.join(later, [key, "_range"], "left").select(*df.columns, F.coalesce(found, "_later").alias(found))


def resend_corrections(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                       key: str = "assay_id", version: str = "delivery_no") -> DataFrame:
    """What each resend changes, per reading: ``(column, n_resends, n_changed,
    mean_abs_change, max_abs_change)``, one row per feature and one for the grade.

    Every delivery is compared with the assay's previous delivery only
    (consecutive pairs, never all pairs).  Repeated copies are collapsed
    first by a hash aggregate on ``(key, version)`` that is pre-aggregated
    on the map side, so an assay sent many times over still reaches the
    window as at most a few rows.  A reading counts as changed when it
    differs NULL-safely (NaN equals NaN); the size of a change is measured
    where both readings are numbers.
    """
    columns = [*features, label]
    deliveries = df.groupBy(key, version).agg(*[F.first(c).alias(c) for c in columns])
    previous = Window.partitionBy(key).orderBy(version)
    paired = deliveries.select(
        key, version, F.lag(version).over(previous).alias("_prev_version"),
        *[F.col(c) for c in columns],
        *[F.lag(c).over(previous).alias(f"_prev_{c}") for c in columns],
    ).where(F.col("_prev_version").isNotNull())
    rows = []
    for c in columns:
        now, before = F.col(c).cast("double"), F.col(f"_prev_{c}").cast("double")
        changed = ~now.eqNullSafe(before)
        size = F.when(changed & now.isNotNull() & before.isNotNull() & ~F.isnan(now) & ~F.isnan(before),
                      F.abs(now - before))
        rows.append(F.struct(F.lit(c).alias("column"), changed.alias("changed"), size.alias("size")))
    cells = paired.select(F.explode(F.array(*rows)).alias("c"))
    return cells.groupBy(F.col("c.column").alias("column")).agg(
        F.count(F.lit(1)).alias("n_resends"),
        F.count_if(F.col("c.changed")).alias("n_changed"),
        F.avg("c.size").alias("mean_abs_change"),
        F.max("c.size").alias("max_abs_change"),
    )
