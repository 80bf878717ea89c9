"""Classification metrics derived from confusion counts.

Every metric the jobs report comes from one table of confusion counts
``(group..., quality, prediction, n_rows)``.  Counting is a combinable
aggregate, so Spark pre-aggregates on the map side and only a handful of
rows per task cross the shuffle, however large or skewed a group is.  The
formulas below then run on that small table.

For a true grade ``c`` with ``n[c]`` rows, ``p[c]`` rows predicted as ``c`` and
``tp[c]`` rows that are both, over ``N`` rows:

    accuracy = sum_c tp[c] / N
    f1       = sum_c (n[c] / N) * 2 * tp[c] / (n[c] + p[c])

A grade that is never predicted adds zero but keeps its weight; a predicted
grade that is no true grade adds nothing (its weight is zero).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_grade_counts(confusion: DataFrame, keys: Sequence[str] = (), label: str = "quality",
                     prediction: str = "prediction", count: str = "n_rows") -> DataFrame:
    """Support, predicted and true-positive counts per ``(keys..., grade)``.

    Each confusion cell contributes its count twice: once to its true grade
    (support, and tp on the diagonal) and once to its predicted grade.
    """
    y = F.col(label).cast("int")
    p = F.col(prediction).cast("int")
    n = F.col(count)
    cell = F.explode(F.array(
        F.struct(y.alias("grade"), n.alias("support"), F.when(y == p, n).otherwise(F.lit(0).cast("bigint")).alias("tp"),
                 F.lit(0).cast("bigint").alias("predicted")),
        F.struct(p.alias("grade"), F.lit(0).cast("bigint").alias("support"), F.lit(0).cast("bigint").alias("tp"),
                 n.alias("predicted")),
    )).alias("cell")
    return (
        confusion.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
        .select(*keys, cell)
        .groupBy(*keys, F.col("cell.grade").alias("grade"))
        .agg(F.sum("cell.support").alias("support"), F.sum("cell.predicted").alias("predicted"),
             F.sum("cell.tp").alias("tp"))
    )


def metrics_from_grade_counts(per_grade: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., n_rows, n_correct, accuracy, f1)`` from per-grade counts.

    Metrics are NULL when a group has no measured rows.
    """
    support = F.col("support")
    f1_term = F.when(support > 0, support * F.try_divide(2.0 * F.col("tp"), support + F.col("predicted")))
    agg = per_grade.groupBy(*keys).agg(
        F.sum("support").alias("n_rows"),
        F.sum("tp").alias("n_correct"),
        F.sum(f1_term).alias("_f1_weighted"),
    )
    return agg.select(
        *keys,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_correct").cast("bigint").alias("n_correct"),
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_rows")).alias("accuracy"),
        F.try_divide(F.col("_f1_weighted"), F.col("n_rows")).alias("f1"),
    )


def metrics_from_confusion(confusion: DataFrame, keys: Sequence[str] = (), label: str = "quality",
                           prediction: str = "prediction", count: str = "n_rows") -> DataFrame:
    """Accuracy and weighted F1 per group straight from confusion counts."""
    return metrics_from_grade_counts(per_grade_counts(confusion, keys, label, prediction, count), keys)
