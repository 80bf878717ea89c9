"""Accuracy, weighted F1 and per-grade reports over scored rows.

Every function starts from :func:`confusion_counts`, one combinable
aggregation over the scored rows.  Partial aggregation on the map side means
a group holding a third of all rows (one winery, one month) still sends only
one row per (group, grade, prediction) per task through the shuffle, so no
salting is needed and no task sees a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.functions.columns import LABEL
from gradewise.functions.metrics import metrics_from_confusion, per_grade_counts


def confusion_counts(scored: DataFrame, label: str = LABEL, prediction: str = "prediction",
                     keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., quality, prediction, n_rows)`` over rows with both a label and a prediction.

    Rows are grouped first and the NULL label or prediction cells dropped
    afterwards: a filter on the prediction placed before the grouping would
    be pushed below the scoring projection and make Spark evaluate the model
    twice per row.
    """
    counts = (scored.groupBy(*keys, F.col(label).alias("quality"), F.col(prediction).cast("double").alias("prediction"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.where(F.col("quality").isNotNull() & F.col("prediction").isNotNull())


def accuracy(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row ``(n_rows, accuracy)``; accuracy is NULL when no row is measured."""
    m = metrics_from_confusion(confusion_counts(scored, label, prediction))
    return _one_row(scored, m, ["n_rows", "accuracy"])


def weighted_f1(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row ``(n_rows, f1)``: per-grade F1 weighted by true grade size."""
    m = metrics_from_confusion(confusion_counts(scored, label, prediction))
    return _one_row(scored, m, ["n_rows", "f1"])


def _one_row(scored: DataFrame, metrics: DataFrame, cols: list[str]) -> DataFrame:
    """Metrics of an ungrouped table.

    A global aggregate always yields exactly one row, so an empty input gives
    ``n_rows = 0`` and NULL metrics.
    """
    return metrics.select(*[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) if c == "n_rows" else F.col(c)
                            for c in cols])


def per_class_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Support, predicted, tp, precision, recall and F1 per grade.

    One row per grade that occurs as a label or a prediction.
    """
    g = per_grade_counts(confusion_counts(scored, label, prediction))
    return g.select(
        F.col("grade").cast("int").alias("grade"),
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.col("tp").cast("bigint").alias("tp"),
        F.try_divide(F.col("tp").cast("double"), F.col("predicted")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("support")).alias("recall"),
        F.try_divide(2.0 * F.col("tp"), F.col("support") + F.col("predicted")).alias("f1"),
    )


def metrics_by(scored: DataFrame, keys: Sequence[str], label: str = LABEL,
               prediction: str = "prediction") -> DataFrame:
    """``(keys..., n_rows, n_correct, accuracy, f1)`` per group; NULL keys form their own group."""
    return metrics_from_confusion(confusion_counts(scored, label, prediction, keys), keys)


def colour_key_udf():
    """Pandas UDF: trim white space, lower-case and NFC-normalise a colour.

    The function is built inside this call so it is shipped to the Python
    workers by value and needs nothing importable there.
    """
    def normalise(values: pd.Series) -> pd.Series:
        import unicodedata

        return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip().lower()))

    return F.pandas_udf(normalise, "string")


def metrics_by_colour(scored: DataFrame, colour: str = "color", label: str = LABEL,
                      prediction: str = "prediction") -> DataFrame:
    """Metrics per wine colour with spelling variants merged.

    The colour key is the value trimmed of white space, lower-cased and in
    Unicode NFC form, so ``Red``, ``red `` and both encodings of ``rosé``
    meet.  Spark has no Unicode normalisation function, so the key is
    computed in Python, but only on the confusion counts grouped by the raw
    spelling: a few rows per spelling, never the scored table itself.
    """
    by_raw = confusion_counts(scored, label, prediction, [colour])
    keyed = (by_raw.withColumn(colour, colour_key_udf()(F.col(colour)))
             .groupBy(colour, "quality", "prediction").agg(F.sum("n_rows").alias("n_rows")))
    return metrics_from_confusion(keyed, [colour]).select(colour, "n_rows", "accuracy", "f1")


def dataset_metrics(datasets: Mapping[str, DataFrame], label: str = LABEL,
                    prediction: str = "prediction") -> DataFrame:
    """One report row per named dataset, even an empty one.

    Each input holds scored rows with a ``prediction`` column that is NULL for
    rows that could not be scored.  Output columns: ``dataset, n_scored,
    n_quarantined, n_rows, n_correct, accuracy, f1``.  The inputs are tagged,
    unioned and counted in one aggregation; every figure is then derived
    from those few cells in a single chain, so each input is scanned and
    scored exactly once.
    """
    spark = next(iter(datasets.values())).sparkSession
    tagged = None
    for name, df in datasets.items():
        part = df.select(F.lit(name).alias("dataset"), F.col(label).cast("int").alias("y"),
                         F.col(prediction).cast("int").alias("p"))
        tagged = part if tagged is None else tagged.unionByName(part)
    cells = tagged.groupBy("dataset", "y", "p").agg(F.count(F.lit(1)).alias("n"))
    y, p, n = F.col("y"), F.col("p"), F.col("n")
    zero = F.lit(0).cast("bigint")
    measured = y.isNotNull() & p.isNotNull()
    contrib = F.explode(F.array(
        F.struct(y.alias("grade"), F.when(measured, n).otherwise(zero).alias("support"),
                 F.when(measured & (y == p), n).otherwise(zero).alias("tp"), zero.alias("predicted"),
                 F.when(p.isNotNull(), n).otherwise(zero).alias("scored"),
                 F.when(p.isNull(), n).otherwise(zero).alias("quarantined")),
        F.struct(p.alias("grade"), zero.alias("support"), zero.alias("tp"),
                 F.when(measured, n).otherwise(zero).alias("predicted"), zero.alias("scored"),
                 zero.alias("quarantined")),
    )).alias("c")
    per_grade = (cells.select("dataset", contrib).groupBy("dataset", F.col("c.grade").alias("grade"))
                 .agg(*[F.sum(f"c.{k}").alias(k) for k in ("support", "tp", "predicted", "scored", "quarantined")]))
    support = F.col("support")
    per_dataset = per_grade.groupBy("dataset").agg(
        F.sum("scored").alias("n_scored"), F.sum("quarantined").alias("n_quarantined"),
        F.sum("support").alias("n_rows"), F.sum("tp").alias("n_correct"),
        F.sum(F.when(support > 0, support * F.try_divide(2.0 * F.col("tp"), support + F.col("predicted"))))
        .alias("_f1_weighted"))
    names = spark.createDataFrame([(n, i) for i, n in enumerate(datasets)], "dataset string, _order int")
    return (names.join(per_dataset, "dataset", "left").orderBy("_order")
            .select("dataset",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_scored", "n_quarantined", "n_rows", "n_correct")],
                    F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
                    F.when(F.col("n_rows") > 0, F.col("_f1_weighted") / F.col("n_rows")).alias("f1")))


def metrics_report(datasets: Mapping[str, DataFrame], label: str = LABEL, path: str | None = None,
                   prediction: str = "prediction") -> DataFrame:
    """``dataset, n_scored, n_rows, accuracy, f1`` per named scored dataset, written to
    ``path`` (replacing the previous report) when given and read back from there."""
    report = dataset_metrics(datasets, label, prediction).select("dataset", "n_scored", "n_rows", "accuracy", "f1")
    if path is None:
        return report
    write_metrics_table(report, path)
    return report.sparkSession.read.parquet(path)


def write_metrics_table(report: DataFrame, path: str) -> None:
    """Write a metrics report as a Parquet table, replacing the previous report."""
    report.coalesce(1).write.mode("overwrite").parquet(path)
