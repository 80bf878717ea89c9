"""Ranges that accuracy and weighted F1 would fall in by chance, from resampling assays.

All rows of an assay are drawn together, as copies and resends say nothing new.  Assays are first dealt into ``GROUPS`` groups by a hash of
their id and each group's pairs of true and predicted grade are counted: one combinable aggregate, however many rows there are.  The
groups are then drawn with replacement, which varies the metrics as drawing single assays does.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.functions.columns import LABEL

GROUPS, DRAWS = 10_000, 4_000
#: Draws measured at once; bounds the memory for their weights.
DRAWS_AT_ONCE = 250
RANGE = (2.5, 97.5)
SCHEMA = "dataset string, metric string, n_rows long, estimate double, low double, high double"


def measured(counts: np.ndarray, true: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Accuracy and weighted F1 of each row of ``counts``, whose columns count rows by ``true`` and ``predicted`` grade."""
    total = counts.sum(axis=1)
    f1 = np.zeros(len(counts))
    for grade in np.unique(true):
        actual, guessed = counts[:, true == grade].sum(axis=1), counts[:, predicted == grade].sum(axis=1)
        hits = counts[:, (true == grade) & (predicted == grade)].sum(axis=1)
        f1 += actual * 2 * hits / np.maximum(actual + guessed, 1)
    return np.stack([counts[:, true == predicted].sum(axis=1), f1]) / np.maximum(total, 1)


def _ranges(cells: pd.DataFrame) -> pd.DataFrame:
    """Both metrics of one dataset with their ranges, from its counts by group and pair of grades."""
    pairs, pair = np.unique(cells[["true", "predicted"]].to_numpy(np.float64), axis=0, return_inverse=True)
    groups, group = np.unique(cells["part"], return_inverse=True)
    counts = np.zeros((len(groups), len(pairs)))
    counts[group, pair.ravel()] = cells["n"]
    true, predicted = pairs.T
    rng, n = np.random.default_rng(0), len(groups)
    draws = [measured(rng.multinomial(n, np.full(n, 1 / n), DRAWS_AT_ONCE) @ counts, true, predicted) for _ in range(DRAWS // DRAWS_AT_ONCE)]
    low, high = np.percentile(np.concatenate(draws, axis=1), RANGE, axis=1)
    estimate = measured(counts.sum(axis=0, keepdims=True), true, predicted)[:, 0]
    return pd.DataFrame({"dataset": cells["dataset"].iloc[0], "metric": ["accuracy", "f1"], "n_rows": int(counts.sum()), "estimate": estimate, "low": low, "high": high})


def metric_ranges(scored: dict[str, DataFrame], label: str = LABEL, key: str = "assay_id") -> DataFrame:
    """``(dataset, metric, n_rows, estimate, low, high)`` of scored rows by dataset, with their 95% ranges.

    Rows without a label or a prediction are not measured; a dataset without measured rows has NULL metrics.
    """
    group = F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("part")
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("dataset"), group, F.col(label).cast("double").alias("true"), F.col("prediction").alias("predicted"))
                                          for name, df in scored.items()])
    cells = rows.groupBy("dataset", "part", "true", "predicted").agg(F.count("*").alias("n")).where(F.col("true").isNotNull() & F.col("predicted").isNotNull())
    spark = rows.sparkSession
    names = spark.createDataFrame([(name, metric) for name in scored for metric in ("accuracy", "f1")], "dataset string, metric string")
    found = names.join(cells.groupBy("dataset").applyInPandas(_ranges, SCHEMA), ["dataset", "metric"], "left")
    return found.withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("long"))
