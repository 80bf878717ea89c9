"""How far a winery's readings have moved, from stored daily summaries.

A summary holds, for each winery and UTC day, every reading's number of valid values and a quantile sketch.  Sketches merge, so any
period is compared with any other from its days' summaries, and its rows are never read again.  The distance of two
periods is the greatest difference between their shares of values at most ``x`` (Kolmogorov-Smirnov).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.functions.columns import FEATURES, utc_wall_clock, valid_or_null

#: Values a sketch keeps at most at each level: shares are right within about 0.4%.
SKETCH_SIZE = 800
#: Steps of the shares at which a sketch is read.
STEPS = 500


def daily_summaries(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``(winery_id, day, n_<feature>, sketch_<feature>, ...)``; NULL and NaN readings don't count."""
    day = F.to_date(utc_wall_clock(df.sparkSession, "measured_at")).alias("day")
    values = [(f, valid_or_null(f)) for f in features]
    return df.groupBy("winery_id", day).agg(*[x for f, v in values for x in (
        F.count(v).alias(f"n_{f}"), F.kll_sketch_agg_double(v, F.lit(SKETCH_SIZE)).alias(f"sketch_{f}"))])


def summaries_of(summaries: DataFrame, *period: Column, features: Sequence[str] = FEATURES) -> DataFrame:
    """Daily summaries merged by winery and ``period``, a row per feature: ``(winery_id, ..., feature, n, sketch)``."""
    merged = summaries.groupBy("winery_id", *period).agg(*[x for f in features for x in (
        F.sum(f"n_{f}").alias(f"n_{f}"), F.kll_merge_agg_double(F.when(F.col(f"n_{f}") > 0, F.col(f"sketch_{f}"))).alias(f"sketch_{f}"))])
    by_feature = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"n_{f}").alias("n"), F.col(f"sketch_{f}").alias("sketch")) for f in features])
    keys = [c for c in merged.columns if not c.startswith(("n_", "sketch_"))]
    return merged.select(*keys, F.inline(by_feature))


def values_by_share(sketch: Column) -> Column:
    """The values below which each ``STEPS``-th of a sketch's values lies, in order."""
    return F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)]))


@F.pandas_udf(T.DoubleType())
def distance(a: pd.Series, b: pd.Series) -> pd.Series:
    """The greatest difference between the shares of values at most ``x``, over all ``x``, from the values by share of both sides."""
    def greatest(x: np.ndarray | None, y: np.ndarray | None) -> float | None:
        if x is None or y is None:
            return None
        both = np.concatenate([x, y])
        return float(np.abs(np.searchsorted(x, both, "right") - np.searchsorted(y, both, "right")).max() / STEPS)

    return pd.Series([greatest(x, y) for x, y in zip(a, b)], dtype="float64")


def yearly_drift(incoming: DataFrame, training: DataFrame) -> DataFrame:
    """``(winery_id, year, feature, n_incoming, n_training, distance)`` from the daily summaries of both tables.

    Each year of a winery's incoming readings is compared with all of its training readings.  A NULL winery is one of its own; without
    values on either side the distance is NULL.
    """
    known = summaries_of(training).toDF("_winery", "_feature", "_n", "_sketch")
    years = summaries_of(incoming, F.year("day").alias("year"))
    same = F.col("winery_id").eqNullSafe(F.col("_winery")) & (F.col("feature") == F.col("_feature"))
    both = years.join(known, same, "left")
    values = [F.when((F.col("n") > 0) & (F.col("_n") > 0), values_by_share(F.col(c))) for c in ("sketch", "_sketch")]
    return both.select("winery_id", "year", "feature", F.col("n").alias("n_incoming"), F.coalesce("_n", F.lit(0)).cast("long").alias("n_training"),
                       distance(*values).alias("distance"))
