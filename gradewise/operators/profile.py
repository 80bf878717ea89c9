"""Data-quality profiles of the assay tables, computed before any fit.

Each profile is one aggregation pass per table whose partial results are
combined on the map side; the per-table rows are unpivoted afterwards, on
the aggregated row, never on the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions.columns import FEATURES, LABEL, valid_or_null

QUANTILE_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _unpivot_features(row: DataFrame, table_name: str, features: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn one wide aggregate row (``<feature>__<field>``) into one row per feature."""
    structs = [F.struct(F.lit(f).alias("feature"), *[F.col(f"{f}__{k}").alias(k) for k in fields])
               for f in features]
    return row.select(F.lit(table_name).alias("table_name"), F.explode(F.array(*structs)).alias("s")).select(
        "table_name", "s.*")


def feature_profile(tables: Mapping[str, DataFrame], features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows, NULLs, NaNs, min, max, mean and sample stddev of valid values per feature.

    NaN readings are counted and then left out of the statistics (Spark orders
    NaN above every number, so it would otherwise become the maximum).
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__n_rows")]
        for f in features:
            v = valid_or_null(f)
            aggs += [
                F.count_if(F.col(f).isNull()).alias(f"{f}__n_null"),
                F.count_if(F.isnan(F.col(f))).alias(f"{f}__n_nan"),
                F.min(v).alias(f"{f}__min"),
                F.max(v).alias(f"{f}__max"),
                F.avg(v).alias(f"{f}__mean"),
                F.stddev_samp(v).alias(f"{f}__stddev"),
            ]
        row = df.agg(*aggs)
        for f in features:
            row = row.withColumn(f"{f}__n_rows", F.col("__n_rows"))
        parts.append(_unpivot_features(row, name, features,
                                       ["n_rows", "n_null", "n_nan", "min", "max", "mean", "stddev"]))
    return _union_all(parts).select(
        "table_name", "feature", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"),
        F.col("n_nan").cast("bigint"), "min", "max", "mean", "stddev")


def feature_quantiles(tables: Mapping[str, DataFrame], features: Sequence[str] = FEATURES,
                      probs: Sequence[float] = QUANTILE_PROBS, accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles of valid values (Greenwald-Khanna sketches).

    ``percentile_approx`` keeps a mergeable sketch per task, so the pass is
    one partial-and-final aggregation; with ``accuracy=1000`` the rank error
    is at most 1/1000 of the values, ten times inside a 1% review tolerance,
    and each sketch stays a few kilobytes.  Every reported value is one of
    the values.
    """
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    parts = []
    for name, df in tables.items():
        row = df.agg(*[F.percentile_approx(valid_or_null(f), list(probs), accuracy).alias(f"{f}__q")
                       for f in features])
        for f in features:
            for i, n in enumerate(names):
                row = row.withColumn(f"{f}__{n}", F.col(f"{f}__q")[i])
        parts.append(_unpivot_features(row, name, features, names))
    return _union_all(parts).select("table_name", "feature", *names)


def label_distribution(tables: Mapping[str, DataFrame], label: str = LABEL) -> DataFrame:
    """Rows per grade in each table, NULL grade included, and its share of the table."""
    parts = [df.groupBy(F.col(label).alias("quality")).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "quality", "n_rows")
             for name, df in tables.items()]
    counts = _union_all(parts)
    total = F.sum("n_rows").over(Window.partitionBy("table_name"))
    return counts.select("table_name", "quality", F.col("n_rows").cast("bigint"),
                         (F.col("n_rows") / total).alias("share"))


def exact_duplicate_report(tables: Mapping[str, DataFrame], key: str = "assay_id") -> DataFrame:
    """Rows, distinct rows, repeated rows and repeated ids per table.

    Rows are compared on every column (NULL equals NULL, NaN equals NaN)
    through two independent hashes of the whole row, grouped together with
    the key column.  Only those ~20 bytes per row are shuffled, not the rows
    with their multi-kilobyte notes; two different rows of one key would
    have to agree on 96 hash bits to be mistaken for copies.
    """
    parts = []
    for name, df in tables.items():
        # The NULL mask keeps rows that hold NULL in different columns apart
        # (hash functions skip NULL inputs).
        cols = [F.col(c) for c in df.columns] + [F.array(*[F.col(c).isNull() for c in df.columns])]
        per_row = df.select(F.col(key).alias("_key"), F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2"))
        distinct_rows = per_row.groupBy("_key", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
        per_key = distinct_rows.groupBy("_key").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
        parts.append(per_key.agg(
            F.sum("_rows").alias("n_rows"),
            F.sum("_distinct").alias("n_distinct_rows"),
            F.count_if(F.col("_rows") > 1).alias("n_repeated_ids"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return _union_all(parts).select(
        "table_name",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_distinct_rows"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        F.coalesce(F.col("n_rows") - F.col("n_distinct_rows"), F.lit(0)).cast("bigint").alias("n_repeated_rows"),
        F.col("n_repeated_ids").cast("bigint").alias("n_repeated_ids"))


def approx_distinct(tables: Mapping[str, DataFrame], key: str = "assay_id", rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct keys per table.

    The sketch is a fixed-size, mergeable aggregate buffer: one pass, no
    shuffle of keys.  ``rsd=0.01`` keeps the estimate within about 1%.
    """
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                    F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_distinct"))
             .select(F.lit(name).alias("table_name"), "n_rows", "approx_distinct")
             for name, df in tables.items()]
    return _union_all(parts)


def feature_drift(scored_rows: DataFrame, reference: DataFrame, key: str,
                  features: Sequence[str] = FEATURES) -> DataFrame:
    """Per (key, feature): count, mean and sample stddev of valid readings, the
    reference mean and stddev, and the shift of the mean in reference stddevs.

    Both sides are one aggregation pass each (all features at once); only the
    aggregated rows are unpivoted and joined, by feature name.
    """
    def stats(df: DataFrame, keys: list[str]) -> DataFrame:
        aggs = []
        for f in features:
            v = valid_or_null(f)
            aggs += [F.count(v).alias(f"{f}__n"), F.avg(v).alias(f"{f}__mean"), F.stddev_samp(v).alias(f"{f}__std")]
        row = df.groupBy(*keys).agg(*aggs)
        structs = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n"),
                            F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__std").alias("std"))
                   for f in features]
        return row.select(*keys, F.explode(F.array(*structs)).alias("s")).select(*keys, "s.*")

    current = stats(scored_rows, [key])
    base = stats(reference, []).select("feature", F.col("mean").alias("reference_mean"),
                                       F.col("std").alias("reference_stddev"))
    return current.join(base, "feature").select(
        key, "feature", F.col("n").cast("bigint").alias("n_rows"), "mean", F.col("std").alias("stddev"),
        "reference_mean", "reference_stddev",
        F.when(F.col("reference_stddev") > 0,
               (F.col("mean") - F.col("reference_mean")) / F.col("reference_stddev")).alias("shift"))
