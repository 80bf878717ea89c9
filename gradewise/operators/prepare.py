"""Preparing assay tables for fitting and scoring.

Column-name work (cleaning, selection, schema checks) reads only schemas and
runs on the driver in microseconds; row work (class exclusion, quarantine)
is a filter or projection that Spark fuses into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.functions.columns import (
    DEFAULT_EXCLUDED_GRADES,
    FEATURES,
    LABEL,
    NULL_LABEL,
    all_valid,
    first_bad_feature,
)

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def clean_name(name: str) -> str:
    """A header name with every double-quote character removed; nothing else changes."""
    return name.replace('"', "")


def clean_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned name in one projection.

    Over-quoted headers such as ``\"\"\"pH\"\"\"`` keep their quotes through
    Spark's CSV reader; this removes them.  Two names that clean to the same
    name are an error rather than a silent shadowing.
    """
    cleaned = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, cleaned):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both clean to {new!r}")
        seen[new] = raw
    return df.toDF(*cleaned)


def exclude_classes(df: DataFrame, label: str = LABEL,
                    classes: Iterable[int] = DEFAULT_EXCLUDED_GRADES) -> DataFrame:
    """Rows to fit: the label is present and not one of the excluded grades."""
    c = F.col(label)
    excluded = list(classes)
    cond = c.isNotNull()
    if excluded:
        cond = cond & ~c.isin(excluded)
    return df.where(cond)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def select_features(df: DataFrame, label: str = LABEL, features: Sequence[str] | None = None) -> list[str]:
    """Feature columns for fitting: the explicit list in its order, else every
    column but the label in table order."""
    if features is not None:
        missing = [f for f in features if f not in df.columns]
        if missing:
            raise ValueError(f"feature columns not in table: {missing}")
        return list(features)
    return [c for c in df.columns if c != label]


def check_numeric_features(df: DataFrame, features: Sequence[str]) -> None:
    """Stop with an error naming the first feature that is missing or not numeric."""
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in features:
        if name not in types:
            raise ValueError(f"feature column {name!r} is missing")
        if not is_numeric(types[name]):
            raise ValueError(f"feature column {name!r} is of type {types[name].simpleString()}, not numeric")


def feature_selection_report(spark: SparkSession, df: DataFrame, label: str = LABEL,
                             explicit: Sequence[str] = FEATURES) -> DataFrame:
    """One row per (selection, position): the explicit and the default selection."""
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for selection, chosen in (("explicit", select_features(df, label, explicit)),
                              ("default", select_features(df, label))):
        for pos, name in enumerate(chosen, start=1):
            rows.append((selection, pos, name, is_numeric(types[name])))
    schema = "selection string, position int, feature string, usable boolean"
    return spark.createDataFrame(rows, schema)


def schema_checks(df: DataFrame, table_name: str, features: Sequence[str] = FEATURES,
                  label: str | None = LABEL) -> list[tuple]:
    """``(table_name, column, present, spark_type, ok)`` for each required column.

    Features must be numeric and the label (when one is required) an integer.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    required = [(f, NUMERIC_TYPES) for f in features] + ([(label, INTEGER_TYPES)] if label is not None else [])
    out = []
    for name, allowed in required:
        dtype = types.get(name)
        out.append((table_name, name, dtype is not None,
                    dtype.simpleString() if dtype is not None else None,
                    dtype is not None and isinstance(dtype, allowed)))
    return out


SCHEMA_CHECK_SCHEMA = "table_name string, column string, present boolean, spark_type string, ok boolean"


def validate_schemas(spark: SparkSession, tables: dict[str, DataFrame], features: Sequence[str] = FEATURES,
                     label: str = LABEL) -> DataFrame:
    """Schema report for several tables; reads no rows."""
    rows = [r for name, df in tables.items() for r in schema_checks(df, name, features, label)]
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def require_valid_schemas(tables: dict[str, DataFrame], features: Sequence[str] = FEATURES,
                          label: str | None = LABEL) -> None:
    """Raise before any fit or write when a table lacks a feature or the label,
    or holds one with a wrong type.  Every problem is named.  ``label=None``
    checks the features only (scoring unlabelled rows)."""
    problems = []
    for name, df in tables.items():
        for table, column, present, spark_type, ok in schema_checks(df, name, features, label):
            if not present:
                problems.append(f"{table}.{column} is missing")
            elif not ok:
                problems.append(f"{table}.{column} has type {spark_type}")
    if problems:
        raise ValueError("schema check failed: " + "; ".join(problems))


def with_quarantine_reason(df: DataFrame, features: Sequence[str] = FEATURES, label: str | None = LABEL) -> DataFrame:
    """Add ``reason`` and ``bad_column``: the first NULL/NaN feature, else a
    NULL label; both NULL for a usable row."""
    bad = first_bad_feature(features)
    if label is not None:
        bad = F.coalesce(bad, F.when(F.col(label).isNull(),
                                     F.struct(F.lit(NULL_LABEL).alias("reason"),
                                              F.lit(None).cast("string").alias("bad_column"))))
    return df.withColumn("_bad", bad).select(
        *df.columns, F.col("_bad.reason").alias("reason"), F.col("_bad.bad_column").alias("bad_column"))


def usable_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows whose features are all valid (NULL checks reach the Parquet scan)."""
    return df.where(all_valid(features))


def fit_rows(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
             excluded: Iterable[int] = DEFAULT_EXCLUDED_GRADES) -> DataFrame:
    """Rows the classifier is fitted on: usable, labelled, grade not excluded."""
    return exclude_classes(usable_rows(df, features), label, excluded)


def write_quarantine_split(df: DataFrame, path: str, features: Sequence[str] = FEATURES,
                           label: str | None = LABEL) -> tuple[str, str]:
    """Write usable and quarantined rows as two Parquet tables in one pass.

    The rows are tagged once and written with ``partitionBy`` on the tag, so
    the input is read a single time; ``<path>/status=usable`` and
    ``<path>/status=quarantined`` are each a complete table.
    """
    tagged = with_quarantine_reason(df, features, label).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("usable")).otherwise(F.lit("quarantined")))
    tagged.write.mode("overwrite").partitionBy("status").parquet(path)
    return f"{path}/status=usable", f"{path}/status=quarantined"


def read_quarantine_split(spark: SparkSession, path: str, status: str, columns: T.StructType) -> DataFrame:
    """One side (``usable`` or ``quarantined``) of a split written above, of a table with ``columns``.

    Reading the parent folder and filtering on the partition column prunes
    to one folder, and yields an empty table when that side had no rows.
    """
    schema = T.StructType([*columns, *[T.StructField(c, T.StringType()) for c in ("reason", "bad_column", "status")]])
    return spark.read.schema(schema).parquet(path).where(F.col("status") == status).drop("status")
