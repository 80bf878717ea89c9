"""Reading the assay tables.

Assay tables are Parquet: column pruning and NULL-check pushdown reach the
scan, and ``ReadSchema`` shows only the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gradewise.functions.columns import FEATURES
from gradewise.sources.storage import table_path

TRAINING = "wine_assays"
HOLDOUT = "holdout_assays"
INCOMING = "incoming_assays"
LINES = "delimited_lines"

_FEATURE_FIELDS = [T.StructField(f, T.DoubleType(), True) for f in FEATURES]

# Declared schema of the incoming deliveries, used by the streaming readers.
INCOMING_SCHEMA = T.StructType([
    T.StructField("assay_id", T.LongType(), True),
    T.StructField("delivery_no", T.IntegerType(), True),
    T.StructField("winery_id", T.LongType(), True),
    T.StructField("color", T.StringType(), True),
    *_FEATURE_FIELDS,
    T.StructField("quality", T.IntegerType(), True),
    T.StructField("measured_at", T.TimestampType(), True),
    T.StructField("arrived_at", T.TimestampType(), True),
])

# Declared schema of the labelled assay tables.
ASSAY_SCHEMA = T.StructType([
    T.StructField("assay_id", T.LongType(), True),
    T.StructField("winery_id", T.LongType(), True),
    T.StructField("lot_code", T.StringType(), True),
    T.StructField("color", T.StringType(), True),
    *_FEATURE_FIELDS,
    T.StructField("quality", T.IntegerType(), True),
    T.StructField("measured_at", T.TimestampType(), True),
    T.StructField("lab_note", T.StringType(), True),
])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def with_prediction(schema: T.StructType) -> T.StructType:
    """A copy of ``schema`` with a trailing ``prediction double`` field (the original is untouched)."""
    return T.StructType([*schema.fields, T.StructField("prediction", T.DoubleType(), True)])
