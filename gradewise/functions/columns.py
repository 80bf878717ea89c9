"""Column names and column expressions shared by every job.

Everything here builds Catalyst expressions, so it runs inside whole-stage
codegen on the executors; nothing touches rows on the Python side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The eleven lab readings of an assay, in the order the model packs them.
FEATURES: tuple[str, ...] = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

# The taster grade: an integer used directly as the class slot.
LABEL = "quality"

# Grades the classifier is fitted without: grade 3 is too rare to learn.
DEFAULT_EXCLUDED_GRADES: tuple[int, ...] = (3,)

# Quarantine reasons, in the order they are checked.
NULL_FEATURE = "null_feature"
NAN_FEATURE = "nan_feature"
NULL_LABEL = "null_label"


def is_valid_number(name: str) -> Column:
    """True when the column holds a real reading: not NULL and not NaN."""
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c)


def all_valid(features: Sequence[str] = FEATURES) -> Column:
    """True when every feature of the row is a usable number.

    The NULL checks are plain ``IsNotNull`` predicates, so a filter on this
    expression pushes them into the Parquet scan.
    """
    return reduce(lambda a, b: a & b, [is_valid_number(f) for f in features])


def valid_or_null(name: str) -> Column:
    """The reading itself, or NULL when it is NaN (so aggregates skip it)."""
    c = F.col(name)
    return F.when(~F.isnan(c), c)


def first_bad_feature(features: Sequence[str] = FEATURES) -> Column:
    """Struct ``(reason, bad_column)`` for the first NULL or NaN feature, else NULL."""
    checks = []
    for f in features:
        c = F.col(f)
        checks.append(
            F.when(c.isNull(), F.struct(F.lit(NULL_FEATURE).alias("reason"), F.lit(f).alias("bad_column")))
            .when(F.isnan(c), F.struct(F.lit(NAN_FEATURE).alias("reason"), F.lit(f).alias("bad_column")))
        )
    return F.coalesce(*checks)


def utc_wall_clock(spark: SparkSession, name: str) -> Column:
    """A TIMESTAMP column as its UTC wall-clock time (TIMESTAMP_NTZ).

    Formatting or truncating the result never depends on the session time
    zone, so month and hour keys are the same on every cluster.
    """
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), F.col(name).cast("timestamp_ntz"))


def utc_hour_start(name: str) -> Column:
    """Start of the UTC hour holding the instant, as a TIMESTAMP."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(name)) / 3600) * 3600)
