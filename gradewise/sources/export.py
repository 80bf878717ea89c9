"""Comma-separated exports of predictions and their exact read-back.

An export is a folder of part files, one per writing task, each starting
with a header line; it is never funnelled into one file or one task.  The
options make the text round-trip exactly:

* leading and trailing spaces of strings are kept (Spark trims them on
  write by default);
* quotes inside values are doubled, RFC 4180 style, rather than escaped
  with a backslash, so backslashes in notes survive;
* timestamps carry microseconds and an explicit offset;
* NULL is an empty field and an empty string is ``""``;
* doubles are written in Java's shortest round-trip form.

Values with line breaks are quoted and read back with ``multiLine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
}


def csv_write_options(sep: str = ",") -> dict[str, str]:
    return {**_COMMON, "sep": sep, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "quoteAll": "false"}


# On reading, an unquoted empty field is NULL and a quoted one (``""``) the
# empty string.  The reader maps a field to NULL when it equals ``nullValue``,
# and it sees both kinds of field as "" unless ``nullValue`` is a marker that
# never occurs in text; the parser then returns that marker for unquoted
# empty fields only.
_NULL_MARKER = "\u0000"


def csv_read_options(sep: str = ",") -> dict[str, str]:
    return {**_COMMON, "sep": sep, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "multiLine": "true", "mode": "FAILFAST", "emptyValue": "", "nullValue": _NULL_MARKER}


def write_predictions(df: DataFrame, path: str, sep: str = ",") -> str:
    """Replace the folder at ``path`` with header-bearing delimited part files."""
    df.write.mode("overwrite").options(**csv_write_options(sep)).csv(path)
    return path


def read_predictions(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """Read an export back with a declared schema (no type inference).

    ``FAILFAST`` turns any value that does not fit its declared type into an
    error instead of a silent NULL.
    """
    return spark.read.schema(schema).options(**csv_read_options(sep)).csv(path)
