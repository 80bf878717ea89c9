"""Lab export files: semicolon-separated text with a header line.

Export files come with dirty headers (quoted, over-quoted, reordered, with or
without the grade column) and dirty lines (``NA``, decimal commas, blank
lines, carriage returns, missing or surplus fields).  Spark's CSV reader
binds columns by position across all files of a read, so files with
different column orders would silently swap values.  Instead the files are
read as lines and every data line is bound to *its own file's* header by
cleaned column name:

1. :func:`read_lines` reads the files as text and numbers each file's lines
   (``file_name, line_no, line``) without shuffling the lines;
2. :func:`parse_lines` joins each data line with its file's header (one row
   per file, which adaptive execution broadcasts when small) and pulls every
   target column out by position with built-in array functions, into an
   explicit schema: no type is ever inferred.

Everything runs as JVM expressions; no Python touches a line.
For files that all share one layout, :func:`read_delimited_table` is
Spark's CSV reader with a declared schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.functions.columns import FEATURES, LABEL

# A number: optional sign, digits, optionally '.' and digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Any decimal number, also without digits on one side of the point or with an exponent.
DECIMAL_PATTERN = r"^\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*\z"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A record of quoted text: it ends at a line feed outside quotes.  A quote inside quotes is doubled.
QUOTED_RECORD = r'(?:[^"\n]++|"(?:[^"]++|"")*+")++'

# Files up to this size are read as one value each; larger ones by splits.
WHOLE_FILE_LIMIT = 64 * 1024 * 1024


def _strip_one_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def _trim_all(c: Column) -> Column:
    """Trim white space (including tabs and carriage returns) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_header_field(c: Column) -> Column:
    """Header field to column name: quotes removed, lower case, spaces and dots to underscores."""
    return F.translate(F.lower(F.regexp_replace(c, '"', "")), " .", "__")


def header_fields(line: Column, sep: str = ";") -> Column:
    """The raw fields of a header line, one trailing carriage return dropped."""
    return F.split(_strip_one_cr(line), _sep_regex(sep), -1)


def _sep_regex(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def quoted_fields(line: Column, sep: str = ";") -> Column:
    """The fields of a line as written; a separator inside double quotes belongs to its field."""
    parts = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(_sep_regex(sep) + r'((?:"(?:[^"]++|"")*+"|[^"' + _sep_regex(sep) + "]++)*+)"), F.lit(1))
    return F.when(line.contains('"'), parts).otherwise(F.split(line, _sep_regex(sep), -1))


def unquoted(field: Column) -> Column:
    """A field's value: without the quotes around it, and with doubled quotes inside them made single."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(r'(?s)^".*"$'), inner).otherwise(field)


def _root_pattern(root: str) -> str:
    """Regex matching a file URI under ``root`` and capturing the relative path."""
    path = root
    if "://" in path:
        path = "/" + path.split("://", 1)[1].split("/", 1)[1]
    elif path.startswith("file:"):
        path = path[len("file:"):]
    path = "/" + path.strip("/")
    return r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?" + "\\Q" + path + "\\E(?:/(.*))?$"


def _relative_name(path: Column, root: str) -> Column:
    """The path below ``root``, or the file's own name when ``root`` is the file."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    below = F.regexp_extract(decoded, _root_pattern(root), 1)
    return F.when(below == "", F.element_at(F.split(decoded, "/"), -1)).otherwise(below)


def read_file_lines(spark: SparkSession, root: str, max_bytes: int | None = None, quoted: bool = False,
                    sep: str = ";") -> DataFrame:
    """All text files under ``root`` as ``(file_name, line_no, line, names)``, one file per row read.

    Each file is read whole (``wholetext``), split on line feeds and exploded
    with its positions, so line numbers are exact and every line carries its
    file's cleaned column ``names``: one narrow scan, no aggregate, no join
    and no shuffle, however many files there are.  Suited to export files
    (a few thousand lines each); for files too large to hold as one value use
    :func:`read_lines`.  Lines keep a trailing carriage return; blank lines
    are kept.  ``max_bytes`` restricts the read to files up to that size;
    larger files are pruned from the listing and never opened.  With ``quoted``
    a line runs on over line feeds inside double quotes, and blank lines are left out.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    if max_bytes is not None:
        files = files.where(F.col("_metadata.file_size") <= max_bytes)
    # Reading by lines drops a byte-order mark, so it is dropped here too.
    files = files.select(F.col("_metadata.file_path").alias("path"), F.regexp_replace("value", "^\ufeff", "").alias("value"))
    raw = F.split(F.col("value"), "\n", -1)
    if quoted:
        raw = F.when(F.col("value").contains('"'), F.regexp_extract_all("value", F.lit(QUOTED_RECORD), F.lit(0))).otherwise(raw)
    lines = (F.when(F.col("value") == "", F.array().cast("array<string>"))
             .when(F.lit(quoted) & F.col("value").contains('"'), raw)
             .when(F.col("value").endswith("\n"), F.slice(raw, 1, F.size(raw) - 1))
             .otherwise(raw))
    per_file = files.select(_relative_name(F.col("path"), root).alias("file_name"),
                            lines.alias("lines"))
    # The names are taken before exploding: once per file, and exploded rows
    # never carry the file's whole line array.
    named = per_file.select("file_name", _clean_names(F.try_element_at("lines", F.lit(1)), sep).alias("names"), "lines")
    # Without "outer", Spark splits each file once more to see if it has lines.
    return (named.select("file_name", "names", F.posexplode_outer("lines").alias("pos", "line")).where(F.col("line").isNotNull())
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "names"))


def read_lines(spark: SparkSession, root: str, min_bytes: int | None = None) -> DataFrame:
    """All text files under ``root`` as ``(file_name, line_no, line)``, for files of any size.

    ``file_name`` is the path relative to ``root``; ``line`` keeps a trailing
    carriage return, and blank lines are kept, so line numbers match the file.

    Numbering does not shuffle the lines.  Within one input split, rows keep
    file order and ``monotonically_increasing_id`` is consecutive, so a line's
    number is its id minus the split's first id, plus the lines of the
    file's earlier splits.  Only the per-split summary (one row per split,
    fixed-width columns so it is a hash aggregate) is aggregated and joined
    back, broadcast by adaptive execution while it is small.  ``min_bytes``
    restricts the read to files of at least that size (others are pruned).
    """
    text = spark.read.option("recursiveFileLookup", "true").text(root, lineSep="\n")
    if min_bytes is not None:
        text = text.where(F.col("_metadata.file_size") >= min_bytes)
    scan = (text
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_block_start").alias("block_start"),
                    F.monotonically_increasing_id().alias("seq"),
                    F.col("value").alias("line")))
    splits = scan.groupBy("path", "block_start").agg(F.min("seq").alias("first_seq"),
                                                     F.count(F.lit(1)).alias("n_lines"))
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)))
    return (scan.join(splits, ["path", "block_start"])
            .select(_relative_name(F.col("path"), root).alias("file_name"),
                    (F.col("offset") + F.col("seq") - F.col("first_seq") + 1).cast("int").alias("line_no"),
                    "line"))


def read_export_lines(spark: SparkSession, root: str, whole_file_limit: int = WHOLE_FILE_LIMIT, quoted: bool = False,
                      sep: str = ";") -> DataFrame:
    """``(file_name, line_no, line, names)`` for every file under ``root``, routed by size.

    Files up to ``whole_file_limit`` bytes (every ordinary export) are read
    whole; a larger file, even one holding a third of all lines, is read by
    splits across many tasks, and its header joins its lines through a table
    of one row per large file.  Each file is listed by one branch only.
    With ``quoted``, values of files read whole may hold line breaks (see
    :func:`read_file_lines`); a file that is read by splits must have none.
    """
    small = read_file_lines(spark, root, max_bytes=whole_file_limit, quoted=quoted, sep=sep)
    large = read_lines(spark, root, min_bytes=whole_file_limit + 1)
    headers = large.where(F.col("line_no") == 1).select("file_name", _clean_names(F.col("line"), sep).alias("names"))
    return small.unionByName(large.join(headers, "file_name"))


def _clean_names(header: Column, sep: str) -> Column:
    return F.transform(quoted_fields(_strip_one_cr(header), sep), clean_header_field)


def file_headers(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``(file_name, raw_names, names)`` from line 1 of every file."""
    raw = header_fields(F.col("line"), sep)
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", raw.alias("raw_names"))
            .select("file_name", "raw_names",
                    F.transform("raw_names", clean_header_field).alias("names")))


def header_report(lines: DataFrame, sep: str = ";") -> DataFrame:
    """One row per header field: ``(file_name, position, raw_name, clean_name)``.

    The clean name only removes double quotes; case, spaces and order stay.
    """
    raw = header_fields(F.col("line"), sep)
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", F.posexplode(raw).alias("pos", "raw_name"))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
                    F.regexp_replace("raw_name", '"', "").alias("clean_name")))


def role_of(file_name: Column) -> Column:
    """The folder a file sits in (``train``, ``holdout`` or ``score``); NULL for a file in no folder."""
    return F.try_element_at(F.split(file_name, "/"), F.lit(-2))


def _with_names(lines: DataFrame, sep: str) -> DataFrame:
    """Non-blank data lines with their file's cleaned header ``names``.

    Lines read by :func:`read_file_lines` carry their file's names; for
    other line tables, line 1 of each file is joined back by file name (one
    row per file, which adaptive execution broadcasts while small).
    """
    body = _strip_one_cr(F.col("line"))
    data = lines.where((F.col("line_no") > 1) & (_trim_all(body) != ""))
    if "names" in lines.columns:
        return data
    return data.join(file_headers(lines, sep).select("file_name", "names"), "file_name")


def _data_lines(lines: DataFrame, sep: str) -> DataFrame:
    """Non-blank data lines with header ``names`` and their split ``fields``."""
    return _with_names(lines, sep).withColumn("fields", F.split(_strip_one_cr(F.col("line")), _sep_regex(sep), -1))


def _with_places(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``places``: where each of ``names`` stands in the line's header, 0 for none."""
    return lines.withColumn("places", F.array(*[F.array_position("names", F.lit(name)).cast("int") for name in names]))


def _picked(values: str, place: int) -> Column:
    """The value of the line under the name that is ``place``-th in ``places``, from 0; NULL without one."""
    at = F.col("places")[place]
    return F.when(at > 0, F.try_element_at(values, at))


def parse_cells(count: int) -> Column:
    """The fields under the first ``count`` of ``places``, each as ``number`` and ``filled``, which tells if it holds anything.

    ``number`` is a decimal number, with white space around it or none; it is NULL for other text and for numbers beyond a double.
    This is one expression for all columns of a table: with one for each, the code that Spark generates for a
    row outgrows what the JVM compiles, and runs many times slower.
    """
    def cell(x: Column) -> Column:
        number = F.when(x.rlike(DECIMAL_PATTERN) & (F.abs(x.cast("double")) < float("inf")), x.cast("double"))
        return F.struct(number.alias("number"), x.rlike(r"\S").alias("filled"))

    return F.transform(F.array(*[_picked("fields", i) for i in range(count)]), cell)


def parse_integer(field: Column) -> Column:
    t = _trim_all(field)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_lines(lines: DataFrame, features: Sequence[str] = FEATURES, label: str | None = LABEL,
                sep: str = ";") -> DataFrame:
    """Typed rows ``(file_name, role, features..., label)`` from export lines.

    Columns bind by cleaned header name.  A field is a double when it is a
    number with ``.`` as decimal mark; empty, ``NA`` or decimal-comma fields
    are NULL.  The label is an int when its field is an integer, and NULL
    when the file has no label column.  Missing trailing fields are NULL,
    surplus fields are ignored and blank lines yield no row.
    """
    data = _with_places(_data_lines(lines, sep), [*features, *([] if label is None else [label])]).withColumn("cells", parse_cells(len(features)))
    cols = [F.col("cells")[i]["number"].alias(f) for i, f in enumerate(features)]
    if label is not None:
        cols.append(parse_integer(_picked("fields", len(features))).alias(label))
    return data.select("file_name", role_of(F.col("file_name")).alias("role"), *cols)


def read_delimited(spark: SparkSession, root: str, features: Sequence[str] = FEATURES,
                   label: str | None = LABEL, sep: str = ";", whole_files: bool = True) -> DataFrame:
    """Read every export file under ``root`` into one typed table.

    By default files are routed by size (:func:`read_export_lines`);
    ``whole_files=False`` reads every file by splits.
    """
    lines = read_export_lines(spark, root, sep=sep) if whole_files else read_lines(spark, root)
    return parse_lines(lines, features, label, sep)


def column_names(spark: SparkSession, path: str, sep: str = ";") -> list[str]:
    """Cleaned column names from the first line of the file, or of one file of the folder, at ``path``."""
    header = spark.read.options(header="true", sep=sep, recursiveFileLookup="true").csv(path).columns
    names = [c.replace('"', "").lower().translate(str.maketrans(" .", "__")) for c in header]
    if repeated := sorted({c for c in names if names.count(c) > 1}):
        raise ValueError(f"columns of {path} share a cleaned name: {', '.join(repeated)}")
    return names


def whole_number(value: Column) -> Column:
    """A number like ``6.0`` as an integer; NULL for one that is not whole or beyond an integer."""
    return F.when(value == F.floor(value), value.try_cast("int"))


def numeric_rows(lines: DataFrame, features: Sequence[str], label: str = LABEL, sep: str = ";", text: Sequence[str] = ()) -> DataFrame:
    """Rows of the columns ``text``, ``features`` and ``label``; ``_filled_`` before a number's name tells if its field holds anything."""
    names = [*features, label]
    data = _with_names(lines, sep).withColumn("raw", quoted_fields(_strip_one_cr(F.col("line")), sep)).withColumn("fields", F.transform("raw", unquoted))
    data = _with_places(data, [*names, *text]).withColumn("cells", parse_cells(len(names)))
    kept = [F.when(_picked("raw", i) != "", _picked("fields", i)).alias(c) for i, c in enumerate(text, len(names))]
    return data.select(*kept, *[F.col("cells")[i]["number"].alias(f) for i, f in enumerate(features)], whole_number(F.col("cells")[len(features)]["number"]).alias(label),
                       *[F.col("cells")[i]["filled"].alias(f"_filled_{f}") for i, f in enumerate(names)])


def write_numeric_table(spark: SparkSession, path: str, table_path: str, features: Sequence[str],
                        label: str = LABEL, sep: str = ";", text: Sequence[str] = ()) -> DataFrame:
    """Parse the file or flat folder at ``path`` into a Parquet table of the columns ``text``, ``features`` and ``label``.

    Values may be quoted, and files may differ in column order.  An empty field is NULL.  Any other field of a feature must be a
    number, and that of the label a whole one: others are counted while the table is written, in the same pass, and
    stop the job with an error naming the columns.  ``text`` columns are kept letter by letter.
    """
    names = [*features, label]
    parsed = numeric_rows(read_export_lines(spark, path, quoted=True, sep=sep), features, label, sep, text)
    wrong = Observation()
    parsed = parsed.observe(wrong, *[F.count_if(F.col(f"_filled_{f}") & F.col(f).isNull()).alias(f) for f in names])
    parsed.select(*text, *names).write.mode("overwrite").parquet(table_path)
    not_numeric = [f for f in features if wrong.get.get(f)]
    if not_numeric:
        raise ValueError(f"feature columns not numeric in {path}: {', '.join(not_numeric)}")
    if wrong.get.get(label):
        raise ValueError(f"grade column {label} has values that are not whole numbers in {path}")
    return spark.read.parquet(table_path)


def quarantine_lines(lines: DataFrame, label: str = LABEL, sep: str = ";") -> DataFrame:
    """Data lines that cannot load as a complete numeric row, with the reason.

    Reasons, first that applies: ``field_count`` (not as many fields as the
    header), ``empty_field``, ``not_numeric`` (a non-label field is not a
    number) and ``label_not_integer``.  Blank lines are skipped, not
    quarantined.  Output: ``(file_name, line_no, reason, line)``.
    """
    data = _data_lines(lines, sep)
    label_pos = F.array_position(F.col("names"), F.lit(label)).cast("int")
    trimmed = F.transform("fields", lambda x: _trim_all(x))
    indexed = F.transform(trimmed, lambda x, i: F.struct(x.alias("v"), (i + 1).alias("pos")))
    not_numeric = F.exists(indexed, lambda s: (s["pos"] != label_pos) & ~s["v"].rlike(NUMBER_PATTERN))
    label_field = F.try_element_at(trimmed, label_pos)
    reason = (F.when(F.size("fields") != F.size("names"), F.lit("field_count"))
              .when(F.exists(trimmed, lambda x: x == ""), F.lit("empty_field"))
              .when(not_numeric, F.lit("not_numeric"))
              .when((label_pos > 0) & ~label_field.rlike(INTEGER_PATTERN), F.lit("label_not_integer")))
    return (data.select("file_name", "line_no", reason.alias("reason"), "line")
            .where(F.col("reason").isNotNull()))


def infer_column_types(lines: DataFrame, sep: str = ";") -> DataFrame:
    """The type each cleaned column gets when a role's files are read together.

    ``int`` when every non-empty field is an integer within 32 bits, else
    ``double`` when every one is a ``.``-decimal number, else ``string``; a
    column with no non-empty field is ``string``.  Fields are only stripped
    of a trailing carriage return.  One combinable aggregation per
    ``(role, column)``, so each task sends a few flags, not its fields.
    """
    headers = file_headers(lines, sep).withColumn("role", role_of(F.col("file_name")))
    data = _data_lines(lines, sep).select(role_of(F.col("file_name")).alias("role"), "names", "fields")
    cells = data.select("role", F.posexplode("names").alias("pos", "column"), "fields").select(
        "role", "column", F.try_element_at(F.col("fields"), (F.col("pos") + 1).cast("int")).alias("v"))
    filled = F.col("v").isNotNull() & (F.col("v") != "")
    is_int = F.col("v").rlike(INTEGER_PATTERN) & F.col("v").try_cast("int").isNotNull()
    is_num = F.col("v").rlike(NUMBER_PATTERN)
    flags = cells.groupBy("role", "column").agg(
        F.count_if(filled).alias("n_filled"),
        F.count_if(filled & ~is_int).alias("n_not_int"),
        F.count_if(filled & ~is_num).alias("n_not_number"),
    )
    # Every column named in a header of the role gets a row, even one whose
    # files hold no data line.
    columns = headers.select("role", F.explode("names").alias("column")).distinct()
    return columns.join(flags, ["role", "column"], "left").select(
        "role", "column",
        F.when(F.coalesce(F.col("n_filled"), F.lit(0)) == 0, F.lit("string"))
        .when(F.col("n_not_int") == 0, F.lit("int"))
        .when(F.col("n_not_number") == 0, F.lit("double"))
        .otherwise(F.lit("string")).alias("inferred_type"),
    )


def read_delimited_table(spark: SparkSession, path: str | list[str], schema: T.StructType | str | None = None,
                         sep: str = ";") -> DataFrame:
    """Spark's CSV reader for files that share one header layout.

    With a declared schema the values are parsed in ``PERMISSIVE`` mode
    (a value that does not fit its type becomes NULL) and no inference pass
    is made; without one, types are inferred from the values.
    """
    reader = spark.read.option("header", "true").option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
