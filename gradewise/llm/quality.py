"""Quality rules with thresholds that follow each language and source.

A share that is normal in one source (symbols in code, repeats in tables) is junk in another, so no
cutoff is fixed.  Quantile sketches of each share are built per language and source and merged
upwards, per language and over all; a document is rejected when a share lies far above the
upper quartile of its own cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.llm.common import blocks, stored
from gradewise.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
#: Documents a cell needs for thresholds of its own; a smaller one uses those of its language, then those of all.
MIN_CELL = 200
#: Interquartile ranges above the upper quartile at which a share is out of line.
FENCE = 3.0
#: Least interquartile range assumed of each share, as most documents of a clean source have a share of 0.
SPREAD = {"symbol_share": 0.01, "line_repeat_share": 0.15, "word_repeat_share": 0.1}
SKETCH_SIZE = 400


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines equal to an earlier one, and words in repeated three-word windows."""
    words = text.split()
    if not words:
        return 0, 0, len(text) - len(text.translate(None, SYMBOLS)), 0, 0
    chars = len(b"".join(words).decode())
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\v\f\r")]
    repeated = 0
    if len(words) > 3:
        h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        windows = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
        ranked = np.sort(windows)
        if (again := ranked[1:][ranked[1:] == ranked[:-1]]).size:
            starts = np.flatnonzero(np.isin(windows, again))
            covered = np.zeros(len(words), bool)
            for shift in range(3):
                covered[starts + shift] = True
            repeated = int(covered.sum())
    return len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated


def text_statistics(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``docs``'s id, language and source with the counts of :func:`measure` and the number of lines; its columns ``carry`` in the struct ``carried``."""
    carried = [F.struct(*carry).alias("carried")] if carry else []
    passed = ["doc_id", "lang", "source", *["carried"] * len(carried)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = [x or b"" for x in block.column("text").to_pylist()]
            counts = np.array([measure(x) for x in texts], np.int64).reshape(-1, 5)
            yield pa.record_batch({c: block.column(c) for c in passed} | dict(zip(names, counts.T.copy()))
                                  | {"n_lines": np.array([x.count(b"\n") + 1 for x in texts], np.int64)})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), *carried,
                       F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:-1], *[T.StructField(n, T.LongType()) for n in [*names, "n_lines"]]]))


def thresholds(stats: DataFrame) -> DataFrame:
    """``(lang, source, <share>_limit ...)`` for every language and source in ``stats``."""
    cells = stats.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(s, F.lit(SKETCH_SIZE)).alias(s) for s in SPREAD])

    def merged(*keys: str) -> DataFrame:
        return cells.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(s).alias(s) for s in SPREAD])

    def limits(frame: DataFrame, keys: list[str], level: int) -> DataFrame:
        def limit(s: str):
            low, high = (F.kll_sketch_get_quantile_double(F.col(s), F.lit(q)) for q in (0.25, 0.75))
            return high + FENCE * F.greatest(high - low, F.lit(SPREAD[s]))
        return frame.select(*keys, F.struct(F.when((F.col("n") >= MIN_CELL) | F.lit(level == 2), True).alias("enough"),
                                            *[limit(s).alias(s) for s in SPREAD]).alias(f"level{level}"))

    own = limits(cells, ["lang", "source"], 0)
    by_language = limits(merged("lang"), ["lang"], 1).withColumnRenamed("lang", "l")
    overall = limits(merged(), [], 2).withColumn("one", F.lit(1))
    joined = own.join(by_language, F.col("lang").eqNullSafe(F.col("l")), "left").withColumn("one", F.lit(1)).join(overall, "one", "left")
    chosen = lambda s: F.when(F.col("level0.enough"), F.col(f"level0.{s}")).when(F.col("level1.enough"), F.col(f"level1.{s}")).otherwise(F.col(f"level2.{s}"))
    return joined.select("lang", "source", *[chosen(s).alias(f"{s}_limit") for s in SPREAD])


def judge(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Counts and verdict of every row of ``docs(doc_id, text, lang, source, ...)``, followed by the struct ``carried`` of its columns ``carry``, if any.

    ``base_failed``: under 50 words, or more than half of the words in repeated windows.  ``kept`` is false for
    those and for documents with a share above their cell's threshold.  A null text has no words; a
    null language or source is a cell like any other.  Rows may repeat, and other columns are ignored.
    """
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    shares = {
        "symbol_share": share("n_symbols", "word_chars"), "line_repeat_share": share("n_dup_lines", "n_lines"),
        "word_repeat_share": share("n_repeat_words", "n_words")}
    stats = stored(text_statistics(docs).withColumns(shares))
    limit = thresholds(stats).withColumnsRenamed({"lang": "l", "source": "s"})
    if carry:  # measured again, as storing or shuffling the texts would cost more
        stats, limit = text_statistics(docs, carry).withColumns(shares), F.broadcast(limit)
    judged = stats.join(limit, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    in_line = F.lit(True)
    for s in SPREAD:
        in_line = in_line & (F.col(s) <= F.col(f"{s}_limit"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & in_line).alias("kept"), *["carried"] * bool(carry))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's counts and whether it meets the quality rules."""
    return judge(read_table(spark, base_dir, "documents"))
