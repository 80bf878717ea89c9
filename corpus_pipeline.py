"""From raw documents to packed training sequences.

Each stage works on all that the one before kept, and its result is written and read again, so a lost
executor never costs more than the present stage.  Stages but the last return the columns of ``documents``.
Every row is judged by its own text, except that rows with the ``doc_id`` of a near copy go with it.  A row without
``doc_id`` is judged like any other but is never a near copy, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm import language, packing, quality, simhash, spans
from gradewise.llm.tokens import tokenizer_file
from gradewise.sources.storage import new_work_dir
from gradewise.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones teach."""
    return language.in_known_language(docs.select(*COLUMNS))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet the quality rules of their language and source."""
    return quality.judge(docs, carry=COLUMNS).where("kept").select("carried.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    copies = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the spans that occur earlier; characters cut in half at a span's edge go with it."""
    cleaned = spans.remove_repeated_spans(docs, carry=("lang", "source"))
    text = F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(F.col("text").cast("string")), F.lit("�"), F.lit(""))).otherwise(F.col("text").cast("string"))
    return cleaned.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens packed into training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_copies", without_near_copies),
    ("repeats", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; returns the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
