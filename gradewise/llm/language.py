"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of plus and minus ones.  The three letters of a trigram are bound by
multiplying their vectors, each rotated by its place, and a text's profile bundles (sums) its
trigrams.  A language's prototype bundles the profiles of texts known to be in it, and a text
gets the language whose prototype has the highest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.llm.common import blocks
from gradewise.llm.tokens import forget_pieces
from gradewise.sources.tables import read_table

DIMENSIONS = 512
#: Texts profiled at once, and their bytes; a letter takes some tens of bytes in working arrays.
ROWS, PART_BYTES = 512, 2 << 20
UNDETERMINED = "und"
#: Numbers in a working array, and trigrams bundled at once where a text has too many different ones to count them by text.
CELLS, SLICE = 4_000_000, 16_384
#: How far below all labelled texts of its language and length a text scores that is in no learned language.
MARGIN = 0.05
#: Cosines that unrelated profiles stay below: four standard deviations.
CHANCE = 4 / DIMENSIONS ** 0.5


@lru_cache(1 << 15)
def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def profiles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Unit profiles of ``texts``, a row each, and which of them have a letter."""
    codes = np.frombuffer(" ".join(["", *[x.lower() for x in texts], ""]).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(x.lower()) + 1 for x in texts])
    row = np.repeat(np.arange(len(texts)), sizes)
    alphabet, symbol = np.unique(np.where(letters()[codes], codes, 32), return_inverse=True)
    word = alphabet[symbol] != 32
    has_letter = np.bincount(row, weights=word[1:], minlength=len(texts)) > 0
    keep = word | np.roll(word, 1)  # a run of other characters is one gap
    keep[0] = True
    symbol, row = symbol[keep], np.append(0, row)[keep]
    if len(symbol) < 3:
        return np.zeros((len(texts), DIMENSIONS), np.float32), has_letter
    own = np.stack([letter_vector(int(c)) for c in alphabet])
    inside = row[2:] == row[1:-1]  # not from one text into the next
    bundle = _bundled(row[1:-1][inside], [x[inside] for x in (symbol[:-2], symbol[1:-1], symbol[2:])], own, len(texts))
    return bundle / np.maximum(np.linalg.norm(bundle, axis=1, keepdims=True), 1e-9), has_letter


def _bundled(row: np.ndarray, letters: list[np.ndarray], own: np.ndarray, texts: int) -> np.ndarray:
    """The sum of the trigrams' vectors by text; ``row`` has each trigram's text, ascending, ``letters`` its symbols and ``own`` each symbol's vector."""
    def bound(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        return np.roll(own[first], 2, axis=1) * np.roll(own[second], 1, axis=1) * own[third]

    n, bundle = len(own), np.zeros((texts, DIMENSIONS), np.float32)
    grams, gram = _numbered((letters[0] * n + letters[1]) * n + letters[2], n ** 3)
    if len(grams) <= CELLS // 64 and len(grams) * texts <= 20 * len(gram):  # texts share most trigrams: count them and multiply
        vectors = bound(grams // n ** 2, grams // n % n, grams % n).astype(np.float32)
        step = max(1, CELLS // max(1, len(grams)))
        for first in range(0, texts, step):
            i, j = np.searchsorted(row, [first, first + step])
            size = min(step, texts - first)
            counts = np.bincount((row[i:j] - first) * len(grams) + gram[i:j], minlength=size * len(grams))
            bundle[first:first + size] = counts.reshape(size, -1).astype(np.float32) @ vectors
        return bundle
    for i in range(0, len(row), SLICE):
        part = row[i:i + SLICE]
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        vectors = bound(*[x[i:i + SLICE] for x in letters])
        bundle[part[starts]] += np.add.reduceat(vectors, starts, axis=0, dtype=np.int32)
    return bundle


def _numbered(keys: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` below ``span`` and each key's number among them."""
    if span > 1 << 24:
        return np.unique(keys, return_inverse=True)
    present = np.zeros(span, bool)
    present[keys] = True
    return np.flatnonzero(present), np.cumsum(present, dtype=np.int32)[keys] - 1


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_pieces()
    for block in blocks(batches, "text", PART_BYTES):
        for start in range(0, block.num_rows, ROWS):
            yield block.slice(start, ROWS)


def labelled(docs: DataFrame) -> DataFrame:
    """The rows that have a language and a text."""
    return docs.where("lang is not null and text is not null")


def learn(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototypes by language from all of ``docs(text, lang)``; rows without text or language teach nothing."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part in _parts(batches):
            vectors, langs = profiles(part.column("text").to_pylist())[0], np.array(part.column("lang").to_pylist())
            for lang in np.unique(langs).tolist():
                total[lang] = total.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        if total:
            yield pa.record_batch({"lang": list(total), "v": [x.tolist() for x in total.values()]})

    sums = labelled(docs).select("lang", "text").mapInArrow(run, "lang string, v array<double>").select("lang", F.posexplode("v"))
    found: dict[str, np.ndarray] = {}
    for r in sums.groupBy("lang", "pos").agg(F.sum("col").alias("x")).collect():
        found.setdefault(r["lang"], np.zeros(DIMENSIONS, np.float32))[r["pos"]] = r["x"]
    return {k: v / max(np.linalg.norm(v), 1e-9) for k, v in sorted(found.items())}


def predict(docs: DataFrame, prototypes: dict[str, np.ndarray], carry: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row of ``docs(doc_id, text, ...)``, followed by its columns ``carry``.

    ``score`` is the cosine with the chosen prototype, 0 at least.  A text that is null, empty or has no letter, or
    any text where no language was learned, is ``und`` with score 0.  Rows may repeat.
    """
    names = np.array([*prototypes, UNDETERMINED])
    matrix = np.stack([*prototypes.values(), np.zeros(DIMENSIONS)]).astype(np.float32)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            vectors, has_letter = profiles([x or "" for x in part.column("text").to_pylist()])
            cosine = vectors @ matrix.T
            best = np.where(has_letter & (len(names) > 1), cosine[:, :max(1, len(names) - 1)].argmax(axis=1), len(names) - 1)
            score = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(np.float64)
            yield pa.record_batch({"doc_id": part.column("doc_id"), "lang_pred": names[best].tolist(), "score": score} | {c: part.column(c) for c in carry})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *[c for c in carry if c not in ("doc_id", "text")])
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           *[rows.schema[c] for c in carry]])
    return rows.mapInArrow(run, schema)


def _size(text: Column) -> Column:
    """A text's length class; each is twice as long as the one before."""
    return F.floor(F.log2(F.length(text) + 1)).alias("size")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, text, lang, ...)`` in one of the languages that its labelled texts teach, with all their columns.

    A text stays unless it scores clearly lower than all labelled texts of its language and length, or no higher than unrelated text.
    Texts without a letter go; one longer or shorter than all labelled ones is compared with unrelated text alone.
    """
    prototypes, others = learn(docs), F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("others")
    taught = predict(labelled(docs).select("doc_id", "text", "lang", _size(F.col("text"))), prototypes, carry=("lang", "size")).where("lang = lang_pred")
    limits = taught.groupBy("lang_pred", "size").agg((F.min("score") - MARGIN).alias("least"))
    scored = predict(docs.select("doc_id", "text", others), prototypes, carry=("text", "others")).withColumn("size", _size(F.col("text")))
    kept = scored.join(F.broadcast(limits), ["lang_pred", "size"], "left").where(F.col("score") >= F.greatest(F.lit(CHANCE), F.coalesce("least", F.lit(0.0))))
    return kept.select(*["text" if c == "text" else f"others.{c}" for c in docs.columns])


def fold(doc_id: Column) -> Column:
    """A number from 0 to 3 that says which documents are held out (2) and which may teach."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4, F.lit(0))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, base_dir, "documents")
    predicted = predict(docs, learn(docs.where(fold(F.col("doc_id")) != 2)))
    return predicted.select("doc_id", (fold(F.col("doc_id")) == 2).alias("held_out"), "lang_pred", "score")
