"""Toxic passages as the maximum-scoring stretches of a text.

Every word has the logarithm of its odds in toxic against clean texts, with a Dirichlet prior so that rare words stay
near even.  Words that are surely toxic score it, all others score a small loss; a word's second occurrence in a text counts a quarter, its
third a ninth and so on, as texts repeat their subject.  A linear-time scan then finds all stretches whose sum no longer or
shorter stretch beats.

How many stretches of a given score a clean text of ``n`` words has by chance follows an extreme-value law: at most
``n * exp(-score)``, as the scores are log-odds.  The toxic share of the labelled texts turns that into a score from 0 to 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.common import blocks
from gradewise.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
#: Labelled texts of each kind that words are learned from, on average at most, and words kept, the surest first.
TEXTS_PER_LABEL, LEXICON_WORDS = 50_000, 100_000
#: Letters that stand for all words that start with them.
STEM = 4
#: Prior: each word occurs so often in either kind, and besides in proportion to the whole sample with this weight.
EVEN, INFORMED = 0.5, 0.0001
#: Standard deviations by which a surely toxic word is more frequent in toxic texts than by chance (root of the likelihood ratio).
SURE = 4.5
#: Least loss of an ordinary word.
LOSS = 0.02
PREDICTED_FROM = 0.7


class Lexicon(NamedTuple):
    """Log-odds of toxic words and stems, the loss of any other word, and the toxic share of texts."""

    words: dict[str, float]
    stems: dict[str, float]
    loss: float
    share: float


class Passage(NamedTuple):
    """Words ``start`` to before ``end`` of a text, and their score."""

    start: int
    end: int
    score: float


def learn(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> Lexicon:
    """A lexicon from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    About ``per_label`` texts of each label are read, chosen by a hash of ``doc_id``.  Texts that repeat count once.  A document
    with several labels is toxic if one of them is; a null label, id or text teaches nothing.  Without toxic texts no word is toxic.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("toxic") > 0).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not sizes.get(True):
        return Lexicon({}, {}, LOSS, 0.0)
    chance = F.when(F.col("toxic"), per_label / sizes[True]).otherwise(per_label / max(1, sizes.get(False, 0)))
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * chance))
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(chosen, "doc_id")
    first = texts.groupBy("toxic", F.xxhash64("text")).agg(F.min("doc_id").alias("doc_id")).select("doc_id")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            kinds = Counter(), Counter()
            for text, toxic in zip(block.column("text").to_pylist(), block.column("toxic").to_pylist()):
                words = set(WORD.findall(text.lower()))
                kinds[toxic].update(words)
                kinds[toxic].update({w[:STEM] + "*" for w in words})
            met = list(kinds[0].keys() | kinds[1].keys())
            yield pa.record_batch({"word": pa.array(met, pa.string()), "clean": pa.array([kinds[0][w] for w in met], pa.int64()),
                                   "toxic": pa.array([kinds[1][w] for w in met], pa.int64())})

    counts = texts.join(F.broadcast(first), "doc_id", "left_semi").select("text", "toxic").mapInArrow(count, "word string, clean long, toxic long")
    return _lexicon(counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), sizes[True] / sum(sizes.values()))


def _lexicon(counts: DataFrame, share: float) -> Lexicon:
    """The surely toxic words of ``counts(word, clean, toxic)``; stems end in ``*``."""
    n = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.count("*").alias("words")).first()
    toxic, clean, both = F.col("toxic"), F.col("clean"), F.col("toxic") + F.col("clean")
    prior = EVEN + INFORMED * both
    size = EVEN * n["words"] + INFORMED * (n["clean"] + n["toxic"])
    share_toxic, share_clean = (toxic + prior) / (n["toxic"] + size), (clean + prior) / (n["clean"] + size)
    part = n["toxic"] / max(1, n["toxic"] + n["clean"])
    surprise = F.sqrt(2 * F.greatest(F.lit(0.0), toxic * F.log(toxic / (both * part)) + F.when(clean > 0, clean * F.log(clean / (both * (1 - part)))).otherwise(0.0)))
    rated = counts.where("toxic > 0").select("word", F.log(share_toxic / share_clean).alias("odds"), surprise.alias("surprise"), share_toxic.alias("mass"))
    rows = rated.where((F.col("odds") > 0) & (F.col("surprise") > SURE)).orderBy(F.desc("surprise"), "word").limit(LEXICON_WORDS).collect()
    # With this loss the chances of a clean text stay below the stated law: exp(score), weighted by clean shares, sums to one at most.
    loss = -math.log(1 - min(0.5, sum(r["mass"] for r in rows)))
    return Lexicon({r["word"]: r["odds"] for r in rows if r["word"][-1] != "*"}, {r["word"][:-1]: r["odds"] for r in rows if r["word"][-1] == "*"}, max(LOSS, loss), share)


def passages(words: list[str], lexicon: Lexicon) -> list[Passage]:
    """All maximal scoring stretches of ``words``, in order."""
    scores = {w: s for w in set(words) if (s := max(lexicon.words.get(w, 0.0), lexicon.stems.get(w[:STEM], 0.0)))}
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sums before and after, the last one before with a smaller sum before
    total, last, met = 0.0, -1, Counter()
    for at in [i for i, w in enumerate(words) if w in scores] if scores else []:
        total -= lexicon.loss * (at - last - 1)
        met[words[at]] += 1
        start, before, total, last = at, total, total + scores[words[at]] / met[words[at]] ** 2, at
        lower = len(found) - 1
        while lower >= 0:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            start, before = found[lower][0], found[lower][2]
            del found[lower:]
            lower = len(found) - 1
        found.append((start, at + 1, before, total, lower))
    return [Passage(start, end, after - before) for start, end, before, after, _ in found]


def chance(found: list[Passage], n_words: int) -> float:
    """How likely a clean text of ``n_words`` has passages like the ``found`` ones: the least over its best, its two best and so on."""
    least, faculty = 0.0, 0.0
    for rank, score in enumerate(sorted((p.score for p in found), reverse=True), 1):
        faculty += math.log(rank)
        least = min(least, rank * (math.log(2 * n_words) - score) - faculty)
    return math.exp(max(least, -700.0))


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, score, passages)`` of every row of ``docs(doc_id, text, ...)``; rows may repeat, and other columns are ignored.

    ``passages`` are ``(start, end, score)`` by word, words being runs of letters.  A null text, or one without toxic words, has none, and
    scores the share of toxic texts.
    """
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            scores, spans = [], []
            for text in block.column("text").to_pylist():
                words = WORD.findall((text or "").lower())
                found = passages(words, lexicon)
                spans.append([p._asdict() for p in found])
                scores.append(lexicon.share and lexicon.share / (lexicon.share + (1 - lexicon.share) * chance(found, len(words))))
            yield pa.record_batch({"doc_id": block.column("doc_id"), "score": pa.array(scores, pa.float64()), "passages": pa.array(spans, pa.list_(passage))})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, score double, passages array<struct<start: int, end: int, score: double>>")


def fold(doc_id: Column) -> Column:
    """A number from 0 to 2 that says which documents are held out (1) and which may teach."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3, F.lit(0))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labels."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    scored = score_texts(docs, learn(docs, labels.where(fold(F.col("doc_id")) != 1)))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"), "passages")
