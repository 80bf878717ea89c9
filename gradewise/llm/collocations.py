"""Phrases whose words occur together more often than their parts would by chance.

No phrase is more frequent than its hash, so a first pass over the texts counts hashes of all phrases and leaves as candidates only those
whose hash is frequent enough.  How they are counted exactly depends on how many they are, as with the two ways to join tables:

* Up to ``TRIE_PHRASES``: in a second pass one of the tasks that met a candidate names it.  The candidates make a double-array trie, which is
  broadcast, and all positions of a block of text walk through it together, a word further at each step; counting the states they end in
  gives each phrase's frequency.
* More: in a second pass every task counts the phrases that pass a filter of the frequent hashes, and the counts of each phrase are
  summed after a shuffle.  The filter has a largest size; what it lets through in error only costs time.

So the texts are read two or three times, however many phrases are frequent.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.llm.common import BLOCK_BYTES, blocks, stored
from gradewise.llm.repeats import mixed
from gradewise.sources.tables import read_table

WORDS, LEAST, TOP = 3, 10, 2000
#: Share of a phrase's occurrences, in percent, that lie inside a longer phrase if the phrase is but a part of it.
PART_PERCENT = 50
UNDETERMINED = "und"
#: Hashes for which the filter grows (``FILTER_BITS`` each), and the most phrases in a trie (about 40 bytes each).
HASHES, TRIE_PHRASES = 4_000_000, 1_000_000
FILTER_BITS = 64
#: Phrases that a task counts before it passes their counts on, and words whose numbers fit in a third of 64 bits.
HELD, NUMBERED = 600_000, 1 << 20
#: Parts in which the phrases of a language are ranked before they are ranked together.
PARTS = 32
#: Phrases whose counts travel in one row.
CHUNK = 1 << 16
STOP = b"."
#: Lower-cases letters and turns all that ends a piece of text into ``STOP``.
NORMAL = bytes(STOP[0] if c in b".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
WORD_PATTERN = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
STEP, LAST = np.uint64(0x9E3779B97F4A7C15), np.uint64(2 ** 64 - 1)


class Stream(NamedTuple):
    """Words of several texts in a row, with ``STOP`` between pieces; ``sizes`` counts them by text and ``langs`` has its language."""

    words: list[bytes]
    sizes: list[int]
    langs: list[str]


def streams(batches: Iterable[pa.RecordBatch]) -> Iterator[Stream]:
    """The texts of ``batches(lang, text)`` in bounded streams; a very long text is cut where a piece ends."""
    def stream(parts: list[tuple[str, bytes]]) -> Stream:
        split = [x.replace(STOP, b" . ").split() + [STOP] for _, x in parts]
        return Stream([w for x in split for w in x], [len(x) for x in split], [lang for lang, _ in parts])

    for block in blocks(batches, "text"):
        parts = []
        for lang, text in zip(block.column("lang").to_pylist(), block.column("text").to_pylist()):
            text, start = (text or b"").translate(NORMAL), 0
            while (end := text.find(STOP, start + BLOCK_BYTES)) >= 0:
                yield stream([(lang, text[start:end])])
                start = end
            parts.append((lang, text[start:]))
        yield stream(parts)


def phrase_hashes(stream: Stream) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each phrase of up to ``WORDS`` words: a hash of it and its language, its place in the stream and its number of words."""
    hashes = {w: xxhash.xxh3_64_intdigest(w) | 1 for w in set(stream.words)}
    hashes[STOP] = 0
    word = np.fromiter(map(hashes.__getitem__, stream.words), np.uint64, len(stream.words))
    key = np.repeat(np.array([xxhash.xxh3_64_intdigest(x) for x in stream.langs], np.uint64), stream.sizes)
    inside, found = np.ones(len(word), bool), []
    for width in range(WORDS):
        n = len(word) - width
        if n <= 0:
            break
        key, inside = key[:n] * STEP + word[width:], inside[:n] & (word[width:] > 0)
        at = np.flatnonzero(inside)
        found.append((mixed(key[at]), at, np.full(len(at), width + 1)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers by byte, first bytes first: sorted ones then compress well."""
    return numbers.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def _own_number() -> int:
    """A byte that stands for the running task in both passes over the texts."""
    return TaskContext.get().partitionId() % 256


def frequent_hashes(texts: DataFrame, least: int) -> DataFrame:
    """``(bucket, n, hashes, tasks)``: the hashes that at least ``least`` phrases have, and for each a task that met it."""
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream in streams(batches):
            hashes, counts = np.unique(phrase_hashes(stream)[0], return_counts=True)
            cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
            rows = [(b, _own_number(), _planes(hashes[i:j]), np.minimum(counts[i:j], 255).astype(np.uint8).tobytes()) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
            if rows:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["bucket", "task", "hashes", "counts"])

    def meet(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket, rows in _by_bucket(frames):
            hashes = np.concatenate([_numbers(x) for x in rows["hashes"]])
            order = np.argsort(hashes)
            hashes, counts = hashes[order], np.frombuffer(b"".join(rows["counts"]), np.uint8)[order].astype(np.int64)
            first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
            task = np.repeat(rows["task"].to_numpy(np.uint8), rows["counts"].map(len))[order]
            first = first[np.add.reduceat(counts, first) >= least]
            yield pd.DataFrame({"bucket": [bucket], "n": [len(first)], "hashes": [_planes(hashes[first])], "tasks": [task[first].tobytes()]})

    dealt = texts.mapInArrow(deal, "bucket int, task int, hashes binary, counts binary").repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket")
    return dealt.mapInPandas(meet, "bucket int, n long, hashes binary, tasks binary")


def _by_bucket(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """Each bucket with all its rows from sorted ``frames``, one bucket in memory at a time."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        for bucket, rows in frame.groupby("bucket"):
            if held and held[0]["bucket"].iloc[0] != bucket:
                yield int(held[0]["bucket"].iloc[0]), pd.concat(held)
                held = []
            held.append(rows)
    if held:
        yield int(held[0]["bucket"].iloc[0]), pd.concat(held)


def candidates(texts: DataFrame, frequent: DataFrame, by_one: bool = True) -> DataFrame:
    """``(lang, phrase)``: the phrases of the ``frequent`` hashes, which are few enough to be broadcast."""
    rows = frequent.select("hashes", "tasks").collect()
    every = np.concatenate([np.zeros(0, np.uint64), *[_numbers(r["hashes"]) for r in rows]])
    order, owners = np.argsort(every), np.frombuffer(b"".join(r["tasks"] for r in rows), np.uint8)
    wanted = texts.sparkSession.sparkContext.broadcast((every[order], owners[order]))

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, tasks = wanted.value
        hashes = np.append(hashes[tasks == _own_number()] if by_one else hashes, LAST)
        told = np.zeros(len(hashes), bool)
        for stream in streams(batches):
            key, at, width = phrase_hashes(stream)
            met = np.sort(key)
            met = met[np.diff(met, prepend=~met[:1]) > 0]
            place = np.searchsorted(hashes, met)
            new = (hashes[place] == met) & ~told[place]
            told[place[new]] = True
            new = np.append(met[new], LAST)
            here = np.flatnonzero(new[np.searchsorted(new, key)] == key)
            here = here[np.unique(key[here], return_index=True)[1]]
            at, width = at[here], width[here]
            text_of = np.searchsorted(np.cumsum(stream.sizes), at, side="right").tolist()
            yield pa.record_batch({"lang": pa.array([stream.langs[i] for i in text_of], pa.string()),
                                   "phrase": pa.array([b" ".join(stream.words[i:i + n]) for i, n in zip(at.tolist(), width.tolist())], pa.binary())})

    found = stored(texts.mapInArrow(name, "lang string, phrase binary").distinct())
    wanted.destroy()
    # Each hash has a name unless the texts were dealt to other tasks than in the first pass; then all tasks name what they meet.
    return candidates(texts, frequent, False) if by_one and found.count() < len(every) else found


def hash_filter(frequent: DataFrame, n: int) -> np.ndarray:
    """A bit for each range of hashes, set if one of the ``n`` frequent hashes lies there, in bytes; their number is a power of two."""
    bits = max(3, (FILTER_BITS * min(n, HASHES)).bit_length())

    def part(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for hashes in map(_numbers, frame["hashes"]):
                if len(hashes):
                    place = (hashes >> np.uint64(64 - bits)).astype(np.int64)
                    start = int(place[0]) >> 3
                    here = np.zeros((int(place[-1]) >> 3) - start + 1 << 3, bool)
                    here[place - 8 * start] = True
                    yield pd.DataFrame({"start": [start], "bits": [np.packbits(here, bitorder="little").tobytes()]})

    out = np.zeros(1 << bits - 3, np.uint8)
    for start, data in frequent.select("hashes").mapInPandas(part, "start long, bits binary").toLocalIterator():
        out[start:start + len(data)] |= np.frombuffer(data, np.uint8)
    return out


def passing(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of the ``hashes`` that the filter ``wanted`` lets through."""
    place = hashes >> np.uint64(64 - 3 - (len(wanted).bit_length() - 1))
    return np.flatnonzero(wanted[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)


def phrase_counts(stream: Stream, wanted: np.ndarray) -> Iterator[tuple[str, list[bytes], list[int]]]:
    """``(lang, phrases, counts)`` of the phrases in ``stream`` that pass the filter; a phrase may come more than once."""
    ends = np.cumsum(stream.sizes).tolist()
    spans: dict[str, list[tuple[int, int]]] = {}
    for lang, size, end in zip(stream.langs, stream.sizes, ends):
        spans.setdefault(lang, []).append((end - size, end))
    for lang, places in spans.items():
        every = [w for i, j in places for w in stream.words[i:j]]
        for first in range(0, len(every), NUMBERED):
            words = every[first:first + NUMBERED + WORDS - 1]
            key, at, width = phrase_hashes(Stream(words, [len(words)], [lang]))
            here = passing(key, wanted)
            here = here[at[here] < NUMBERED]
            at, width = at[here], width[here]
            # Phrases are told apart by the numbers of their words, not by hashes.
            numbers = {w: i for i, w in enumerate(set(words), 1)}
            number = np.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.zeros(WORDS, np.int64))
            spelled = number[at]
            for k in range(1, WORDS):
                spelled |= np.where(width > k, number[at + k], 0) << 21 * k
            spelled, counts = np.unique(spelled, return_counts=True)
            names = np.array([b"", *numbers], object)
            parts = [names[spelled >> 21 * k & (1 << 21) - 1].tolist() for k in range(WORDS)]
            yield lang, [b" ".join(x).rstrip(b" ") for x in zip(*parts)], counts.tolist()


def met_frequencies(texts: DataFrame, frequent: DataFrame, n: int, least: int) -> DataFrame:
    """``(lang, phrase, f)`` of the phrases that occur ``least`` times or more, counted where all counts of a phrase meet."""
    wanted = texts.sparkSession.sparkContext.broadcast(hash_filter(frequent, n))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, dict[bytes, int]] = {}

        def told() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                names, numbers = list(counts), list(counts.values())
                for i in range(0, len(names), CHUNK):
                    part = names[i:i + CHUNK]
                    yield pa.record_batch({"lang": pa.array([lang] * len(part), pa.string()), "phrase": pa.array(part, pa.binary()), "n": pa.array(numbers[i:i + CHUNK], pa.int64())})
            held.clear()

        for stream in streams(batches):
            for lang, phrases, counts in phrase_counts(stream, wanted.value):
                known = held.setdefault(lang, {})
                before = map(known.get, phrases, repeat(0))
                known.update(zip(phrases, map(int.__add__, before, counts)))
            if sum(map(len, held.values())) > HELD:
                yield from told()
        yield from told()

    met = texts.mapInArrow(count, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
    found = stored(met.where(F.col("f") >= least).withColumn("phrase", F.col("phrase").cast("string")))
    wanted.destroy()
    return found


class Trie(NamedTuple):
    """A double-array trie over languages and words; a word is three steps, a byte of its number each.

    The child of ``state`` by a byte is ``base[state] + byte`` if ``check`` has ``state`` there.  ``accepting`` has the state in which each
    phrase ends.
    """

    numbers: dict[bytes, int]
    base: np.ndarray
    check: np.ndarray
    accepting: np.ndarray

    def step(self, state: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after a word from each of ``state``, and which of them there are."""
        alive = np.flatnonzero(number)
        state, number = state[alive], number[alive]
        for shift in (16, 8, 0):
            child = self.base[state] + (number >> shift & 255)
            there = self.check[child] == state
            alive, state, number = alive[there], child[there], number[there]
        return state, alive


def build_trie(langs: list[str], phrases: list[bytes]) -> Trie:
    """The trie of ``phrases``; the number of each is its place in the list."""
    numbers: dict[bytes, int] = {}
    depth = np.fromiter((x.count(b" ") + 2 for x in phrases), np.int64, len(phrases))
    words = np.zeros((len(phrases), WORDS + 1), np.int32)
    spelled = (w for lang, phrase in zip(langs, phrases) for w in (b"\n" + lang.encode(), *phrase.split(b" ")))
    words[np.arange(WORDS + 1) < depth[:, None]] = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in spelled), np.int32, depth.sum())
    node, nodes = np.zeros(len(phrases), np.int64), 1
    parents, letters = [], []
    for level in range(3 * (WORDS + 1)):
        going = np.flatnonzero(depth > level // 3)
        children, which = np.unique(node[going] << 8 | words[going, level // 3] >> 8 * (2 - level % 3) & 255, return_inverse=True)
        parents.append(children >> 8)
        letters.append(children & 255)
        node[going] = nodes + which
        nodes += len(children)
    base, check, state = _laid_out(np.concatenate(parents), np.concatenate(letters))
    return Trie(numbers, base, check, state[node])


def _laid_out(parent: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base`` and ``check`` by state, and each node's state, from the parent (ascending) and letter of all nodes but the root.

    Families of 32 children and more get 256 places of their own; smaller ones, the largest first, are tried at random places until all fit.
    """
    family, start, size = np.unique(parent, return_index=True, return_counts=True)
    large = np.flatnonzero(size >= 32)
    places = 256 * (len(large) + 2) + 3 * len(parent) // 2
    base, taken, rng = np.zeros(len(parent) + 1, np.int64), np.zeros(places, bool), np.random.default_rng(0)
    taken[0] = True
    base[family[large]] = 1 + 256 * np.arange(len(large))
    settled = size >= 32
    taken[(base[parent] + letter)[np.repeat(settled, size)]] = True
    for least in (16, 8, 4, 2, 1):
        while (open_families := np.flatnonzero(~settled & (size >= least))).size:
            count = size[open_families]
            first = np.cumsum(count) - count
            child = np.arange(count.sum()) + np.repeat(start[open_families] - first, count)
            guess = rng.integers(1, places - 256, len(open_families))
            place = np.repeat(guess, count) + letter[child]
            free = np.zeros(len(place), bool)
            free[np.unique(place, return_index=True)[1]] = True
            fits = np.logical_and.reduceat(free & ~taken[place], first)
            base[family[open_families[fits]]] = guess[fits]
            taken[place[np.repeat(fits, count)]] = True
            settled[open_families[fits]] = True
    state = np.append(0, base[parent] + letter)
    bases, checks = np.zeros(places, np.int32), np.full(places, -1, np.int32)
    bases[state], checks[state[1:]] = base, state[parent]
    return bases, checks, state.astype(np.int32)


@lru_cache(1)
def _opened(data: bytes) -> Trie:
    return pickle.loads(data)


def count_phrases(stream: Stream, trie: Trie) -> np.ndarray:
    """How often each phrase of ``trie`` occurs in ``stream``."""
    number = np.fromiter(map(trie.numbers.get, stream.words, repeat(0)), np.int64, len(stream.words))
    number = np.append(number, np.zeros(WORDS, np.int64))
    root = np.zeros(len(stream.langs), np.int64)
    state, known = trie.step(root, np.array([trie.numbers.get(b"\n" + x.encode(), 0) for x in stream.langs], np.int64))
    root[known] = state
    state = np.repeat(root, stream.sizes)
    at = np.flatnonzero(state)
    state, found = state[at], []
    for width in range(WORDS):
        state, alive = trie.step(state, number[at + width])
        at = at[alive]
        found.append(state)
    return np.bincount(np.concatenate(found), minlength=len(trie.check))[trie.accepting]


def frequencies(texts: DataFrame, least: int = LEAST) -> DataFrame:
    """``(lang, phrase, f)`` of every phrase of up to ``WORDS`` words in ``texts(lang, text)`` that occurs ``least`` times or more."""
    frequent = stored(frequent_hashes(texts, least))
    n = frequent.agg(F.sum("n")).first()[0] or 0
    return met_frequencies(texts, frequent, n, least) if n > TRIE_PHRASES else trie_frequencies(texts, frequent, least)


def trie_frequencies(texts: DataFrame, frequent: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, f)`` of the phrases that occur ``least`` times or more, counted by a trie in every task."""
    def build(frame: pd.DataFrame) -> pd.DataFrame:
        langs, named = frame["lang"].tolist(), frame["phrase"].tolist()
        starts, data = range(0, len(frame), CHUNK), pickle.dumps(build_trie(langs, named))
        share = -(-len(data) // len(starts))
        return pd.DataFrame({"chunk": [i // CHUNK for i in starts], "langs": [langs[i:i + CHUNK] for i in starts],
                             "phrases": [named[i:i + CHUNK] for i in starts], "built": [data[k * share:(k + 1) * share] for k in range(len(starts))]})

    built = stored(candidates(texts, frequent).groupBy().applyInPandas(build, "chunk int, langs array<string>, phrases array<binary>, built binary"))
    trie = texts.sparkSession.sparkContext.broadcast(b"".join(r[0] for r in built.orderBy("chunk").select("built").collect()))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(count_phrases(stream, _opened(trie.value)) for stream in streams(batches)) if trie.value else 0
        starts = range(0, np.size(total) if np.ndim(total) else 0, CHUNK)
        yield pa.record_batch({"chunk": pa.array([i // CHUNK for i in starts], pa.int32()),
                               "counts": pa.array([total[i:i + CHUNK].astype(np.int64).tobytes() for i in starts], pa.binary())})

    counts = stored(texts.mapInArrow(count, "chunk int, counts binary").groupBy("chunk").applyInPandas(_summed, "chunk int, counts array<long>"))
    trie.destroy()
    rows = built.select("chunk", "langs", "phrases").join(counts, "chunk").select(F.inline(F.arrays_zip("langs", "phrases", "counts")))
    return rows.toDF("lang", "phrase", "f").withColumn("phrase", F.col("phrase").cast("string")).where(F.col("f") >= least)


def _summed(frame: pd.DataFrame) -> pd.DataFrame:
    total = reduce(np.add, [np.frombuffer(x, np.int64) for x in frame["counts"]])
    return pd.DataFrame({"chunk": [frame["chunk"].iloc[0]], "counts": [total]})


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its parts do at the cut that scores least, ``n`` the words of the language, and
    ``score`` is ``1000000 * a * a / (l * r)``, rounded down.  A phrase occurs ``least`` times or more, and is left out if half of
    that is inside one longer phrase.  Pieces of text end at ``. , ; : ! ?`` and line ends, and no phrase crosses
    them.  A null text has no words, a null language is ``und``, rows that repeat count again, and other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"), F.col("text").cast("string").cast("binary").alias("text"))
    counts = stored(frequencies(texts, least))
    totals = texts.groupBy("lang").agg(F.sum(F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN))).cast("long").alias("n"))
    phrases = counts.where("phrase like '% %'").withColumnRenamed("f", "a").withColumn("words", F.split("phrase", " "))

    def joined(first: int, size: int):
        return F.array_join(F.slice("words", first, size), " ")

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", "k", joined(1, F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    parts = parts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    wide = lambda c: F.col(c).cast("decimal(15,0)")
    parts = parts.withColumn("product", F.lit(1_000_000).cast("decimal(7,0)") * wide("a") * wide("a")).withColumn("expected", wide("l") * wide("r"))
    scored = parts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(F.expr("product div expected").alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.explode(F.array(joined(1, F.size("words") - 1), joined(F.lit(2), F.size("words") - 1)))
    longer = phrases.where("size(words) > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {PART_PERCENT} * a")
    ranked = whole.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for keys in (["lang", "part"], ["lang"]):  # first within parts, so that no task ranks all phrases of a language
        order = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 2000 phrases of each language of the documents."""
    return collocations(read_table(spark, base_dir, "documents"))
