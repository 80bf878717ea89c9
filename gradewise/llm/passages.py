"""Removing word passages that an earlier document already has.

Fixed-block anchors find the repeats: every document is indexed by its non-overlapping blocks of
seven words, and probed with every rolling window of seven words.  Any 13 consecutive words hold a whole
block, so no repeat is missed.  Hits are then extended: the 13-word windows around them are
compared in full, and windows that repeat merge into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.common import blocks
from gradewise.llm.repeats import LAST_ID, Entries, Groups, decoded, keyed, marked, mixed
from gradewise.sources.tables import read_table

WINDOW_WORDS = 13
STEP = np.uint64(0x9E3779B97F4A7C15)


def window_keys(text: bytes | None, width: int) -> tuple[int, np.ndarray]:
    """The number of words and a key of each window of ``width`` words."""
    words = (text or b"").split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(0, len(words) - width + 1)
    keys = np.zeros(n, np.uint64)
    for i in range(width if n else 0):
        keys = keys * STEP + hashes[i:i + n]
    return len(words), mixed(keys)


def repeated_windows(rows: DataFrame, width: int) -> DataFrame:
    """``(row_key, hits)``: where windows of ``width`` words start that also start in a document with a smaller id."""
    block = (width + 1) // 2

    def anchors(row: dict) -> Entries:
        n, keys = window_keys(row["text"], block)
        at = np.arange(len(keys))
        return Entries(n, at, keys, ((at % block != 0).astype(np.int64),))  # value 0: an indexed block

    def hit(values: list[np.ndarray], groups: Groups) -> np.ndarray:
        return 2 * ((groups.size > 1) & (values[0][groups.first] == 0))

    def around(row: dict) -> Entries:
        n, keys = window_keys(row["text"], width)
        near = np.zeros(len(keys) + width, bool)
        hits = decoded(row["hits"])[0]
        for back in range(width - block + 1):
            near[np.maximum(hits - back, 0)] = True
        at = np.flatnonzero(near[:len(keys)])
        return Entries(n, at, keys[at], (np.full(len(at), LAST_ID if row["doc_id"] is None else row["doc_id"]),))

    def later(values: list[np.ndarray], groups: Groups) -> np.ndarray:
        return 2 * (values[0] > values[0][groups.first])

    hits = marked(rows, anchors, hit, key_bytes=4)
    return marked(rows.join(hits, "row_key").sortWithinPartitions("row_key"), around, later)


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)`` of every row of ``docs(doc_id, text, ...)``.

    A word goes if it is in a window of ``width`` words that also starts in a document with a smaller ``doc_id``; what is left is
    joined by single spaces, as UTF-8 bytes.  A null text has no words.  A null ``doc_id`` counts as the largest.  Rows that repeat
    an id do not remove each other's words, and other columns are ignored.
    """
    rows = keyed(docs)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            kept, counts = [], []
            for text, hits in zip(block.column("text").to_pylist(), block.column("hits").to_pylist()):
                words = (text or b"").split()
                if hits:
                    edges = np.zeros(len(words) + width + 1, np.int32)
                    starts = decoded(hits)[0]
                    edges[starts] += 1
                    edges[starts + width] -= 1
                    stays = np.cumsum(edges)[:len(words)] == 0
                    left = [w for w, s in zip(words, stays.tolist()) if s]
                else:
                    left = words
                kept.append(b" ".join(left))
                counts.append((len(words), len(words) - len(left)))
            total, removed = zip(*counts)
            yield pa.record_batch({"doc_id": block.column("doc_id"), "text": pa.array(kept, pa.binary()),
                                   "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    joined = rows.join(repeated_windows(rows, width), "row_key", "left")
    return joined.select("doc_id", "text", "hits").mapInArrow(cut, "doc_id long, text binary, n_words long, n_removed long")


def documents_without_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's word counts and a digest of what is left once repeated passages are removed."""
    cleaned = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
