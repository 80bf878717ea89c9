"""Packing of tokenised documents into training sequences by best-two-fit.

A sequence is filled greedily with the longest piece that fits.  If a gap is left, its smallest piece
is taken out again where two unpacked pieces fill the wider gap more tightly.  Pieces are
packed in blocks of ``BLOCK_PIECES``; as lengths repeat, more pieces at once would hardly fill better.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.common import blocks, stored
from gradewise.llm.tokens import SPACE, WordEncoder, tokenizer_file
from gradewise.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
BLOCK_PIECES = 50_000
JOINED_PIECES = 1000


def best_two_fit(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Positions in ``lengths`` (1 to ``room`` each) by sequence."""
    waiting: list[list[int]] = [[] for _ in range(room + 1)]
    for i in np.argsort(-np.arange(len(lengths))).tolist():
        waiting[lengths[i]].append(i)
    free = mirror = 0  # bit n, or room - n: a piece of length n waits

    def flip(n: int) -> None:
        nonlocal free, mirror
        free, mirror = free ^ 1 << n, mirror ^ 1 << room - n

    for n in range(1, room + 1):
        if waiting[n]:
            flip(n)

    def longest(most: int) -> int:
        return (free & ((2 << most) - 1)).bit_length() - 1

    def take(n: int) -> int:
        i = waiting[n].pop()
        if not waiting[n]:
            flip(n)
        return i

    def best_pair(most: int, least: int) -> tuple[int, int]:
        """Lengths of two waiting pieces with the largest sum from ``least`` to ``most``, or zeros."""
        for total in range(most, least - 1, -1):
            halves = free & mirror >> room - total  # lengths whose rest to the total waits too
            if total % 2 == 0 and halves >> total // 2 & 1 and len(waiting[total // 2]) < 2:
                halves ^= 1 << total // 2
            if halves:
                a = halves.bit_length() - 1
                return a, total - a
        return 0, 0

    sequences = []
    while free:
        packed, gap = [], room
        while gap and (n := longest(gap)) > 0:
            packed.append(take(n))
            gap -= n
        if gap and free:
            smallest = int(lengths[packed[-1]])
            a, b = best_pair(min(gap + smallest, room), smallest + 1)
            if a:
                i = packed.pop()
                if not waiting[smallest]:
                    flip(smallest)
                waiting[smallest].append(i)
                packed += [take(a), take(b)]
        sequences.append(packed)
    return sequences


@cache
def _encoder(content: str) -> WordEncoder:
    """Encodes new pieces joined to longer texts, and cuts the ids apart by the bytes that each one stands for.

    Only pieces that start with white space and end without it may be joined: they are what the joined text is cut into.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    # A byte-level vocabulary writes each byte as one character.
    n_bytes = np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())])

    def encode_new(new: list[str]) -> Iterator[tuple[str, bytes]]:
        inner = [x for x in new if x[0] in SPACE and x[-1] not in SPACE]
        groups = [inner[k:k + JOINED_PIECES] for k in range(0, len(inner), JOINED_PIECES)]
        groups += [[x] for x in new if x[0] not in SPACE or x[-1] in SPACE]
        for group, coded in zip(groups, tokenizer.encode_batch_fast(["".join(x) for x in groups], add_special_tokens=False)):
            ids = np.array(coded.ids, np.int32)
            ends = 4 * (1 + np.searchsorted(np.cumsum(n_bytes[ids]), np.cumsum([len(x.encode()) for x in group])))
            held = ids.tobytes()
            yield from zip(group, (held[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())))

    return WordEncoder(encode_new)


def pieces(docs: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each text's ids and an end id, cut only if longer than ``room``.

    All pieces of a cut document but the first have ``room`` ids.
    """
    with open(tokenizer, encoding="utf-8") as f:
        content = f.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(content), np.int32(END_ID).tobytes()
        for block in blocks(batches, "text"):
            rows = []
            for doc_id, ids in zip(block.column("doc_id").to_pylist(), encoder.encode([x or "" for x in block.column("text").to_pylist()])):
                ids += end
                n = len(ids) // 4
                starts = [0, *range(n % room or room, n, room)]
                rows += [(doc_id, k, i, j - i, zlib.crc32(ids[4 * i:4 * j])) for k, (i, j) in enumerate(zip(starts, [*starts[1:], n]))]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """:func:`pieces` of ``docs(doc_id, text, ...)`` with the ``sequence_id`` each is in and its ``offset`` there.

    A null or empty text is a piece that holds the end id alone.  Rows may repeat or lack ``doc_id``, and each is packed.
    """
    cut = stored(pieces(docs, tokenizer, room))
    parts = -(-cut.count() // BLOCK_PIECES) or 1

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, made = TaskContext.get().partitionId() << 40, 0
        for frame in _gathered(frames):
            frame = frame.sort_values(["length", "doc_id", "piece"], ignore_index=True)
            lengths = frame["length"].to_numpy()
            sequences = best_two_fit(lengths, room)
            order = np.concatenate([np.array(x) for x in sequences])
            number = np.repeat(np.arange(len(sequences)), [len(x) for x in sequences])
            before = np.cumsum(lengths[order]) - lengths[order]
            first = np.flatnonzero(np.diff(number, prepend=-1))
            yield frame.iloc[order].assign(sequence_id=task + made + number, offset=before - before[first][number])
            made += len(sequences)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return cut.repartition(parts, F.xxhash64("doc_id", "piece", "ids_crc32")).mapInPandas(run, schema)


def _gathered(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, rows = [], 0
    for frame in frames:
        held.append(frame)
        rows += len(frame)
        if rows >= BLOCK_PIECES:
            yield pd.concat(held)
            held, rows = [], 0
    if rows:
        yield pd.concat(held)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
