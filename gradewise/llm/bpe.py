"""Byte-level BPE: texts to token ids and back.

A distinct word starts as its single bytes.  The neighbouring pair with the lowest rank is merged, and
again, until no pair is in the rank map; what is left are the word's tokens.  Decoding
concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.common import blocks
from gradewise.llm.tokens import WordEncoder, list_array, tokenizer_file
from gradewise.sources.tables import read_table

#: How the vocabulary splits a text into words before merging.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word."""
    if word in ranks:
        return [ranks[word]]
    parts, last = [word[i:i + 1] for i in range(len(word))], len(ranks)
    costs = [ranks.get(a + b, last) for a, b in zip(parts, parts[1:])]
    while costs and (lowest := min(costs)) < last:
        i = costs.index(lowest)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del costs[i]
        for k in (i - 1, i):  # the new part's neighbours
            if 0 <= k < len(costs):
                costs[k] = ranks.get(parts[k] + parts[k + 1], last)
    return [ranks[p] for p in parts]


@cache
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@cache
def _encoder(content: bytes) -> WordEncoder:
    ranks = _ranks(content)

    def encode_new(new: list[str]) -> Iterator[tuple[str, bytes]]:
        words = [WORDS.findall(x) for x in new]
        ids = {w: array("i", merged(w.encode(), ranks)).tobytes() for w in set().union(*words)}
        return ((x, b"".join(map(ids.__getitem__, found))) for x, found in zip(new, words))

    return WordEncoder(encode_new)


@cache
def _token_bytes(content: bytes) -> np.ndarray:
    ranks = _ranks(content)
    table = np.full(max(ranks.values()) + 1, b"", object)
    table[list(ranks.values())] = list(ranks)
    return table


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, ids)`` of every row of ``docs(doc_id, text, ...)``; a null or empty text has no ids.

    ``rank_file`` holds a line ``<base64 token> <rank>`` per token.  It is read once by the caller and travels with the tasks.
    """
    with open(rank_file, "rb") as f:
        content = f.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content)
        for block in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), list_array(encoder.encode([x or "" for x in block.column("text").to_pylist()]))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded(doc_id, ids)`` with the bytes that the ids stand for as ``decoded``; null ids give null."""
    with open(rank_file, "rb") as f:
        content = f.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(content)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [b"".join(table[x.values.to_numpy()]) if x.is_valid else None for x in part.column("ids")]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": part.column("ids"), "decoded": pa.array(texts, pa.binary())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token count with digests of its ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = decode(encode(read_table(spark, base_dir, "documents"), ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
