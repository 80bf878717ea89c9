"""Finding equal stretches of text across a corpus by exchanging their hashes.

Every document is turned into entries: a position, a 64-bit key of the text there and values that order
entries of equal key.  Keys are dealt into buckets, where equal ones meet.  What travels is packed arrays, a few
bytes per entry, not a row each.  Entries that a block of documents can settle by itself stay
there, so a stretch that millions of documents share is sent once per block and not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.common import blocks

LAST_ID = np.iinfo(np.int64).max


class Entries(NamedTuple):
    """Entries of one document: ``positions`` lie below ``span``."""

    span: int
    positions: np.ndarray
    keys: np.ndarray
    values: tuple[np.ndarray, ...]


class Groups(NamedTuple):
    """Entries sorted by key and values; ``first`` and ``size`` give each entry's group of equal keys."""

    order: np.ndarray
    leads: np.ndarray
    first: np.ndarray
    size: np.ndarray


def grouped(keys: np.ndarray, values: list[np.ndarray]) -> Groups:
    order = np.lexsort((*reversed(values), keys))
    ranked = keys[order]
    leads = np.ones(len(keys), bool)
    leads[1:] = ranked[1:] != ranked[:-1]
    starts = np.flatnonzero(leads)
    sizes = np.diff(np.append(starts, len(keys)))
    return Groups(order, leads, np.repeat(starts, sizes), np.repeat(sizes, sizes))


def mixed(keys: np.ndarray) -> np.ndarray:
    """``keys`` with every bit depending on all bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _packed(numbers: np.ndarray, skip: int, width: int) -> bytes:
    """Bytes ``skip`` to ``skip + width`` of each 64-bit number, all first bytes first: like bytes stand together and compress."""
    return numbers.astype(">u8").view(np.uint8).reshape(-1, 8)[:, skip:skip + width].T.tobytes()


def _unpacked(data: bytes, skip: int, width: int) -> np.ndarray:
    numbers = np.zeros((len(data) // width, 8), np.uint8)
    numbers[:, skip:skip + width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return numbers.view(">u8").ravel().astype(np.uint64)


def keyed(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``(row_key, doc_id, text)`` of every document and its columns ``carry``; the text as bytes.  Rows that repeat have the same key."""
    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    return docs.select(F.xxhash64(doc_id, text).alias("row_key"), doc_id.alias("doc_id"), text.cast("binary").alias("text"), *carry)


def decoded(hits: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and codes of the ``hits`` of :func:`marked`."""
    numbers = np.frombuffer(hits, np.int64)
    return numbers >> 16, numbers & 0xFFFF


def marked(rows: DataFrame, entries: Callable[[dict], Entries], mark: Callable[[list[np.ndarray], Groups], np.ndarray], key_bytes: int = 8) -> DataFrame:
    """``(row_key, hits)``: the entries to which ``mark`` gives a code, judged among all entries of equal key in the corpus.

    ``rows`` has ``row_key`` and ``text``, and ``entries`` gets each row.  ``mark`` gets the sorted values and their groups, and returns
    codes below 65536; 0 is no hit.  An even code must hold for the whole corpus if it holds for a part of it, where the
    part's first entry stands for all others with even codes.  With fewer ``key_bytes`` unequal keys may rarely count as equal.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "bucket int, block long, keys binary, vals array<binary>, positions binary, row_keys binary, starts binary"

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in blocks(batches, "text"):
            found = [entries(row) for row in block.to_pylist()]
            starts = np.cumsum([0, *[x.span for x in found]])
            positions = np.concatenate([x.positions + s for x, s in zip(found, starts)])
            keys, values = np.concatenate([x.keys for x in found]), [np.concatenate(x) for x in zip(*[x.values for x in found])]
            groups = grouped(keys, values)
            codes = mark([x[groups.order] for x in values], groups)
            settled = (codes > 0) & (codes % 2 == 0)
            sent = groups.order[~settled | groups.leads]
            bucket = keys[sent] % np.uint64(buckets)
            sent = sent[np.argsort(bucket.astype(np.uint16 if buckets < 65536 else np.uint64), kind="stable")]
            cuts = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))
            out = [(b, number, _packed(keys[part], 0, key_bytes), [_packed(x[part], 0, 8) for x in values], _packed(positions[part], 4, 4), None, None)
                   for b, part in enumerate(np.split(sent, cuts[:-1])) if len(part)]
            own = np.array(block.column("row_key").to_pylist(), np.int64)
            known = positions[groups.order[settled]] << 16 | codes[settled]
            out.append((number % buckets, number, None, None, _packed(known, 0, 8), own.tobytes(), starts.astype(np.int64).tobytes()))
            types = (pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.binary()), *[pa.binary()] * 3)
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), types)], ["bucket", "block", "keys", "vals", "positions", "row_keys", "starts"])
            number += 1

    def settle(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for frame in frames:
            listing = frame["keys"].isna()
            yield frame.loc[listing, ["block", "positions", "row_keys", "starts"]]
            held.append(frame[~listing])
        frame = pd.concat(held) if held else pd.DataFrame()
        if not len(frame):
            return
        sizes = frame["positions"].map(len).to_numpy() // 4
        keys = np.concatenate([_unpacked(x, 0, key_bytes) for x in frame["keys"]])
        values = [np.concatenate([_unpacked(x, 0, 8) for x in column]).astype(np.int64) for column in zip(*frame["vals"])]
        groups = grouped(keys, values)
        codes = np.zeros(len(keys), np.int64)
        codes[groups.order] = mark([x[groups.order] for x in values], groups)
        for block, data, part in zip(frame["block"], frame["positions"], np.split(codes, np.cumsum(sizes)[:-1])):
            if part.any():
                hits = (_unpacked(data, 4, 4).astype(np.int64) << 16 | part)[part > 0]
                yield pd.DataFrame({"block": [block], "positions": [_packed(hits, 0, 8)], "row_keys": [None], "starts": [None]})

    def by_document(group: pd.DataFrame) -> pd.DataFrame:
        listing = group[group["row_keys"].notna()].iloc[0]
        own, starts = np.frombuffer(listing["row_keys"], np.int64), np.frombuffer(listing["starts"], np.int64)
        hits = np.unique(np.concatenate([_unpacked(x, 0, 8) for x in group["positions"]]).astype(np.int64))
        cuts = np.searchsorted(hits, starts << 16)
        rows = [(k, (hits[i:j] - (s << 16)).tobytes()) for k, s, i, j in zip(own, starts, cuts, cuts[1:]) if j > i]
        return pd.DataFrame(rows, columns=["row_key", "hits"])

    dealt = rows.mapInArrow(deal, schema).repartitionById(buckets, F.col("bucket"))
    settled = dealt.mapInPandas(settle, "block long, positions binary, row_keys binary, starts binary")
    return settled.groupBy("block").applyInPandas(by_document, "row_key long, hits binary").dropDuplicates(["row_key"])
