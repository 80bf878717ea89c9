"""Removing byte spans that occur earlier in the corpus, found with suffix arrays.

Suffix arrays are built shard by shard, so equal stretches of ``length`` bytes must meet in one shard.  Each
stretch is dealt by its smallest byte groups under two orders, which depend on its bytes alone.
Neighbouring stretches mostly share them and travel together as one segment.  Segments whose key occurs
only once in the corpus cannot repeat.  Equal segments are reduced to the first before anything travels: their
digests show that the others repeat as a whole.  Where unlike segments share a key, their text goes to the key's
shard, its suffixes are sorted, and neighbours with a common prefix of ``length`` bytes or more are
repeats; all but the earliest are removed.

A passage that very many documents hold gives its key to as many unlike segments, each with some of the
text around it.  Such a crowded key would make a shard that grows with the corpus, so its stretches are
dealt again one by one, by a digest of the whole stretch, and the text stays where it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.llm.common import blocks
from gradewise.llm.repeats import LAST_ID, Entries, Groups, decoded, keyed, marked, mixed
from gradewise.llm.suffixes import common_prefix_reaches, suffix_order
from gradewise.sources.tables import read_table

SPAN_BYTES = 100
GROUP_BYTES = 16
#: Bytes of a text looked at together, and bytes of whole keys sorted together.
SLICE_BYTES, SORT_BYTES = 4 << 20, 6 << 20
PLACE = np.uint64((1 << 24) - 1)
DIGEST = (1 << 40) - 1
#: Unlike segments of a key that may be sorted together; a key with more is crowded.
CROWD = 64
#: Mark of a crowded key's segments, above twice the number of stretches.
CROWDED = 1 << 9


def segments(text: bytes | None, length: int = SPAN_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of stretches and key of each segment; stretches of ``length`` bytes start at every place of a segment."""
    found = [_segments(text[i:i + SLICE_BYTES + length - 1], i, length) for i in range(0, max(len(text or b"") - length + 1, 0), SLICE_BYTES)]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _segments(text: bytes, offset: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    n = len(text) - GROUP_BYTES + 1
    group = np.zeros(n, np.uint64)
    for i in range(0, GROUP_BYTES, 8):
        group = (group ^ words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        group ^= group >> np.uint64(29)
    place, width = np.arange(n, dtype=np.uint64), length - GROUP_BYTES + 1
    key, leads = np.zeros(n - width + 1, np.uint64), np.zeros(n - width + 1, bool)
    leads[0] = True
    for order in (group, group * np.uint64(0xC2B2AE3D27D4EB4F)):
        least, reach = (order & ~PLACE) | place, 1  # of equal groups the first, so equal stretches never share a segment
        while 2 * reach <= width:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        least = np.minimum(least[:len(key)], least[width - reach:])
        leads[1:] |= least[1:] != least[:-1]
        key = key * np.uint64(0xD6E8FEB86659FD93) + (least >> np.uint64(24))
    starts = np.flatnonzero(leads)
    return starts + offset, np.diff(starts, append=len(key)), mixed(key[starts])


def _repeats(text: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """For segments laid end to end in order of precedence: whether the stretch at each place occurs before."""
    order = suffix_order(np.append(text.astype(np.int32) + 1, 0).astype(np.int32), 257)
    ends = np.repeat(np.cumsum(sizes), sizes)
    whole = np.append(np.arange(len(text)) + length <= ends, False)
    order = order[whole[order]]
    again = common_prefix_reaches(text, order, length)
    leads = np.flatnonzero(~again)
    earliest = np.repeat(np.minimum.reduceat(order, leads), np.diff(leads, append=len(order)))
    repeated = np.zeros(len(text), bool)
    repeated[order[order != earliest]] = True
    return repeated


def _stretches(text: bytes, starts: np.ndarray, numbers: np.ndarray, length: int, doc_id: int, row_key: int) -> np.ndarray:
    """``(digest, digest, doc_id, start, row_key)`` of each stretch of some segments."""
    places = np.concatenate([np.arange(i, i + n) for i, n in zip(starts.tolist(), numbers.tolist())])
    digests = np.frombuffer(b"".join([xxhash.xxh3_128_digest(text[i:i + length]) for i in places.tolist()]), np.int64).reshape(-1, 2)
    return np.column_stack((digests, np.full(len(places), doc_id), places, np.full(len(places), row_key)))


def _occurred(stretches: np.ndarray) -> np.ndarray:
    """Whether each of :func:`_stretches` occurs earlier among them; a row that repeats is not earlier than itself."""
    order = np.lexsort(stretches.T[::-1])
    ranked = stretches[order]
    leads = np.ones(len(order), bool)
    leads[1:] = (ranked[1:, :2] != ranked[:-1, :2]).any(axis=1)
    first = np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))
    later = np.zeros(len(order), bool)
    later[order] = (ranked[:, 3:] != ranked[first, 3:]).any(axis=1)
    return later


class _Found:
    """Repeated stretches as runs ``(row_key, start, number)``, given out packed by row."""

    def __init__(self):
        self.parts: list[np.ndarray] = []

    def add(self, row_keys: np.ndarray, starts: np.ndarray, numbers: np.ndarray) -> None:
        self.parts.append(np.stack([row_keys, starts, numbers], axis=1).astype(np.int64))

    def add_stretches(self, stretches: np.ndarray) -> None:
        """Neighbours that follow each other become one run."""
        starts, row_keys = stretches[:, 3], stretches[:, 4]
        leads = np.ones(len(starts), bool)
        leads[1:] = (row_keys[1:] != row_keys[:-1]) | (starts[1:] != starts[:-1] + 1)
        at = np.flatnonzero(leads)
        self.add(row_keys[at], starts[at], np.diff(at, append=len(starts)))

    def rows(self) -> tuple[np.ndarray, list[bytes]]:
        runs = np.concatenate(self.parts) if self.parts else np.zeros((0, 3), np.int64)
        runs = runs[np.argsort(runs[:, 0], kind="stable")]
        leads = np.flatnonzero(np.diff(runs[:, 0], prepend=runs[0, 0] - 1 if len(runs) else 0))
        return runs[leads, 0], [x.astype(np.int32).tobytes() for x in np.split(runs[:, 1:], leads[1:])] if len(runs) else []


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """``(row_key, runs)``: packed pairs of a place and a number of places where stretches start that occur earlier."""
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def entries(row: dict) -> Entries:
        text, (starts, numbers, keys) = row["text"] or b"", segments(row["text"], length)
        digests = np.fromiter((xxhash.xxh3_64_intdigest(text[i:j]) & DIGEST for i, j in zip(starts.tolist(), (starts + numbers + length - 1).tolist())), np.int64, len(starts))
        # Equal segments are equally long, so their number of stretches may stand in the digest.
        return Entries(len(text), starts, keys, (digests << 8 | numbers, np.full(len(starts), LAST_ID if row["doc_id"] is None else row["doc_id"]), starts))

    def compared(values: list[np.ndarray], groups: Groups) -> np.ndarray:
        """Twice the number of stretches for a segment that occurs earlier, one more for one whose key has unlike segments.

        Where the key is crowded, ``CROWDED`` is added.  A block that finds this by itself sends just enough unlike segments to
        show it to all others.
        """
        digests, doc_ids, starts = values
        lead = groups.leads | (digests != np.roll(digests, 1))
        first = np.maximum.accumulate(np.where(lead, np.arange(len(lead)), 0))
        later = (doc_ids != doc_ids[first]) | (starts != starts[first])
        rank = np.cumsum(lead)
        rank -= rank[groups.first]
        most = rank[groups.first + groups.size - 1]
        crowded = ~later & (most >= CROWD)
        return np.where(later | (most > 0), 2 * (digests & 0xFF) + (~later & ~(crowded & (rank > CROWD))) + CROWDED * crowded, 0)

    numbers = ["key", "row_key", "doc_id", "start", "number"]

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found, columns, texts, stretches = _Found(), [], [], []
            for row in block.to_pylist():
                starts, codes = decoded(row["hits"])
                doc_id = LAST_ID if row["doc_id"] is None else row["doc_id"]
                crowded, many = codes >= CROWDED, codes % CROWDED >> 1
                is_open = ~crowded & (codes % 2 == 1)
                settled = ~crowded & ~is_open
                found.add(np.full(np.count_nonzero(settled), row["row_key"]), starts[settled], many[settled])
                if crowded.any():
                    stretches.append(_stretches(row["text"], starts[crowded], many[crowded], length, doc_id, row["row_key"]))
                if is_open.any():
                    starts, many = starts[is_open], many[is_open]
                    own, _, keys = segments(row["text"], length)
                    columns.append((keys[np.searchsorted(own, starts)].view(np.int64), np.full(len(starts), row["row_key"]), np.full(len(starts), doc_id), starts, many))
                    texts += [row["text"][i:j] for i, j in zip(starts.tolist(), (starts + many + length - 1).tolist())]
            dealt = []
            if stretches:
                some = np.concatenate(stretches)
                later = _occurred(some)
                found.add_stretches(some[later])
                some = some[~later]
                bucket = (some[:, 0].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
                cuts = np.cumsum(np.bincount(bucket, minlength=buckets))[:-1]
                dealt = [(b, x.T.tobytes(), None, 0, None) for b, x in enumerate(np.split(some[np.argsort(bucket, kind="stable")], cuts)) if len(x)]
            out = [(int(k) % buckets, None, None, int(k), runs) for k, runs in zip(*found.rows())] + dealt
            if columns:
                frame = pd.DataFrame({name: np.concatenate(x) for name, x in zip(numbers, zip(*columns))} | {"text": texts})
                out += [(int(b), x[numbers].to_numpy(np.int64).T.tobytes(), b"".join(x["text"]), 0, None)
                        for b, x in frame.groupby(frame["key"].to_numpy().view(np.uint64) % np.uint64(buckets))]
            if out:
                types = (pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.binary())
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), types)], ["bucket", "segments", "text", "row_key", "runs"])

    def settle(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, stretches, found = [], [], _Found()
        for batch in frames:
            settled = batch["segments"].isna()
            yield batch.loc[settled, ["row_key", "runs"]]
            for data, text in zip(batch.loc[~settled, "segments"], batch.loc[~settled, "text"]):
                if text is None:
                    stretches.append(np.frombuffer(data, np.int64).reshape(5, -1).T)
                    continue
                part = pd.DataFrame(np.frombuffer(data, np.int64).reshape(len(numbers), -1).T, columns=numbers)
                ends = np.cumsum(part["number"] + length - 1).tolist()
                parts.append(part.assign(text=[text[i:j] for i, j in zip([0, *ends], ends)]))
        if stretches:
            some = np.concatenate(stretches)
            found.add_stretches(some[_occurred(some)])
        if parts:
            sort(parts, found)
        keys, runs = found.rows()
        yield pd.DataFrame({"row_key": keys, "runs": runs})

    def sort(parts: list[pd.DataFrame], found: _Found) -> None:
        frame = pd.concat(parts, ignore_index=True).drop_duplicates(["row_key", "start"]).sort_values("key", kind="stable")  # a row may repeat
        sizes = frame["number"].to_numpy() + length - 1
        key_leads = np.flatnonzero(np.diff(frame["key"].to_numpy(), prepend=frame["key"].iloc[0] - 1))
        load = (np.cumsum(sizes) - sizes)[key_leads] // SORT_BYTES
        cuts = key_leads[np.flatnonzero(np.diff(load, prepend=load[0]))]
        for some in np.split(np.arange(len(frame)), cuts):
            part = frame.iloc[some].sort_values(["doc_id", "start", "row_key"])
            sizes = part["number"].to_numpy() + length - 1
            repeated = _repeats(np.frombuffer(b"".join(part["text"]), np.uint8), sizes, length)
            edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
            starts, ends = edges[::2], edges[1::2]
            bounds = np.cumsum(sizes) - sizes
            of = np.searchsorted(bounds, starts, "right") - 1
            found.add(part["row_key"].to_numpy()[of], part["start"].to_numpy()[of] + starts - bounds[of], ends - starts)

    candidates = rows.join(marked(rows, entries, compared, key_bytes=5), "row_key").sortWithinPartitions("row_key")
    dealt = candidates.mapInArrow(deal, "bucket int, segments binary, text binary, row_key long, runs binary").repartitionById(buckets, F.col("bucket"))
    return dealt.mapInPandas(settle, "row_key long, runs binary").groupBy("row_key").agg(F.collect_list("runs").alias("runs"))


def remove_repeated_spans(docs: DataFrame, length: int = SPAN_BYTES, carry: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, text, n_bytes, n_removed, n_spans)`` of every row of ``docs(doc_id, text, ...)``, followed by its columns ``carry``.

    A byte goes if it is in a stretch of ``length`` bytes of its document that also starts earlier: in a document with a smaller
    ``doc_id``, or before in the same one.  ``text`` holds the bytes that are left, and ``n_spans`` counts the gaps.  A null text
    is empty and a null ``doc_id`` counts as the largest.  Rows that repeat id and text are treated as one document
    and get equal results; rows with the same id and other texts are documents in a fixed order.  Other columns are ignored.
    """
    rows = keyed(docs, carry)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            kept, counts = [], []
            for text, packed in zip(block.column("text").to_pylist(), block.column("runs").to_pylist()):
                text = text or b""
                left, n_spans = text, 0
                if packed:
                    runs = np.frombuffer(b"".join(packed), np.int32).reshape(-1, 2)
                    edges = np.zeros(len(text) + 1, np.int32)
                    np.add.at(edges, runs[:, 0], 1)
                    np.subtract.at(edges, runs.sum(axis=1) + length - 1, 1)
                    gone = np.cumsum(edges[:-1]) > 0
                    left = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                kept.append(left)
                counts.append((len(text), len(text) - len(left), n_spans))
            yield pa.record_batch([block.column("doc_id"), pa.array(kept, pa.binary()), *[pa.array(x, pa.int64()) for x in zip(*counts)],
                                   *[block.column(c) for c in carry]], ["doc_id", "text", "n_bytes", "n_removed", "n_spans", *carry])

    joined = rows.join(repeated_spans(rows, length), "row_key", "left").select("doc_id", "text", "runs", *carry)
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.BinaryType()),
                           *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")], *[joined.schema[c] for c in carry]])
    return joined.mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's byte counts and a digest of what is left once spans of 100 bytes or more that occur earlier are removed."""
    cleaned = remove_repeated_spans(read_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
