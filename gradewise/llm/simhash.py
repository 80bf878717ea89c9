"""Near-duplicate documents by SimHash fingerprints searched with BK-trees.

A document's fingerprint takes each bit from the majority of its word shingles' hashes, so near
copies differ in few bits.  Fingerprints within ``max_bits`` of each other are linked, and
linked documents form groups.

Two fingerprints that differ in at most r bits agree in two of r + 2 bit blocks.  Each pair of blocks
therefore deals the distinct fingerprints to small shards that together hold every link.
Each shard is a BK-tree: a node's children are keyed by their Hamming distance to it, and a search
follows only the edges within the radius of the distance it has just measured.  Trees travel
inside their shard's task; nothing that grows with the corpus is broadcast.  A shard above
``SHARD_LIMIT`` is cut into pieces, and each pair of pieces is searched by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.common import blocks, components, local_components, stored
from gradewise.sources.tables import read_table

#: Fingerprints in one tree at most.
SHARD_LIMIT = 1024
HASH_SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> bytes:
    """The eight fingerprint bytes of a text; zero if it has no word."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    width = min(shingle, len(words))
    starts = np.concatenate([[0], spaces + 1])[: len(words) - width + 1].tolist()
    ends = np.append(spaces, len(joined))[width - 1:].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[i:j], HASH_SEED) for i, j in zip(starts, ends)])
    ones = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * ones > len(starts)).tobytes()


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, print)`` of every row; ``print`` holds the 64 bits as a signed integer."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            prints = b"".join(fingerprint(x or b"", shingle) for x in block.column("text").to_pylist())
            yield pa.record_batch({"doc_id": block.column("doc_id"), "print": np.frombuffer(prints, ">i8").astype(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, print long")


class BKForest:
    """BK-trees of several shards, built and searched a level at a time.

    ``prints`` are unsigned 64-bit fingerprints, ``shard`` their sorted shard numbers from 0.  An edge's key is
    its parent and the distance, so the children of a node within a range of distances are
    neighbours in the sorted keys.
    """

    def __init__(self, prints: np.ndarray, shard: np.ndarray):
        self.prints = prints
        self.roots = np.flatnonzero(np.diff(shard, prepend=-1))
        rest = np.setdiff1d(np.arange(len(prints)), self.roots, assume_unique=True)
        at = self.roots[shard[rest]]
        keys, children = [], []
        while rest.size:
            key = at * 65 + np.bitwise_count(prints[rest] ^ prints[at])
            edge, first, member = np.unique(key, return_index=True, return_inverse=True)
            keys.append(edge)
            children.append(rest[first])
            at, stays = rest[first][member], np.ones(len(rest), bool)
            stays[first] = False
            rest, at = rest[stays], at[stays]
        self.keys = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        order = np.argsort(self.keys)
        self.keys, self.children = self.keys[order], np.concatenate(children)[order] if children else self.keys

    def search(self, wanted: np.ndarray, shard: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (index into ``wanted``, index of a tree's fingerprint) at most ``radius`` bits apart."""
        query, node, found = np.arange(len(wanted)), self.roots[shard], []
        while query.size:
            distance = np.bitwise_count(wanted[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            found.append((query[near], node[near]))
            low = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 0))
            many = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), "right") - low
            within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            query, node = np.repeat(query, many), self.children[np.repeat(low, many) + within]
        return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in zip(*found)) if found else (query, node)


def links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)`` for ``nodes(id, print)`` with distinct prints: enough links to connect all prints within ``max_bits``."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    spans = [((1 << int(j)) - (1 << int(i))) for i, j in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(spans, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = nodes.select("id", "print", F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
                                                          for i, m in enumerate(signed)])).alias("key")).select("id", "print", "key.*")
    large = keyed.groupBy("t", "bits").count().where(F.col("count") > SHARD_LIMIT).select("t", "bits", F.ceil(F.col("count") / SHARD_LIMIT).cast("int").alias("n"))
    own = F.pmod(F.xxhash64("print"), F.coalesce("n", F.lit(1))).cast("int")
    dealt = (keyed.join(large, ["t", "bits"], "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("n", F.lit(1)) - 1)))
             .select("t", "bits", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "own", "print", "id"))
    shard = ["t", "bits", "p", "q"]

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        number = frame.groupby(shard, sort=False).ngroup().to_numpy()
        prints, ids = frame["print"].to_numpy().view(np.uint64), frame["id"].to_numpy()
        tree = (frame["own"] == frame["p"]).to_numpy()
        has_tree = np.isin(number, number[tree])
        probes = np.flatnonzero(has_tree & (frame["own"] == frame["q"]).to_numpy())
        compact = np.unique(number[tree], return_inverse=True)
        forest, inside = BKForest(prints[tree], compact[1]), np.flatnonzero(tree)
        a, b = [], []
        for part in np.array_split(probes, len(probes) // SHARD_LIMIT + 1):
            x, y = forest.search(prints[part], np.searchsorted(compact[0], number[part]), max_bits)
            a.append(part[x])
            b.append(inside[y])
        root = local_components(len(ids), np.concatenate(a), np.concatenate(b))
        linked = root != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for frame in frames:
            frame = pd.concat([held, frame], ignore_index=True) if len(held) else frame
            if not len(frame):
                continue
            last = (frame[shard] == frame[shard].iloc[-1]).all(axis=1)
            held = frame[last]
            if len(held) < len(frame):
                yield search(frame[~last].reset_index(drop=True))
        if len(held):
            yield search(held.reset_index(drop=True))

    return dealt.repartition(*shard).sortWithinPartitions(*shard).mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``max_bits`` differing bits, the
    document itself included.  Texts that are null, empty or without words have fingerprint zero and
    are linked like any other.  Rows may repeat; each gets its row in the result.  A row without
    ``doc_id`` has a fingerprint and no component, and links nothing.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle))
    nodes = stored(prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id")))
    # Two fingerprints may share a smallest doc_id when a doc_id repeats with other texts; a link then joins them.
    roots = components(links(nodes, max_bits)).select(F.col("node").alias("id"), "root")
    groups = nodes.join(roots, "id", "left").select("print", F.coalesce("root", "id").alias("component_id"))
    return (prints.join(groups, "print", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
