"""Helpers shared by the corpus operators: bounded blocks of rows, checkpoints, links to components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.sources.storage import checkpoint_root

#: Text bytes handled at once inside a task; keeps numpy's working arrays to some tens of MB.
BLOCK_BYTES = 4 << 20


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder, so a lost executor costs no recomputation."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes of ``column``; a longer value is a slice of its own."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start, total = 0, 0
        for row, size in enumerate(sizes):
            if total and total + size > limit:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if batch.num_rows > start:
            yield batch.slice(start)
    pa.default_memory_pool().release_unused()  # workers live on and need it elsewhere


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of ``n`` items under the links ``a[i] - b[i]``."""
    label = np.arange(n)
    while a.size:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_links = low != high
        if not open_links.any():
            break
        np.minimum.at(label, high[open_links], low[open_links])
        while not np.array_equal(shorter := label[label], label):
            label = shorter
    return label


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: root is the smallest node it is connected to.

    Large-star and small-star steps alternate: each hangs a node's neighbours on its smallest
    neighbour.  Every step is a combinable minimum and a join, so a node with very many
    links is spread over tasks, and the number of links never grows.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        both = links.union(links.select("b", "a")).toDF("u", "v")
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(low, "u")
        links = stored(hung.select("u", "m").union(hung.where("v <> m").select("v", "m")).distinct().toDF("a", "b"))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.toDF("node", "root")
        seen = state
