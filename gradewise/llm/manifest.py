"""A Merkle tree over a corpus, which tells any changed, missing or added row from one root digest.

Rows are the leaves.  The rows of a source ascend by id and form a tree of their own, and the trees' tops, ordered by
source, form the tree of the whole corpus.  While a tree has several nodes, every ``RUN`` consecutive ones become
the digest of their digests.  A parent keeps a copy of its hash state before each child's slot, so
a changed child is folded in by resuming that state with the new digest and the siblings to its right.

A task handles ``BLOCK`` nodes at a time and climbs ``DEPTH`` levels with them, so a source of any size is
spread over tasks, and ten billion rows take five steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.llm.common import stored
from gradewise.sources.tables import read_table

RUN, DEPTH = 16, 2
BLOCK = RUN ** DEPTH
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: What lies above a node: the run of each parent up to the root, the node's slot in it, and the digests it leads to.
PATH = "tree string, at long, runs array<array<string>>, slots array<int>, subroot string, root string"


class Parent:
    """The digest of a run of nodes, with the hash state before each slot."""

    def __init__(self, run: list[str]):
        self.run, self.states, state = run, [], hashlib.sha256()
        for digest in run:
            self.states.append(state.copy())
            state.update(digest.encode())
        self.digest = state.hexdigest()

    def folded(self, slot: int, digest: str) -> str:
        """The parent's digest if ``digest`` stood in ``slot``."""
        state = self.states[slot].copy()
        state.update("".join([digest, *self.run[slot + 1:]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> bytes:
        return "".join(self.run[:slot] + self.run[slot + 1:]).encode()


def parents(digests: list[str], size: int) -> list[list[Parent]]:
    """The parents above a block of a level with ``size`` nodes, level by level; none above a node that is alone."""
    levels: list[list[Parent]] = []
    while size > 1 and len(levels) < DEPTH:
        levels.append([Parent(digests[i:i + RUN]) for i in range(0, len(digests), RUN)])
        digests, size = [p.digest for p in levels[-1]], -(-size // RUN)
    return levels


def row_digest(*columns: Column) -> Column:
    """A row's digest from its values, each written with its length so that no two rows look alike."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v), F.lit(":"), v)) for v in values]), 256)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with each one's place ``at`` in its ``tree`` by ``order`` and the tree's ``size``; a large tree spans partitions."""
    sorted_rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("number", F.monotonically_increasing_id()))
    part, whole = F.shiftright("number", 33).alias("part"), Window.partitionBy("tree")
    stretches = sorted_rows.groupBy("tree", part).agg(F.min("number").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stretches.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return sorted_rows.withColumn("part", part).join(starts, ["tree", "part"]).withColumn("at", F.col("number") + F.col("shift")).drop("part", "number", "shift")


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each step from ``nodes(tree, at, size, digest, ...)`` upwards, and ``(tree, digest)`` of the tops."""
    def climb(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for size, members in zip(batch.column("size").to_pylist(), batch.column("digests").to_pylist()):
                levels = parents(members, size)
                digests.append(levels[-1][0].digest if levels else members[0])
            yield pa.record_batch({"tree": batch.column("tree"), "at": batch.column("at"), "size": batch.column("size"), "digest": pa.array(digests, pa.string())})

    steps = []
    while True:
        others = [c for c in nodes.columns if c not in ("tree", "at", "size", "digest")]
        members = F.sort_array(F.collect_list(F.struct("at", "digest", *others)))
        blocks = stored(nodes.groupBy("tree", F.expr(f"at div {BLOCK}").alias("block")).agg(F.first("size").alias("size"), members.alias("members")))
        steps.append(blocks.withColumnRenamed("block", "at"))
        tops = steps[-1].select("tree", "at", "size", F.col("members.digest").alias("digests")).mapInArrow(climb, "tree string, at long, size long, digest string")
        if (blocks.agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return steps, tops.select("tree", "digest")
        nodes = tops.withColumn("size", F.ceil(F.col("size") / BLOCK))


def _below(blocks: DataFrame, paths: DataFrame, schema: str, row: Callable[[dict, dict, list[tuple[Parent, int]]], tuple]) -> DataFrame:
    """``row(block, member, ancestors)`` of every member of ``blocks``, whose own ``paths`` lie above it."""
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                levels = parents([m["digest"] for m in block["members"]], block["size"])
                above = [(Parent(run), slot) for run, slot in zip(block["runs"], block["slots"])]
                rows = []
                for i, member in enumerate(block["members"]):
                    own = [(level[i // RUN ** (k + 1)], i // RUN ** k % RUN) for k, level in enumerate(levels)]
                    rows.append(row(block, member, own + above))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    types = [{"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32()), "array<array<string>>": pa.list_(pa.list_(pa.string()))}[x.split()[1]]
             for x in schema.split(", ")]
    return blocks.join(paths, ["tree", "at"]).mapInArrow(run, schema)


def _path(block: dict, member: dict, ancestors: list[tuple[Parent, int]]) -> tuple:
    return block["tree"], member["at"], [p.run for p, _ in ancestors], [s for _, s in ancestors], block["subroot"], block["root"]


def _proof(block: dict, member: dict, ancestors: list[tuple[Parent, int]]) -> tuple:
    siblings, folded = hashlib.sha256(), member["claimed"]
    for parent, slot in ancestors:
        siblings.update(parent.siblings(slot))
        folded = parent.folded(slot, folded)
    return member["id"], member["digest"], block["subroot"], block["root"], siblings.hexdigest(), folded


def proofs(leaves: DataFrame) -> DataFrame:
    """``(id, leaf, subroot, root, proof_sha256, folded_root)`` of every row of ``leaves(source, id, leaf, claimed)``.

    ``leaf`` is the digest that the tree is built from, and ``folded_root`` what the root would be if the row had the
    digest ``claimed``.  ``proof_sha256`` digests the siblings on the way to the root.  A null source is a source of
    its own and comes first, as does a null id; rows that repeat are leaves of their own.  No rows have no root.
    """
    named = leaves.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("id").cast("long"), F.col("leaf").alias("digest"), "claimed")
    steps, tops = _grown(_placed(named, "id", "digest"))
    sources = stored(_placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "source"))
    source_steps, root = _grown(sources.drop("source"))
    none = F.array().cast("array<array<string>>"), F.array().cast("array<int>")
    paths = root.select("tree", F.lit(0).cast("long").alias("at"), none[0].alias("runs"), none[1].alias("slots"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for blocks in reversed(source_steps):
        paths = _below(blocks, paths, PATH, _path)
    paths = paths.join(sources.select("at", "source", "digest"), "at").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"), "runs", "slots", F.col("digest").alias("subroot"), "root")
    for blocks in reversed(steps[1:]):
        paths = _below(blocks, paths, PATH, _path)
    return _below(steps[0], paths, "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string", _proof)


def tamper_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in the corpus's tree, and whether the root still holds once a fifth of the texts are lower-cased."""
    docs = read_table(spark, base_dir, "documents")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf = row_digest(*[F.col(c) for c in FIELDS])
    changed = row_digest(*[lower if c == "text" else F.col(c) for c in FIELDS])
    claimed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, changed)
    found = proofs(stored(docs.select("source", F.col("doc_id").alias("id"), leaf.alias("leaf"), claimed.alias("claimed"))).withColumn("claimed", F.coalesce("claimed", "leaf")))
    return found.withColumnRenamed("id", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))
