"""Groups of rows that are linked directly or through others, and samples sent again under a new id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.functions.columns import FEATURES, all_valid
from gradewise.sources.storage import checkpoint_root


def _stored(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def groups(links: DataFrame) -> DataFrame:
    """``(node, first)`` of every node in ``links(a, b)``; ``first`` is the smallest node it is linked to, directly or through others.

    Each round gives every node the smallest ``first`` among its own and its neighbours', and then that of this one in turn, so
    the number of rounds grows with the logarithm of the longest chain.  Both steps are joins and minimums that
    Spark combines before it shuffles.
    """
    both = _stored(links.union(links.select("b", "a")).where("a <> b").distinct())
    firsts = _stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("first")).select("node", F.least("node", "first").alias("first")))
    while True:
        near = both.join(firsts, both["b"] == firsts["node"]).groupBy("a").agg(F.min("first").alias("near"))
        closer = near.join(firsts, near["a"] == firsts["node"]).select("node", F.least("first", "near").alias("first"))
        jump = closer.select(F.col("node").alias("via"), F.col("first").alias("further"))
        found = _stored(closer.join(jump, closer["first"] == jump["via"]).select("node", F.least("first", "further").alias("first")))
        changed = found.join(firsts.toDF("node", "before"), "node").where("first <> before").limit(1).count()
        firsts = found
        if not changed:
            return firsts


def samples_under_new_ids(df: DataFrame, features: Sequence[str] = FEATURES, key: Sequence[str] = ("assay_id", "delivery_no")) -> DataFrame:
    """Samples that differ from another in one reading at most: their ``key`` and that of their group's first, prefixed ``first_``.

    Two such samples agree in all readings but one, so each sample is looked up once for every reading left out.  All
    that agree are linked to the first of them, never pair by pair.  Rows with a NULL or NaN reading are left out, and
    copies of a row are one sample.
    """
    readings = [(F.col(f).cast("double") + F.lit(0.0)) for f in features]  # makes -0.0 and 0.0 alike
    samples = df.where(all_valid(features)).dropDuplicates(list(key)).select(F.struct(*key).alias("node"), *[r.alias(f) for f, r in zip(features, readings)])
    # Two hashes of 64 bits, as one would mistake unlike samples for alike in a very large table.
    rest = [F.struct(F.xxhash64(F.lit(i), *others).alias("one"), F.xxhash64(F.lit(-i - 1), *reversed(others)).alias("two"))
            for i in range(len(features)) for others in [[f for k, f in enumerate(features) if k != i]]]
    lookups = samples.select("node", F.explode(F.array(*rest)).alias("rest"))
    first = lookups.groupBy("rest").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = groups(lookups.join(first, "rest").select(F.col("node").alias("a"), "b"))
    return linked.select(*[F.col(f"node.{c}").alias(c) for c in key], *[F.col(f"first.{c}").alias(f"first_{c}") for c in key])
