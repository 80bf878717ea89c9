"""A keyed table of which every published state stays readable.

A version adds only its new rows, in a folder of their own.  A small log entry then names all folders and versions; readers follow
the newest complete entry, so they see a version whole or not at all, and a writer that dies leaves nothing visible.  Rows carry
the number of the version that brought them, so older versions are read from the same folders, also after small ones were merged.

One job writes at a time: of two that write the same entry, the second fails and can be run again.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.sources.storage import join_path

LOG_SCHEMA = "number int, version string, folder string, n_rows long"


class State(NamedTuple):
    """The newest complete log entry: the ``versions`` in order with their numbers, and the ``folders`` with their numbers of rows."""

    versions: dict[str, int]
    folders: dict[str, int]


class VersionedTable:
    """Versions of a table with one row per ``key``, that with the greatest ``order``, at ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str, order: str):
        self.spark, self.path, self.key, self.order = spark, path, key, order

    def _entries(self) -> list[int]:
        """Numbers of all log entries, complete or not."""
        root = self._hadoop_path("log")
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(int(s.getPath().getName()) for s in files.listStatus(root)) if files.exists(root) else []

    def _hadoop_path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(join_path(self.path, *parts))

    def _complete(self, entry: int) -> bool:
        marker = self._hadoop_path("log", str(entry), "_SUCCESS")
        return marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)

    def state(self) -> State:
        entry = next((n for n in reversed(self._entries()) if self._complete(n)), None)
        if entry is None:
            return State({}, {})
        rows = self.spark.read.schema(LOG_SCHEMA).parquet(join_path(self.path, "log", str(entry))).collect()
        versions = sorted((r.number, r.version) for r in rows if r.version is not None)
        return State({v: n for n, v in versions}, {r.folder: r.n_rows for r in rows if r.folder is not None})

    def _log(self, state: State) -> None:
        rows = [(n, v, None, None) for v, n in state.versions.items()] + [(None, None, f, n) for f, n in state.folders.items()]
        entry = max(self._entries(), default=0) + 1
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(join_path(self.path, "log", str(entry)))

    def _stored(self, rows: DataFrame) -> tuple[str, int]:
        """A new folder with ``rows``, and their number."""
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(join_path(self.path, folder))
        return folder, self.spark.read.parquet(join_path(self.path, folder)).count()

    def publish(self, version: str, changes: DataFrame, keep: int | None = None) -> bool:
        """Add ``version``: the state before with ``changes`` applied.  A version that exists is left as it is, and the result is False.

        Of several changes of a key, the one with the greatest order counts.  Only the changes are written, and nothing stored is read.
        With ``keep``, only so many of the last versions stay readable, which lets :meth:`merge_small` drop what none of them holds.
        """
        state = self.state()
        if version in state.versions:
            return False
        latest = changes.groupBy(self.key).agg(F.max_by(F.struct(*[c for c in changes.columns if c != self.key]), self.order).alias("row"))
        number = max(state.versions.values(), default=-1) + 1
        folder, n_rows = self._stored(latest.select(self.key, "row.*", F.lit(number).alias("version")))
        versions = [*state.versions.items(), (version, number)]
        self._log(State(dict(versions[-keep:] if keep else versions), state.folders | {folder: n_rows}))
        return True

    def _rows(self, folders: list[str]) -> DataFrame:
        """All rows of ``folders``, each key and order once, from the version that brought it first."""
        rows = reduce(DataFrame.unionByName, [self.spark.read.parquet(join_path(self.path, f)) for f in folders])
        others = [c for c in rows.columns if c not in (self.key, self.order, "version")]
        first = rows.groupBy(self.key, self.order).agg(F.min_by(F.struct("version", *others), "version").alias("row"))
        return first.select(self.key, self.order, "row.*")

    def read(self, version: str | None = None) -> DataFrame:
        """The table as it was when ``version`` was published; by default the last one."""
        state = self.state()
        version = next(reversed(state.versions), None) if version is None else version
        if version not in state.versions:
            raise ValueError(f"no version {version!r} in {self.path}")
        rows = self._rows(list(state.folders)).where(F.col("version") <= state.versions[version]).drop("version")
        return rows.groupBy(self.key).agg(F.max_by(F.struct(*[c for c in rows.columns if c != self.key]), self.order).alias("row")).select(self.key, "row.*")

    def history(self) -> DataFrame:
        """Every row that a version holds, with the names of the first and the last that do: ``first_version`` and ``last_version``.

        A key has at most one row per version here, so its rows fit a window.
        """
        state = self.state()
        by_version = Window.partitionBy(self.key).orderBy("version", self.order)
        rows = self._rows(list(state.folders)).withColumn("_before", F.max(self.order).over(by_version.rowsBetween(Window.unboundedPreceding, -1)))
        held = rows.where(F.col("_before").isNull() | (F.col(self.order) > F.col("_before"))).drop("_before")
        names = list(state.versions)
        oldest = state.versions[names[0]]
        last = F.coalesce(F.lead("version").over(by_version) - 1, F.lit(oldest + len(names) - 1))
        name = lambda number: F.element_at(F.array(*map(F.lit, names)), F.greatest(number - oldest, F.lit(0)) + 1)
        return held.withColumn("_last", last).where(F.col("_last") >= oldest).select(*[c for c in rows.columns if c not in ("version", "_before")],
                                                     name(F.col("version")).alias("first_version"), name(F.col("_last")).alias("last_version"))

    def merge_small(self, below: int = 10_000_000) -> int:
        """Merge the folders with fewer than ``below`` rows into one; every version reads as before.  Returns how many were merged.

        Rows that were replaced before the oldest version left are dropped.  The old folders stay, as readers may still be in them.
        """
        state = self.state()
        small = [f for f, n in state.folders.items() if n < below]
        if len(small) < 2:
            return 0
        rows, oldest = self._rows(small), F.lit(min(state.versions.values()))
        base = Window.partitionBy(self.key, F.col("version") <= oldest)
        newest = F.max(self.order).over(base)
        folder, n_rows = self._stored(rows.withColumn("_newest", newest).where((F.col("version") > oldest) | (F.col(self.order) == F.col("_newest"))).drop("_newest"))
        self._log(State(state.versions, {f: n for f, n in state.folders.items() if f not in small} | {folder: n_rows}))
        return len(small)
