"""Published versions of a keyed table, against the whole table rebuilt for each version.  All rows are made up."""

from __future__ import annotations

import random

import pytest

from gradewise.sources.versions import VersionedTable

SCHEMA = "id long, no int, grade double"


def batches():
    rng = random.Random(3)
    out = []
    for _ in range(6):
        rows = [(rng.randint(1, 40), rng.randint(1, 5)) for _ in range(rng.randint(1, 50))]
        out.append([(i, n, i + n / 10 if n % 4 else None) for i, n in rows + rows[:3]])
    return out


def states(parts):
    """The table after each batch: the row with the greatest number of each id."""
    current, out = {}, []
    for part in parts:
        for i, n, grade in part:
            if i not in current or n > current[i][0]:
                current[i] = (n, grade)
        out.append(dict(current))
    return out


@pytest.fixture()
def table(spark, scratch):
    return VersionedTable(spark, f"{scratch}/table", "id", "no")


def content(frame):
    return {r.id: (r.no, r.grade) for r in frame.collect()}


def test_every_version_stays_readable_also_after_merging(spark, table):
    parts = batches()
    wanted = states(parts)
    for k, part in enumerate(parts):
        assert table.publish(f"v{k}", spark.createDataFrame(part, SCHEMA))
        assert not table.publish(f"v{k}", spark.createDataFrame([(1, 99, 0.0)], SCHEMA))
        if k == 3:
            assert table.merge_small() == 4 and len(table.state().folders) == 1
    assert all(content(table.read(f"v{k}")) == state for k, state in enumerate(wanted))
    held = {}
    for k, state in enumerate(wanted):
        for i, (n, grade) in state.items():
            held.setdefault((i, n, grade), []).append(f"v{k}")
    got = {(r.id, r.no, r.grade): (r.first_version, r.last_version) for r in table.history().collect()}
    assert got == {row: (names[0], names[-1]) for row, names in held.items()}
    with pytest.raises(ValueError, match="v9"):
        table.read("v9")


def test_a_version_writes_its_changes_only(spark, table):
    table.publish("all", spark.range(5000).selectExpr("id", "1 as no", "0D as grade"))
    table.publish("few", spark.createDataFrame([(7, 2, 1.0), (7, 1, 0.0)], SCHEMA))
    assert sorted(table.state().folders.values()) == [1, 5000] and table.read("few").where("no = 2").count() == 1


def test_a_half_written_version_is_not_seen(spark, table, scratch):
    table.publish("a", spark.createDataFrame([(1, 1, 1.0)], SCHEMA))
    # What a writer leaves that died before its log entry was complete.
    broken = spark.createDataFrame([(0, "a", None, None), (1, "b", None, None), (None, None, "nowhere", 5)], "number int, version string, folder string, n_rows long")
    broken.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/table/log/2")
    assert list(table.state().versions) == ["a"] and content(table.read("a")) == {1: (1, 1.0)}
    assert table.publish("b", spark.createDataFrame([(1, 2, 2.0)], SCHEMA)) and content(table.read("b")) == {1: (2, 2.0)}


def test_versions_past_their_keeping_leave_only_what_later_ones_hold(spark, table):
    parts = batches()
    wanted = states(parts)
    for k, part in enumerate(parts):
        table.publish(f"v{k}", spark.createDataFrame(part, SCHEMA), keep=2)
    stored = sum(table.state().folders.values())
    table.merge_small()
    assert list(table.state().versions) == ["v4", "v5"] and sum(table.state().folders.values()) < stored
    assert content(table.read("v4")) == wanted[4] and content(table.read()) == wanted[5]
    both = {(i, *row) for state in wanted[4:] for i, row in state.items()}
    assert {(r.id, r.no, r.grade) for r in table.history().collect()} == both
    assert {r.first_version for r in table.history().collect()} <= {"v4", "v5"}
