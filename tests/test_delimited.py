from __future__ import annotations

import os
import re

import pytest

from gradewise.functions.columns import FEATURES
from gradewise.sources import delimited
from conftest import data_dir

HEADER = "fixed acidity;volatile acidity;citric acid;residual sugar;chlorides;free sulfur dioxide;" \
         "total sulfur dioxide;density;pH;sulphates;alcohol;quality"


def write(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_read_lines_numbers_lines_across_splits(spark, scratch):
    lines = ["h;x\r"] + [f"{i};{i}\r" if i % 7 else "" for i in range(1, 3000)]
    write(scratch, "lab/train/big.csv", lines)
    write(scratch, "lab/score/small.csv", ["a", "1"])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = delimited.read_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((r.line_no, r.line) for r in got if r.file_name == "lab/train/big.csv")
    assert big == list(enumerate(lines, start=1))
    assert sorted((r.line_no, r.line) for r in got if r.file_name == "lab/score/small.csv") == [(1, "a"), (2, "1")]


def test_columns_bind_by_cleaned_name_whatever_the_order(spark, scratch):
    names = HEADER.split(";")
    values = [str(i + 1) for i in range(len(names) - 1)] + ["6"]
    write(scratch, "lab/train/a.csv", [HEADER, ";".join(values)])
    order = list(reversed(range(len(names))))
    quoted = ";".join(f'"""{names[i]}"""' for i in order)
    write(scratch, "lab/train/b.csv", [quoted + "\r", ";".join(values[i] for i in order) + "\r"])
    rows = delimited.read_delimited(spark, scratch).collect()
    assert len(rows) == 2
    for r in rows:
        assert [r[f] for f in FEATURES] == [float(v) for v in values[:-1]] and r.quality == 6
        assert r.role == "train"


def test_dirty_fields_become_null_and_short_lines_pad(spark, scratch):
    lines = [HEADER, "7,4;NA;;1;1;1;1;1;1;1;1;5.5", " 2 ;1;1", "", "1;1;1;1;1;1;1;1;1;1;1;5;99"]
    write(scratch, "lab/holdout/c.csv", lines)
    rows = sorted(delimited.read_delimited(spark, scratch).collect(), key=lambda r: r.residual_sugar or 0)
    assert len(rows) == 3
    first = [r for r in rows if r.citric_acid is None and r.fixed_acidity is None][0]
    assert first.volatile_acidity is None and first.quality is None
    short = [r for r in rows if r.fixed_acidity == 2.0][0]
    assert short.citric_acid == 1.0 and short.residual_sugar is None and short.quality is None
    assert [r for r in rows if r.quality == 5][0].alcohol == 1.0


def test_file_without_grade_column_gives_null_grade(spark, scratch):
    write(scratch, "lab/score/d.csv", [HEADER.rsplit(";", 1)[0], ";".join(["1"] * 11)])
    (row,) = delimited.read_delimited(spark, scratch).collect()
    assert row.quality is None and row.alcohol == 1.0


def test_quarantine_reasons_in_order(spark, scratch):
    ok = ";".join(["1"] * 11)
    lines = [HEADER, ok + ";5", ok, ok + ";", "NA;" + ";".join(["1"] * 10) + ";5", ok + ";5.0", "   ", ok + ";5\r"]
    write(scratch, "lab/train/e.csv", lines)
    got = {r.line_no: r.reason for r in delimited.quarantine_lines(delimited.read_lines(spark, scratch)).collect()}
    assert got == {3: "field_count", 4: "empty_field", 5: "not_numeric", 6: "label_not_integer"}


def test_inferred_types(spark, scratch):
    write(scratch, "lab/train/f.csv", ["a;b;c;d;e", "1;1.5;x;;2147483648", "2;2;y;;1", "3"])
    write(scratch, "lab/train/g.csv", ["z"])
    got = {r.column: r.inferred_type for r in delimited.infer_column_types(delimited.read_lines(spark, scratch)).collect()}
    assert got == {"a": "int", "b": "double", "c": "string", "d": "string", "e": "double", "z": "string"}


def test_staged_lines_round_trip(spark, scratch):
    from gradewise.sources.tables import LINES, read_table

    table = read_table(spark, data_dir("sf0.001"), LINES)
    for r in table.select("file_name").distinct().collect():
        rows = table.where(table.file_name == r.file_name).orderBy("line_no").collect()
        write(scratch, r.file_name, [x.line for x in rows])
    back = delimited.read_lines(spark, scratch)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0



def test_whole_file_reading_equals_split_reading(spark, scratch):
    write(scratch, "lab/train/a.csv", ["h;x\r", "1;2\r", "", "  ", "3;4\r"])
    write(scratch, "lab/holdout/b.csv", ["only header"])
    os.makedirs(os.path.join(scratch, "lab/score"), exist_ok=True)
    with open(os.path.join(scratch, "lab/score/c.csv"), "w", encoding="utf-8") as fh:
        fh.write("x;y\n5;6")  # no line feed after the last line
    with open(os.path.join(scratch, "lab/score/empty.csv"), "w", encoding="utf-8"):
        pass
    whole = delimited.read_file_lines(spark, scratch)
    split = delimited.read_lines(spark, scratch)
    assert sorted(whole.drop("names").collect()) == sorted(split.collect())
    names = {(r.file_name, *r.names) for r in whole.collect()}
    assert names == {("lab/train/a.csv", "h", "x"), ("lab/holdout/b.csv", "only_header"), ("lab/score/c.csv", "x", "y")}


def test_both_readers_parse_the_same_rows(spark, scratch):
    names = HEADER.split(";")
    order = list(reversed(range(len(names))))
    write(scratch, "lab/train/a.csv", [HEADER, "1;2;3;4;5;6;7;8;9;10;11;5", "NA;1"])
    write(scratch, "lab/train/b.csv", [";".join(f'"{names[i]}"' for i in order) + "\r",
                                       ";".join(str(12 - i) for i in range(12)) + "\r"])
    a = delimited.read_delimited(spark, scratch)
    b = delimited.read_delimited(spark, scratch, whole_files=False)
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr) and a.count() == 3


def test_large_files_are_read_by_splits_with_the_same_result(spark, scratch):
    names = HEADER.split(";")
    big = [";".join(f'"{n}"' for n in reversed(names))] + [";".join(str(i % 9 + 1) for _ in names) for i in range(400)]
    write(scratch, "lab/train/big.csv", big)
    write(scratch, "lab/train/small.csv", [HEADER, ";".join(["2"] * 12)])
    limit = os.path.getsize(os.path.join(scratch, "lab/train/small.csv"))
    routed = delimited.read_export_lines(spark, scratch, whole_file_limit=limit)
    whole = delimited.read_file_lines(spark, scratch)
    assert sorted(routed.collect(), key=repr) == sorted(whole.collect(), key=repr)
    assert delimited.read_file_lines(spark, scratch, max_bytes=limit).select("file_name").distinct().count() == 1


def test_both_readers_give_equal_rows(spark, scratch):
    text = "﻿" + HEADER + "\r\n" + ";".join(["1.5"] * 11 + ["6"]) + "\r\n" + ";".join([".5", "1e-3", "NaN", "1d", "1e999", *["2"] * 6, "5"])
    write(scratch, "lab/train/a.csv", [])
    with open(os.path.join(scratch, "lab/train/a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = [sorted(map(tuple, delimited.parse_lines(delimited.read_export_lines(spark, scratch, limit)).collect()), key=str) for limit in (1, 64 << 20)]
    assert rows[0] == rows[1]
    assert rows[0][0][2:7] == (0.5, 0.001, None, None, None) and rows[0][1][2] == 1.5


def test_one_file_or_a_flat_folder_has_no_role(spark, scratch):
    write(scratch, "a.csv", [HEADER, ";".join(["1"] * 11 + ["6"])])
    for root in (scratch, f"{scratch}/a.csv"):
        for whole in (True, False):
            row = delimited.read_delimited(spark, root, whole_files=False).first() if not whole else delimited.read_delimited(spark, root).first()
            assert (row.file_name, row.role, row.fixed_acidity, row.quality) == ("a.csv", None, 1.0, 6)


def test_only_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("f", 1, "a;b\r\r")], "file_name string, line_no int, line string")
    assert [r.clean_name for r in delimited.header_report(lines).orderBy("position").collect()] == ["a", "b\r"]


@pytest.mark.parametrize("rows", [delimited.parse_lines, lambda lines: delimited.numeric_rows(lines, FEATURES, text=("id", "lot", "note"))])
def test_code_generated_for_a_line_is_compiled(spark, scratch, capsys, rows):
    """The JVM only interprets methods above 8000 bytes, which is many times slower."""
    write(scratch, "lab/train/a.csv", [HEADER])
    rows(delimited.read_file_lines(spark, scratch, quoted=True)).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) <= 8000
