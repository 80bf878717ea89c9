from __future__ import annotations

from gradewise.plans import cli
from helpers import assay, assays, separable_rows


def test_train_then_score_from_the_command_line(spark, scratch, capsys):
    rows = separable_rows()
    assays(spark, rows).write.parquet(f"{scratch}/train")
    assays(spark, rows[::7]).write.parquet(f"{scratch}/holdout")
    assays(spark, [assay(999, None, [60.0] + [1.0] * 10)]).write.parquet(f"{scratch}/incoming")
    cli.main(["train", "--train", f"{scratch}/train", "--holdout", f"{scratch}/holdout",
              "--model", f"{scratch}/model", "--report", f"{scratch}/report"])
    cli.main(["score", "--input", f"{scratch}/incoming", "--model", f"{scratch}/model",
              "--out", f"{scratch}/out", "--report", f"{scratch}/score-report"])
    report = {r.dataset: r for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert report["holdout"].accuracy > 0.7
    scored = spark.read.parquet(f"{scratch}/score-report").first()
    assert (scored.n_scored, scored.n_rows, scored.accuracy) == (1, 0, None)
    assert "holdout" in capsys.readouterr().out


def test_train_and_score_export_files_from_the_command_line(spark, scratch):
    import os

    from gradewise.functions.columns import FEATURES

    header = "fixed acidity;volatile acidity;citric acid;residual sugar;chlorides;free sulfur dioxide;" \
             "total sulfur dioxide;density;pH;sulphates;alcohol"
    rows = separable_rows()

    def line(r, with_grade=True):
        vals = [f"{v:g}" for v in r[4:4 + len(FEATURES)]]
        return ";".join(vals + ([str(r[15])] if with_grade else []))

    for role, name, with_grade in (("train", "t.csv", True), ("holdout", "h.csv", True), ("score", "s.csv", False)):
        os.makedirs(f"{scratch}/raw/lab/{role}", exist_ok=True)
        with open(f"{scratch}/raw/lab/{role}/{name}", "w", encoding="utf-8") as fh:
            fh.write((header + (";quality" if with_grade else "")) + "\n")
            fh.write("".join(line(r, with_grade) + "\n" for r in rows))
    cli.main(["train-files", "--root", f"{scratch}/raw", "--model", f"{scratch}/model", "--report", f"{scratch}/rep"])
    cli.main(["score-files", "--root", f"{scratch}/raw", "--model", f"{scratch}/model", "--out", f"{scratch}/out",
              "--report", f"{scratch}/score-rep"])
    train = {r.dataset: r for r in spark.read.parquet(f"{scratch}/rep").collect()}
    assert train["holdout"].n_rows == len(rows)
    scored = spark.read.parquet(f"{scratch}/score-rep").first()
    assert (scored.n_scored, scored.n_rows, scored.accuracy) == (len(rows), 0, None)
