"""Command line for the standalone jobs, for ``spark-submit``.

    spark-submit --py-files gradewise.zip gradewise/plans/cli.py train --train T --holdout H --model M --report R
    spark-submit --py-files gradewise.zip gradewise/plans/cli.py score --input I --model M --out O --report R
    spark-submit --py-files gradewise.zip gradewise/plans/cli.py train-files --root D --model M --report R
    spark-submit --py-files gradewise.zip gradewise/plans/cli.py score-files --root D --model M --out O --report R
    spark-submit --py-files gradewise.zip gradewise/plans/cli.py train-csv --train F --holdout G --model M --report R
    spark-submit --py-files gradewise.zip gradewise/plans/cli.py score-csv --input F --model M --out O --report R

``train-csv`` and ``score-csv`` take one delimited file or a flat folder each, and options for the label,
the features (default: every other column), the grades left out of the fit and the separator.

(``python -m gradewise.plans.cli ...`` does the same with a local session.)

Table inputs are Parquet folders.  The session comes from the submitting
environment (master, resources, checkpoint folder); nothing is set here.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gradewise.functions.columns import DEFAULT_EXCLUDED_GRADES, LABEL
from gradewise.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gradewise")
    sub = parser.add_subparsers(dest="command", required=True)
    train = sub.add_parser("train", help="fit, save and validate from Parquet tables")
    train.add_argument("--train", required=True)
    train.add_argument("--holdout", required=True)
    score = sub.add_parser("score", help="score a Parquet table with a saved model and export CSV")
    score.add_argument("--input", required=True)
    score.add_argument("--out", required=True)
    train_files = sub.add_parser("train-files", help="fit, save and validate from raw export files")
    score_files = sub.add_parser("score-files", help="score raw export files under score/ folders")
    score_files.add_argument("--out", required=True)
    train_csv = sub.add_parser("train-csv", help="fit on one delimited file and validate on another")
    train_csv.add_argument("--train", required=True)
    train_csv.add_argument("--holdout", required=True)
    train_csv.add_argument("--features", nargs="+")
    train_csv.add_argument("--exclude", nargs="*", type=int, default=list(DEFAULT_EXCLUDED_GRADES))
    score_csv = sub.add_parser("score-csv", help="score one delimited file with a saved model and export CSV")
    score_csv.add_argument("--input", required=True)
    score_csv.add_argument("--out", required=True)
    for p in (train_csv, score_csv):
        p.add_argument("--label", default=LABEL)
        p.add_argument("--sep", default=";")
    for p in (train_files, score_files):
        p.add_argument("--root", required=True)
    for p in (train, score, train_files, score_files, train_csv, score_csv):
        p.add_argument("--model", required=True)
        p.add_argument("--report", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"gradewise-{args.command}").getOrCreate()
    if args.command == "train":
        result = jobs.train_and_validate(spark, spark.read.parquet(args.train), spark.read.parquet(args.holdout),
                                         args.model, args.report)
        result.report.show(truncate=False)
    elif args.command == "score":
        jobs.score_and_export(spark, spark.read.parquet(args.input), args.model, args.out, args.report).show()
    elif args.command == "train-files":
        jobs.train_from_files(spark, args.root, args.model, args.report).report.show(truncate=False)
    elif args.command == "train-csv":
        jobs.train_from_csv(spark, args.train, args.holdout, args.model, args.report, args.features, args.label,
                            args.exclude, args.sep).report.show(truncate=False)
    elif args.command == "score-csv":
        jobs.score_csv(spark, args.input, args.model, args.out, args.report, args.label, "input", args.sep).show(truncate=False)
    else:
        jobs.score_files(spark, args.root, args.model, args.out, args.report).show(truncate=False)


if __name__ == "__main__":
    main()
