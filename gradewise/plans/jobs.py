"""End-to-end jobs: train and validate, then score and export.

Each job is a function of DataFrames and locations; the caller owns the
session, so the same code runs in a test on ``local[*]`` and on a cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gradewise.functions.columns import DEFAULT_EXCLUDED_GRADES, FEATURES, LABEL, NAN_FEATURE, NULL_FEATURE, first_bad_feature, utc_wall_clock
from gradewise.operators.deliveries import latest_deliveries
from gradewise.operators.metrics import dataset_metrics, metrics_by, write_metrics_table
from gradewise.operators.model import ASSEMBLED, assemble_features, fit_grade_model, model_features, score_all, score_usable
from gradewise.operators.prepare import check_numeric_features, fit_rows, require_valid_schemas, select_features
from gradewise.sources import delimited
from gradewise.sources.export import write_predictions
from gradewise.sources.models import load_model, save_model
from gradewise.sources.storage import join_path, new_work_dir
from gradewise.sources.versions import VersionedTable

REPORT_COLUMNS = ("dataset", "n_rows", "n_quarantined", "accuracy", "f1")
SCORING_REPORT_COLUMNS = ("dataset", "n_scored", "n_quarantined", "n_rows", "accuracy", "f1")


@dataclass
class TrainingResult:
    model: PipelineModel
    report: DataFrame


def fit_model(train: DataFrame, features: Sequence[str] | None = FEATURES, label: str = LABEL,
              excluded: Iterable[int] = DEFAULT_EXCLUDED_GRADES) -> PipelineModel:
    """Fit the grade model on the usable, labelled, non-excluded training rows.

    ``features=None`` takes every column but the label; the first that is not numeric stops the fit.
    """
    features = select_features(train, label, features)
    check_numeric_features(train, features)
    return fit_grade_model(fit_rows(train, features, label, excluded), features, label)


def _written(spark: SparkSession, report: DataFrame, path: str | None) -> DataFrame:
    if path is None:
        return report
    write_metrics_table(report, path)
    return spark.read.parquet(path)


def train_and_validate(spark: SparkSession, train: DataFrame, holdout: DataFrame, model_path: str,
                       report_path: str | None = None, features: Sequence[str] | None = FEATURES,
                       label: str = LABEL, excluded: Iterable[int] = DEFAULT_EXCLUDED_GRADES) -> TrainingResult:
    """Fit without the excluded grades, save the model, measure train and holdout.

    Both schemas are checked before anything is fitted or written.  The model
    replaces any earlier one at ``model_path``.  Training metrics cover the
    whole training table, excluded grades included, so their rows count as
    errors.  Rows with a NULL or NaN reading are counted as quarantined, not
    scored.  Report: ``dataset, n_rows, n_quarantined, accuracy, f1``, one row
    for ``train`` and one for ``holdout``, written to ``report_path`` when
    given (replacing the previous report).
    """
    features = select_features(train, label, features)
    require_valid_schemas({"train": train, "holdout": holdout}, features, label)
    model = fit_model(train, features, label, excluded)
    save_model(model, model_path)
    report = dataset_metrics({
        "train": score_all(model, train, keep=[label]),
        "holdout": score_all(model, holdout, keep=[label]),
    }, label).select(*REPORT_COLUMNS)
    return TrainingResult(model, _written(spark, report, report_path))


def score_and_export(spark: SparkSession, df: DataFrame, model_path: str, out_path: str,
                     report_path: str | None = None, label: str | None = LABEL,
                     dataset: str = "incoming") -> DataFrame:
    """Load a saved model, score every usable row, export and measure.

    The export replaces ``out_path`` with comma-separated part files holding
    the input columns and ``prediction``.  Rows with a NULL or NaN reading are
    quarantined (counted, not exported).  Rows without a label are exported
    but not measured; without a label column no metrics are computed.
    Returns one row ``dataset, n_scored, n_quarantined, n_rows, accuracy, f1``.
    """
    model = load_model(model_path)
    require_valid_schemas({dataset: df}, model_features(model), label if label in df.columns else None)
    scored = score_all(model, df)
    write_predictions(scored.where(F.col("usable")).drop("usable"), out_path)
    has_label = label is not None and label in df.columns
    measured = scored if has_label else scored.withColumn(LABEL, F.lit(None).cast("int"))
    report = dataset_metrics({dataset: measured}, label if has_label else LABEL).select(*SCORING_REPORT_COLUMNS)
    return _written(spark, report, report_path)


def assemble_table(spark: SparkSession, df: DataFrame, table_path: str, report_path: str,
                   features: Sequence[str] = FEATURES, key: str = "assay_id") -> DataFrame:
    """Write ``key`` and the readings of each usable row as one array, ``features``, and report the rows left out.

    The report, ``reason, bad_column, n_rows``, counts them by their first missing
    reading.  They are counted while the table is written, in the same pass.
    """
    bad, left_out = first_bad_feature(features), Observation()
    reasons = [(reason, f) for f in features for reason in (NULL_FEATURE, NAN_FEATURE)]
    counts = [F.count_if((F.col("_bad.reason") == reason) & (F.col("_bad.bad_column") == f)).alias(f"{reason}.{f}") for reason, f in reasons]
    rows = df.select(key, *features, bad.alias("_bad")).observe(left_out, *counts)
    packed = assemble_features(rows, features)
    packed.select(key, vector_to_array(ASSEMBLED, "float64").alias("features")).write.mode("overwrite").parquet(table_path)
    found = [(reason, f, n) for reason, f in reasons if (n := left_out.get[f"{reason}.{f}"])]
    spark.createDataFrame(found, "reason string, bad_column string, n_rows long").write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(table_path)


def parse_export_files(spark: SparkSession, root: str, table_path: str, features: Sequence[str] = FEATURES,
                       label: str = LABEL, sep: str = ";") -> DataFrame:
    """Parse every export file under ``root`` once into a Parquet table.

    Text parsing is the expensive pass; writing its result cuts the lineage,
    so the fit's repeated passes read columnar Parquet, not text.
    """
    delimited.read_delimited(spark, root, features, label, sep).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def train_from_files(spark: SparkSession, root: str, model_path: str, report_path: str | None = None,
                     features: Sequence[str] = FEATURES, label: str = LABEL,
                     excluded: Iterable[int] = DEFAULT_EXCLUDED_GRADES, sep: str = ";") -> TrainingResult:
    """Train and validate from raw export files (``train/`` and ``holdout/`` folders).

    Each file is bound by its own cleaned header, so quoted, over-quoted and
    reordered headers all load the same values; then the job is exactly
    :func:`train_and_validate`.
    """
    parsed = parse_export_files(spark, root, model_path.rstrip("/") + ".rows", features, label, sep)
    train = parsed.where(F.col("role") == "train")
    holdout = parsed.where(F.col("role") == "holdout")
    return train_and_validate(spark, train, holdout, model_path, report_path, features, label, excluded)


def score_files(spark: SparkSession, root: str, model_path: str, out_path: str, report_path: str | None = None,
                role: str = "score", features: Sequence[str] = FEATURES, label: str = LABEL,
                sep: str = ";") -> DataFrame:
    """Score the export files of one role folder with a saved model.

    Files without a grade column load with NULL grades: their rows are
    exported but not measured.  The export holds the features, the grade and
    the prediction.
    """
    rows = (delimited.read_delimited(spark, root, features, label, sep)
            .where(F.col("role") == role).select(*features, label))
    return score_and_export(spark, rows, model_path, out_path, report_path, label, dataset=role)


def quarantine_export_lines(spark: SparkSession, root: str, out_path: str, label: str = LABEL,
                            sep: str = ";") -> DataFrame:
    """Write the export lines that cannot load as a complete numeric row to their own table.

    Good lines are untouched: they load through :func:`delimited.read_delimited`.
    """
    bad = delimited.quarantine_lines(delimited.read_export_lines(spark, root, sep=sep), label, sep)
    bad.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def train_from_csv(spark: SparkSession, train_path: str, holdout_path: str, model_path: str,
                   report_path: str | None = None, features: Sequence[str] | None = None, label: str = LABEL,
                   excluded: Iterable[int] = DEFAULT_EXCLUDED_GRADES, sep: str = ";") -> TrainingResult:
    """Train on one delimited file and validate on another; each path is a file or a flat folder.

    Columns bind by cleaned header name, so quoting and order may differ
    between the files.  ``features=None`` takes every column of the training
    header but the label.
    """
    work = new_work_dir(spark, "csv-training")
    features = features or [c for c in delimited.column_names(spark, train_path, sep) if c != label]
    train, holdout = (delimited.write_numeric_table(spark, path, join_path(work, name), features, label, sep)
                      for name, path in (("train", train_path), ("holdout", holdout_path)))
    return train_and_validate(spark, train, holdout, model_path, report_path, features, label, excluded)


def score_csv(spark: SparkSession, path: str, model_path: str, out_path: str, report_path: str | None = None,
              label: str = LABEL, dataset: str = "holdout", sep: str = ";", text: Sequence[str] = ()) -> DataFrame:
    """Score a delimited file or flat folder with a saved model, export and measure (see :func:`score_and_export`).

    The export also holds the columns ``text`` of the input, unchanged.
    """
    rows = delimited.write_numeric_table(spark, path, join_path(new_work_dir(spark, "csv-scoring"), "rows"),
                                         model_features(load_model(model_path)), label, sep, text)
    return score_and_export(spark, rows, model_path, out_path, report_path, label, dataset)


def retrain_and_promote(spark: SparkSession, train: DataFrame, holdout: DataFrame, incoming: DataFrame,
                        model_path: str, features: Sequence[str] = FEATURES, label: str = LABEL,
                        excluded: Iterable[int] = DEFAULT_EXCLUDED_GRADES) -> DataFrame:
    """Refit with graded deliveries added; the new model replaces the saved one only if its holdout F1 is greater.

    Each incoming assay adds its latest delivery that has a grade and valid
    readings.  Returns ``model, n_fit_rows, n_rows, accuracy, f1, promoted``
    for the models ``current`` and ``candidate``.
    """
    current = load_model(model_path)
    known = fit_rows(train, features, label, excluded).select(*features, label)
    graded = latest_deliveries(fit_rows(incoming, features, label, ()).select("assay_id", "delivery_no", *features, label))
    rows = known.unionByName(fit_rows(graded, features, label, excluded).select(*features, label))
    # The fit reads its rows several times; the latest deliveries are looked up once.
    work = new_work_dir(spark, "retraining")
    rows.write.parquet(work)
    rows = spark.read.parquet(work)
    candidate = fit_grade_model(rows, features, label)
    measured = dataset_metrics({"current": score_all(current, holdout, keep=[label]),
                                "candidate": score_all(candidate, holdout, keep=[label])}, label).collect()
    f1 = {r.dataset: r.f1 or 0.0 for r in measured}
    promoted = "candidate" if f1["candidate"] > f1["current"] else "current"
    if promoted == "candidate":
        save_model(candidate, model_path)
    n_fit = {"current": known.count(), "candidate": rows.count()}
    return spark.createDataFrame(
        [(r.dataset, n_fit[r.dataset], r.n_rows, r.accuracy, r.f1, r.dataset == promoted) for r in measured],
        "model string, n_fit_rows bigint, n_rows bigint, accuracy double, f1 double, promoted boolean")


def tune_regularisation(spark: SparkSession, train: DataFrame, model_path: str,
                        penalties: Sequence[float] = (0.0, 0.01, 0.1), n_folds: int = 3,
                        features: Sequence[str] = FEATURES, label: str = LABEL,
                        excluded: Iterable[int] = DEFAULT_EXCLUDED_GRADES, parallelism: int = 3) -> DataFrame:
    """Choose the classifier's penalty by cross-validation, then fit all rows with it and save that model.

    Folds follow ``assay_id``, so copies of an assay are never on both sides.
    Excluded grades are left out of the fits but predicted.  The predictions
    of all folds are measured together; the greatest F1 wins, on a tie the
    smallest penalty.  ``parallelism`` fits run at a time.  Returns
    ``penalty, n_rows, accuracy, f1, chosen``.
    """
    fold = F.coalesce(F.pmod("assay_id", F.lit(n_folds)), F.lit(0))
    rows = fit_rows(train, features, label, ()).select(*features, label, fold.alias("fold"))

    def fitted(penalty: float, held_out: int, start: PipelineModel | None = None) -> PipelineModel:
        return fit_grade_model(fit_rows(rows.where(F.col("fold") != held_out), features, label, excluded), features, label, start, penalty=penalty)

    def predictions(model: PipelineModel, penalty: float, held_out: int) -> DataFrame:
        scored = score_usable(model, rows.where(F.col("fold") == held_out))
        return scored.select(F.lit(penalty).alias("penalty"), label, "prediction")

    parts, leads = [], {}
    with ThreadPool(parallelism) as pool:
        lead = None
        for penalty in map(float, penalties):
            # Fits that differ little start from one another.
            lead = leads[penalty] = fitted(penalty, 0, lead)
            others = pool.map(inheritable_thread_target(spark)(lambda k: fitted(penalty, k, lead)), range(1, n_folds))
            parts += [predictions(model, penalty, k) for k, model in enumerate([lead, *others])]
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    measured = metrics_by(scored, ["penalty"], label).collect()
    chosen = min(measured, key=lambda r: (-r.f1, r.penalty)).penalty
    save_model(fit_grade_model(fit_rows(train, features, label, excluded), features, label, leads[chosen], penalty=chosen), model_path)
    return spark.createDataFrame([(r.penalty, r.n_rows, r.accuracy, r.f1, r.penalty == chosen) for r in measured],
                                 "penalty double, n_rows bigint, accuracy double, f1 double, chosen boolean")


def publish_quarters(spark: SparkSession, deliveries: DataFrame, model_path: str, table_path: str,
                     merge_every: int = 4) -> VersionedTable:
    """Publish the predictions table at the end of each UTC quarter of ``arrived_at``, named like ``2025-Q3``.

    A version holds the latest delivery of every assay that has arrived, with its prediction, NULL where a reading is missing.  Quarters
    that are published already are skipped, so the job can be run again and goes on where it stopped.  Small stored
    files are merged after every ``merge_every`` new versions.
    """
    model, table = load_model(model_path), VersionedTable(spark, table_path, "assay_id", "delivery_no")
    arrived = utc_wall_clock(spark, "arrived_at")
    quarter = F.concat_ws("-Q", F.year(arrived), F.quarter(arrived))
    published, done = set(table.state().versions), 0
    for row in deliveries.select(quarter.alias("name")).distinct().orderBy("name").collect():
        if row.name in published:
            continue
        latest = latest_deliveries(deliveries.where(quarter == row.name).select("assay_id", "delivery_no", *model_features(model)))
        done += table.publish(row.name, score_all(model, latest, keep=["assay_id", "delivery_no"]).drop("usable"))
        if done % merge_every == 0:
            table.merge_small()
    return table
