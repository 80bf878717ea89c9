"""Reports over a folder of assay tables.

Every function takes ``(spark, base_dir)``: ``base_dir`` holds the Parquet
tables ``wine_assays``, ``holdout_assays``, ``incoming_assays`` and
``delimited_lines``.  Functions that need the grade model use the one
:func:`grade_model` fits on the whole of ``wine_assays`` exactly as
:func:`gradewise.plans.jobs.train_and_validate` does (usable rows with a
grade other than 3), shared by all reports of an application.

Outputs that a job must write (models, exports, reports) go to fresh folders
under the session's checkpoint folder and are read back, so what is returned
is what was written.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.functions.columns import FEATURES, LABEL, utc_wall_clock
from gradewise.operators import metrics as M
from gradewise.operators import model as mdl
from gradewise.operators import drift, prepare, profile
from gradewise.operators.confidence import metric_ranges
from gradewise.operators.deliveries import latest_deliveries as latest_of
from gradewise.operators.deliveries import resend_corrections as corrections_of
from gradewise.operators.links import samples_under_new_ids as same_samples
from gradewise.plans import jobs
from gradewise.sources.export import read_predictions, write_predictions as export_predictions
from gradewise.sources.models import load_model as load_saved, save_model as save_to
from gradewise.sources.storage import join_path, new_work_dir, table_path
from gradewise.sources import delimited
from gradewise.sources.tables import ASSAY_SCHEMA, HOLDOUT, INCOMING, LINES, TRAINING, read_table, with_prediction


def _tables(spark: SparkSession, base_dir: str, names=(TRAINING, HOLDOUT, INCOMING)) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


_FITTED: dict[tuple, PipelineModel] = {}


def table_fingerprint(df: DataFrame, path: str) -> tuple:
    """Identity of the table read from ``path``: its file names, total size and modification time.

    All come from the file listing; nothing is scanned.
    """
    sc = df.sparkSession.sparkContext
    root = sc._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(sc._jsc.hadoopConfiguration())
    return hash(tuple(sorted(df.inputFiles()))), files.getContentSummary(root).getLength(), files.getFileStatus(root).getModificationTime()


def grade_model(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The grade model fitted on the training assays of ``base_dir``.

    Every report is defined over the same model, so within one Spark
    application the model is fitted once per training table and shared: the
    key is the table's path and the identity of its files (names, sizes,
    modification times), so rewritten data is refitted.  Sharing also keeps reports
    consistent with each other (the misclassified rows are exactly the
    holdout errors of the training report).
    """
    train = read_table(spark, base_dir, TRAINING)
    key = (spark.sparkContext.applicationId, base_dir, table_fingerprint(train, table_path(base_dir, TRAINING)))
    if key not in _FITTED:
        _FITTED[key] = jobs.fit_model(train)
    return _FITTED[key]


def _scored_holdout(spark: SparkSession, base_dir: str, labelled_only: bool = False):
    model = grade_model(spark, base_dir)
    holdout = read_table(spark, base_dir, HOLDOUT)
    if labelled_only:
        holdout = holdout.where(F.col(LABEL).isNotNull())
    return model, mdl.score_usable(model, holdout)


# ---------------------------------------------------------------- preparation

def exclude_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows kept for fitting: grade present and not 3; features not inspected."""
    return prepare.exclude_classes(read_table(spark, base_dir, TRAINING)).select("assay_id", LABEL)


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The explicit eleven-feature selection and the default every-column-but-the-label one."""
    return prepare.feature_selection_report(spark, read_table(spark, base_dir, TRAINING))


def validate_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Presence and type of every required column of the three assay tables (no rows read)."""
    return prepare.validate_schemas(spark, _tables(spark, base_dir))


def quarantine_invalid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled assay rows set aside for a NULL/NaN reading or a missing grade.

    Usable and quarantined rows are written as two tables in one pass; the
    quarantine table is read back.
    """
    parts = []
    for name in (TRAINING, HOLDOUT):
        df = read_table(spark, base_dir, name).withColumn("table_name", F.lit(name))
        path = new_work_dir(spark, f"quarantine-{name}")
        prepare.write_quarantine_split(df, path)
        parts.append(prepare.read_quarantine_split(spark, path, "quarantined", df.schema))
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", "assay_id", "reason", "bad_column")


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined rows per table, reason and first bad column, with their share of the table.

    A compact view of export quality: which readings labs leave empty or
    unreadable, and how often grades are missing.
    """
    parts = []
    for name in (TRAINING, HOLDOUT, INCOMING):
        tagged = prepare.with_quarantine_reason(read_table(spark, base_dir, name))
        parts.append(tagged.groupBy("reason", "bad_column").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "reason", "bad_column", "n_rows"))
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    total = F.sum("n_rows").over(Window.partitionBy("table_name"))
    return (counts.select("table_name", "reason", "bad_column", F.col("n_rows").cast("bigint"),
                          (F.col("n_rows") / total).alias("share"))
            .where(F.col("reason").isNotNull()))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven readings of each usable training assay as one array of doubles."""
    work = new_work_dir(spark, "assembled")
    return jobs.assemble_table(spark, read_table(spark, base_dir, TRAINING), join_path(work, "rows"), join_path(work, "dropped"))


def clean_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each export file's header fields and their names with double quotes removed."""
    return delimited.header_report(read_table(spark, base_dir, LINES))


# ------------------------------------------------------------------ profiles

def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per grade (NULL included) and share of each assay table."""
    return profile.label_distribution(_tables(spark, base_dir))


def feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL/NaN counts and statistics of valid readings per feature and table."""
    return profile.feature_profile(_tables(spark, base_dir))


def feature_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles per feature and table."""
    return profile.feature_quantiles(_tables(spark, base_dir))


def exact_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly repeated rows and repeated assay ids per table."""
    return profile.exact_duplicate_report(_tables(spark, base_dir))


def approx_distinct_assays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and estimated distinct assays per table."""
    return profile.approx_distinct(_tables(spark, base_dir))


def latest_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest delivery of each incoming assay."""
    return latest_of(read_table(spark, base_dir, INCOMING))


def samples_under_new_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming samples that were sent again under a new id, also with one reading corrected, with the first of each group."""
    return same_samples(read_table(spark, base_dir, INCOMING))


def resend_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often, and by how much, a resent delivery changes each reading or the grade."""
    return corrections_of(read_table(spark, base_dir, INCOMING))


# -------------------------------------------------------------- model stages

def _scaler_rows(spark: SparkSession, scaler: StandardScalerModel, features=FEATURES) -> DataFrame:
    std = scaler.std.toArray().tolist()
    return spark.createDataFrame([(f, i + 1, float(s)) for i, (f, s) in enumerate(zip(features, std))],
                                 "feature string, position int, stddev double")


def fit_scaler(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample standard deviation of each feature over the fitted training rows."""
    rows = prepare.fit_rows(read_table(spark, base_dir, TRAINING))
    return _scaler_rows(spark, mdl.fit_scaler(rows))


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable holdout readings divided by the training deviations, not centred."""
    scaler = mdl.fit_scaler(prepare.fit_rows(read_table(spark, base_dir, TRAINING)))
    holdout = read_table(spark, base_dir, HOLDOUT).select("assay_id", *FEATURES)
    scaled = mdl.scale_features(scaler, holdout)
    return scaled.select("assay_id", vector_to_array(F.col(mdl.SCALED), "float64").alias("scaled"))


def _slot_means(df: DataFrame, vector_col: str) -> DataFrame:
    """Mean of a probability vector per slot: one vector aggregate, then one row per slot."""
    mean = df.agg(Summarizer.mean(F.col(vector_col)).alias("m"))
    return mean.select(F.posexplode(vector_to_array(F.col("m"), "float64")).alias("slot", "mean_probability"))


def fit_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class slot: share of fitted rows and mean fitted probability.

    At the optimum of an unregularised fit with intercepts the two agree for
    every slot, empty slots included (both near 0).
    """
    rows = prepare.fit_rows(read_table(spark, base_dir, TRAINING)).select(*FEATURES, LABEL)
    scaler = mdl.fit_scaler(rows)
    scaled = scaler.transform(mdl.assembler().transform(rows))
    clf = mdl.fit_classifier(scaled)
    probs = clf.transform(scaled)
    n = rows.count()
    shares = rows.groupBy(F.col(LABEL).alias("slot")).agg((F.count(F.lit(1)) / F.lit(n)).alias("share"))
    means = _slot_means(probs, mdl.PROBABILITY)
    return (means.join(shares, "slot", "left")
            .select(F.col("slot").cast("int"), F.coalesce("share", F.lit(0.0)).alias("share"), "mean_probability"))


def model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted model as a table: per class slot and feature, the coefficient on the
    scaled reading, the training deviation and the slot's intercept.

    Lets an analyst see which readings drive each grade without loading the
    model; the values come from the stages the saved model stores.
    """
    model = grade_model(spark, base_dir)
    lr = model.stages[-1]
    std = mdl.stage_of(model, StandardScalerModel).std.toArray().tolist()
    weights = lr.coefficientMatrix.toArray().tolist()
    intercepts = lr.interceptVector.toArray().tolist()
    features = mdl.model_features(model)
    rows = [(slot, f, j + 1, float(weights[slot][j]), float(std[j]), float(intercepts[slot]))
            for slot in range(len(intercepts)) for j, f in enumerate(features)]
    return spark.createDataFrame(rows, "slot int, feature string, position int, coefficient double, "
                                       "stddev double, intercept double")


def fit_full_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of the fitted three-stage unit on its own fitted rows.

    The unit (packing, scaling and classifier fitted together by one
    ``Pipeline.fit``) is saved and reloaded before scoring, so what is
    measured is the reusable artefact, not the in-memory object.
    """
    rows = prepare.fit_rows(read_table(spark, base_dir, TRAINING))
    path = save_to(jobs.fit_model(read_table(spark, base_dir, TRAINING)), new_work_dir(spark, "model"))
    scored = mdl.score(load_saved(path), rows)
    return M.confusion_counts(scored)


def save_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the grade model over an existing model and return the stored deviations."""
    rows = prepare.fit_rows(read_table(spark, base_dir, TRAINING))
    path = new_work_dir(spark, "model")
    # An earlier, different model at the path: the scaling stage alone.
    earlier = mdl.grade_pipeline().copy()
    earlier.setStages(earlier.getStages()[:2])
    save_to(earlier.fit(rows.select(*FEATURES)), path)
    save_to(grade_model(spark, base_dir), path)
    reloaded = load_saved(path)
    return _scaler_rows(spark, mdl.stage_of(reloaded, StandardScalerModel), mdl.model_features(reloaded))


def load_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of holdout assays by a model reloaded from storage."""
    path = save_to(grade_model(spark, base_dir), new_work_dir(spark, "model"))
    reloaded = load_saved(path)
    scored = mdl.score_usable(reloaded, read_table(spark, base_dir, HOLDOUT))
    return scored.select("assay_id", LABEL, "prediction")


def score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted grade and its probability for every usable holdout assay."""
    _, scored = _scored_holdout(spark, base_dir)
    return scored.select("assay_id", LABEL, "prediction", mdl.max_probability().alias("max_probability"))


def drop_model_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored holdout assays with the model's vector columns removed."""
    model, scored = _scored_holdout(spark, base_dir)
    return mdl.drop_model_columns(scored, model)


def write_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export scored holdout assays over an older export, and read the export back."""
    model, scored = _scored_holdout(spark, base_dir)
    export = mdl.drop_model_columns(scored, model)
    path = new_work_dir(spark, "export")
    # An older export of another shape already sits at the path and is replaced.
    export_predictions(read_table(spark, base_dir, HOLDOUT).select("assay_id"), path)
    export_predictions(export, path)
    schema = with_prediction(ASSAY_SCHEMA)
    return read_predictions(spark, path, schema)


def write_scored_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored holdout assays with probability and margin arrays, written as Parquet."""
    _, scored = _scored_holdout(spark, base_dir)
    out = scored.select("assay_id", "prediction",
                        vector_to_array(F.col(mdl.PROBABILITY), "float64").alias("probability"),
                        vector_to_array(F.col(mdl.RAW_PREDICTION), "float64").alias("raw_prediction"))
    path = new_work_dir(spark, "scored")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------- reports

def train_and_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit without grade 3, save the model, and report train and holdout metrics.

    This is the training job, so it always fits; the model it fits becomes
    the one the other reports of this application share.
    """
    work = new_work_dir(spark, "training")
    train = read_table(spark, base_dir, TRAINING)
    result = jobs.train_and_validate(
        spark, train, read_table(spark, base_dir, HOLDOUT),
        model_path=join_path(work, "model"), report_path=join_path(work, "report"))
    _FITTED[(spark.sparkContext.applicationId, base_dir, table_fingerprint(train, table_path(base_dir, TRAINING)))] = result.model
    return result.report


def score_and_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every incoming delivery with the saved model, export and measure.

    The model is saved first, then the scoring job loads it from storage and
    never refits.
    """
    work = new_work_dir(spark, "scoring")
    model_path = save_to(grade_model(spark, base_dir), join_path(work, "model"))
    return jobs.score_and_export(spark, read_table(spark, base_dir, INCOMING), model_path,
                                 out_path=join_path(work, "export"), report_path=join_path(work, "report"))


def retrain_and_promote(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved model against one refitted with graded deliveries, on holdout assays; the better one stays saved."""
    path = save_to(grade_model(spark, base_dir), new_work_dir(spark, "model"))
    return jobs.retrain_and_promote(spark, *_tables(spark, base_dir).values(), model_path=path)


def versioned_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which delivery's predicted grade the published table held for each assay, from which quarter's end to which."""
    work = new_work_dir(spark, "versions")
    model = save_to(grade_model(spark, base_dir), join_path(work, "model"))
    table = jobs.publish_quarters(spark, read_table(spark, base_dir, INCOMING), model, join_path(work, "table"))
    return table.history().select("assay_id", "delivery_no", "first_version", "last_version", "prediction")


def tune_regularisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated accuracy and F1 per penalty; the model with the chosen penalty is saved."""
    return jobs.tune_regularisation(spark, read_table(spark, base_dir, TRAINING), new_work_dir(spark, "model"))


def metrics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One metrics row per dataset: train, holdout, labelled and unlabelled incoming."""
    model = grade_model(spark, base_dir)
    incoming = read_table(spark, base_dir, INCOMING)
    datasets = {
        "train": read_table(spark, base_dir, TRAINING),
        "holdout": read_table(spark, base_dir, HOLDOUT),
        "incoming": incoming.where(F.col(LABEL).isNotNull()),
        "incoming_unlabelled": incoming.where(F.col(LABEL).isNull()),
    }
    scored = {k: mdl.score_all(model, v, keep=[LABEL]) for k, v in datasets.items()}
    return M.metrics_report(scored, path=new_work_dir(spark, "report"))


def metrics_by_color(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout accuracy and weighted F1 per wine colour, spelling variants merged."""
    _, scored = _scored_holdout(spark, base_dir, labelled_only=True)
    return M.metrics_by_colour(scored)


def metrics_by_winery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout accuracy and weighted F1 per winery."""
    _, scored = _scored_holdout(spark, base_dir, labelled_only=True)
    return M.metrics_by(scored, ["winery_id"])


def metrics_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted F1 on labelled incoming deliveries per UTC month of measurement."""
    model = grade_model(spark, base_dir)
    incoming = read_table(spark, base_dir, INCOMING).where(F.col(LABEL).isNotNull())
    scored = mdl.score_usable(model, incoming).withColumn(
        "month", F.date_format(utc_wall_clock(spark, "measured_at"), "yyyy-MM"))
    return M.metrics_by(scored, ["month"])


def score_latest_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest delivery of every incoming assay with its predicted grade, in one batch.

    The daily hand-over table: one row per assay, NULL prediction where a
    reading of that delivery is NULL or NaN.  It is what the streaming
    upsert of latest predictions converges to.
    """
    latest = latest_of(read_table(spark, base_dir, INCOMING))
    keep = ["assay_id", "delivery_no", "arrived_at", LABEL]
    return mdl.score_all(grade_model(spark, base_dir), latest, keep=keep).select(*keep, "prediction")


def metrics_by_winery_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted F1 on labelled incoming deliveries per winery and UTC month,
    to see which producer drifts first."""
    model = grade_model(spark, base_dir)
    incoming = read_table(spark, base_dir, INCOMING).where(F.col(LABEL).isNotNull())
    scored = mdl.score_usable(model, incoming).withColumn(
        "month", F.date_format(utc_wall_clock(spark, "measured_at"), "yyyy-MM"))
    return M.metrics_by(scored, ["winery_id", "month"])


def feature_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean of each reading on incoming deliveries against the fitted training rows.

    ``shift`` is the month's mean minus the training mean, in training
    standard deviations: the input side of drift, next to the accuracy of
    :func:`metrics_by_month`.  Months are UTC months of measurement over all
    deliveries; readings count where they are valid.
    """
    incoming = read_table(spark, base_dir, INCOMING).withColumn(
        "month", F.date_format(utc_wall_clock(spark, "measured_at"), "yyyy-MM"))
    reference = prepare.fit_rows(read_table(spark, base_dir, TRAINING))
    return profile.feature_drift(incoming, reference, "month")


def metric_confidence_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted F1 on holdout assays and incoming deliveries with the ranges that chance explains."""
    model = grade_model(spark, base_dir)
    tables = {"holdout": HOLDOUT, "incoming": INCOMING}
    return metric_ranges({name: mdl.score_all(model, read_table(spark, base_dir, table), keep=["assay_id", LABEL]) for name, table in tables.items()})


def winery_reading_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each winery's incoming readings of a year are from its training readings, from stored daily summaries."""
    work = new_work_dir(spark, "daily-summaries")
    for name in (INCOMING, TRAINING):
        drift.daily_summaries(read_table(spark, base_dir, name)).write.parquet(join_path(work, name))
    return drift.yearly_drift(*[spark.read.parquet(join_path(work, name)) for name in (INCOMING, TRAINING)])


def prediction_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted against true grade mix on holdout and incoming rows."""
    model = grade_model(spark, base_dir)
    parts = []
    for name, table in (("holdout", HOLDOUT), ("incoming", INCOMING)):
        scored = mdl.score_usable(model, read_table(spark, base_dir, table))
        parts.append(scored.select(F.lit(name).alias("dataset"), LABEL, "prediction"))
    cells = (parts[0].unionByName(parts[1])
             .groupBy("dataset", LABEL, "prediction").agg(F.count(F.lit(1)).alias("n")))
    contrib = cells.select("dataset", F.explode(F.array(
        F.struct(F.col(LABEL).alias("grade"), F.col("n").alias("n_true"), F.lit(0).cast("bigint").alias("n_predicted")),
        F.struct(F.col("prediction").cast("int").alias("grade"), F.lit(0).cast("bigint").alias("n_true"),
                 F.col("n").alias("n_predicted")),
    )).alias("c")).where(F.col("c.grade").isNotNull())
    return (contrib.groupBy("dataset", F.col("c.grade").alias("grade"))
            .agg(F.sum("c.n_true").cast("bigint").alias("n_true"),
                 F.sum("c.n_predicted").cast("bigint").alias("n_predicted")))


def calibration_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted probability against observed share per grade on holdout assays.

    Grades are those observed among the scored rows plus those the model was
    fitted on; the per-slot means come from one vector aggregate.
    """
    train = read_table(spark, base_dir, TRAINING)
    model = grade_model(spark, base_dir)
    holdout = read_table(spark, base_dir, HOLDOUT).where(F.col(LABEL).isNotNull())
    scored = mdl.score_usable(model, holdout)
    observed = scored.groupBy(F.col(LABEL).alias("grade")).agg(F.count(F.lit(1)).alias("n_rows"))
    fitted = prepare.fit_rows(train).select(F.col(LABEL).alias("grade")).distinct()
    means = _slot_means(scored, mdl.PROBABILITY).withColumnRenamed("slot", "grade")
    grades = observed.select("grade").unionByName(fitted).distinct()
    # The grade table has one row per grade, so a global window over it is tiny.
    total = F.sum("n_rows").over(Window.partitionBy())
    return (grades.join(observed, "grade", "left").join(means, "grade", "left")
            .select(F.col("grade").cast("int"),
                    F.try_divide(F.coalesce("n_rows", F.lit(0)).cast("double"), total).alias("observed_share"),
                    F.coalesce("mean_probability", F.lit(0.0)).alias("mean_probability")))


def misclassified_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled holdout assays whose predicted grade differs from the true grade."""
    _, scored = _scored_holdout(spark, base_dir, labelled_only=True)
    return (scored.where(F.col("prediction") != F.col(LABEL).cast("double"))
            .select("assay_id", LABEL, "prediction"))
