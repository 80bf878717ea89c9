"""The grade classifier: a three-stage Spark ML pipeline.

Stages, all stock Spark ML so any Spark job can load a saved model:

1. ``VectorAssembler`` packs the feature readings into one vector
   (``handleInvalid="error"``: a NULL or NaN reading is never guessed).
2. ``StandardScaler`` divides each feature by its sample standard deviation
   over the fitted rows (``n - 1`` denominator) and does not centre; a
   constant feature scales to 0.
3. ``LogisticRegression``: multinomial, with intercepts, no regularisation
   unless a penalty is given, at most 100 L-BFGS iterations, tolerance 1e-6.  Labels are used directly
   as class slots ``0..max(label)``, so absent grades still own a slot.  Above ``NEWTON_ROWS`` rows the
   same optimum is found by Newton's method, in about a tenth of the passes.

Scoring is ``PipelineModel.transform``: JVM expressions in one codegen
stage, no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.functions.columns import FEATURES, LABEL, all_valid
from gradewise.operators.newton import Totals, class_totals, fit_softmax

ASSEMBLED = "features"
SCALED = "scaled_features"
RAW_PREDICTION = "rawPrediction"
PROBABILITY = "probability"
PREDICTION = "prediction"

# Rows per partition below which an L-BFGS iteration costs more in task
# overhead than in arithmetic.
ROWS_PER_FIT_PARTITION = 50_000

# Rows above which the number of passes decides how long a fit takes.
NEWTON_ROWS = 1_000_000


def assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=ASSEMBLED, handleInvalid="error")


def scaler() -> StandardScaler:
    return StandardScaler(inputCol=ASSEMBLED, outputCol=SCALED, withMean=False, withStd=True)


def classifier(label: str = LABEL, max_iter: int = 100, tol: float = 1e-6,
               aggregation_depth: int = 2, penalty: float = 0.0) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=SCALED, labelCol=label, predictionCol=PREDICTION,
        probabilityCol=PROBABILITY, rawPredictionCol=RAW_PREDICTION,
        family="multinomial", regParam=penalty, elasticNetParam=0.0, fitIntercept=True,
        standardization=True, maxIter=max_iter, tol=tol, aggregationDepth=aggregation_depth,
    )


def grade_pipeline(features: Sequence[str] = FEATURES, label: str = LABEL, **classifier_params) -> Pipeline:
    """The unfitted three-stage unit; one definition shared by every fit."""
    return Pipeline(stages=[assembler(features), scaler(), classifier(label, **classifier_params)])


def spread_for_fit(df: DataFrame, rows_per_partition: int = ROWS_PER_FIT_PARTITION,
                   n_rows: int | None = None) -> DataFrame:
    """Give an iterative fit a sensible number of partitions.

    L-BFGS makes one pass over the cached training rows per evaluation, so
    the cached partition count is the fit's parallelism and each partition
    costs a task per evaluation.  Partitions are sized to about
    ``rows_per_partition`` rows: one or two large row groups are spread
    round-robin over the cores, and many tiny partitions (small files) are
    merged without a shuffle, to as many as the rows need.  Inputs whose
    partitions already hold that many rows are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    current = df.rdd.getNumPartitions()
    n_rows = df.count() if n_rows is None else n_rows
    target = max(1, -(-n_rows // rows_per_partition))
    if current < min(cores, target):
        return df.repartition(min(cores, target))
    if current > target:
        return df.coalesce(target)
    return df


def check_labels(rows: DataFrame, label: str = LABEL) -> int:
    """Refuse labels that cannot be class slots before the classifier sizes its model.

    Labels are used directly as slots ``0..max``, so a negative label stops
    the fit with a clear message.  Only the label column is read; returns the row count.
    """
    lo, hi, n = rows.agg(F.min(label), F.max(label), F.count(F.lit(1))).first()
    if not n or hi is None:
        raise ValueError("no labelled rows left to fit")
    if lo < 0:
        raise ValueError(f"label {label!r} must not be negative to be a class slot; found {lo}..{hi}")
    return n


def classifier_with(unfitted: LogisticRegression, rows: DataFrame, coefficients, intercepts) -> LogisticRegressionModel:
    """The fitted form of ``unfitted`` with given numbers: bounds on a fit of two rows leave it no others."""
    slots, n_features = coefficients.shape
    exact = DenseMatrix(slots, n_features, coefficients.ravel(order="F").tolist())
    level = Vectors.dense(intercepts.tolist())
    two = rows.sparkSession.createDataFrame(  # each feature has a deviation of 1
        [(Vectors.dense([0.0] * n_features), 0), (Vectors.dense([2 ** 0.5] * n_features), slots - 1)], [SCALED, unfitted.getLabelCol()])
    return unfitted.copy({unfitted.lowerBoundsOnCoefficients: exact, unfitted.upperBoundsOnCoefficients: exact,
                          unfitted.lowerBoundsOnIntercepts: level, unfitted.upperBoundsOnIntercepts: level}).fit(two.coalesce(1))


def scaler_with(rows: DataFrame, features: Sequence[str], totals: Totals) -> StandardScalerModel:
    """The scaling stage fitted on ``rows``, whose ``totals`` are known: two rows with the same means and deviations leave it no others."""
    apart = totals.deviation / 2 ** 0.5
    two = rows.sparkSession.createDataFrame([(totals.mean - apart).tolist(), (totals.mean + apart).tolist()], list(features))
    return fit_scaler(two.coalesce(1), features)


def fit_in_few_passes(rows: DataFrame, totals: Totals, label: str, start: PipelineModel | None = None, **classifier_params) -> LogisticRegressionModel:
    """Fit the classifier on very many ``rows`` of an array of scaled readings and a label."""
    unfitted = classifier(label, **classifier_params)
    known = stage_of(start, LogisticRegressionModel) if start else None
    found = fit_softmax(rows, totals, unfitted.getRegParam(), unfitted.getMaxIter(),
                        (known.coefficientMatrix.toArray(), known.interceptVector.toArray()) if known else None)
    return classifier_with(unfitted, rows, *found)


def fit_grade_model(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                    start: PipelineModel | None = None, **classifier_params) -> PipelineModel:
    """Fit the three-stage unit on rows that are already filtered for fitting.

    ``start``, a model of similar rows, shortens the fit of very many rows and does not change its result.
    """
    rows = train.select(*features, label)
    n_rows = check_labels(rows, label)
    if n_rows <= NEWTON_ROWS:
        return grade_pipeline(features, label, **classifier_params).fit(spread_for_fit(rows, n_rows=n_rows))
    totals = class_totals(rows.withColumn(label, F.col(label).cast("int")), [F.col(f) for f in features], label)
    scaling = scaler_with(rows, features, totals)
    factors = [1 / s if s else 0.0 for s in scaling.std.toArray().tolist()]
    scaled = F.array(*[F.col(f).cast("double") * F.lit(s) for f, s in zip(features, factors)])
    fitted = fit_in_few_passes(rows.select(scaled.alias(SCALED), F.col(label).cast("int").alias(label)),
                               totals._replace(mean=totals.mean * factors), label, start, **classifier_params)
    return PipelineModel(stages=[assembler(features), scaling, fitted])


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Usable rows with their readings packed into the ``features`` vector, in feature order."""
    return assembler(features).transform(df.where(all_valid(features)))


def scale_features(scaler_model: StandardScalerModel, df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Usable rows with ``scaled_features``: each reading divided by its training deviation."""
    return scaler_model.transform(assemble_features(df, features))


def fit_scaler(train: DataFrame, features: Sequence[str] = FEATURES) -> StandardScalerModel:
    """Fit only the scaling stage (one aggregation pass over the rows)."""
    return scaler().fit(assembler(features).transform(train.select(*features)))


def fit_classifier(scaled: DataFrame, label: str = LABEL, **classifier_params) -> LogisticRegressionModel:
    """Fit only the classifier on a DataFrame that has the ``scaled_features`` vector."""
    rows = scaled.select(SCALED, label)
    n_rows = rows.count()
    if n_rows <= NEWTON_ROWS:
        return classifier(label, **classifier_params).fit(spread_for_fit(rows, n_rows=n_rows))
    arrays = rows.select(vector_to_array(SCALED, "float64").alias(SCALED), F.col(label).cast("int").alias(label))
    totals = class_totals(arrays, [F.col(SCALED)[j] for j in range(rows.first()[SCALED].size)], label)
    return fit_in_few_passes(arrays, totals, label, **classifier_params)


def stage_of(model: PipelineModel, kind: type):
    for stage in model.stages:
        if isinstance(stage, kind):
            return stage
    raise ValueError(f"model has no {kind.__name__} stage")


def model_features(model: PipelineModel) -> list[str]:
    return list(stage_of(model, VectorAssembler).getInputCols())


def added_columns(model: PipelineModel) -> list[str]:
    """Names of every column the model appends, read from its own stages."""
    names = []
    for stage in model.stages:
        for param in ("outputCol", "rawPredictionCol", "probabilityCol", "predictionCol"):
            if stage.hasParam(param) and stage.isDefined(stage.getParam(param)):
                value = stage.getOrDefault(stage.getParam(param))
                if value and value not in names:
                    names.append(value)
    return names


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append the assembled and scaled vectors, margins, probabilities and prediction.

    Every input row must have valid readings; use :func:`score_usable` or
    :func:`score_all` on raw tables.
    """
    clash = [c for c in added_columns(model) if c in df.columns]
    if clash:
        raise ValueError(f"input already has columns the model adds: {clash}")
    return model.transform(df)


def score_usable(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score only rows whose features are all valid; others are left out."""
    return score(model, df.where(all_valid(model_features(model))))


def score_all(model: PipelineModel, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Score every row; the prediction is NULL where a reading is NULL or NaN.

    Invalid readings are replaced by 0 only to keep the vector stages from
    failing; their prediction is then masked, so no row is lost or guessed.
    Output: the ``keep`` columns (default: all input columns), ``usable`` and
    ``prediction``.  The validity test is computed once per row in its own
    projection and referenced by name, so the generated code stays small.
    """
    features = model_features(model)
    keep = list(df.columns) if keep is None else list(keep)
    needed = list(dict.fromkeys([*keep, *features]))
    checked = df.select(*needed, all_valid(features).alias("usable"))
    usable = F.col("usable")
    filled = checked.select(
        *keep, "usable",
        *[F.when(usable, F.col(f)).otherwise(F.lit(0.0)).alias(f"__in_{f}") for f in features],
    )
    # Point the assembler at the filled copies without changing the model.
    assembled = VectorAssembler(inputCols=[f"__in_{f}" for f in features], outputCol=ASSEMBLED,
                                handleInvalid="error")
    rest = PipelineModel(stages=[s for s in model.stages if not isinstance(s, VectorAssembler)])
    scored = rest.transform(assembled.transform(filled))
    return scored.select(*keep, "usable", F.when(usable, F.col(PREDICTION)).alias(PREDICTION))


def with_arrays(scored: DataFrame) -> DataFrame:
    """Replace the model's vector columns by arrays of doubles (storable anywhere)."""
    out = scored
    for name in (ASSEMBLED, SCALED, RAW_PREDICTION, PROBABILITY):
        if name in out.columns:
            out = out.withColumn(name, vector_to_array(F.col(name), "float64"))
    return out


def max_probability(col: str = PROBABILITY):
    return F.array_max(vector_to_array(F.col(col), "float64"))


def drop_model_columns(scored: DataFrame, model: PipelineModel) -> DataFrame:
    """Remove every column the model added except the prediction."""
    return scored.drop(*[c for c in added_columns(model) if c != PREDICTION])
