"""Saving and loading fitted models.

A model is saved with Spark ML's own writer: stage parameters as JSON,
deviations, coefficients and intercepts as Parquet.  Any Spark job can load
it with ``PipelineModel.load``; nothing here is specific to this package.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel


def save_model(model: PipelineModel, path: str) -> str:
    """Persist every fitted stage, replacing any model already at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Restore a saved model for scoring; nothing is refitted."""
    return PipelineModel.load(path)
