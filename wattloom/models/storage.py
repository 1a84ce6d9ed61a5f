"""Persistence of trained models."""

from pyspark.ml import PipelineModel

from wattloom.functions.time import now


def save_and_reload(model: PipelineModel, model_dir: str) -> PipelineModel:
    """Save the model as a new timestamped version under ``model_dir`` and return the reloaded model."""
    path = f"{model_dir}/{now():%Y%m%dT%H%M%S%f}"
    model.save(path)
    return PipelineModel.load(path)
