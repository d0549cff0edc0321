"""Model registry that stores trained models and their evaluation metrics in a warehouse."""

import uuid
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from playledger.sources.warehouse import Warehouse, replace
from playledger.tables import Partitioning, Table

MODELS_FOLDER = "_models"

MODEL_SCORES = Table(
    "models",
    "scores",
    {"model": "string", "path": "string", "metric": "string", "value": "double"},
    key=("model", "metric"),
    partitioned_by=Partitioning("model"),
)


def save_model(
    warehouse: Warehouse,
    name: str,
    model: PipelineModel,
    metrics: Mapping[str, float | None],
) -> None:
    """Save a model to a new directory, then register it as current by committing its metrics."""
    path = f"{warehouse.root}/{MODELS_FOLDER}/{name}/{uuid.uuid4().hex}"
    model.write().save(path)
    rows = [(name, path, metric, value) for metric, value in metrics.items()]
    warehouse.commit(
        replace(MODEL_SCORES, MODEL_SCORES.literal(warehouse.spark, rows), [name])
    )


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    path = warehouse.read(MODEL_SCORES, [name]).agg(F.max("path")).first()[0]
    if path is None:
        raise LookupError(f"no model has been saved as {name}")
    return PipelineModel.load(path)
