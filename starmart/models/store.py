"""Persistence for fitted Spark ML models, which are published to a warehouse the same way as its tables."""

import posixpath
import uuid

from pyspark.ml import PipelineModel

from starmart.storage.warehouse import Warehouse


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Write the model to a new directory and register it as the current version of `name`."""
    model_dir = posixpath.join("_models", name, uuid.uuid4().hex)
    model.save(posixpath.join(warehouse.root, model_dir))
    with warehouse.change() as transaction:
        transaction.marks[f"model:{name}"] = model_dir


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under `name`."""
    snapshot = warehouse.snapshot()
    if f"model:{name}" not in snapshot.marks:
        raise LookupError(f"{warehouse.root} has no model {name}; fit it first.")
    return PipelineModel.load(snapshot.locate(snapshot.marks[f"model:{name}"]))
