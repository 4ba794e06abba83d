"""Persist fitted models so that clusters, coordinates and scores stay consistent across runs.

A model is a dataclass of arrays and plain values. Arrays are stored in a Parquet table, one row per chunk, and plain
values in the table's metadata. All numbers round-trip bit for bit.
"""

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from lotcast.errors import LotcastError
from lotcast.sources.table import Table

Model = TypeVar("Model")

_ROW_BYTES = 1 << 20
_ROW_SCHEMA = pa.schema(
    {"field": pa.string(), "first_byte": pa.int64(), "data": pa.binary()}
)


def save_model(spark: SparkSession, path: str, model: object) -> None:
    """Save a model to ``path``, replacing any existing one."""
    arrays = {
        name: value
        for name, value in vars(model).items()
        if isinstance(value, np.ndarray)
    }
    rows = [
        {"field": name, "first_byte": start, "data": data[start : start + _ROW_BYTES]}
        for name, data in ((name, array.tobytes()) for name, array in arrays.items())
        for start in range(0, len(data), _ROW_BYTES)
    ]
    metadata = {
        "kind": type(model).__name__,
        "arrays": {
            name: (array.dtype.str, array.shape) for name, array in arrays.items()
        },
        "values": {
            name: value for name, value in vars(model).items() if name not in arrays
        },
    }
    Table(spark, path).write(
        spark.createDataFrame(pa.Table.from_pylist(rows, _ROW_SCHEMA)), metadata
    )


def load_model(spark: SparkSession, path: str, model_class: type[Model]) -> Model:
    """Load the latest model saved at ``path``, which must be of type ``model_class``."""
    table = Table(spark, path)
    metadata = table.notes()
    if metadata.get("kind") != model_class.__name__:
        raise LotcastError(f"{path} holds no {model_class.__name__}.")
    fields = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in metadata["values"].items()
    }
    rows = sorted(table.rows().collect())
    for name, (dtype, shape) in metadata["arrays"].items():
        data = b"".join(row.data for row in rows if row.field == name)
        fields[name] = np.frombuffer(data, dtype).reshape(shape)
    return model_class(**fields)


def load_or_fit_model(
    spark: SparkSession,
    path: str | None,
    model_class: type[Model],
    fit: Callable[[], Model],
) -> Model:
    """Load the model at ``path``, or fit and save one if none exists. Without a path, fit without saving."""
    if path and Table(spark, path).exists():
        return load_model(spark, path, model_class)
    model = fit()
    if path:
        save_model(spark, path, model)
    return model
