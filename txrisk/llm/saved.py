"""Persistence for fitted models, so that training and inference can run in separate jobs.

A model directory holds the arrays' non-zero entries as Parquet, plus a manifest of their shapes and the model's
JSON values. It is published with a single rename, on any file system that Spark can write to.
"""

from __future__ import annotations

from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from txrisk.sources.files import HadoopFileSystem

_MODEL_PARTS_SCHEMA = "name string, cell long, value double"


def save_model_parts(spark: SparkSession, path: str, kind: str, **parts: Any) -> None:
    """Write NumPy arrays of doubles and JSON values losslessly to a new directory at ``path``."""
    arrays = {
        name: part for name, part in parts.items() if isinstance(part, np.ndarray)
    }
    manifest = {
        "kind": kind,
        "shapes": {name: array.shape for name, array in arrays.items()},
        "values": {name: part for name, part in parts.items() if name not in arrays},
    }
    cells = pa.concat_tables(_cells(name, array) for name, array in arrays.items())
    fs = HadoopFileSystem(spark)
    with fs.publishing(path) as staging_dir:
        spark.createDataFrame(cells, _MODEL_PARTS_SCHEMA).coalesce(1).write.parquet(
            f"{staging_dir}/cells"
        )
        fs.write_json(f"{staging_dir}/manifest.json", manifest)


def load_model_parts(spark: SparkSession, path: str, kind: str) -> dict[str, Any]:
    """Load the model parts saved at ``path``, raising ``ValueError`` if the model is not of the given ``kind``."""
    manifest = HadoopFileSystem(spark).read_json(f"{path}/manifest.json")
    if manifest.get("kind") != kind:
        raise ValueError(f"{path} holds no {kind}")
    cells = spark.read.schema(_MODEL_PARTS_SCHEMA).parquet(f"{path}/cells").toArrow()
    parts = manifest["values"]
    for name, shape in manifest["shapes"].items():
        array_cells = cells.filter(pc.field("name") == name)
        parts[name] = np.zeros(shape)
        parts[name].flat[array_cells["cell"].to_numpy()] = array_cells[
            "value"
        ].to_numpy()
    return parts


def _cells(name: str, array: np.ndarray) -> pa.Table:
    nonzero_indices = np.flatnonzero(array)
    return pa.table(
        {
            "name": pa.repeat(name, len(nonzero_indices)),
            "cell": nonzero_indices,
            "value": array.flat[nonzero_indices],
        }
    )
