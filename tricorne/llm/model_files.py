"""Save and load fitted models for reuse across Spark applications.

A model folder holds the bounded-size parameters as JSON, plus a Parquet table for any state that grows with the
corpus. The JSON file is written last, so an interrupted save cannot be loaded.
"""

import json
from typing import Any

from pyspark.sql import SparkSession

from tricorne.llm.tasks import create_output_folder
from tricorne.plans.materialize import Stored, store
from tricorne.sources.filesystem import Folder

_DESCRIPTION, _TABLE = "model.json", "table"


def save_model(
    spark: SparkSession,
    path: str,
    model_class: type,
    parameters: dict[str, Any],
    table: Stored | None = None,
) -> None:
    """Write a model of type ``model_class`` to a new folder."""
    folder = create_output_folder(spark, path)
    metadata = {"kind": model_class.__name__, "parameters": parameters}
    if table is not None:
        metadata["table"] = {
            "rows": store(table.df, folder, _TABLE).rows,
            "metrics": table.metrics,
        }
    folder.write_text(_DESCRIPTION, json.dumps(metadata))


def load_model(
    spark: SparkSession, path: str, model_class: type
) -> tuple[dict[str, Any], Stored | None]:
    """Load the parameters and table written by ``save_model``. Raises ``ValueError`` if the model class differs."""
    folder = Folder(spark, path)
    metadata = json.loads(folder.read_text(_DESCRIPTION))
    if metadata["kind"] != model_class.__name__:
        raise ValueError(
            f"{path} holds a {metadata['kind']}, not a {model_class.__name__}"
        )
    if "table" not in metadata:
        return metadata["parameters"], None
    table = Stored(
        spark.read.parquet(folder.child(_TABLE)),
        **metadata["table"],
        folder=folder,
        name=_TABLE,
    )
    return metadata["parameters"], table
