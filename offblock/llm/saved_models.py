"""Save and load models as single-row Parquet tables, so a model can be trained once and reused across corpora.

Settings are stored as JSON and weights as plain NumPy arrays, so loading a model never executes arbitrary code.
"""

import io
import json
from collections.abc import Iterable
from typing import Any

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from offblock.errors import MissingOutputError
from offblock.sources import files
from offblock.sources.tables import create_small_table

_COLUMNS = "kind string, settings string, weights array<binary>"


def write_model(
    spark: SparkSession,
    folder: str,
    kind: str,
    settings: Any,
    weights: Iterable[np.ndarray],
) -> None:
    """Write a model. ``folder`` must not exist, so a model in use is never overwritten or left partially written."""
    row = kind, json.dumps(settings), [_serialize_array(array) for array in weights]
    create_small_table(spark, [row], _COLUMNS).write.parquet(folder)


def read_model(
    spark: SparkSession, folder: str, kind: str
) -> tuple[Any, list[np.ndarray]]:
    """Read a model's settings and weights. Raises ``MissingOutputError`` if ``folder`` has no model of this kind."""
    reader = spark.read.schema(_COLUMNS)
    row = (
        files.exists(spark, folder)
        and reader.parquet(folder).filter(col("kind") == kind).first()
    )
    if not row:
        raise MissingOutputError(f"there is no {kind} model at {folder}")
    return json.loads(row.settings), [
        np.load(io.BytesIO(array), allow_pickle=False) for array in row.weights
    ]


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
