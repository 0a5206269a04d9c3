"""Read the input tables with their declared schemas."""

import re
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from offblock.errors import InvalidInputError
from offblock.operators.cleaning import conform_to_schema
from offblock.operators.reshaping import with_pushdown_barrier
from offblock.plans.workspace import snapshot
from offblock.schema import FLIGHT_REPORTS, FLIGHTS, PLANES, TABLES
from offblock.sources import files
from offblock.sources.csv_files import read_csv_by_name

_CSV_PATH = re.compile(r"\.csv(\.(bz2|gz|zst))?/?$", re.IGNORECASE)
_REQUIRED_PLANE_COLUMNS = ("tailnum", "planeyear", "planemodel", "planeenginetype")


def table_path(data_dir: str, name: str) -> str:
    return files.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``offblock.schema.TABLES`` from ``data_dir``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read flights from Parquet, a plain or compressed CSV file, or a folder of CSV files.

    CSV columns are matched by name, and the files are parsed once into a snapshot. A missing
    ``flight_id`` is filled with a hash of the record, so identical records get the same ID.
    """
    if not _is_csv(spark, path):
        return spark.read.schema(FLIGHTS).parquet(path)
    return snapshot(
        _with_surrogate_key(
            with_pushdown_barrier(
                conform_to_schema(read_csv_by_name(spark, path), FLIGHTS)
            ),
            "flight_id",
        )
    )


def read_planes(spark: SparkSession, path: str) -> DataFrame:
    """Read the aircraft registry from Parquet or CSV. In CSV, only empty fields are null; 'NA' is kept as a value."""
    if not _is_csv(spark, path):
        return spark.read.schema(PLANES).parquet(path)
    planes = read_csv_by_name(spark, path, null_marker="")
    missing_columns = [
        name for name in _REQUIRED_PLANE_COLUMNS if name not in planes.columns
    ]
    if missing_columns:
        raise InvalidInputError(path, "missing_columns", ",".join(missing_columns))
    return snapshot(_with_surrogate_key(planes, "plane_id"))


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read flight reports from Parquet. Any missing column, such as the label, is filled with nulls."""
    return spark.read.schema(FLIGHT_REPORTS).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows as a local relation, so the optimizer knows its size."""
    schema = StructType.fromDDL(schema_ddl)
    rows = list(rows)
    values_by_column = {
        name: [row[i] for row in rows] for i, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values_by_column), schema)


def _is_csv(spark: SparkSession, path: str) -> bool:
    """Detect CSV input from the path's extension, falling back to the extensions of the files it contains."""
    if path.rstrip("/").endswith(".parquet"):
        return False
    return bool(_CSV_PATH.search(path)) or any(
        map(_CSV_PATH.search, files.list_data_files(spark, path))
    )


def _with_surrogate_key(df: DataFrame, key_col: str) -> DataFrame:
    """Fill missing keys with a row hash, so keys and the train/test split are independent of the file layout."""
    row_hash = xxhash64(
        to_json(
            struct(*(df[f"`{name}`"] for name in sorted(set(df.columns) - {key_col})))
        )
    )
    return df.withColumn(
        key_col,
        (
            coalesce(col(key_col).cast("long"), row_hash)
            if key_col in df.columns
            else row_hash
        ),
    )
