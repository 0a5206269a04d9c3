"""Read unvalidated CSV files with unknown schemas into a file metadata table and a table of raw lines."""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_name,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from offblock.operators.csv_lines import parse_typed_rows
from offblock.plans.concurrency import map_concurrently
from offblock.sources import files
from offblock.sources.tables import read_tables, create_small_table


class Uploads(NamedTuple):
    """DataFrames with the ``UPLOAD_FILES`` and ``UPLOAD_LINES`` schemas."""

    files: DataFrame
    lines: DataFrame


def read_upload_tables(spark: SparkSession, data_dir: str) -> Uploads:
    """Read the existing upload tables from ``data_dir``."""
    return Uploads(*read_tables(spark, data_dir, "upload_files", "upload_lines"))


def read_uploads(spark: SparkSession, paths: Sequence[str]) -> Uploads:
    """Read plain or compressed uploads from ``paths``, which may be files, folders or globs.

    Only each file's first line is read eagerly. A path that matches nothing, or a file that
    cannot be opened, is listed with a null header. ``file_id`` is a hash of the file's URI,
    so it is stable regardless of which other files are read.
    """
    uris_per_path = map_concurrently(
        spark, lambda path: files.list_data_files(spark, path) or [quote(path)], paths
    )
    uris = sorted({uri for path_uris in uris_per_path for uri in path_uris})
    file_paths = [unquote(uri) for uri in uris]
    headers = map_concurrently(
        spark, lambda file_path: files.first_line(spark, file_path), file_paths
    )

    file_metadata = create_small_table(
        spark,
        zip(uris, file_paths, headers),
        "uri string, file_path string, header_line string",
    )
    readable_paths = [
        files.escape_glob(file_path)
        for file_path, header in zip(file_paths, headers)
        if header
    ]
    lines = spark.read.text(readable_paths).select(
        monotonically_increasing_id().alias("line_id"),
        _file_id(input_file_name()),
        col("value").alias("line_text"),
    )
    return Uploads(
        file_metadata.select(_file_id(col("uri")), "file_path", "header_line"), lines
    )


def read_flight_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read flight CSV files with varying columns into one DataFrame with the declared record schema."""
    return parse_typed_rows(*read_uploads(spark, paths))


def _file_id(uri: Column) -> Column:
    return shiftrightunsigned(xxhash64(uri), 1).alias("file_id")
