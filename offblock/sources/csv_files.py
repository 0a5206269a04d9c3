"""Readers for well-formed CSV files with a header, plain or compressed.

Tasks decompress on read and bzip2 archives are splittable, so nothing is extracted to disk.
Every file's header is validated, so a schema mismatch fails the job instead of loading values
into the wrong columns. For files that may be malformed, see ``offblock.sources.uploads``.
"""

from collections import defaultdict
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from offblock.errors import InvalidInputError
from offblock.plans.concurrency import map_concurrently
from offblock.schema import FLIGHTS, NULL_MARKER
from offblock.sources import files

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# For files that must round-trip arbitrary text, including line breaks.
EXACT_TEXT_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": True,
    "lineSep": "\n",
    "enforceSchema": False,
}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    null_marker: str = NULL_MARKER,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV with lowercase column names. Columns are strings unless ``infer_types`` is set, which adds a scan."""
    df = _create_reader(spark, null_marker).csv(path, inferSchema=infer_types)
    return df.toDF(*(name.strip().lower() for name in df.columns))


def read_csv_by_name(
    spark: SparkSession, path: str, null_marker: str = NULL_MARKER
) -> DataFrame:
    """Like ``read_csv``, but union files with differing columns by name, using one scan per distinct header."""
    file_paths = [unquote(uri) for uri in files.list_data_files(spark, path)]
    paths_by_header = defaultdict(list)
    for file_path, header in zip(
        file_paths,
        map_concurrently(spark, partial(files.first_line, spark), file_paths),
    ):
        if header is None:
            raise InvalidInputError(file_path, "unreadable")
        if header:
            paths_by_header[header].append(files.escape_glob(file_path))
    if not paths_by_header:
        raise InvalidInputError(path, "empty" if file_paths else "unreadable")
    dfs = (read_csv(spark, paths, null_marker) for paths in paths_by_header.values())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def read_archives(
    spark: SparkSession, path: str, schema: StructType = FLIGHTS
) -> DataFrame:
    """Read all files under ``path``, such as yearly archives. Their columns must match ``schema``."""
    return _create_reader(spark, NULL_MARKER).csv(path, schema=schema)


def _create_reader(spark: SparkSession, null_marker: str) -> DataFrameReader:
    return spark.read.options(
        **CSV_OPTIONS,
        nullValue=null_marker,
        emptyValue=null_marker,
        enforceSchema=False,
        recursiveFileLookup=True
    )
