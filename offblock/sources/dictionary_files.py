"""Read and write label encoding dictionaries as ``label,index`` CSV files, partitioned by category."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from offblock.sources.csv_files import EXACT_TEXT_OPTIONS

_FILE_SCHEMA = "label string, index int"


def write_dictionaries(dictionaries: DataFrame, folder: str) -> None:
    """Overwrite the dictionaries in ``folder``, writing each to a ``category=<name>`` partition."""
    df = dictionaries.select("category", "label", col("label_index").alias("index"))
    writer = df.write.options(
        **EXACT_TEXT_OPTIONS, partitionOverwriteMode="static"
    ).partitionBy("category")
    writer.csv(folder, mode="overwrite")


def read_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dictionaries written by ``write_dictionaries``."""
    return _as_dictionaries(
        spark.read.options(**EXACT_TEXT_OPTIONS).csv(
            folder, f"{_FILE_SCHEMA}, category string"
        )
    )


def read_dictionary_files(
    spark: SparkSession, paths_by_category: Mapping[str, str]
) -> DataFrame:
    """Read dictionaries from per-category ``label,index`` files, such as those of an older model."""
    options = {
        name: value for name, value in EXACT_TEXT_OPTIONS.items() if name != "lineSep"
    }
    dfs = [
        spark.read.options(**options)
        .csv(path, _FILE_SCHEMA)
        .withColumn("category", lit(category))
        for category, path in paths_by_category.items()
    ]
    return _as_dictionaries(reduce(DataFrame.unionByName, dfs))


def _as_dictionaries(df: DataFrame) -> DataFrame:
    """Select the dictionary columns. Labels are non-null strings: '0618' is not '618', and empty fields become ''."""
    return df.select(
        "category",
        coalesce("label", lit("")).alias("label"),
        col("index").alias("label_index"),
    )
