"""Dictionary encoding of categorical labels as integer indexes.

A set of dictionaries is one DataFrame of ``category``, ``label`` and ``label_index``, where the
category is the name of the encoded column. It is never collected to the driver, so columns may have
any cardinality. Labels are matched exactly, including case, spaces and leading zeros.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, count_if, desc, isnotnull, lit

from offblock.plans.lookups import is_small, join_lookup
from offblock.plans.ordering import with_running_totals
from offblock.plans.workspace import snapshot


def index_column(category: str) -> str:
    return f"{category}_index"


def count_labels(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` per non-null label of the string columns in one scan and materialize the result."""
    labels = df.unpivot([], list(categories), "category", "label").filter(
        isnotnull("label")
    )
    return snapshot(labels.groupBy("category", "label").agg(count("*").alias("n_rows")))


def index_by_frequency(label_counts: DataFrame) -> DataFrame:
    """Index each category's labels from 0 by descending frequency, breaking ties in code-point order."""
    return _assign_label_indexes(label_counts, [desc("n_rows"), asc("label")])


def index_alphabetically(label_counts: DataFrame) -> DataFrame:
    """Index each category's labels from 0 in code-point order."""
    return _assign_label_indexes(label_counts, [asc("label")])


def get_dictionary_sizes(
    dictionaries: DataFrame, categories: Sequence[str]
) -> dict[str, int]:
    sizes = dictionaries.agg(
        *(count_if(col("category") == name).alias(name) for name in categories)
    )
    return sizes.first().asDict()


def encode(
    df: DataFrame, dictionaries: DataFrame, categories: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add ``<category>_index`` for each category.

    Null and unseen labels get a null index; with ``how='inner'`` their rows are dropped instead.
    """
    for category in categories:
        df = join_dictionary(
            df,
            dictionaries,
            category,
            col("label_index").alias(index_column(category)),
            how,
        )
    return df


def join_dictionary(
    df: DataFrame,
    dictionaries: DataFrame,
    category: str,
    value: Column,
    how: str = "left",
) -> DataFrame:
    """Join one category's dictionary on its label to add the dictionary column ``value``.

    If the combined dictionaries are large, this one is materialized and sized separately, so that a
    high-cardinality column does not force a shuffle join for a low-cardinality one.
    """
    entries = dictionaries.filter(col("category") == category).select(
        col("label").alias(category), value
    )
    return join_lookup(
        df, entries if is_small(dictionaries) else snapshot(entries), category, how
    )


def _assign_label_indexes(
    label_counts: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    return with_running_totals(label_counts, ["category"], order_by, lit(1)).select(
        "category", "label", col("preceding").cast("int").alias("label_index"), "n_rows"
    )
