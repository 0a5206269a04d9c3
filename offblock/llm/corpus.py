"""Shared helpers that prepare and filter document tables for the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from offblock.plans.lookups import join_lookup, spread
from offblock.plans.shipping import ship_library
from offblock.plans.workspace import snapshot


def select_text_rows(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any ``extra_cols`` from every row, ready for Python tasks."""
    ship_library(docs.sparkSession)
    text = coalesce(col(text_col).cast("string"), lit(""))
    return spread(
        docs.select(
            col(id_col).cast("long").alias("doc_id"), text.alias("text"), *extra_cols
        )
    )


def select_unique_text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Apply ``deduplicate_by_id``, then ``select_text_rows``. Operators that compare documents need unique ids."""
    return select_text_rows(
        deduplicate_by_id(docs.select(id_col, text_col), id_col, text_col),
        id_col,
        text_col,
    )


def deduplicate_by_id(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the lexicographically greatest text for each id.

    Ties are broken by the greatest JSON representation, so the result does not depend on task order. Only the
    ids are shuffled to detect duplicates, so a table with unique ids avoids a full shuffle.
    """
    docs = docs.filter(col(id_col).isNotNull())
    ids = docs.select(col(id_col).alias("id"))
    duplicate_ids = (
        ids.groupBy("id")
        .count()
        .filter(col("count") > 1)
        .select(col("id").alias(id_col))
    )
    duplicate_ids = snapshot(duplicate_ids)
    if duplicate_ids.isEmpty():
        return docs
    row = struct(*_quoted_columns(docs))
    max_row = max_by(row, struct(coalesce(text_col, lit("")), to_json(row)))
    deduplicated = (
        join_lookup(docs, duplicate_ids, id_col, "left_semi")
        .groupBy(id_col)
        .agg(max_row.alias("row"))
    )
    return deduplicated.select("row.*").unionByName(
        join_lookup(docs, duplicate_ids, id_col, "left_anti")
    )


def without(docs: DataFrame, excluded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Anti-join ``docs`` against the ``doc_id`` values in ``excluded``, preserving all columns."""
    excluded_ids = snapshot(excluded.select(col("doc_id").alias(id_col)))
    return join_lookup(docs, excluded_ids, id_col, "left_anti").select(
        *_quoted_columns(docs)
    )


def _quoted_columns(docs: DataFrame) -> list[str]:
    """Return the column names quoted with backticks, since a name may contain a dot."""
    return ["`{}`".format(name.replace("`", "``")) for name in docs.columns]
