"""Validate uploaded CSV files for scoring, infer their column types and report parse failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    split,
    trim,
    when,
)

from offblock.errors import InvalidInputError
from offblock.functions.aggregates import sum_or_zero
from offblock.operators.csv_lines import (
    PLAIN_DIALECT,
    Dialect,
    select_data_lines,
    parse_header,
    is_missing,
    is_number,
    extract_named_fields,
    filter_files_with_header,
)
from offblock.schema import CLOCK_COLUMNS, MEASURE_COLUMNS, NULL_MARKER

# Input columns required for scoring and its error metrics.
REQUIRED_COLUMNS = (
    "year",
    "month",
    "dayofmonth",
    "dayofweek",
    "deptime",
    "crsdeptime",
    "crsarrtime",
    "uniquecarrier",
    "tailnum",
    "crselapsedtime",
    "arrdelay",
    "depdelay",
    "origin",
    "distance",
    "taxiout",
)

# Ordered from narrowest to widest. Each type accepts all values of the previous ones; 'string' is the fallback.
_NUMERIC_TYPE_PATTERNS = {
    "int": r"^[+-]?[0-9]{1,9}\z",
    "bigint": r"^[+-]?[0-9]{1,18}\z",
    "double": r"^[+-]?[0-9]+(\.[0-9]+)?\z",
}


def validate_files(
    files: DataFrame, lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return each file's ``n_rows`` and ``status``: 'unreadable', 'empty', 'missing_columns' or 'ok'.

    When the status is 'missing_columns', the ``missing_columns`` column lists their names.
    """
    return compute_file_statuses(files, select_data_lines(files, lines), required)


def compute_file_statuses(
    files: DataFrame,
    data_rows: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    dialect: Dialect = PLAIN_DIALECT,
) -> DataFrame:
    """Run the ``validate_files`` checks on already extracted ``data_rows``, which must include ``file_id``."""
    row_counts = data_rows.groupBy("file_id").agg(count("*").alias("n_rows"))
    missing_columns = array_except(
        lit(list(required)), parse_header(lower_case=True, dialect=dialect)
    )
    status = (
        when(isnull("header_line"), "unreadable")
        .when(col("n_rows") == 0, "empty")
        .when(size(missing_columns) > 0, "missing_columns")
        .otherwise("ok")
    )
    return (
        files.join(row_counts, "file_id", "left")
        .fillna(0, ["n_rows"])
        .select(
            "file_id",
            "file_path",
            status.alias("status"),
            "n_rows",
            when(status == "missing_columns", array_join(missing_columns, ",")).alias(
                "missing_columns"
            ),
        )
    )


def require_valid(file_statuses: DataFrame) -> None:
    """Raise ``InvalidInputError`` for the first file, by path, that ``validate_files`` rejected."""
    invalid_file = (
        file_statuses.filter(col("status") != "ok")
        .orderBy("file_path", "file_id")
        .first()
    )
    if invalid_file is not None:
        raise InvalidInputError(
            invalid_file.file_path, invalid_file.status, invalid_file.missing_columns
        )


def infer_column_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values for each column of each file.

    ``type_without_marker`` is the type a reader would infer without the null marker configured.
    """
    field = col("field")
    string_rank = len(_NUMERIC_TYPE_PATTERNS)
    type_rank = coalesce(
        *(
            when(field.rlike(pattern), rank)
            for rank, pattern in enumerate(_NUMERIC_TYPE_PATTERNS.values())
        ),
        when(~is_missing(field), string_rank),
    )
    column_stats = (
        select_data_lines(files, lines)
        .select(
            "file_id", posexplode(split("line_text", ",")).alias("position", "field")
        )
        .withColumn("field", trim(field))
        .withColumn("width", type_rank)
        .groupBy("file_id", "position")
        .agg(
            count("width").alias("n_values"),
            F.max("width").alias("width"),
            bool_or(field == NULL_MARKER).alias("has_marker"),
        )
    )
    inferred_type = get(
        lit([*_NUMERIC_TYPE_PATTERNS, "string"]), coalesce("width", lit(string_rank))
    )
    header_columns = filter_files_with_header(files).select(
        "file_id", posexplode(parse_header()).alias("position", "column_name")
    )
    return header_columns.join(column_stats, ["file_id", "position"], "left").select(
        "file_id",
        (col("position") + 1).alias("column_position"),
        "column_name",
        coalesce("n_values", lit(0)).alias("n_values"),
        inferred_type.alias("inferred_type"),
        when(col("has_marker"), "string")
        .otherwise(inferred_type)
        .alias("type_without_marker"),
    )


def count_cast_failures(
    files: DataFrame,
    lines: DataFrame,
    columns: Sequence[str] = (*CLOCK_COLUMNS, *MEASURE_COLUMNS),
) -> DataFrame:
    """Count missing, parsed and unparseable values for each numeric column in each file's header.

    ``first_failure`` is the first value that failed to parse.
    """
    keys = ["file_id", "column_name"]
    field = col("field")

    # Group by the failed value. Aggregating strings instead would force a sort-based aggregation of every field.
    outcome_counts = (
        extract_named_fields(files, lines, columns)
        .select("line.*", *columns)
        .unpivot(["file_id", "line_id"], list(columns), "column_name", "field")
        .groupBy(
            *keys,
            is_missing(field).alias("missing"),
            when(~is_missing(field) & ~is_number(field), field).alias("failure"),
        )
        .agg(count("*").alias("n"), F.min("line_id").alias("line_id"))
    )
    missing = col("missing")
    failed = isnotnull("failure")

    def count_fields_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("n")))

    totals = outcome_counts.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"),
        count_fields_where(missing).alias("n_missing"),
        count_fields_where(~missing & ~failed).alias("n_parsed"),
        count_fields_where(failed).alias("n_failed"),
        min_by("failure", when(failed, col("line_id"))).alias("first_failure"),
    )
    names_in_header = array_intersect(lit(list(columns)), parse_header(lower_case=True))
    header_columns = files.select(
        "file_id", explode(names_in_header).alias("column_name")
    )
    return header_columns.join(totals, keys, "left").fillna(
        0, ["n_rows", "n_missing", "n_parsed", "n_failed"]
    )
