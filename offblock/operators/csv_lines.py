"""Parse uploaded CSV files, stored as a table of files and a table of raw lines, into typed rows.

Each file has its own header, and columns are matched by name regardless of order or case. Lines are
split on every comma, unless the ``Dialect`` enables quoting, and fields are trimmed of spaces. Blank lines
and repeated headers are skipped. Malformed content never fails the job.

Each header is parsed once and joined to the lines as a lookup, so the lines are never shuffled and a
single large file is processed with the same parallelism as any other data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    trim,
    when,
)

from offblock.functions.text import ascii_lower
from offblock.plans.lookups import join_lookup
from offblock.schema import NULL_MARKER, RECORD_COLUMNS, UPLOADED_RECORD

# Allow at most nine digits before the decimal point to avoid int overflow.
_NUMBER_PATTERN = r"^[+-]?[0-9]{1,9}(\.[0-9]+)?\z"

# SQL parsing templates by type. Flags and delay causes are mostly 0, so that value skips the regex.
_PARSERS = {
    "string": "CASE WHEN {field} NOT IN ('', '{marker}') THEN {field} END",
    "double": "CASE WHEN {field} RLIKE r'{number}' THEN CAST({field} AS DOUBLE) END",
    "int": """CASE WHEN {field} = '0' THEN 0
        WHEN {field} RLIKE r'{number}' THEN CAST(substring_index({field}, '.', 1) AS INT) END""",
}

# Matches a quoted or unquoted field followed by a comma.
_FIELD_PATTERN = r'( *"(?:[^"]++|"")*+" *|[^,]*),'


@dataclass(frozen=True)
class Dialect:
    quoted: bool = False
    """Allow double-quoted names and fields, which may contain commas and doubled quotes but no line breaks."""
    id_column: str | None = None
    """Integer column to use as ``line_id``, so that results can be traced back to their input lines."""

    def split(self, line: Column) -> Column:
        if not self.quoted:
            return F.split(line, ",")
        return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))

    def text_of(self, field: Column) -> Column:
        field = trim(field)
        if not self.quoted:
            return field
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), trim(unquoted)).otherwise(field)


PLAIN_DIALECT = Dialect()


def parse_header(lower_case: bool = False, dialect: Dialect = PLAIN_DIALECT) -> Column:
    """Parse ``header_line`` into an array of column names."""
    header = ascii_lower(col("header_line")) if lower_case else col("header_line")
    return transform(dialect.split(header), dialect.text_of)


def is_missing(field: Column) -> Column:
    return field.isNull() | field.isin("", NULL_MARKER)


def is_number(field: Column) -> Column:
    return field.rlike(_NUMBER_PATTERN)


def filter_files_with_header(files: DataFrame) -> DataFrame:
    """Return readable files with a non-empty header."""
    return files.filter(col("header_line") != "")


def select_data_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Join lines to their file's columns, dropping blank and header lines. ``lines`` may be a stream."""
    line_text = col("line_text")
    return join_lookup(lines, filter_files_with_header(files), "file_id").filter(
        (trim(line_text) != "") & (line_text != col("header_line"))
    )


def extract_named_fields(
    files: DataFrame,
    lines: DataFrame,
    columns: Sequence[str],
    dialect: Dialect = PLAIN_DIALECT,
) -> DataFrame:
    """Extract ``columns`` (given in lower case) as strings, along with a ``line`` metadata struct.

    A field is null if its name is not in the header or the line is too short. ``line`` contains ``line_id``,
    ``file_id`` and ``malformed``, which is true when the field count differs from the header's.
    """
    column_names = (
        [*columns, dialect.id_column.lower()] if dialect.id_column else list(columns)
    )
    positions = transform(
        lit(column_names), lambda name: array_position("names", name).cast("int") - 1
    )
    layouts = files.withColumn(
        "names", parse_header(lower_case=True, dialect=dialect)
    ).select(
        "file_id",
        "header_line",
        size("names").alias("n_fields"),
        positions.alias("positions"),
    )
    split_lines = select_data_lines(layouts, lines).withColumn(
        "fields", dialect.split(col("line_text"))
    )
    values = [
        dialect.text_of(expr(f"get(fields, get(positions, {index}))"))
        for index in range(len(column_names))
    ]
    line_id = (
        values[-1].try_cast("long").alias("line_id") if dialect.id_column else "line_id"
    )

    # With no pass-through columns, Spark codegen puts the caller's parsing in a separate method.
    # Inlined with the splitting, it would be too large for the JVM to JIT-compile, and much slower.
    return split_lines.select(
        struct(line_id, "file_id", expr("size(fields) != n_fields AS malformed")).alias(
            "line"
        ),
        *(value.alias(name) for name, value in zip(columns, values)),
    )


def parse_typed_rows(
    files: DataFrame,
    lines: DataFrame,
    columns: Sequence[str] = RECORD_COLUMNS,
    dialect: Dialect = PLAIN_DIALECT,
) -> DataFrame:
    """Return ``line_id``, ``file_id``, ``malformed`` and the typed ``columns``, null where missing or unparseable."""

    def parse_column(name: str) -> Column:
        template = _PARSERS[UPLOADED_RECORD[name].dataType.simpleString()]
        return expr(
            template.format(field=name, number=_NUMBER_PATTERN, marker=NULL_MARKER)
        ).alias(name)

    return extract_named_fields(files, lines, columns, dialect).select(
        "line.*", *map(parse_column, columns)
    )
