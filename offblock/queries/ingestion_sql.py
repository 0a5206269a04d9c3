"""DuckDB SQL equivalents of the ``ingestion`` queries."""

from offblock.queries.common_sql import RECORD_NAMES

_FILES_AND_LINES = """
files AS (
    SELECT *, list_transform(string_split(header_line, ','), lambda n: trim(n, ' ')) AS names,
        list_transform(string_split(lower(header_line), ','), lambda n: trim(n, ' ')) AS lower_names
    FROM upload_files),
lines AS (
    SELECT line_id, file_id, lower_names, list_transform(string_split(line_text, ','), lambda f: trim(f, ' ')) AS fields
    FROM upload_lines JOIN files USING (file_id)
    WHERE header_line <> '' AND trim(line_text, ' ') <> '' AND line_text <> header_line)"""

_NUMBER = "'[+-]?[0-9]{1,9}([.][0-9]+)?'"


def _parse_field(name: str) -> str:
    field_expr = f"fields[list_position(lower_names, '{name}')]"
    if name in ("uniquecarrier", "tailnum", "origin", "dest", "cancellationcode"):
        return f"nullif(nullif({field_expr}, ''), 'NA') AS {name}"
    if name in ("crselapsedtime", "arrdelay", "depdelay", "distance", "taxiout"):
        cast_expr = f"TRY_CAST({field_expr} AS DOUBLE)"
    else:
        cast_expr = f"TRY_CAST(split_part({field_expr}, '.', 1) AS INT)"
    return f"CASE WHEN regexp_full_match({field_expr}, {_NUMBER}) THEN {cast_expr} END AS {name}"


def _narrowest_type(value: str) -> str:
    return f"""CASE WHEN bool_and(regexp_full_match({value}, '[+-]?[0-9]{{1,9}}')) THEN 'int'
        WHEN bool_and(regexp_full_match({value}, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match({value}, '[+-]?[0-9]+([.][0-9]+)?')) THEN 'double' ELSE 'string' END"""


VALIDATE_INPUT_FILES = f"""
WITH {_FILES_AND_LINES},
facts AS (
    SELECT *, (SELECT count(*) FROM lines WHERE lines.file_id = files.file_id) AS n_rows,
        list_filter(
            ['year', 'month', 'dayofmonth', 'dayofweek', 'deptime', 'crsdeptime', 'crsarrtime', 'uniquecarrier',
             'tailnum', 'crselapsedtime', 'arrdelay', 'depdelay', 'origin', 'distance', 'taxiout'],
            lambda n: NOT list_contains(lower_names, n)) AS absent
    FROM files)
SELECT file_id, file_path,
    CASE WHEN header_line IS NULL THEN 'unreadable' WHEN n_rows = 0 THEN 'empty'
        WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
    n_rows, CASE WHEN status = 'missing_columns' THEN array_to_string(absent, ',') END AS missing_columns
FROM facts"""

INGEST_CSV_FILES = f"""
WITH {_FILES_AND_LINES}
SELECT line_id, file_id, len(fields) <> len(lower_names) AS malformed, {", ".join(map(_parse_field, RECORD_NAMES))}
FROM lines"""

INFER_CSV_SCHEMA = f"""
WITH {_FILES_AND_LINES},
header_fields AS (
    SELECT file_id, CAST(generate_subscripts(names, 1) AS INT) AS column_position, unnest(names) AS column_name
    FROM files WHERE header_line <> ''),
cells AS (
    SELECT file_id, column_position, column_name, nullif(fields[column_position], '') AS written,
        nullif(written, 'NA') AS meant
    FROM header_fields LEFT JOIN lines USING (file_id))
SELECT file_id, column_position, column_name, count(meant) AS n_values,
    {_narrowest_type("meant")} AS inferred_type, {_narrowest_type("written")} AS type_without_marker
FROM cells GROUP BY file_id, column_position, column_name"""

CSV_CAST_FAILURES = f"""
WITH {_FILES_AND_LINES},
checked AS (
    SELECT DISTINCT file_id, column_name FROM (SELECT file_id, unnest(lower_names) AS column_name FROM files)
    WHERE column_name IN
        ('deptime', 'crsdeptime', 'crsarrtime', 'crselapsedtime', 'depdelay', 'taxiout', 'distance', 'arrdelay')),
cells AS (
    SELECT file_id, column_name, line_id,
        nullif(nullif(fields[list_position(lower_names, column_name)], ''), 'NA') AS field,
        regexp_full_match(field, {_NUMBER}) AS parses
    FROM checked LEFT JOIN lines USING (file_id))
SELECT file_id, column_name, count(line_id) AS n_rows, count(line_id) - count(field) AS n_missing,
    count(*) FILTER (parses) AS n_parsed, count(*) FILTER (NOT parses) AS n_failed,
    arg_min(field, line_id) FILTER (NOT parses) AS first_failure
FROM cells GROUP BY file_id, column_name"""

_SHOWN = "year, month, dayofmonth, uniquecarrier, tailnum, origin, dest, depdelay, arrdelay, cancelled, diverted"

UPSERT_FLIGHT_REPORTS = f"""
WITH winners AS (
    SELECT * FROM flight_reports WHERE kind IN ('final', 'correction')
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY reported_at DESC, report_id DESC) = 1)
SELECT flight_id, report_id,
    CASE WHEN flight_id IN (SELECT flight_id FROM flights) THEN 'updated' ELSE 'inserted' END AS merge_action, {_SHOWN}
FROM winners
UNION ALL
SELECT flight_id, NULL, 'kept', {_SHOWN} FROM flights WHERE flight_id NOT IN (SELECT flight_id FROM winners)"""
