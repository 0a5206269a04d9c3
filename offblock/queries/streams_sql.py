"""DuckDB SQL for the expected results of the ``streams`` queries after all input is processed."""

from offblock.queries.common_sql import (
    ENCODED_REPORTS,
    ERROR_METRICS,
    IN_MODEL_RANGE,
    minutes,
)
from offblock.queries.ingestion_sql import INGEST_CSV_FILES

_DISTINCT_REPORTS = "(SELECT DISTINCT * FROM flight_reports)"
_SENT_IN_UTC = "make_timestamp(epoch_us(reported_at))"

STREAM_INGEST_CSV = f"""
SELECT file_id, count(*) AS n_rows, count(*) FILTER (malformed) AS n_malformed, count(arrdelay) AS n_labelled,
    avg(arrdelay) AS mean_delay
FROM ({INGEST_CSV_FILES}) GROUP BY file_id"""

STREAM_ENCODE_REPORTS = f"""
SELECT report_id, plane_id,
    CASE WHEN plane_id IS NULL THEN 'unknown_plane'
        WHEN origin_index IS NULL OR uniquecarrier_index IS NULL OR planemodel_index IS NULL THEN 'unseen_label'
        ELSE 'ok' END AS status,
    plane_age, {minutes("deptime")} AS dep_minutes, origin_index, uniquecarrier_index, planemodel_index
FROM {ENCODED_REPORTS}"""

STREAM_LATEST_REPORTS = f"""
SELECT flight_id, report_id, kind, {_SENT_IN_UTC} AS reported_at, uniquecarrier, origin, dest, depdelay, arrdelay,
    cancelled, diverted
FROM flight_reports
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY flight_reports.reported_at DESC, report_id DESC) = 1"""

STREAM_ERROR_METRICS = f"""
WITH errors AS (
    SELECT uniquecarrier, CAST(arrdelay AS DOUBLE) AS y, greatest(depdelay, 0) - y AS e
    FROM {_DISTINCT_REPORTS} WHERE kind = 'final' AND depdelay IS NOT NULL AND {IN_MODEL_RANGE})
SELECT uniquecarrier, {ERROR_METRICS} FROM errors GROUP BY uniquecarrier"""

STREAM_DAILY_DELAY = f"""
SELECT CAST({_SENT_IN_UTC} AS DATE) AS report_date, count(*) AS n_reports,
    count(*) FILTER (cancelled = 1) AS n_cancelled,
    count(*) FILTER (cancelled <> 1 AND arrdelay IS NULL) AS n_unlabelled,
    count(*) FILTER (cancelled <> 1 AND (arrdelay < -120 OR arrdelay > 300)) AS n_extreme,
    avg(arrdelay) FILTER (cancelled <> 1 AND arrdelay BETWEEN -120 AND 300) AS mean_delay
FROM {_DISTINCT_REPORTS} WHERE kind = 'final' GROUP BY report_date"""

STREAM_TAKEOFF_OUTCOMES = f"""
SELECT takeoff.report_id AS takeoff_report_id, landing.report_id AS final_report_id, flight_id,
    CAST(greatest(takeoff.depdelay, 0) AS DOUBLE) AS prediction, CAST(landing.arrdelay AS DOUBLE) AS arrdelay,
    abs(prediction - landing.arrdelay) AS absolute_error
FROM {_DISTINCT_REPORTS} takeoff JOIN {_DISTINCT_REPORTS} landing USING (flight_id)
WHERE takeoff.kind = 'takeoff' AND takeoff.depdelay IS NOT NULL
    AND landing.kind = 'final' AND landing.arrdelay IS NOT NULL
    AND epoch_us(landing.reported_at) - epoch_us(takeoff.reported_at) BETWEEN 0 AND 86400000000"""
