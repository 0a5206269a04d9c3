"""DuckDB SQL equivalents of the ``quality`` queries that have exact results."""

from offblock.queries.common_sql import (
    ENCODED_REPORTS,
    IN_MODEL_RANGE,
    MODEL_ROWS,
    PLANE_COLUMNS_NOT_NULL,
    NUMERIC_INPUT_NAMES,
    RECORD_NAMES,
    USABLE_PLANES,
)

_CELLS = " UNION ALL ".join(
    f"SELECT year, '{name}' AS column_name, CAST({name} AS VARCHAR) AS cell FROM flights WHERE cancelled <> 1"
    for name in RECORD_NAMES
)

PREVIEW_FLIGHTS = """
SELECT flight_id, year, month, dayofmonth, dayofweek, deptime, crsdeptime, crsarrtime, uniquecarrier, flightnum,
    tailnum, crselapsedtime, arrdelay, depdelay, origin, dest, distance, taxiout, cancelled, cancellationcode
FROM flights ORDER BY flight_id LIMIT 5"""

MISSING_PROFILE = f"""
SELECT year, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_missing,
    100 * (count(*) - count(cell)) / count(*) AS pct_missing
FROM ({_CELLS}) GROUP BY year, column_name"""

FIND_UNINFORMATIVE_COLUMNS = f"""
SELECT year, column_name, CASE WHEN count(cell) = 0 THEN 'empty' ELSE 'constant' END AS verdict,
    min(cell) AS only_value, count(cell) AS n_present
FROM ({_CELLS}) GROUP BY year, column_name HAVING count(DISTINCT cell) <= 1"""

APPROX_DESCRIBE_COLUMNS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count({name}) AS n_values, avg({name}) AS mean_value,
    stddev_samp({name}) AS stddev_value, min({name}) AS min_value, quantile_disc({name}, 0.25) AS q1,
    quantile_disc({name}, 0.5) AS median_value, quantile_disc({name}, 0.75) AS q3, max({name}) AS max_value
FROM flights WHERE cancelled <> 1"""
    for name in ("arrdelay", "depdelay", "taxiout", "distance", "crselapsedtime")
)

_ROUTES = """
routes AS (
    SELECT origin, dest, count(*) - count(distance) AS n_missing, count(distance) AS n_known,
        min(distance) AS shortest
    FROM flights WHERE cancelled <> 1 AND origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest)"""

MISSING_DISTANCE_ROUTES = f"""
WITH {_ROUTES}
SELECT there.origin, there.dest, there.n_missing, there.n_known, coalesce(back.n_known, 0) AS n_known_reverse
FROM routes there LEFT JOIN routes back ON back.origin = there.dest AND back.dest = there.origin
WHERE there.n_missing > 0"""

MISSING_DISTANCE_FLIGHTS = """
SELECT flight_id, year, month, dayofmonth, uniquecarrier, flightnum, origin, dest, crselapsedtime, arrdelay
FROM flights WHERE cancelled <> 1 AND distance IS NULL"""

IMPUTE_ROUTE_DISTANCE = f"""
WITH {_ROUTES}
SELECT flight_id, f.origin, f.dest, coalesce(f.distance, there.shortest, back.shortest) AS distance,
    CASE WHEN f.distance IS NOT NULL THEN 'own' WHEN there.shortest IS NOT NULL THEN 'route' ELSE 'reverse' END
        AS distance_source
FROM flights f
LEFT JOIN routes there ON there.origin = f.origin AND there.dest = f.dest
LEFT JOIN routes back ON back.origin = f.dest AND back.dest = f.origin
WHERE cancelled <> 1 AND coalesce(f.distance, there.shortest, back.shortest) IS NOT NULL"""

ROUTE_FLIGHTS = """
SELECT flight_id, year, month, dayofmonth, uniquecarrier, flightnum, origin, dest, crsdeptime, distance, depdelay,
    arrdelay
FROM flights WHERE origin = 'QHB' AND dest = 'ZEL' AND cancelled <> 1"""

PLANE_JOIN_GAPS = f"""
WITH counted AS (
    SELECT tailnum, n_flights,
        (SELECT count(*) FROM planes WHERE planes.tailnum = flown.tailnum) AS n_entries,
        (SELECT count(*) FROM planes WHERE planes.tailnum = flown.tailnum AND {PLANE_COLUMNS_NOT_NULL}) AS n_complete
    FROM (SELECT tailnum, count(*) AS n_flights FROM flights GROUP BY tailnum) flown)
SELECT tailnum,
    CASE WHEN tailnum IS NULL THEN 'no_tailnum' WHEN n_entries = 0 THEN 'not_listed'
        WHEN n_complete = 0 THEN 'incomplete' ELSE 'repeated' END AS problem,
    n_flights, n_entries, n_complete
FROM counted WHERE n_complete <> 1"""

TRAINING_ROW_FUNNEL = f"""
SELECT year, count(DISTINCT flight_id) AS n_input,
    count(DISTINCT flight_id) FILTER (plane_id IS NOT NULL) AS n_matched,
    count(plane_id) AS n_joined,
    count(plane_id) FILTER (arrdelay IS NOT NULL) AS n_labelled,
    count(plane_id) FILTER ({IN_MODEL_RANGE}) AS n_in_range,
    count(plane_id) FILTER ({IN_MODEL_RANGE} AND cancelled <> 1 AND diverted <> 1) AS n_completed,
    count(plane_id) FILTER ({IN_MODEL_RANGE} AND cancelled <> 1 AND diverted <> 1
        AND origin IS NOT NULL AND uniquecarrier IS NOT NULL) AS n_training
FROM flights LEFT JOIN {USABLE_PLANES} USING (tailnum) GROUP BY year"""

ZERO_FILL_REPORT = f"WITH model_rows AS {MODEL_ROWS}" + " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_filled,
    avg({name}) AS mean_known, avg(coalesce({name}, 0)) AS mean_filled
FROM model_rows""" for name in NUMERIC_INPUT_NAMES)

UNSEEN_LABELS = f"""
WITH offers AS (
    SELECT 'origin' AS category, origin AS label, report_id, dataset, reported_at FROM flight_reports
    UNION ALL SELECT 'uniquecarrier', uniquecarrier, report_id, dataset, reported_at FROM flight_reports
    UNION ALL SELECT 'planemodel', planemodel, report_id, dataset, reported_at
    FROM flight_reports JOIN {USABLE_PLANES} USING (tailnum))
SELECT category, label, count(DISTINCT report_id) AS n_reports, count(DISTINCT dataset) AS n_datasets,
    make_timestamp(epoch_us(min(reported_at))) AS first_reported_at
FROM offers ANTI JOIN label_maps USING (category, label) WHERE label IS NOT NULL GROUP BY category, label"""

SCORING_ROW_LOSSES = f"""
SELECT dataset,
    CASE WHEN deptime IS NULL OR crsdeptime IS NULL THEN 'no_clock'
        WHEN plane_id IS NULL THEN 'unknown_plane'
        WHEN uniquecarrier_index IS NULL THEN 'unseen_carrier'
        WHEN planemodel_index IS NULL THEN 'unseen_model'
        WHEN origin_index IS NULL THEN 'unseen_origin'
        WHEN arrdelay IS NULL THEN 'no_label'
        WHEN NOT ({IN_MODEL_RANGE}) THEN 'label_out_of_range'
        WHEN plane_age IS NULL OR month IS NULL OR dayofmonth IS NULL OR dayofweek IS NULL OR crsarrtime IS NULL
            OR crselapsedtime IS NULL OR depdelay IS NULL OR distance IS NULL OR taxiout IS NULL THEN 'null_feature'
        ELSE 'scored' END AS outcome,
    count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS pct_of_dataset
FROM {ENCODED_REPORTS} GROUP BY dataset, outcome"""
