"""DuckDB SQL equivalents of the ``scoring`` queries that do not require a model."""

from offblock.queries.common_sql import ERROR_METRICS, IN_MODEL_RANGE

BASELINE_ERROR_METRICS = f"""
WITH errors AS (
    SELECT dataset, CAST(arrdelay AS DOUBLE) AS y, greatest(depdelay, 0) - y AS e
    FROM flight_reports WHERE depdelay IS NOT NULL AND {IN_MODEL_RANGE})
SELECT dataset, {ERROR_METRICS}
FROM (SELECT DISTINCT dataset FROM flight_reports) LEFT JOIN errors USING (dataset) GROUP BY dataset"""

PREDICTION_FLOOR_EFFECT = f"""
WITH errors AS (
    SELECT *, CAST(depdelay AS DOUBLE) - arrdelay AS raw, CAST(greatest(depdelay, 0) AS DOUBLE) - arrdelay AS floored
    FROM flights WHERE cancelled <> 1 AND diverted <> 1 AND depdelay IS NOT NULL AND {IN_MODEL_RANGE})
SELECT uniquecarrier, count(*) AS n_flights, count(*) FILTER (depdelay < 0) AS n_floored,
    count(*) FILTER (arrdelay < 0) AS n_early, sqrt(avg(raw * raw)) AS rmse_raw,
    sqrt(avg(floored * floored)) AS rmse_floored, avg(abs(raw)) AS mae_raw, avg(abs(floored)) AS mae_floored
FROM errors GROUP BY uniquecarrier"""
