"""DuckDB SQL equivalents of the ``features`` queries that have exact results."""

from offblock.queries.common_sql import (
    ANALYSIS_FLIGHTS,
    DAY_PART,
    DAY_PART_FLAGS,
    DEPARTURE_DELAY,
    DURATION,
    ENCODED_REPORTS,
    HAUL,
    IN_MODEL_RANGE,
    IS_WEEKEND,
    MODEL_ROWS,
    NUMERIC_INPUT_NAMES,
    RAW_DEPARTURE_DELAY,
    RAW_DURATION,
    ROUTE,
    SEASON,
    SPEED,
    USABLE_PLANES,
    clock_timestamp,
    clock_text,
    minutes,
    modulo,
)

NORMALIZE_CLOCKS = f"""
SELECT flight_id,
    {clock_text("deptime")} AS dep_text,
    {clock_text("crsdeptime")} AS crs_dep_text,
    {clock_text("crsarrtime")} AS crs_arr_text,
    60 * {minutes("deptime")} AS dep_seconds,
    60 * {minutes("crsdeptime")} AS crs_dep_seconds,
    60 * {minutes("crsarrtime")} AS crs_arr_seconds,
    {clock_timestamp("deptime")} AS dep_at,
    {clock_timestamp("crsdeptime")} AS crs_dep_at,
    {clock_timestamp("crsarrtime")} AS crs_arr_at
FROM flights"""

MINUTES_SINCE_MIDNIGHT = f"""
SELECT flight_id, {minutes("deptime")} AS dep_minutes, {minutes("crsdeptime")} AS crs_dep_minutes,
    CAST(floor(60 * CAST(deptime AS BIGINT) / 100) AS INT) + {modulo("deptime", 100)} AS dep_training,
    CAST(floor(60 * CAST(crsdeptime AS BIGINT) / 100) AS INT) + {modulo("crsdeptime", 100)} AS crs_dep_training,
    CAST(floor(deptime / 100) AS INT) + {modulo("deptime", 100)} AS dep_scoring,
    crsdeptime / 100 + {modulo("crsdeptime", 100)} AS crs_dep_scoring
FROM flights"""

SCHEDULE_DURATIONS = f"""
SELECT flight_id, {RAW_DEPARTURE_DELAY} AS raw_departure_delay, {DEPARTURE_DELAY} AS departure_delay,
    {RAW_DURATION} AS raw_duration, {DURATION} AS flight_duration, {SPEED} AS flight_speed, {HAUL} AS haul
FROM flights"""

CALENDAR_FEATURES = f"""
WITH dated AS (
    SELECT *, CASE WHEN year BETWEEN 1 AND 9999 THEN TRY(make_date(year, month, dayofmonth)) END AS flight_date
    FROM flights)
SELECT flight_id, flight_date,
    CAST(EXISTS (SELECT 1 FROM holidays WHERE holiday_date = flight_date) AS TINYINT) AS is_holiday,
    {IS_WEEKEND} AS is_weekend, {SEASON} AS season, {DAY_PART} AS day_part
FROM dated"""

FLIGHTS_WITH_PLANES = f"""
SELECT flight_id, plane_id, tailnum, planemodel, planeenginetype, year, plane_year, year - plane_year AS plane_age
FROM flights JOIN {USABLE_PLANES} USING (tailnum)"""

PREPARE_ANALYSIS_TABLE = f"""
WITH derived AS (
    SELECT *, {IS_WEEKEND} AS is_weekend, {SEASON} AS season, {DEPARTURE_DELAY} AS departure_delay,
        {DURATION} AS flight_duration, {SPEED} AS flight_speed, {DAY_PART_FLAGS}
    FROM {ANALYSIS_FLIGHTS} WHERE NOT coalesce(origin = 'QHB' AND dest = 'ZZM', false))
SELECT flight_id, TRY_CAST(month AS SMALLINT) AS month, TRY_CAST(dayofmonth AS SMALLINT) AS dayofmonth,
    TRY_CAST(dayofweek AS SMALLINT) AS dayofweek, {clock_text("deptime")} AS deptime,
    {clock_text("crsdeptime")} AS crsdeptime, {clock_text("crsarrtime")} AS crsarrtime, uniquecarrier,
    TRY_CAST(flightnum AS SMALLINT) AS flightnum, TRY_CAST(crselapsedtime AS SMALLINT) AS crselapsedtime,
    CAST(arrdelay AS FLOAT) AS arrdelay, CAST(depdelay AS FLOAT) AS depdelay, origin, dest,
    CAST(distance AS FLOAT) AS distance, is_weekend, season, departure_delay, flight_duration, flight_speed,
    is_morning, is_afternoon, is_evening, is_night, CAST(flight_duration < 180 AS TINYINT) AS is_short_haul,
    CAST(flight_duration BETWEEN 180 AND 360 AS TINYINT) AS is_medium_haul,
    CAST(flight_duration > 360 AS TINYINT) AS is_long_haul, {ROUTE} AS route
FROM derived"""

_CODES = ", ".join(
    f"CAST(CASE WHEN {name} IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY {name} NULLS LAST) END - 1 AS INT) "
    f"AS {name}_code"
    for name in ("uniquecarrier", "origin", "dest", "season", "route")
)

CATEGORY_CODES = f"""
SELECT flight_id, route, {_CODES} FROM (SELECT *, {SEASON} AS season, {ROUTE} AS route FROM flights)"""


def _dictionary(table: str, name: str) -> str:
    return f"""(
    SELECT {name}, CAST(row_number() OVER (ORDER BY count(*) DESC, {name}) - 1 AS INT) AS {name}_index,
        count(*) AS {name}_rows
    FROM {table} WHERE {name} IS NOT NULL GROUP BY {name})"""


def _scaled(value: str, stddev: str) -> str:
    return f"CASE WHEN {stddev} > 0 THEN {value} / {stddev} WHEN {value} IS NOT NULL THEN 0 END"


def _deviation(value: str, window: str = "") -> str:
    return f"CASE WHEN min({value}) {window} < max({value}) {window} THEN stddev_samp({value}) {window} END"


def _scaled_within_dataset(value: str) -> str:
    return _scaled(value, _deviation(value, "OVER (PARTITION BY dataset)"))


def _scaled_by_training_stddev(value: str) -> str:
    return _scaled(value, f"(SELECT {_deviation(value)} FROM filled)")


ONE_HOT_ENCODE = f"""
WITH sizes AS (
    SELECT count(DISTINCT uniquecarrier) AS carriers, count(DISTINCT origin) AS origins, count(DISTINCT dest) AS dests
    FROM flights)
SELECT flight_id, CAST((SELECT carriers + origins + dests FROM sizes) AS INT) AS vector_size,
    uniquecarrier_index AS uniquecarrier_slot,
    CAST(origin_index + (SELECT carriers FROM sizes) AS INT) AS origin_slot,
    CAST(dest_index + (SELECT carriers + origins FROM sizes) AS INT) AS dest_slot
FROM flights
LEFT JOIN {_dictionary("flights", "uniquecarrier")} USING (uniquecarrier)
LEFT JOIN {_dictionary("flights", "origin")} USING (origin)
LEFT JOIN {_dictionary("flights", "dest")} USING (dest)"""

SCALE_PER_DATASET = f"""
SELECT dataset, report_id, {_scaled_within_dataset("distance")} AS distance_scaled,
    {_scaled_within_dataset(minutes("deptime"))} AS dep_minutes_scaled,
    {_scaled_within_dataset(minutes("crsdeptime"))} AS crs_dep_minutes_scaled
FROM flight_reports WHERE distance IS NOT NULL AND deptime IS NOT NULL AND crsdeptime IS NOT NULL"""

BUILD_CATEGORY_DICTIONARIES = f"WITH model_rows AS {MODEL_ROWS}" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS category, {name} AS label, {name}_index AS label_index, {name}_rows AS n_rows
FROM {_dictionary("model_rows", name)}"""
    for name in ("origin", "uniquecarrier", "planemodel")
)

ENCODE_WITH_DICTIONARIES = f"""
SELECT report_id, plane_id, uniquecarrier, uniquecarrier_index, planemodel, planemodel_index, origin, origin_index
FROM {ENCODED_REPORTS}
WHERE uniquecarrier_index IS NOT NULL AND planemodel_index IS NOT NULL AND origin_index IS NOT NULL"""

_FILLED = f"""
filled AS (
    SELECT flight_id, plane_id, origin, uniquecarrier, planemodel, arrdelay, coalesce(month, 0) AS month,
        coalesce(dayofmonth, 0) AS dayofmonth, coalesce(dayofweek, 0) AS dayofweek, coalesce(deptime, 0) AS deptime,
        coalesce(crsdeptime, 0) AS crsdeptime, coalesce(crsarrtime, 0) AS crsarrtime,
        coalesce(crselapsedtime, 0) AS crselapsedtime, coalesce(depdelay, 0) AS depdelay,
        coalesce(distance, 0) AS distance, coalesce(taxiout, 0) AS taxiout, coalesce(plane_age, 0) AS plane_age
    FROM {MODEL_ROWS})"""

_FEATURES_AND_LABEL = f"""
    month, dayofmonth, dayofweek, CAST(origin_index AS DOUBLE) AS origin_index,
    {_scaled_by_training_stddev(minutes("deptime"))} AS dep_minutes_scaled, plane_age,
    CAST(planemodel_index AS DOUBLE) AS planemodel_index,
    {_scaled_by_training_stddev(minutes("crsdeptime"))} AS crs_dep_minutes_scaled, crsarrtime,
    CAST(uniquecarrier_index AS DOUBLE) AS uniquecarrier_index,
    {_scaled_by_training_stddev("crselapsedtime")} AS crselapsedtime_scaled, CAST(depdelay AS DOUBLE) AS depdelay,
    {_scaled_by_training_stddev("distance")} AS distance_scaled, CAST(taxiout AS DOUBLE) AS taxiout,
    CAST(arrdelay AS DOUBLE) AS arrdelay"""

_TRAINING_DICTIONARIES = " ".join(
    f"JOIN {_dictionary('filled', name)} USING ({name})"
    for name in ("origin", "uniquecarrier", "planemodel")
)

PREPARE_TRAINING_TABLE = f"""
WITH {_FILLED}
SELECT flight_id, plane_id, {_FEATURES_AND_LABEL} FROM filled {_TRAINING_DICTIONARIES}"""

PREPARE_SCORING_TABLE = f"""
WITH {_FILLED},
paired AS (
    SELECT *, year - plane_year AS plane_age FROM flight_reports JOIN {USABLE_PLANES} USING (tailnum)
    WHERE {IN_MODEL_RANGE})
SELECT * FROM (SELECT dataset, report_id, plane_id, {_FEATURES_AND_LABEL} FROM paired {_TRAINING_DICTIONARIES})
WHERE COLUMNS(*) IS NOT NULL"""

_HOURS_PLUS_MINUTES = f"(floor(deptime / 100) + {modulo('deptime', 100)})"
_HUNDREDTHS_PLUS_MINUTES = f"(crsdeptime / 100 + {modulo('crsdeptime', 100)})"

LEGACY_SCORING_TABLE = f"""
SELECT * FROM (
    SELECT dataset, report_id, plane_id, month, dayofmonth, dayofweek, origin_index, plane_age, planemodel_index,
        {_scaled_within_dataset(_HOURS_PLUS_MINUTES)} AS dep_scoring_scaled,
        {_scaled_within_dataset(_HUNDREDTHS_PLUS_MINUTES)} AS crs_dep_scoring_scaled,
        crsarrtime, uniquecarrier_index, crselapsedtime, depdelay,
        {_scaled_within_dataset("distance")} AS distance_scaled, taxiout, CAST(arrdelay AS DOUBLE) AS arrdelay
    FROM {ENCODED_REPORTS}
    WHERE {IN_MODEL_RANGE} AND deptime IS NOT NULL AND crsdeptime IS NOT NULL
        AND origin_index IS NOT NULL AND uniquecarrier_index IS NOT NULL AND planemodel_index IS NOT NULL)
WHERE COLUMNS(*) IS NOT NULL"""

_DRIFT_BY_COLUMN = " UNION ALL ".join(f"""
SELECT dataset, '{name}' AS column_name, count({name}) AS n_values, avg({name}) AS mean_value,
    (SELECT avg({name}) FROM trained) AS training_mean,
    (mean_value - (SELECT avg({name}) FROM trained)) / (SELECT {_deviation(name)} FROM trained) AS mean_shift,
    CASE WHEN n_values > 1 THEN coalesce({_deviation(name)}, 0) / (SELECT {_deviation(name)} FROM trained) END
        AS spread_ratio
FROM offered GROUP BY dataset""" for name in NUMERIC_INPUT_NAMES)

FEATURE_DRIFT = f"""
WITH trained AS {MODEL_ROWS},
latest AS (
    SELECT * FROM flight_reports WHERE kind IN ('final', 'correction')
    QUALIFY row_number() OVER (PARTITION BY dataset, flight_id ORDER BY reported_at DESC, report_id DESC) = 1),
offered AS {MODEL_ROWS.replace("FROM flights", "FROM latest")}
{_DRIFT_BY_COLUMN}"""

FEATURE_CORRELATIONS = f"""
WITH variables AS (
    SELECT unnest(names) AS name, generate_subscripts(names, 1) AS slot
    FROM (SELECT ['month', 'dayofmonth', 'dayofweek', 'dep_minutes', 'plane_age', 'crs_dep_minutes', 'crsarrtime',
        'crselapsedtime', 'depdelay', 'distance', 'taxiout', 'arrdelay'] AS names)),
used AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, [month, dayofmonth, dayofweek, {minutes("deptime")}, plane_age,
        {minutes("crsdeptime")}, crsarrtime, crselapsedtime, depdelay, distance, taxiout, arrdelay] AS numbers
    FROM {MODEL_ROWS} WHERE list_count(numbers) = 12),
cells AS (SELECT row_id, unnest(numbers) AS value, generate_subscripts(numbers, 1) AS slot FROM used),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY slot ORDER BY value) + (count(*) OVER (PARTITION BY slot, value) - 1) / 2 AS mid
    FROM cells),
measured AS (
    SELECT a.slot AS slot_a, b.slot AS slot_b, corr(a.value, b.value) AS pearson, corr(a.mid, b.mid) AS spearman
    FROM ranked a JOIN ranked b ON a.row_id = b.row_id AND a.slot < b.slot
    GROUP BY ALL HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value))
SELECT a.name AS column_a, b.name AS column_b, (SELECT count(*) FROM used) AS n_rows, pearson, spearman
FROM variables a JOIN variables b ON a.slot < b.slot LEFT JOIN measured ON slot_a = a.slot AND slot_b = b.slot"""
