"""DuckDB SQL fragments shared by the reference queries."""

# The 29 columns of a flight record.
RECORD_SELECT_LIST = """year, month, dayofmonth, dayofweek, deptime, crsdeptime, arrtime, crsarrtime, uniquecarrier,
flightnum, tailnum, actualelapsedtime, crselapsedtime, airtime, arrdelay, depdelay, origin, dest, distance,
taxiin, taxiout, cancelled, cancellationcode, diverted, carrierdelay, weatherdelay, nasdelay, securitydelay,
lateaircraftdelay"""
RECORD_NAMES = RECORD_SELECT_LIST.replace(",", " ").split()

NUMERIC_INPUT_NAMES = """month dayofmonth dayofweek deptime crsdeptime crsarrtime crselapsedtime depdelay distance
taxiout plane_age""".split()

PLANE_COLUMNS_NOT_NULL = """plane_id IS NOT NULL AND tailnum IS NOT NULL AND planeyear IS NOT NULL AND planemodel IS NOT NULL
    AND planeenginetype IS NOT NULL AND manufacturer IS NOT NULL AND issuedate IS NOT NULL"""

USABLE_PLANES = f"""(
    SELECT *, CASE WHEN regexp_full_match(planeyear, '[0-9]{{4}}') THEN TRY_CAST(planeyear AS INT) END AS plane_year
    FROM planes WHERE {PLANE_COLUMNS_NOT_NULL})"""

IN_MODEL_RANGE = "arrdelay > -120 AND arrdelay < 300"

MODEL_ROWS = f"""(
    SELECT *, year - plane_year AS plane_age FROM flights JOIN {USABLE_PLANES} USING (tailnum)
    WHERE cancelled <> 1 AND diverted <> 1 AND {IN_MODEL_RANGE} AND origin IS NOT NULL AND uniquecarrier IS NOT NULL)"""

ANALYSIS_FLIGHTS = (
    "(SELECT * FROM flights WHERE cancelled <> 1 AND arrdelay BETWEEN -120 AND 300)"
)

ENCODED_REPORTS = f"""(
    SELECT r.*, p.plane_id, p.planemodel, r.year - p.plane_year AS plane_age, o.label_index AS origin_index,
        c.label_index AS uniquecarrier_index, m.label_index AS planemodel_index
    FROM flight_reports r
    LEFT JOIN {USABLE_PLANES} p ON p.tailnum = r.tailnum
    LEFT JOIN label_maps o ON o.category = 'origin' AND o.label = r.origin
    LEFT JOIN label_maps c ON c.category = 'uniquecarrier' AND c.label = r.uniquecarrier
    LEFT JOIN label_maps m ON m.category = 'planemodel' AND m.label = p.planemodel)"""

IS_WEEKEND = "CAST(CASE WHEN dayofweek IN (6, 7) THEN 1 ELSE 0 END AS TINYINT)"

SEASON = """CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
    WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END"""

ROUTE = "origin || ' - ' || dest"

# Expects input rows with a label column y and an error column e.
ERROR_METRICS = """count(e) AS n_scored, sqrt(avg(e * e)) AS rmse,
    CASE WHEN min(y) < max(y) THEN 1 - avg(e * e) / var_pop(y) END AS r2, avg(abs(e)) AS mae,
    100 * avg(abs(e) / abs(nullif(y, 0))) AS mape, 100 * avg(abs(e) / nullif(y, 0)) AS mape_signed"""


def modulo(value: str, modulus: int) -> str:
    return f"((({value}) % {modulus} + {modulus}) % {modulus})"


def hour(hhmm: str) -> str:
    return modulo(f"CAST(floor({hhmm} / 100) AS INT)", 24)


def minutes(hhmm: str) -> str:
    return f"({hour(hhmm)} * 60 + {modulo(hhmm, 100)} % 60)"


def clock_timestamp(hhmm: str) -> str:
    return f"(TIMESTAMP '1970-01-01' + to_minutes({minutes(hhmm)}))"


def clock_text(hhmm: str) -> str:
    return f"strftime({clock_timestamp(hhmm)}, '%H:%M:%S')"


DAY_PART = f"""CASE WHEN {hour("deptime")} >= 21 THEN 'Night' WHEN {hour("deptime")} >= 18 THEN 'Evening'
    WHEN {hour("deptime")} >= 12 THEN 'Afternoon' WHEN deptime IS NOT NULL THEN 'Morning' END"""

DAY_PART_FLAGS = f"""CAST({hour("deptime")} < 12 AS TINYINT) AS is_morning,
    CAST({hour("deptime")} BETWEEN 12 AND 17 AS TINYINT) AS is_afternoon,
    CAST({hour("deptime")} BETWEEN 18 AND 20 AS TINYINT) AS is_evening,
    CAST({hour("deptime")} >= 21 AS TINYINT) AS is_night"""

RAW_DEPARTURE_DELAY = f"({minutes('deptime')} - {minutes('crsdeptime')})"
RAW_DURATION = f"({minutes('crsarrtime')} - {minutes('crsdeptime')})"
DEPARTURE_DELAY = f"({modulo(RAW_DEPARTURE_DELAY + ' + 720', 1440)} - 720)"
DURATION = modulo(RAW_DURATION, 1440)
SPEED = f"CAST(distance AS DOUBLE) / nullif({DURATION}, 0)"
HAUL = f"""CASE WHEN {DURATION} < 180 THEN 'short' WHEN {DURATION} <= 360 THEN 'medium'
    WHEN {DURATION} > 360 THEN 'long' END"""
