"""DuckDB SQL equivalents of the ``exploration`` queries, computed from flight-level rows rather than value counts."""

from offblock.queries.common_sql import (
    ANALYSIS_FLIGHTS,
    DAY_PART,
    DAY_PART_FLAGS,
    DURATION,
    HAUL,
    IN_MODEL_RANGE,
    IS_WEEKEND,
    MODEL_ROWS,
    ROUTE,
    SEASON,
    SPEED,
    USABLE_PLANES,
)
from offblock.queries.features_sql import CALENDAR_FEATURES

_RAW = "(SELECT * FROM flights WHERE cancelled <> 1 AND arrdelay IS NOT NULL)"

_SUMMARY = """count(*) AS n_flights, avg(arrdelay) AS mean_delay, stddev_samp(arrdelay) AS stddev_delay,
    min(arrdelay) AS min_delay, quantile_cont(arrdelay, 0.25) AS q1, quantile_cont(arrdelay, 0.5) AS median_delay,
    quantile_cont(arrdelay, 0.75) AS q3, max(arrdelay) AS max_delay"""

_SEGMENTS = f"(SELECT arrdelay, {IS_WEEKEND} AS is_weekend, {SEASON} AS season, {DAY_PART_FLAGS} FROM {ANALYSIS_FLIGHTS})"


def _levels(table: str, *dimensions: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS dimension, {name} AS level, arrdelay FROM {table} WHERE {name} IS NOT NULL"
        for name in dimensions
    )


def _rank_test(table: str, factor: str) -> str:
    """Build SQL for the tie-corrected Kruskal-Wallis H statistic from row-level ranks."""
    return f"""(
    WITH ranked AS (
        SELECT {factor} AS level, CAST(count(*) OVER (PARTITION BY arrdelay) AS DOUBLE) AS ties,
            rank() OVER (ORDER BY arrdelay) + (ties - 1) / 2 - (count(*) OVER () + 1) / 2 AS from_middle
        FROM {table} WHERE {factor} IS NOT NULL),
    levels AS (SELECT count(*) AS n, avg(from_middle) AS shift, sum(ties * ties - 1) AS tied FROM ranked GROUP BY level)
    SELECT '{factor}' AS factor, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, CAST(count(*) AS INT) AS n_groups,
        CASE WHEN count(*) > 1 THEN 12 / (sum(n) * (sum(n) + 1)) * sum(n * shift * shift)
            / nullif(1 - sum(tied) / (pow(sum(n), 3) - sum(n)), 0) END AS h
    FROM levels)"""


def _rank_tests(table: str, count_alias: str, *factors: str) -> str:
    """Build SQL for a Kruskal-Wallis test and p-value per factor.

    The chi-squared survival function is a finite Poisson sum. Odd degrees of freedom add an erfc term,
    evaluated from Craig's integral with the midpoint rule.
    """
    return f"""
WITH tests AS ({" UNION ALL ".join(_rank_test(table, factor) for factor in factors)}),
tails AS (
    SELECT *, CASE WHEN h = 0 THEN 1 WHEN h > 0 THEN
        coalesce(list_sum(list_transform(range(n_groups - 3, -1, -2),
            lambda k: exp(k / 2 * ln(h / 2) - h / 2 - lgamma(k / 2 + 1)))), 0)
        + (n_groups - 1) % 2 * list_avg(list_transform(range(20000),
            lambda k: exp(-h / 2 / pow(sin((k + 0.5) * pi() / 40000), 2)))) END AS tail
    FROM tests)
SELECT factor, n_rows AS {count_alias}, n_groups, h, CASE WHEN tail < 1e-100 THEN 0 ELSE tail END AS p_value
FROM tails"""


def _most_delayed_level(segment: str) -> str:
    return f"""(SELECT {segment} AS name FROM {ANALYSIS_FLIGHTS} WHERE name IS NOT NULL
        GROUP BY name ORDER BY avg(arrdelay) DESC, name LIMIT 1)"""


EXPLORATION_REPORT = f"""
SELECT (SELECT count(*) FROM flights) AS n_flights, count(*) AS n_analysed,
    (SELECT 100 * avg(CAST(arrdelay > 300 AS INT)) FROM {_RAW} WHERE arrdelay >= -120) AS pct_above_300,
    avg(arrdelay) AS mean_delay, quantile_cont(arrdelay, 0.5) AS median_delay,
    {_most_delayed_level(SEASON)} AS worst_season, {_most_delayed_level(DAY_PART)} AS worst_day_part,
    (SELECT h FROM {_rank_test(ANALYSIS_FLIGHTS, "month")}) AS h_month,
    (SELECT h FROM {_rank_test(ANALYSIS_FLIGHTS, "dayofweek")}) AS h_dayofweek
FROM {ANALYSIS_FLIGHTS}"""

CALENDAR_COUNT_BANDS = f"""
WITH counts AS (
    SELECT dimension, level, count(*) AS n_flights FROM ({_levels(_RAW, "month", "dayofmonth", "dayofweek")})
    GROUP BY dimension, level),
banded AS (
    SELECT *, avg(n_flights) OVER (PARTITION BY dimension) AS mean_count,
        stddev_pop(n_flights) OVER (PARTITION BY dimension) AS stddev_count
    FROM counts)
SELECT *, mean_count - stddev_count AS band_low, mean_count + stddev_count AS band_high,
    abs(n_flights - mean_count) > stddev_count * (1 + 1e-12) AS outside_band
FROM banded ORDER BY dimension, level"""

DESCRIBE_ARRIVAL_DELAY = f"""
SELECT 'raw' AS stage, {_SUMMARY} FROM {_RAW} UNION ALL SELECT 'trimmed', {_SUMMARY} FROM {ANALYSIS_FLIGHTS}"""

EXTREME_DELAY_SHARE = f"""
SELECT year, count(*) FILTER (arrdelay < -120) AS n_too_early, count(*) FILTER (arrdelay >= -120) AS n_plausible,
    count(*) FILTER (arrdelay > 300) AS n_above, count(*) FILTER (arrdelay IN (-120, 300)) AS n_on_bounds,
    100 * n_above / nullif(n_plausible, 0) AS pct_above
FROM {_RAW} GROUP BY year"""

SEGMENT_MEAN_DELAY = f"""
SELECT is_weekend, season, is_morning, is_afternoon, is_evening, is_night, count(*) AS n_flights,
    avg(arrdelay) AS mean_delay
FROM {_SEGMENTS} WHERE is_morning IS NOT NULL GROUP BY ALL"""

FACTOR_MEAN_DELAY = f"WITH segments AS {_SEGMENTS}" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS factor, CAST({name} AS VARCHAR) AS level, count(*) AS n_flights, avg(arrdelay) AS mean_delay
FROM segments WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in (
        "is_weekend",
        "season",
        "is_morning",
        "is_afternoon",
        "is_evening",
        "is_night",
    )
)

DELAY_BOX_STATS = f"""
WITH delays AS ({_levels(ANALYSIS_FLIGHTS, "month", "dayofweek")}),
boxes AS (
    SELECT dimension, level, {_SUMMARY}, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM delays GROUP BY dimension, level)
SELECT dimension, level, n_flights, q1, median_delay, q3,
    min(arrdelay) FILTER (arrdelay BETWEEN low AND high) AS whisker_low,
    max(arrdelay) FILTER (arrdelay BETWEEN low AND high) AS whisker_high,
    count(*) FILTER (arrdelay < low) AS n_low_outliers, count(*) FILTER (arrdelay > high) AS n_high_outliers
FROM delays JOIN boxes USING (dimension, level) GROUP BY ALL"""

DELAY_DENSITY_CURVE = f"""
WITH delays AS (SELECT 'raw' AS stage, arrdelay FROM {_RAW} UNION ALL SELECT 'trimmed', arrdelay FROM {ANALYSIS_FLIGHTS}),
curves AS (
    SELECT stage, stddev_samp(arrdelay) * pow(count(*), -0.2) AS bandwidth,
        min(arrdelay) - 2 * bandwidth AS low, max(arrdelay) + 2 * bandwidth AS high
    FROM delays GROUP BY stage HAVING count(DISTINCT arrdelay) > 1),
points AS (
    SELECT *, low + point_index * (high - low) / 99 AS x
    FROM (SELECT *, CAST(unnest(range(100)) AS INT) AS point_index FROM curves)),
estimates AS (
    SELECT stage, point_index, x, bandwidth,
        avg(exp(-pow((x - arrdelay) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS estimate
    FROM points JOIN delays USING (stage) GROUP BY stage, point_index, x, bandwidth)
SELECT stage, point_index, x, CASE WHEN estimate < 1e-12 THEN 0 ELSE estimate END AS density, bandwidth
FROM estimates"""

CALENDAR_RANK_TESTS = _rank_tests(ANALYSIS_FLIGHTS, "n_flights", "month", "dayofweek")

CATEGORY_RANK_TESTS = _rank_tests(
    MODEL_ROWS, "n_rows", "origin", "uniquecarrier", "planemodel", "planeenginetype"
)

CARRIER_MEAN_DELAY = f"""
SELECT uniquecarrier, count(*) AS n_flights, avg(arrdelay) AS mean_delay
FROM flights JOIN {USABLE_PLANES} USING (tailnum)
WHERE cancelled <> 1 AND diverted <> 1 AND {IN_MODEL_RANGE} GROUP BY uniquecarrier"""

ROUTE_DELAY_STATS = f"SELECT {ROUTE} AS route, {_SUMMARY} FROM {ANALYSIS_FLIGHTS} WHERE route IS NOT NULL GROUP BY route"

APPROX_ORIGIN_QUARTILES = f"""
SELECT origin, month, count(*) AS n_flights, quantile_disc(arrdelay, 0.25) AS q1,
    quantile_disc(arrdelay, 0.5) AS median_delay, quantile_disc(arrdelay, 0.75) AS q3
FROM {ANALYSIS_FLIGHTS} GROUP BY origin, month"""

HAUL_DELAY_SUMMARY = f"""
SELECT {HAUL} AS haul, {DAY_PART} AS day_part, count(*) AS n_flights, avg({DURATION}) AS mean_duration,
    avg(arrdelay) AS mean_delay, avg({SPEED}) AS mean_speed
FROM {ANALYSIS_FLIGHTS} WHERE deptime IS NOT NULL AND crsdeptime IS NOT NULL AND crsarrtime IS NOT NULL GROUP BY ALL"""

PLANE_AGE_DELAY = f"""
SELECT planeenginetype, plane_age, count(*) AS n_flights, count(DISTINCT tailnum) AS n_planes,
    avg(arrdelay) AS mean_delay, avg(depdelay) AS mean_depdelay
FROM {MODEL_ROWS} GROUP BY planeenginetype, plane_age"""

HOLIDAY_DELAY_EFFECT = f"""
SELECT year, month, count(*) FILTER (is_holiday = 1) AS n_holiday, count(*) FILTER (is_holiday = 0) AS n_ordinary,
    avg(arrdelay) FILTER (is_holiday = 1) AS mean_holiday_delay,
    avg(arrdelay) FILTER (is_holiday = 0) AS mean_ordinary_delay,
    mean_holiday_delay - mean_ordinary_delay AS difference
FROM {ANALYSIS_FLIGHTS} JOIN ({CALENDAR_FEATURES}) USING (flight_id) WHERE flight_date IS NOT NULL GROUP BY year, month"""
