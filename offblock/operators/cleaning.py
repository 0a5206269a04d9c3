"""Row filters and column cleanup for analysis and training. Predicates do not match null values."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, regexp_replace, when
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from offblock.schema import LABEL, LANDING_COLUMNS

# Arrival delay bounds in minutes. Lower values are data entry errors; higher values are real, but
# are rare, extreme outliers that would dominate the squared error.
MIN_DELAY = -120
MAX_DELAY = 300

# These columns must be non-null for a flight to be dictionary-encoded.
REQUIRED_CATEGORIES = ("origin", "uniquecarrier")

Route = tuple[str, str]


def was_operated() -> Column:
    return col("cancelled") != 1


def was_completed() -> Column:
    return was_operated() & (col("diverted") != 1)


def in_analysis_range() -> Column:
    """Check that the arrival delay is within the bounds (inclusive)."""
    return col(LABEL).between(MIN_DELAY, MAX_DELAY)


def in_model_range() -> Column:
    """Check that the arrival delay is within the bounds (exclusive)."""
    return (col(LABEL) > MIN_DELAY) & (col(LABEL) < MAX_DELAY)


def all_not_null(columns: Iterable[str]) -> Column:
    condition = lit(True)
    for name in columns:
        condition &= isnotnull(name)
    return condition


def filter_operated(flights: DataFrame) -> DataFrame:
    """Return flights that were not cancelled."""
    return flights.filter(was_operated())


def filter_completed(flights: DataFrame) -> DataFrame:
    """Return flights that were neither cancelled nor diverted."""
    return flights.filter(was_completed())


def filter_labelled(flights: DataFrame) -> DataFrame:
    """Return operated flights with a non-null arrival delay, including outliers."""
    return filter_operated(flights).filter(isnotnull(LABEL))


def filter_for_analysis(flights: DataFrame) -> DataFrame:
    """Return operated flights whose arrival delay is in the analysis range."""
    return filter_operated(flights).filter(in_analysis_range())


def filter_for_training(flights: DataFrame) -> DataFrame:
    """Return completed flights with a non-null origin and carrier and an arrival delay in the model range."""
    return filter_completed(flights).filter(
        in_model_range() & all_not_null(REQUIRED_CATEGORIES)
    )


def filter_missing(flights: DataFrame, column: str) -> DataFrame:
    return flights.filter(isnull(column))


def filter_by_route(flights: DataFrame, route: Route) -> DataFrame:
    origin, dest = route
    return flights.filter((col("origin") == origin) & (col("dest") == dest))


def exclude_routes(flights: DataFrame, routes: Iterable[Route]) -> DataFrame:
    """Drop flights on the given directed routes. Flights with a null origin or destination are kept."""
    for origin, dest in routes:
        flights = flights.filter(
            ~(col("origin").eqNullSafe(origin) & col("dest").eqNullSafe(dest))
        )
    return flights


def drop_landing_columns(flights: DataFrame) -> DataFrame:
    return flights.drop(*LANDING_COLUMNS)


def limit_by_key(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows in ascending order of the unique ``key``.

    Only the key column is scanned in full. Its upper bound is then pushed down to the Parquet
    reader, which skips row groups above it.
    """
    upper_bound = df.select(key).orderBy(key).limit(n_rows).agg(F.max(key)).scalar()
    return df.filter(col(key) <= upper_bound).orderBy(key).limit(n_rows)


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to the given types. Invalid values become null instead of failing the job.

    Strings cast to an integral type are truncated at the decimal point first, so '1345.0' becomes 1345.
    """
    source_schema = df.schema

    def cast_column(name: str, target_type: DataType) -> Column:
        value = col(name)
        if isinstance(source_schema[name].dataType, StringType) and isinstance(
            target_type, IntegralType
        ):
            integer_part = regexp_replace(value, r"\.[0-9]* *\z", "")
            value = when(value.contains("."), integer_part).otherwise(value)
        return value.try_cast(target_type)

    return df.withColumns(
        {name: cast_column(name, target_type) for name, target_type in types.items()}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    aligned = df.select(
        *(
            name if name in existing_columns else lit(None).alias(name)
            for name in schema.names
        )
    )
    return cast_columns(aligned, {field.name: field.dataType for field in schema})
