"""Detect missing distances and impute them from other flights between the same airports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from offblock.functions.aggregates import sum_or_zero
from offblock.operators.cleaning import all_not_null
from offblock.plans.lookups import join_lookup
from offblock.plans.workspace import snapshot

_AIRPORT_COLUMNS = ("origin", "dest")


def summarize_route_distances(flights: DataFrame) -> DataFrame:
    """Return distance counts and the minimum distance for each directed route and its reverse.

    Each route's aggregates are exploded into both directions and regrouped. This takes one scan,
    whereas a self-join would take two.
    """
    route_stats = (
        flights.filter(all_not_null(_AIRPORT_COLUMNS))
        .groupBy(*_AIRPORT_COLUMNS)
        .agg(
            count_if(isnull("distance")).alias("n_missing"),
            count("distance").alias("n_known"),
            F.min("distance").alias("shortest"),
        )
    )
    directions = array(
        struct("origin", "dest", lit(True).alias("forward")),
        struct(
            col("dest").alias("origin"),
            col("origin").alias("dest"),
            lit(False).alias("forward"),
        ),
    )
    is_forward = col("forward")
    return (
        route_stats.select("n_missing", "n_known", "shortest", inline(directions))
        .groupBy(*_AIRPORT_COLUMNS)
        .agg(
            sum_or_zero(when(is_forward, col("n_missing"))).alias("n_missing"),
            sum_or_zero(when(is_forward, col("n_known"))).alias("n_known"),
            sum_or_zero(when(~is_forward, col("n_known"))).alias("n_known_reverse"),
            F.min(when(is_forward, col("shortest"))).alias("shortest"),
            F.min(when(~is_forward, col("shortest"))).alias("shortest_reverse"),
        )
    )


def find_routes_missing_distance(flights: DataFrame) -> DataFrame:
    """Return routes that have missing distances, with the count of non-null distances in each direction."""
    return (
        summarize_route_distances(flights)
        .filter(col("n_missing") > 0)
        .drop("shortest", "shortest_reverse")
    )


def impute_distance(flights: DataFrame) -> DataFrame:
    """Impute missing distances with the route's minimum distance, falling back to the reverse route's.

    ``distance_source`` records which value was used: ``own``, ``route`` or ``reverse``. Flights whose
    distance cannot be imputed from either direction are dropped.
    """
    distance_lookup = summarize_route_distances(flights).filter(col("n_missing") > 0)
    distance_lookup = snapshot(
        distance_lookup.select(*_AIRPORT_COLUMNS, "shortest", "shortest_reverse")
    )
    source = (
        when(isnotnull("distance"), "own")
        .when(isnotnull("shortest"), "route")
        .otherwise("reverse")
    )
    distance = coalesce("distance", "shortest", "shortest_reverse")
    return (
        join_lookup(flights, distance_lookup, _AIRPORT_COLUMNS, "left")
        .withColumns({"distance": distance, "distance_source": source})
        .filter(isnotnull("distance"))
        .select(*flights.columns, "distance_source")
    )
