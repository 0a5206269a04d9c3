"""Upsert reports into a history table with one record per flight."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from offblock.plans.lookups import is_small, join_lookup
from offblock.plans.workspace import snapshot
from offblock.schema import RECORD_COLUMNS

# The latest report for a flight takes precedence; ties are broken by the higher report id.
REPORT_ORDER = ("reported_at", "report_id")

# Report kinds that contain a full record.
RECORD_KINDS = ("final", "correction")

_MAX_BROADCAST_IDS = 2_000_000


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key``, keeping the last row by ``order_by``. Uses map-side partial aggregation."""
    value_columns = [name for name in df.columns if name != key]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("latest")
    return df.groupBy(key).agg(latest).select(key, "latest.*").select(*df.columns)


def initialize_history(
    flights: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Build the initial history table from the flights' record ``columns``, with no reports applied."""
    return flights.select(
        "flight_id",
        lit(None).cast("timestamp").alias("reported_at"),
        lit(None).cast("long").alias("report_id"),
        lit("kept").alias("merge_action"),
        *columns,
    )


def merge_reports(history: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert reports into the history, keeping the latest full record for each flight.

    ``merge_action`` is ``kept`` or ``updated`` for flights from the original table and ``inserted``
    for new ones. The history tracks the source report of each record, so merging is idempotent
    and order-independent.

    Only record columns present in the history are read from the reports. The result is cheap to rescan:
    it is materialized only when so many flights are replaced that the history must be shuffled.
    """
    columns = [name for name in RECORD_COLUMNS if name in history.columns]
    changes = find_changed_records(history, get_latest_reports(reports, columns))
    replaced_ids = _snapshot_replaced_ids(changes)
    merged = join_lookup(history, replaced_ids, "flight_id", "left_anti").unionByName(
        changes.select(*history.columns)
    )
    return merged if is_small(replaced_ids) else snapshot(merged)


def get_latest_reports(
    reports: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Select ``columns`` from each flight's latest full-record report and materialize the result."""
    records = reports.filter(col("kind").isin(*RECORD_KINDS)).select(
        "flight_id", *REPORT_ORDER, *columns
    )
    return snapshot(get_latest_per_key(records, "flight_id", REPORT_ORDER))


def find_changed_records(history: DataFrame, latest_reports: DataFrame) -> DataFrame:
    """Return the reports that insert or update a history row, with their ``merge_action`` and ``replaces`` flag.

    Only ids and version metadata are read from the history.
    """
    version = struct(*REPORT_ORDER)
    current = history.select(
        "flight_id",
        version.alias("held"),
        (col("merge_action") != "inserted").alias("original"),
    )
    incoming = latest_reports.select("flight_id", version.alias("offered"))
    matched = snapshot(
        join_lookup(current, incoming, "flight_id").select(
            "flight_id", "original", (col("offered") > col("held")).alias("replaces")
        )
    )
    return (
        join_lookup(latest_reports, matched, "flight_id", "left")
        .filter(coalesce("replaces", lit(True)))
        .withColumn(
            "merge_action", when(col("original"), "updated").otherwise("inserted")
        )
    )


def iter_merged_slices(
    history: DataFrame, changes: DataFrame, most_ids: int = _MAX_BROADCAST_IDS
) -> Iterator[DataFrame]:
    """Apply ``changes`` from ``find_changed_records`` to the history, yielding slices to write sequentially.

    Each slice is an id range with at most about ``most_ids`` replaced flights. Their ids can be
    broadcast, so the wide rows are never shuffled, regardless of the total number of changes.
    """
    replaced_ids = _snapshot_replaced_ids(changes)
    n_slices = math.ceil(replaced_ids.count() / most_ids)
    quantiles = [index / n_slices for index in range(1, n_slices)]
    bounds = (
        replaced_ids.agg(
            percentile_approx("flight_id", quantiles, 100 * n_slices)
        ).first()[0]
        if quantiles
        else []
    )

    flight_id = col("flight_id")
    for low, high in zip([None, *bounds], [*bounds, None]):
        in_range = lit(True) if low is None else flight_id > low
        in_range &= lit(True) if high is None else flight_id <= high
        unchanged = history.filter(in_range).join(
            broadcast(replaced_ids.filter(in_range)), "flight_id", "left_anti"
        )
        yield unchanged.unionByName(changes.filter(in_range).select(*history.columns))


def _snapshot_replaced_ids(changes: DataFrame) -> DataFrame:
    return snapshot(changes.filter("replaces").select("flight_id"))
