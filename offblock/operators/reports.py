"""Flight report deduplication. All functions accept both batch and streaming DataFrames."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offblock.schema import FEATURE_SOURCES


def deduplicate_reports(
    reports: DataFrame, kind: str, columns: Iterable[str]
) -> DataFrame:
    """Return ``report_id`` and ``columns`` for reports of the given kind, deduplicated by ``report_id``.

    Duplicates can arrive arbitrarily late, so streaming deduplication uses no watermark. The state
    store holds only the IDs.
    """
    filtered_df = reports.filter(col("kind") == kind).select("report_id", *columns)
    return (
        _deduplicate_before_shuffle(filtered_df) if reports.isStreaming else filtered_df
    ).dropDuplicates(["report_id"])


def deduplicate_takeoffs(reports: DataFrame) -> DataFrame:
    """Return deduplicated takeoff reports with the prediction inputs, excluding label and landing columns."""
    return deduplicate_reports(
        reports, "takeoff", ("flight_id", "reported_at", *FEATURE_SOURCES)
    )


def _deduplicate_before_shuffle(reports: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Batch plans deduplicate map-side automatically. A streaming plan shuffles every duplicate to the
    task that owns its ID, causing skew if, say, a stuck producer's retries make up a third of all rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["report_id"].to_numpy(), return_index=True)[1]
            )

    return reports.mapInArrow(deduplicate_batches, reports.schema)
