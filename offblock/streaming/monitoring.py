"""Streaming aggregations over landing reports. Every report is counted exactly once, even if it arrives late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from offblock.functions.calendar import utc_date
from offblock.operators.baseline import compute_baseline_metrics, is_baseline_evaluable
from offblock.operators.cleaning import in_analysis_range, was_operated
from offblock.operators.merging import get_latest_per_key
from offblock.operators.reports import deduplicate_reports
from offblock.schema import LABEL
from offblock.sources.versioned import VersionedTable
from offblock.streaming.runtime import StreamJob


class BaselineErrors(StreamJob):
    """Maintains per-carrier error metrics for the departure delay baseline."""

    _COLUMNS = "uniquecarrier string, n_scored bigint, rmse double, r2 double, mae double, mape double, mape_signed double"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = VersionedTable(spark, self._path("metrics"), self._COLUMNS)

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        landings = deduplicate_reports(
            stream.filter(is_baseline_evaluable()),
            "final",
            ["uniquecarrier", "depdelay", LABEL],
        )
        metrics = compute_baseline_metrics(landings, "uniquecarrier").drop("n_rows")
        return metrics.writeStream.outputMode("complete").foreachBatch(
            self.table.replace
        )


class DailyDelays(StreamJob):
    """Maintains counts of flights, cancellations and extreme delays, and the mean delay, per UTC report date.

    Each micro-batch upserts only the dates that changed.
    """

    _COLUMNS = (
        "report_date date, n_reports bigint, n_cancelled bigint, n_unlabelled bigint, n_extreme bigint, "
        "mean_delay double"
    )

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        # n_reports increases monotonically, so the latest row for a date has the highest count.
        self.table = VersionedTable(
            spark,
            self._path("days"),
            self._COLUMNS,
            lambda df: get_latest_per_key(df, "report_date", ["n_reports"]),
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        landings = deduplicate_reports(
            stream, "final", ["reported_at", "cancelled", LABEL]
        )
        daily_stats = landings.groupBy(
            utc_date(col("reported_at")).alias("report_date")
        ).agg(
            count("*").alias("n_reports"),
            count_if(~was_operated()).alias("n_cancelled"),
            count_if(was_operated() & isnull(LABEL)).alias("n_unlabelled"),
            count_if(was_operated() & ~in_analysis_range()).alias("n_extreme"),
            avg(when(was_operated() & in_analysis_range(), col(LABEL))).alias(
                "mean_delay"
            ),
        )
        return daily_stats.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )
