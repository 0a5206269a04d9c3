"""Streaming ingestion jobs that parse CSV lines, encode reports and upsert the latest report per flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, try_divide, when
from pyspark.sql.streaming import DataStreamWriter

from offblock.operators.cleaning import all_not_null
from offblock.operators.csv_lines import parse_typed_rows
from offblock.operators.derived import with_clock_minutes
from offblock.operators.dictionaries import encode, index_column
from offblock.operators.merging import REPORT_ORDER, get_latest_per_key
from offblock.operators.planes import with_planes
from offblock.schema import CATEGORY_INPUTS, FLIGHT_REPORTS, LABEL, UPLOADED_RECORD
from offblock.sources.versioned import VersionedTable
from offblock.streaming.runtime import MicroBatchTable, StreamJob


class CsvIntake(StreamJob):
    """Parses a stream of uploaded CSV lines into the ``rows`` table and maintains load totals per file.

    ``upload_files`` is static: a line is stored only if its file is listed there when the job starts.
    """

    _ROW_COLUMNS = "line_id bigint, file_id bigint, malformed boolean"
    _TOTAL_COLUMNS = "file_id bigint, n_rows bigint, n_malformed bigint, n_labelled bigint, minutes double"

    def __init__(self, spark: SparkSession, output: str, upload_files: DataFrame):
        super().__init__(spark, output)
        self._files = upload_files
        self.rows = MicroBatchTable(
            spark, self._path("rows"), f"{self._ROW_COLUMNS}, {UPLOADED_RECORD.toDDL()}"
        )
        self._totals = VersionedTable(
            spark, self._path("totals"), self._TOTAL_COLUMNS, _sum_totals_by_file
        )

    def read(self) -> DataFrame:
        """Return total, malformed and labelled row counts and the mean delay for each file with stored rows."""
        return (
            self._totals.read()
            .withColumn("mean_delay", try_divide("minutes", "n_labelled"))
            .drop("minutes")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return parse_typed_rows(self._files, stream).writeStream.foreachBatch(
            self._store
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = self.rows.append(batch_df, batch_id).select(
            "file_id",
            lit(1).cast("long").alias("n_rows"),
            col("malformed").cast("long").alias("n_malformed"),
            isnotnull(LABEL).cast("long").alias("n_labelled"),
            col(LABEL).alias("minutes"),
        )
        self._totals.upsert(increments, batch_id)


class ReportEncoding(StreamJob):
    """Enriches reports with aircraft data and dictionary indexes, and quarantines those that lack either.

    Rows with status 'ok' go to the ``encoded`` table; 'unknown_plane' and 'unseen_label' go to ``quarantine``.
    """

    _INDEXES = tuple(map(index_column, CATEGORY_INPUTS))
    _COLUMNS = (
        "report_id bigint, plane_id bigint, status string, plane_age int, dep_minutes int, "
        "origin_index int, uniquecarrier_index int, planemodel_index int"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        planes: DataFrame,
        dictionaries: DataFrame,
    ):
        super().__init__(spark, output)
        self._planes = planes
        self._dictionaries = dictionaries
        self.encoded = MicroBatchTable(spark, self._path("encoded"), self._COLUMNS)
        self.quarantine = MicroBatchTable(
            spark, self._path("quarantine"), self._COLUMNS
        )

    def read(self) -> DataFrame:
        """Return the union of the encoded and quarantined rows."""
        return self.encoded.read().unionByName(self.quarantine.read())

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        encoded = encode(
            with_planes(stream, self._planes, "left"),
            self._dictionaries,
            CATEGORY_INPUTS,
        )
        status = (
            when(isnull("plane_id"), "unknown_plane")
            .when(~all_not_null(self._INDEXES), "unseen_label")
            .otherwise("ok")
        )
        enriched = with_clock_minutes(encoded).select(
            "report_id",
            "plane_id",
            status.alias("status"),
            "plane_age",
            "dep_minutes",
            *self._INDEXES,
        )
        return enriched.writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.encoded.append(batch_df.filter(col("status") == "ok"), batch_id)
            self.quarantine.append(batch_df.filter(col("status") != "ok"), batch_id)
        finally:
            batch_df.unpersist()


class LatestReports(StreamJob):
    """Upserts reports into a table that holds the latest full record for each flight.

    The table's merge function selects the latest report, so the job is stateless and arrival order is irrelevant.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = VersionedTable(
            spark,
            self._path("latest"),
            FLIGHT_REPORTS,
            lambda df: get_latest_per_key(df, "flight_id", REPORT_ORDER),
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.table.upsert)


def _sum_totals_by_file(totals: DataFrame) -> DataFrame:
    return totals.groupBy("file_id").agg(
        *(F.sum(name).alias(name) for name in totals.columns if name != "file_id")
    )
