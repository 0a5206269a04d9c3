"""Streaming jobs that predict arrival delays at takeoff and evaluate predictions against actual delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from offblock.functions.calendar import SECONDS_PER_DAY, utc_date
from offblock.functions.predictions import absolute_error, baseline_prediction
from offblock.models.delay_model import DelayModel
from offblock.models.scoring import predict_scorable
from offblock.operators.reports import deduplicate_takeoffs
from offblock.plans.lookups import join_lookup
from offblock.plans.skew import ROWS_PER_SALT, salted_join
from offblock.plans.workspace import create_scratch_folder, scratch_scope, snapshot
from offblock.schema import LABEL
from offblock.streaming.runtime import MicroBatchTable, StreamJob

_MICROSECONDS_PER_DAY = SECONDS_PER_DAY * 1_000_000


class TakeoffScoring(StreamJob):
    """Predicts the arrival delay of each scorable takeoff report exactly once, using the saved model."""

    _COLUMNS = "report_id bigint, plane_id bigint, flight_id bigint, reported_at timestamp, depdelay int, prediction double"

    def __init__(
        self, spark: SparkSession, output: str, planes: DataFrame, model_path: str
    ):
        super().__init__(spark, output)
        self._planes = planes
        self._model = DelayModel.load(spark, model_path)
        self._predictions = MicroBatchTable(
            spark, self._path("predictions"), self._COLUMNS
        )

    def read(self) -> DataFrame:
        return self._predictions.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return deduplicate_takeoffs(stream).writeStream.foreachBatch(self._score)

    def _score(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score a micro-batch and append its predictions.

        The batch is materialized first because stateful streams lack adaptive query execution (AQE),
        which splits skewed partitions when joining a large lookup table.
        """
        with scratch_scope(self.spark):
            takeoffs = MicroBatchTable(
                self.spark, create_scratch_folder(self.spark), batch_df.schema
            ).append(batch_df, batch_id)
            predictions = predict_scorable(takeoffs, self._planes, self._model).select(
                "report_id",
                "plane_id",
                "flight_id",
                "reported_at",
                col("depdelay").cast("int"),
                "prediction",
            )
            self._predictions.append(predictions, batch_id)


class TakeoffOutcomes(StreamJob):
    """Joins each takeoff's baseline prediction to every landing of that flight reported within 24 hours.

    Reports may arrive out of order and arbitrarily late. They are buffered in a narrow table instead of
    the state store, so a skewed flight's reports can be distributed across multiple tasks.
    """

    _REPORTS = "report_id bigint, flight_id bigint, kind string, reported_at timestamp, delay int"
    _OUTCOMES = (
        "takeoff_report_id bigint, final_report_id bigint, flight_id bigint, prediction double, "
        "arrdelay double, absolute_error double"
    )

    def __init__(
        self, spark: SparkSession, output: str, rows_per_salt: int = ROWS_PER_SALT
    ):
        super().__init__(spark, output)
        self._reports = MicroBatchTable(spark, self._path("reports"), self._REPORTS)
        self._outcomes = MicroBatchTable(spark, self._path("outcomes"), self._OUTCOMES)
        self._rows_per_salt = rows_per_salt

    def read(self) -> DataFrame:
        return self._outcomes.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        kind = col("kind")
        delay = when(kind == "takeoff", col("depdelay")).when(
            kind == "final", col(LABEL)
        )
        valid_reports = stream.select(
            "report_id", "flight_id", "kind", "reported_at", delay.alias("delay")
        ).dropna()
        return valid_reports.writeStream.foreachBatch(self._add)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            incoming = snapshot(batch_df.distinct())
            existing = self._earlier_reports(incoming, batch_id)
            new = self._reports.append(
                join_lookup(incoming, existing, "report_id", "left_anti"), batch_id
            )
            outcomes = self._pairs(new, new.unionByName(existing)).unionByName(
                self._pairs(existing, new)
            )
            self._outcomes.append(outcomes, batch_id)

    def _earlier_reports(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return reports from earlier batches for the flights in ``incoming``.

        The range filter on ``flight_id`` lets the reader skip most older files.
        """
        min_id, max_id = incoming.agg(F.min("flight_id"), F.max("flight_id")).first()
        candidates = self._reports.read(before=batch_id).filter(
            col("flight_id").between(min_id, max_id)
        )
        return snapshot(
            join_lookup(
                candidates,
                incoming.select("flight_id").distinct(),
                "flight_id",
                "left_semi",
            )
        )

    def _pairs(self, takeoff_source: DataFrame, landing_source: DataFrame) -> DataFrame:
        """Join takeoffs to landings reported within 24 hours and compute the baseline's absolute error.

        The join key includes the landing date to avoid comparing reports that are far apart in time.
        """
        report_date = utc_date(col("reported_at"))
        reported_micros = unix_micros("reported_at")
        takeoffs = takeoff_source.filter(col("kind") == "takeoff").select(
            "flight_id",
            explode(array(report_date, date_add(report_date, 1))).alias("landing_day"),
            col("report_id").alias("takeoff_report_id"),
            reported_micros.alias("took_off"),
            baseline_prediction(col("delay")).alias("prediction"),
        )
        landings = landing_source.filter(col("kind") == "final").select(
            "flight_id",
            report_date.alias("landing_day"),
            col("report_id").alias("final_report_id"),
            reported_micros.alias("landed"),
            col("delay").cast("double").alias(LABEL),
        )
        return (
            salted_join(
                takeoffs, landings, ["flight_id", "landing_day"], self._rows_per_salt
            )
            .filter((col("landed") - col("took_off")).between(0, _MICROSECONDS_PER_DAY))
            .select(
                "takeoff_report_id", "final_report_id", "flight_id", "prediction", LABEL
            )
            .withColumn("absolute_error", absolute_error(col("prediction"), col(LABEL)))
        )
