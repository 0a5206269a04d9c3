"""Batch scoring and evaluation queries for new flights.

Queries that need a model first train and save a gradient-boosted tree (GBT) model on the full
history. To score with an existing model, use ``offblock.jobs.score`` instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offblock.jobs import score
from offblock.jobs.workflow import Workflow
from offblock.operators import baseline
from offblock.queries.common import resolve_output_path, train_and_save_scoring_model
from offblock.sources.results import read_metrics, write_metrics
from offblock.sources.tables import read_table, table_path
from offblock.sources.uploads import read_upload_tables


def baseline_error_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return per-dataset error metrics for the baseline, which uses departure delay as its prediction."""
    metrics = baseline.compute_baseline_metrics(
        read_table(spark, data_dir, "flight_reports"), "dataset"
    )
    metrics_path = resolve_output_path(spark, output, "baseline")
    write_metrics(
        metrics.withColumn("model", lit(baseline.BASELINE_NAME)), metrics_path
    )
    return read_metrics(spark, metrics_path).drop("model", "n_rows")


def prediction_floor_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-carrier accuracy loss from clipping negative baseline predictions to 0."""
    return baseline.measure_floor_effect(
        read_table(spark, data_dir, "flights"), "uniquecarrier"
    )


def score_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all eligible labelled reports and write predictions and metrics for each dataset."""
    model_path = train_and_save_scoring_model(spark, data_dir, output)
    sources = table_path(data_dir, "flight_reports"), table_path(data_dir, "planes")
    return score.score_reports(
        spark, model_path, *sources, resolve_output_path(spark, output, "scores")
    ).predictions


def score_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and score every uploaded CSV file, write the results, and return status and metrics per file."""
    model_path = train_and_save_scoring_model(spark, data_dir, output)
    sources = read_upload_tables(spark, data_dir), table_path(data_dir, "planes")
    return score.score_files(
        spark, model_path, *sources, resolve_output_path(spark, output, "scores")
    )


def predict_at_takeoff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict arrival delay from takeoff reports and write the results, flagging flights that cannot be scored."""
    model_path = train_and_save_scoring_model(spark, data_dir, output)
    sources = table_path(data_dir, "flight_reports"), table_path(data_dir, "planes")
    return score.predict_takeoffs(
        spark, model_path, *sources, resolve_output_path(spark, output, "scores")
    )


def prepare_train_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run or resume the end-to-end workflow and return the best model's error metrics for each new dataset."""
    sources = (
        table_path(data_dir, name) for name in ("flights", "planes", "flight_reports")
    )
    workflow = Workflow(spark, *sources, resolve_output_path(spark, output, "workflow"))
    workflow.run()
    return workflow.metrics().withColumnRenamed("model", "family")
