"""Score new records with the saved model, and write the predictions and error metrics."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, substring_index

from offblock.functions.aggregates import ERROR_METRICS, error_metrics
from offblock.functions.predictions import absolute_error, floored
from offblock.models.delay_model import DelayModel
from offblock.models.legacy import (
    LEGACY_FEATURES,
    build_legacy_features,
    load_mllib_regressor,
    predict_with_legacy_features,
)
from offblock.models.scoring import (
    DEFAULT_FLOOR,
    filter_evaluable,
    predict_all,
    predict_scorable,
)
from offblock.operators.csv_checks import (
    REQUIRED_COLUMNS,
    compute_file_statuses,
    require_valid,
)
from offblock.operators.csv_lines import PLAIN_DIALECT, Dialect, parse_typed_rows
from offblock.operators.reports import deduplicate_takeoffs
from offblock.plans.lookups import join_lookup, spread
from offblock.plans.workspace import snapshot
from offblock.schema import LABEL, MEASURE_COLUMNS
from offblock.sources import files
from offblock.sources.dictionary_files import read_dictionary_files
from offblock.sources.results import folder_name, write_scores
from offblock.sources.tables import read_planes, read_reports
from offblock.sources.uploads import Uploads, read_uploads


class Scores(NamedTuple):
    predictions: DataFrame
    metrics: DataFrame


def score_reports(
    spark: SparkSession,
    model_path: str,
    reports_path: str,
    planes_path: str,
    output: str,
    datasets: Sequence[str] | None = None,
    floor: float | None = DEFAULT_FLOOR,
) -> Scores:
    """Score labelled reports in a single pass, optionally filtered to ``datasets``.

    Overwrites the predictions and metrics under ``output`` for each scored dataset. Results for
    other datasets are left unchanged.
    """
    model = DelayModel.load(spark, model_path)
    reports = read_reports(spark, reports_path)
    if datasets is not None:
        reports = reports.filter(col("dataset").isin(*datasets))

    scored = predict_scorable(
        filter_evaluable(reports), read_planes(spark, planes_path), model, floor
    )
    predictions = snapshot(
        scored.select("dataset", "report_id", "plane_id", LABEL, "prediction")
    )
    metrics = _write_dataset_scores(predictions, reports, model.family, output)
    return Scores(
        predictions.withColumn(
            "absolute_error", absolute_error(col("prediction"), col(LABEL))
        ),
        metrics,
    )


def score_with_mllib_regressor(
    spark: SparkSession,
    model_path: str,
    dictionaries: DataFrame | Mapping[str, str],
    reports_path: str,
    planes_path: str,
    output: str,
) -> Scores:
    """Score labelled reports with a saved MLlib regressor of any supported family, matching the legacy job.

    ``dictionaries`` holds the model's category encodings, as a DataFrame or one ``label,index`` CSV file per
    category. Predictions include the input features. Results are written as in ``score_reports``.
    """
    family, regressor = load_mllib_regressor(spark, model_path)
    if not isinstance(dictionaries, DataFrame):
        dictionaries = read_dictionary_files(spark, dictionaries)
    reports = read_reports(spark, reports_path)
    features = build_legacy_features(
        filter_evaluable(reports), read_planes(spark, planes_path), dictionaries
    )
    features = features.withColumns(
        {name: col(name).cast("double") for name in MEASURE_COLUMNS}
    )
    scored = predict_with_legacy_features(regressor, features).withColumn(
        "prediction", floored(col("prediction"))
    )
    predictions = snapshot(
        scored.select(
            "dataset", "report_id", "plane_id", *LEGACY_FEATURES, LABEL, "prediction"
        )
    )
    return Scores(
        predictions, _write_dataset_scores(predictions, reports, family.name, output)
    )


def score_files(
    spark: SparkSession,
    model_path: str,
    inputs: Sequence[str] | Uploads,
    planes_path: str,
    output: str,
    strict: bool = False,
    floor: float | None = DEFAULT_FLOOR,
    quoted: bool = False,
) -> DataFrame:
    """Validate and score a batch of CSV files, and return each file's status and metrics.

    Overwrites the predictions and metrics under ``output`` for each valid file. Output directory names
    combine the file's base name and id to avoid collisions. Invalid files are reported and skipped,
    unless ``strict`` is set, which raises an error before any output is written. With ``quoted``,
    column names and fields may be enclosed in double quotes.
    """
    uploads = inputs if isinstance(inputs, Uploads) else read_uploads(spark, inputs)
    return score_uploads(
        spark, model_path, uploads, planes_path, output, strict, floor, Dialect(quoted)
    ).metrics


def score_uploads(
    spark: SparkSession,
    model_path: str,
    uploads: Uploads,
    planes_path: str,
    output: str,
    strict: bool = False,
    floor: float | None = DEFAULT_FLOOR,
    dialect: Dialect = PLAIN_DIALECT,
) -> Scores:
    """Score like ``score_files``, also returning predictions with their file and line ids. Lines are read once."""
    model = DelayModel.load(spark, model_path)
    records = snapshot(
        parse_typed_rows(
            uploads.files, spread(uploads.lines), REQUIRED_COLUMNS, dialect
        )
    )
    file_statuses = snapshot(
        compute_file_statuses(uploads.files, records, dialect=dialect)
    )
    if strict:
        require_valid(file_statuses)

    # A missing required column is null in every row of that file, so none of its rows are scorable.
    scored = predict_scorable(
        filter_evaluable(records), read_planes(spark, planes_path), model, floor
    )
    predictions = snapshot(
        scored.select("file_id", "line_id", "plane_id", "depdelay", LABEL, "prediction")
    )

    dir_name = folder_name(
        concat_ws("-", substring_index("file_path", "/", -1), "file_id")
    )
    valid_files = file_statuses.filter(col("status") == "ok")
    inputs = valid_files.select(
        "file_id", "n_rows", col("file_path").alias("dataset"), dir_name.alias("input")
    )
    metrics = _store(predictions, inputs, "file_id", model.family, output)
    summary = join_lookup(
        file_statuses.drop("n_rows"), metrics, "file_id", "left"
    ).fillna(0, ["n_rows", "n_scored"])
    return Scores(
        predictions,
        summary.select(
            "file_id", "file_path", "status", "n_rows", "n_scored", *ERROR_METRICS
        ),
    )


def predict_takeoffs(
    spark: SparkSession,
    model_path: str,
    reports_path: str,
    planes_path: str,
    output: str,
    floor: float | None = DEFAULT_FLOOR,
) -> DataFrame:
    """Predict arrival delays for airborne flights, write the predictions under ``output`` and return them.

    No label column is required. Reports that cannot be scored are kept with ``scorable`` set to false.
    """
    model = DelayModel.load(spark, model_path)
    takeoffs = deduplicate_takeoffs(read_reports(spark, reports_path))
    predictions = predict_all(
        takeoffs, read_planes(spark, planes_path), model, floor
    ).select(
        "report_id",
        "plane_id",
        "flight_id",
        col("depdelay").cast("int"),
        "scorable",
        "prediction",
    )
    path = files.join_path(output, "takeoff_predictions")
    predictions.write.parquet(path, mode="overwrite")
    return spark.read.schema(predictions.schema).parquet(path)


def _write_dataset_scores(
    predictions: DataFrame, reports: DataFrame, family: str, output: str
) -> DataFrame:
    inputs = reports.groupBy("dataset").agg(
        count("*").alias("n_rows"), folder_name(col("dataset")).alias("input")
    )
    metrics = _store(predictions, inputs, "dataset", family, output)
    return metrics.select("dataset", "model", "n_rows", "n_scored", *ERROR_METRICS)


def _store(
    predictions: DataFrame, inputs: DataFrame, key: str, family: str, output: str
) -> DataFrame:
    """Write predictions and per-input error metrics, and return the metrics. ``inputs`` has one row per ``key``."""
    metrics_by_key = predictions.groupBy(key).agg(
        *error_metrics(col("prediction"), col(LABEL))
    )
    input_metrics = inputs.join(metrics_by_key, key, "left").fillna(0, ["n_scored"])
    metrics = snapshot(input_metrics.withColumn("model", lit(family)))
    write_scores(
        join_lookup(predictions, metrics.select(key, "input"), key), metrics, output
    )
    return metrics
