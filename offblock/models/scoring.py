"""Build features and predictions for new flight records using saved training artifacts.

Scoring does no fitting or imputation, so each prediction is independent of other
records. All functions also accept streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from offblock.functions.predictions import floored
from offblock.models.delay_model import DelayModel
from offblock.models.features import FEATURES, FeatureEncoder, has_all_features
from offblock.operators.cleaning import all_not_null, in_model_range
from offblock.operators.planes import with_planes
from offblock.schema import LABEL, NUMERIC_INPUTS

# Clip at zero so published predictions never indicate an early arrival.
DEFAULT_FLOOR = 0.0


def filter_evaluable(records: DataFrame) -> DataFrame:
    """Return records whose label is within the training range and can be used for evaluation."""
    return records.filter(in_model_range()).withColumn(LABEL, col(LABEL).cast("double"))


def build_scoring_features(
    records: DataFrame, planes: DataFrame, encoder: FeatureEncoder
) -> DataFrame:
    """Join records to aircraft and build the feature columns and vector, dropping rows with missing features."""
    complete_df = with_planes(records, planes).filter(all_not_null(NUMERIC_INPUTS))
    return encoder.assemble(encoder.transform(complete_df, unseen="skip"))


def predict_scorable(
    records: DataFrame,
    planes: DataFrame,
    model: DelayModel,
    floor: float | None = DEFAULT_FLOOR,
) -> DataFrame:
    """Add a ``prediction`` of at least ``floor`` to the rows from ``build_scoring_features``. No label is needed."""
    predictions_df = model.predict(
        build_scoring_features(records, planes, model.encoder)
    )
    return predictions_df.withColumn("prediction", floored(col("prediction"), floor))


def predict_all(
    records: DataFrame,
    planes: DataFrame,
    model: DelayModel,
    floor: float | None = DEFAULT_FLOOR,
) -> DataFrame:
    """Like ``predict_scorable``, but keep unscorable records with ``scorable`` false and a null prediction."""
    encoded_df = model.encoder.transform(
        with_planes(records, planes, "left")
    ).withColumn("scorable", has_all_features())

    # Vectors cannot hold nulls. Use placeholder zeros to score all rows in one scan, then mask the unscorable rows.
    predictions_df = model.predict(
        encoded_df.select(struct("*").alias("row"), *FEATURES).fillna(0, list(FEATURES))
    )
    prediction = when(col("row.scorable"), floored(col("prediction"), floor))
    return predictions_df.select("row.*", prediction.alias("prediction"))
