"""Features computed by the legacy scoring job, kept to reproduce or audit its predictions.

They have training-serving skew: the departure times use different formulas, scaling is refitted
on each dataset, the elapsed time is unscaled and three features are in different vector positions.
New models should use ``offblock.models.features``.
"""

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from offblock.errors import MissingOutputError
from offblock.functions.clock import legacy_minutes
from offblock.models.families import FAMILIES, Family
from offblock.operators.cleaning import all_not_null
from offblock.operators.dictionaries import encode
from offblock.operators.planes import with_planes
from offblock.operators.scaling import scale_within_groups
from offblock.schema import CATEGORY_INPUTS
from offblock.sources import files

# Columns of the legacy feature vector, in order.
LEGACY_FEATURES = (
    "month",
    "dayofmonth",
    "dayofweek",
    "origin_index",
    "plane_age",
    "planemodel_index",
    "dep_scoring_scaled",
    "crs_dep_scoring_scaled",
    "crsarrtime",
    "uniquecarrier_index",
    "crselapsedtime",
    "depdelay",
    "distance_scaled",
    "taxiout",
)


def build_legacy_features(
    df: DataFrame,
    planes_df: DataFrame,
    dictionaries_df: DataFrame,
    group_col: str = "dataset",
) -> DataFrame:
    """Add the ``LEGACY_FEATURES``, scaled per ``group_col`` value, and drop rows where any of them is null.

    Rows that are only missing a numeric feature still contribute to the scaling statistics.
    """
    with_times_df = df.filter(all_not_null(["deptime", "crsdeptime"])).withColumns(
        {
            "dep_scoring": legacy_minutes(col("deptime"), "scoring"),
            "crs_dep_scoring": legacy_minutes(col("crsdeptime"), "scoring_scheduled"),
        }
    )
    encoded_df = encode(
        with_planes(with_times_df, planes_df),
        dictionaries_df,
        CATEGORY_INPUTS,
        how="inner",
    )
    scaled_df = scale_within_groups(
        encoded_df, group_col, ["dep_scoring", "crs_dep_scoring", "distance"]
    )
    return scaled_df.filter(all_not_null(LEGACY_FEATURES))


def load_mllib_regressor(spark: SparkSession, folder: str) -> tuple[Family, Model]:
    """Load a saved MLlib regressor, inferring the model family from its metadata rather than the folder name."""
    metadata_path = files.join_path(folder, "metadata")
    part_files = [
        files.join_path(metadata_path, name)
        for name in files.list_names(spark, metadata_path)
        if name.startswith("part-")
    ]
    class_names = [
        (files.read_json(spark, path) or {}).get("class", "").rpartition(".")[2]
        for path in part_files
    ]
    family = next(
        (family for family in FAMILIES if family.model_class.__name__ in class_names),
        None,
    )
    if family is None or not files.exists(spark, files.join_path(folder, "data")):
        raise MissingOutputError(
            f"there is no saved linear, tree, boosted or forest regressor at {folder}"
        )
    return family, family.model_class.load(folder)


def predict_with_legacy_features(regressor: Model, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column using ``LEGACY_FEATURES`` in order, regardless of the model's training features."""
    assembled_df = df.withColumn(
        regressor.getFeaturesCol(), array_to_vector(array(*LEGACY_FEATURES))
    )
    return regressor.transform(assembled_df).withColumnRenamed(
        regressor.getPredictionCol(), "prediction"
    )
