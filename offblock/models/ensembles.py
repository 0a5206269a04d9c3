"""Convert trees to an MLlib ensemble. MLlib can only import trees by loading a saved model."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from offblock.plans.workspace import create_scratch_folder
from offblock.sources import files
from offblock.sources.tables import create_small_table

NODE_SCHEMA = (
    "treeID int, id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
    "gain double, leftChild int, rightChild int, featureIndex int, leftCategoriesOrThreshold array<double>, "
    "numCategories int"
)


def build_ensemble_model(
    spark: SparkSession,
    model_class: type[Model],
    estimator: Estimator,
    node_columns: Sequence[Sequence],
    weights: Sequence[float],
    n_features: int,
) -> Model:
    """Build the estimator's model from node columns matching ``NODE_SCHEMA`` and one weight per tree."""

    def build_metadata(model_type: type) -> str:
        params = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        metadata = {
            "class": f"org.apache.spark.ml.regression.{model_type.__name__}",
            "uid": estimator.uid,
            "timestamp": 0,
        }
        metadata |= {
            "sparkVersion": spark.version,
            "numFeatures": n_features,
            "numTrees": len(weights),
        }
        supported_params = {
            name: value for name, value in params.items() if hasattr(model_type, name)
        }
        return json.dumps(
            metadata | {"paramMap": supported_params, "defaultParamMap": {}}
        )

    schema = StructType.fromDDL(NODE_SCHEMA)
    nodes_df = spark.createDataFrame(
        pa.table(dict(zip(schema.names, node_columns))), schema
    )
    node_data = struct(
        *nodes_df.columns[1:-3], struct(*nodes_df.columns[-3:]).alias("split")
    ).alias("nodeData")
    tree_metadata = build_metadata(DecisionTreeRegressionModel)
    trees_df = create_small_table(
        spark,
        [(i, tree_metadata, w) for i, w in enumerate(weights)],
        "_1 int, _2 string, _3 double",
    )

    folder = create_scratch_folder(spark)
    nodes_df.select("treeID", node_data).coalesce(1).write.parquet(
        files.join_path(folder, "data")
    )
    trees_df.coalesce(1).write.parquet(files.join_path(folder, "treesMetadata"))
    create_small_table(
        spark, [[build_metadata(model_class)]], "value string"
    ).write.text(files.join_path(folder, "metadata"))
    return model_class.load(folder)
