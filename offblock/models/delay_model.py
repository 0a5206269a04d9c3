"""A fitted regressor and its feature encoder, saved and loaded together to keep them in sync."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offblock.models.families import FAMILIES_BY_NAME, Params
from offblock.models.features import VECTOR_COL, FeatureEncoder
from offblock.plans.concurrency import map_concurrently
from offblock.plans.workspace import snapshot
from offblock.sources import files


@dataclass(frozen=True)
class DelayModel:
    """A fitted arrival delay model.

    ``regressors`` holds a single MLlib model, or one per tree group for a forest trained in groups.
    ``n_rows`` and ``mean_label`` describe the training data.
    """

    family: str
    params: Params
    encoder: FeatureEncoder
    regressors: Sequence[Model]
    n_rows: int
    mean_label: float

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted arrival delay in minutes. Requires all feature columns or the assembled vector."""
        df = df if VECTOR_COL in df.columns else self.encoder.assemble(df)
        if len(self.regressors) == 1:
            return (
                self.regressors[0]
                .transform(df)
                .withColumnRenamed("prediction", output_col)
            )

        df = df.withColumn("tree_total", lit(0.0))
        for regressor in self.regressors:
            total = col("tree_total") + col("prediction") * regressor.getNumTrees
            df = (
                regressor.transform(df)
                .withColumn("tree_total", total)
                .drop("prediction")
            )
        return df.withColumn(
            output_col, col("tree_total") / self.params["n_trees"]
        ).drop("tree_total")

    def save(self, folder: str) -> None:
        """Overwrite the model in ``folder``, regardless of family. On failure, the previous model stays loadable."""
        spark = self.encoder.dictionaries.sparkSession
        with files.new_edition(spark, folder) as (version_folder, manifest):
            writers = [
                partial(self.encoder.save, files.join_path(version_folder, "encoder"))
            ]
            for index, regressor in enumerate(self.regressors):
                writers.append(
                    partial(
                        regressor.write().overwrite().save,
                        _regressor_path(version_folder, index),
                    )
                )
            map_concurrently(spark, lambda write: write(), writers)
            manifest.update(
                family=self.family,
                params=self.params,
                n_regressors=len(self.regressors),
            )
            manifest.update(n_rows=self.n_rows, mean_label=self.mean_label)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DelayModel":
        """Load the latest model in ``folder``. Raises ``MissingOutputError`` if no complete model exists.

        The dictionaries are snapshotted so that saving a new model does not affect a running scoring job.
        """
        version_folder, manifest = files.require_latest_version(spark, folder, "model")

        def load_encoder_snapshot() -> FeatureEncoder:
            encoder = FeatureEncoder.load(
                spark, files.join_path(version_folder, "encoder")
            )
            return replace(encoder, dictionaries=snapshot(encoder.dictionaries))

        load = FAMILIES_BY_NAME[manifest["family"]].model_class.load
        readers = [
            partial(load, _regressor_path(version_folder, index))
            for index in range(manifest["n_regressors"])
        ]
        encoder, *regressors = map_concurrently(
            spark, lambda read: read(), [load_encoder_snapshot, *readers]
        )
        training_stats = manifest["n_rows"], manifest["mean_label"]
        return cls(
            manifest["family"], manifest["params"], encoder, regressors, *training_stats
        )


def _regressor_path(folder: str, index: int) -> str:
    return files.join_path(folder, f"regressor-{index}")
