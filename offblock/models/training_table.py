"""Encoded training data and the feature encoder that produced it."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from offblock.models.features import (
    FEATURES,
    VECTOR_COL,
    FeatureEncoder,
    fill_missing_with_zero,
)
from offblock.operators.cleaning import all_not_null
from offblock.operators.planes import build_model_rows
from offblock.operators.splitting import is_test, is_train, with_split
from offblock.plans.workspace import snapshot
from offblock.schema import LABEL, NUMERIC_INPUTS
from offblock.sources import files

ROW_KEY = ("flight_id", "plane_id")


@dataclass(frozen=True)
class TrainingTable:
    """Training data and its encoder. ``rows`` has the ``ROW_KEY``, ``FEATURES`` and label columns, all non-null.

    ``expected_rows`` is the row count, if known in advance. It is a performance hint and does not affect results.
    """

    rows: DataFrame
    encoder: FeatureEncoder
    is_stored: bool = False
    expected_rows: int | None = None

    @classmethod
    def build(
        cls,
        flights: DataFrame,
        planes: DataFrame,
        fit_on_train_split: bool = False,
        fill_missing: bool = True,
    ) -> "TrainingTable":
        """Clean, join and encode the flights without shuffling the flight rows.

        If ``fit_on_train_split`` is true, the dictionaries and standard deviations exclude the test split,
        and a category label seen only there gets the next unused index. If ``fill_missing`` is false,
        flights with a null numeric input are dropped, as in scoring, instead of being zero-filled.
        """
        df = build_model_rows(flights, planes)
        df = (
            fill_missing_with_zero(df)
            if fill_missing
            else df.filter(all_not_null(NUMERIC_INPUTS))
        )
        fit_df = with_split(df).filter(is_train()) if fit_on_train_split else df
        encoder, n_rows = FeatureEncoder.fit_and_count(fit_df)
        encoded_df = encoder.transform(df, unseen="keep").select(
            *ROW_KEY, *FEATURES, col(LABEL).cast("double")
        )
        return cls(
            encoded_df, encoder, expected_rows=None if fit_on_train_split else n_rows
        )

    def stored(self) -> "TrainingTable":
        """Return the table with its narrow rows materialized, so later passes do not rescan the flights."""
        return (
            self
            if self.is_stored
            else replace(self, rows=snapshot(self.rows), is_stored=True)
        )

    def split(self) -> tuple["TrainingTable", "TrainingTable"]:
        """Return an 80/20 train/test split."""
        return self._subset(is_train()), self._subset(is_test())

    def save(self, folder: str) -> None:
        """Replace the encoder and the Parquet table, including its feature vector, in ``folder``.

        If the write fails, the previous version remains loadable.
        """
        with files.new_edition(self.rows.sparkSession, folder) as (
            version_dir,
            manifest,
        ):
            self.encoder.save(files.join_path(version_dir, "encoder"))
            self.encoder.assemble(self.rows).write.parquet(
                files.join_path(version_dir, "rows"), mode="overwrite"
            )
            manifest["features"] = FEATURES

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrainingTable":
        version_dir, _ = files.require_latest_version(spark, folder, "training table")
        df = spark.read.parquet(files.join_path(version_dir, "rows")).drop(VECTOR_COL)
        return cls(
            df,
            FeatureEncoder.load(spark, files.join_path(version_dir, "encoder")),
            is_stored=True,
        )

    def _subset(self, condition: Column) -> "TrainingTable":
        return replace(
            self,
            rows=with_split(self.rows).filter(condition).select(*self.rows.columns),
            expected_rows=None,
        )
