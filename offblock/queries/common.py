"""Shared query helpers."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from offblock.errors import NoTrainingRowsError
from offblock.models.families import GRADIENT_BOOSTING
from offblock.models.fitting import fit_model
from offblock.models.training_table import TrainingTable
from offblock.plans.workspace import create_scratch_folder
from offblock.sources import files
from offblock.sources.tables import read_tables, create_small_table

Query = Callable[..., DataFrame]


def resolve_output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output``, or under a new scratch folder if ``output`` is not set."""
    return files.join_path(output or create_scratch_folder(spark), name)


def load_training_table(
    spark: SparkSession, data_dir: str, fit_on_train_split: bool = False
) -> TrainingTable:
    return TrainingTable.build(
        *read_tables(spark, data_dir, "flights", "planes"), fit_on_train_split
    )


def train_and_save_scoring_model(
    spark: SparkSession, data_dir: str, output: str | None
) -> str:
    """Train a gradient-boosted tree model on all historical data, save it and return its path."""
    model_path = resolve_output_path(spark, output, "model")
    fit_model(load_training_table(spark, data_dir), GRADIENT_BOOSTING).save(model_path)
    return model_path


def empty_without_training_rows(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame with the DDL ``schema`` when there are no training rows."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return query(spark, *args, **kwargs)
            except NoTrainingRowsError:
                return create_small_table(spark, [], schema)

        return wrapper

    return decorator
