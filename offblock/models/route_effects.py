"""A linear delay model without aircraft features, for years with no aircraft data."""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    inline,
    isnotnull,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from offblock.errors import NoTrainingRowsError
from offblock.functions.aggregates import has_variance
from offblock.models.families import LINEAR
from offblock.models.features import VECTOR_COL
from offblock.operators.cleaning import filter_for_analysis
from offblock.operators.dictionaries import join_dictionary
from offblock.operators.indicators import IndicatorEncoder
from offblock.plans.lookups import join_lookup
from offblock.plans.workspace import snapshot
from offblock.schema import LABEL
from offblock.sources import files
from offblock.sources.tables import create_small_table

EFFECT_CATEGORIES = ("uniquecarrier", "origin", "dest")


def select_training_rows(flights: DataFrame) -> DataFrame:
    """Return flights that pass the analysis filters and have a non-null departure delay."""
    return (
        filter_for_analysis(flights)
        .filter(isnotnull("depdelay"))
        .withColumn(LABEL, col(LABEL).cast("double"))
    )


@dataclass(frozen=True)
class RouteEffectsModel:
    """A linear model with an intercept, a departure delay slope, and carrier, origin and destination effects.

    ``effects`` holds the one-hot encoding and its coefficients: ``category``, ``label``,
    ``label_index`` and the ``effect`` in minutes. Null and unseen labels contribute zero.
    """

    intercept: float
    slope: float
    effects: DataFrame

    @classmethod
    def fit(cls, rows: DataFrame) -> "RouteEffectsModel":
        """Fit a ridge regression on the departure delay and sparse one-hot features, scanning ``rows`` once."""
        points_df = snapshot(_compress_to_weighted_points(rows))
        if points_df.isEmpty():
            raise NoTrainingRowsError("no flight with both delays is left to train on")
        encoder = IndicatorEncoder.fit(points_df, EFFECT_CATEGORIES)
        estimator = LINEAR.estimator(LINEAR.tuned).setWeightCol("weight")
        regressor = estimator.fit(
            encoder.transform(points_df, VECTOR_COL, leading=["depdelay"])
        )

        slope, *effects = regressor.coefficients.toArray().tolist()
        slots = [
            (category, index)
            for category, size in encoder.sizes.items()
            for index in range(size)
        ]
        coefficient_rows = [
            (*slot, effect) for slot, effect in zip(slots, effects, strict=True)
        ]
        coefficients_df = create_small_table(
            rows.sparkSession,
            coefficient_rows,
            "category string, label_index int, effect double",
        )
        effects_df = join_lookup(
            encoder.dictionaries.drop("n_rows"),
            coefficients_df,
            ["category", "label_index"],
        )
        return cls(regressor.intercept, slope, snapshot(effects_df))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to flights that have a departure delay."""
        predictions_df = rows.withColumn(
            "prediction", col("depdelay") * self.slope + self.intercept
        )
        adjusted_prediction = col("prediction") + zeroifnull("effect")
        for category in EFFECT_CATEGORIES:
            joined_df = join_dictionary(
                predictions_df, self.effects, category, col("effect")
            )
            predictions_df = joined_df.withColumn(
                "prediction", adjusted_prediction
            ).drop("effect")
        return predictions_df

    def save(self, folder: str) -> None:
        with files.new_edition(self.effects.sparkSession, folder) as (
            version_dir,
            manifest,
        ):
            self.effects.write.parquet(
                files.join_path(version_dir, "effects"), mode="overwrite"
            )
            manifest.update(intercept=self.intercept, slope=self.slope)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RouteEffectsModel":
        version_dir, manifest = files.require_latest_version(spark, folder, "model")
        return cls(
            manifest["intercept"],
            manifest["slope"],
            spark.read.parquet(files.join_path(version_dir, "effects")),
        )


def _compress_to_weighted_points(rows: DataFrame) -> DataFrame:
    """Compress the flights for each carrier and route into four weighted points.

    The points preserve the count, means, variances and covariance of the two delays. These are sufficient
    statistics for least squares, so the result matches a fit on the original flights.
    """
    x, y = col("depdelay"), col(LABEL)
    group_stats_df = rows.groupBy(*EFFECT_CATEGORIES).agg(
        count("*").alias("n"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        when(has_variance(x), stddev_pop(x)).otherwise(0.0).alias("spread_x"),
        when(has_variance(y), var_pop(y)).otherwise(0.0).alias("variance_y"),
        covar_pop(x, y).alias("covariance"),
    )
    explained_stddev = coalesce(try_divide("covariance", "spread_x"), lit(0.0))
    residual_stddev = sqrt(
        greatest(col("variance_y") - explained_stddev * explained_stddev, lit(0.0))
    )
    sign_pairs = array(
        *(
            struct(lit(a).alias("a"), lit(b).alias("b"))
            for a, b in product((-1, 1), repeat=2)
        )
    )
    return group_stats_df.select("*", inline(sign_pairs)).select(
        *EFFECT_CATEGORIES,
        (col("n") / 4).alias("weight"),
        (col("mean_x") + col("a") * col("spread_x")).alias("depdelay"),
        (
            col("mean_y") + col("a") * explained_stddev + col("b") * residual_stddev
        ).alias(LABEL),
    )
