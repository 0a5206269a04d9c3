"""The 14 model features, computed the same way in training and in scoring."""

from dataclasses import dataclass
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    grouping,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from offblock.functions.aggregates import stddev_or_zero
from offblock.operators.cleaning import all_not_null
from offblock.operators.derived import with_clock_minutes
from offblock.operators.dictionaries import index_by_frequency, encode, index_column
from offblock.operators.scaling import scale_value, scaled_column
from offblock.plans.workspace import snapshot
from offblock.schema import CATEGORY_INPUTS, NUMERIC_INPUTS
from offblock.sources import files
from offblock.sources.dictionary_files import read_dictionaries, write_dictionaries

# Feature columns, in vector order.
FEATURES = (
    "month",
    "dayofmonth",
    "dayofweek",
    "origin_index",
    "dep_minutes_scaled",
    "plane_age",
    "planemodel_index",
    "crs_dep_minutes_scaled",
    "crsarrtime",
    "uniquecarrier_index",
    "crselapsedtime_scaled",
    "depdelay",
    "distance_scaled",
    "taxiout",
)
VECTOR_COL = "features"
SCALED_INPUTS = ("dep_minutes", "crs_dep_minutes", "crselapsedtime", "distance")

UnseenPolicy = Literal["null", "skip", "keep", "error"]


def fill_missing_with_zero(rows: DataFrame) -> DataFrame:
    """Impute missing numeric inputs with 0. Used in training, never in scoring, and never applied to the label."""
    return rows.fillna(0, list(NUMERIC_INPUTS))


def has_all_features() -> Column:
    return all_not_null(FEATURES)


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted feature encoding state: three category dictionaries and four standard deviations.

    ``sizes`` holds the number of labels in each dictionary.
    """

    dictionaries: DataFrame
    sizes: dict[str, int]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, rows: DataFrame) -> "FeatureEncoder":
        """Fit the encoder in a single scan of flights already joined to their aircraft."""
        return cls.fit_and_count(rows)[0]

    @classmethod
    def fit_and_count(cls, rows: DataFrame) -> tuple["FeatureEncoder", int]:
        """Return the fitted encoder and the row count, both computed in the same scan."""
        category = coalesce(
            *(when(grouping(name) == 0, name) for name in CATEGORY_INPUTS)
        )
        group_stats_df = snapshot(
            with_clock_minutes(rows)
            .groupingSets([[], *([name] for name in CATEGORY_INPUTS)], *CATEGORY_INPUTS)
            .agg(
                category.alias("category"),
                count("*").alias("n_rows"),
                *(stddev_or_zero(col(name)).alias(name) for name in SCALED_INPUTS),
            )
            .select(
                "category",
                coalesce(*CATEGORY_INPUTS).alias("label"),
                "n_rows",
                *SCALED_INPUTS,
            )
        )
        is_grand_total = isnull("category")
        stats = group_stats_df.agg(
            *(
                count_if((col("category") == name) & isnotnull("label")).alias(name)
                for name in CATEGORY_INPUTS
            ),
            *(
                F.max(when(is_grand_total, col(name))).alias(name)
                for name in SCALED_INPUTS
            ),
            F.max(when(is_grand_total, col("n_rows"))).alias("n_rows"),
        ).first()
        encoder = cls(
            dictionaries=index_by_frequency(group_stats_df.filter(isnotnull("label"))),
            sizes={name: stats[name] for name in CATEGORY_INPUTS},
            deviations={name: stats[name] or 0.0 for name in SCALED_INPUTS},
        )
        return encoder, stats.n_rows or 0

    def transform(self, rows: DataFrame, unseen: UnseenPolicy = "null") -> DataFrame:
        """Add the ``FEATURES`` to flights already joined to their aircraft. Supports streaming DataFrames.

        ``unseen`` controls how null or unknown category labels are handled: ``null`` leaves the index null,
        ``skip`` drops the row, ``keep`` assigns the next unused index, and ``error`` fails the job.
        """
        encoded_df = encode(
            rows,
            self.dictionaries,
            CATEGORY_INPUTS,
            "inner" if unseen == "skip" else "left",
        )
        features = {
            index_column(name): self._index(name, unseen) for name in CATEGORY_INPUTS
        }
        features |= {
            scaled_column(name): scale_value(col(name), lit(self.deviations[name]))
            for name in SCALED_INPUTS
        }
        features |= {name: col(name).cast("double") for name in ("depdelay", "taxiout")}
        return with_clock_minutes(encoded_df).withColumns(features)

    def assemble(self, rows: DataFrame) -> DataFrame:
        """Assemble the ``FEATURES``, which must be non-null, into a vector with category indices marked as nominal."""
        n_levels = {index_column(name): self.n_levels(name) for name in CATEGORY_INPUTS}
        attrs = [{"idx": index, "name": name} for index, name in enumerate(FEATURES)]
        attrs_by_type = {
            "numeric": [attr for attr in attrs if attr["name"] not in n_levels],
            "nominal": [
                attr | {"num_vals": n_levels[attr["name"]]}
                for attr in attrs
                if attr["name"] in n_levels
            ],
        }
        metadata = {"ml_attr": {"attrs": attrs_by_type, "num_attrs": len(FEATURES)}}
        return rows.select(
            "*", array_to_vector(array(*FEATURES)).alias(VECTOR_COL, metadata=metadata)
        )

    def n_levels(self, category: str) -> int:
        """Return a categorical feature's cardinality: one level per known label, plus one for all unseen labels."""
        return self.sizes[category] + 1

    def save(self, folder: str) -> None:
        with files.publishing(self.dictionaries.sparkSession, folder) as manifest:
            write_dictionaries(
                self.dictionaries, files.join_path(folder, "dictionaries")
            )
            manifest.update(sizes=self.sizes, deviations=self.deviations)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureEncoder":
        manifest = files.read_manifest(spark, folder, "feature encoder")
        return cls(
            read_dictionaries(spark, files.join_path(folder, "dictionaries")),
            **manifest,
        )

    def _index(self, category: str, unseen: UnseenPolicy) -> Column:
        index = col(index_column(category)).cast("double")
        if unseen == "keep":
            return coalesce(index, lit(float(self.sizes[category])))
        if unseen == "error":
            return coalesce(
                index, raise_error(format_string(f"unseen {category}: %s", category))
            )
        if unseen in ("null", "skip"):
            return index
        raise ValueError(
            f"unseen must be 'null', 'skip', 'keep' or 'error', not {unseen!r}"
        )
