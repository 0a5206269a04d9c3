"""Feature engineering queries: derived columns, encodings, and training and scoring tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offblock.functions import clock
from offblock.jobs.prepare import prepare
from offblock.models.drift import compute_input_drift
from offblock.models.features import FEATURES, VECTOR_COL, FeatureEncoder
from offblock.models.legacy import LEGACY_FEATURES, build_legacy_features
from offblock.models.relevance import compute_input_correlations
from offblock.models.scoring import filter_evaluable, build_scoring_features
from offblock.models.training_table import ROW_KEY
from offblock.operators import derived, dictionaries
from offblock.operators.cleaning import Route, all_not_null
from offblock.operators.indicators import IndicatorEncoder
from offblock.operators.planes import build_model_rows, with_planes
from offblock.operators.scaling import scale_within_groups, scaled_column
from offblock.operators.splitting import with_split
from offblock.plans.lookups import join_lookup
from offblock.queries.common import resolve_output_path, load_training_table
from offblock.schema import CATEGORY_INPUTS, LABEL
from offblock.sources.dictionary_files import (
    read_dictionaries,
    read_dictionary_files,
    write_dictionaries,
)
from offblock.sources.tables import read_table, read_tables, table_path

# Distance cannot be imputed for this route: it is null on every flight and there is no reverse route.
UNREPAIRABLE_ROUTES = (("QHB", "ZZM"),)

_CLOCK_PREFIXES = {"dep": "deptime", "crs_dep": "crsdeptime", "crs_arr": "crsarrtime"}


def normalize_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each flight's three HHMM time columns to text, seconds since midnight and timestamps."""
    converters = {
        "text": clock.as_text,
        "seconds": clock.seconds_since_midnight,
        "at": clock.as_timestamp,
    }
    return read_table(spark, data_dir, "flights").select(
        "flight_id",
        *(
            convert(col(name)).alias(f"{prefix}_{suffix}")
            for suffix, convert in converters.items()
            for prefix, name in _CLOCK_PREFIXES.items()
        ),
    )


def minutes_since_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and scheduled departure times as minutes since midnight, alongside the legacy model inputs."""
    actual = col("deptime")
    scheduled = col("crsdeptime")
    return derived.with_clock_minutes(read_table(spark, data_dir, "flights")).select(
        "flight_id",
        "dep_minutes",
        "crs_dep_minutes",
        clock.legacy_minutes(actual, "training").alias("dep_training"),
        clock.legacy_minutes(scheduled, "training").alias("crs_dep_training"),
        clock.legacy_minutes(actual, "scoring").alias("dep_scoring"),
        clock.legacy_minutes(scheduled, "scoring_scheduled").alias("crs_dep_scoring"),
    )


def schedule_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive departure delay and duration, both raw and adjusted for midnight rollover, plus speed and haul."""
    return derived.with_durations(read_table(spark, data_dir, "flights")).select(
        "flight_id",
        "raw_departure_delay",
        "departure_delay",
        "raw_duration",
        "flight_duration",
        "flight_speed",
        "haul",
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each flight's date, holiday and weekend flags, season and time-of-day bucket."""
    return (
        derived.with_holidays(*read_tables(spark, data_dir, "flights", "holidays"))
        .transform(derived.with_weekend_and_season)
        .transform(derived.with_day_part)
        .select(
            "flight_id", "flight_date", "is_holiday", "is_weekend", "season", "day_part"
        )
    )


def flights_with_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft model, engine type and age for each flight with a valid registry entry."""
    joined_df = with_planes(*read_tables(spark, data_dir, "flights", "planes"))
    return joined_df.select(
        *ROW_KEY,
        "tailnum",
        "planemodel",
        "planeenginetype",
        "year",
        "plane_year",
        "plane_age",
    )


def prepare_analysis_table(
    spark: SparkSession,
    data_dir: str,
    excluded_routes: Iterable[Route] = UNREPAIRABLE_ROUTES,
) -> DataFrame:
    """Build the analysis table: valid flights with formatted times, downcast types and 13 derived columns."""
    return derived.build_analysis_table(
        read_table(spark, data_dir, "flights"), excluded_routes
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each flight's carrier, airports, season and route, assigning codes in alphabetical order."""
    encoded_df = derived.with_category_codes(read_table(spark, data_dir, "flights"))
    return encoded_df.select(
        "flight_id",
        "route",
        *(f"{category}_code" for category in derived.CODED_CATEGORIES),
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, with_vectors: bool = False
) -> DataFrame:
    """Return the one-hot vector indexes of each flight's carrier, origin and destination.

    ``with_vectors`` adds the sparse MLlib vector as ``indicators`` for use in training.
    """
    flights_df = read_table(spark, data_dir, "flights")
    encoder = IndicatorEncoder.fit(flights_df, ["uniquecarrier", "origin", "dest"])
    return encoder.with_slots(
        encoder.transform(flights_df) if with_vectors else flights_df
    ).select(
        "flight_id",
        lit(encoder.vector_size).alias("vector_size"),
        *(f"{category}_slot" for category in encoder.sizes),
        *(["indicators"] if with_vectors else []),
    )


def scale_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the reports' distance and departure minutes independently within each dataset."""
    columns = ["distance", "dep_minutes", "crs_dep_minutes"]
    reports_df = read_table(spark, data_dir, "flight_reports").filter(
        all_not_null(["distance", "deptime", "crsdeptime"])
    )
    scaled_df = scale_within_groups(
        derived.with_clock_minutes(reports_df), "dataset", columns
    )
    return scaled_df.select("dataset", "report_id", *map(scaled_column, columns))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign flights to a deterministic 80/20 train/test split, and training flights to cross-validation folds."""
    return with_split(read_table(spark, data_dir, "flights").select("flight_id"))


def build_category_dictionaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the model's frequency-ordered category dictionaries, then read them back and join the label counts."""
    model_df = build_model_rows(*read_tables(spark, data_dir, "flights", "planes"))
    counts_df = dictionaries.count_labels(model_df, CATEGORY_INPUTS)
    output_dir = resolve_output_path(spark, output, "dictionaries")
    write_dictionaries(dictionaries.index_by_frequency(counts_df), output_dir)
    return join_lookup(
        read_dictionaries(spark, output_dir), counts_df, ["category", "label"]
    )


def encode_with_dictionaries(
    spark: SparkSession,
    data_dir: str,
    dictionary_files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Encode reports with an existing model's dictionaries and return their labels and indexes.

    Reports that cannot be encoded are dropped. Dictionaries are read from ``data_dir`` unless
    ``dictionary_files`` provides a ``label,index`` CSV file for each category.
    """
    reports_df, planes_df = read_tables(spark, data_dir, "flight_reports", "planes")
    if dictionary_files is None:
        label_maps_df = read_table(spark, data_dir, "label_maps")
    else:
        label_maps_df = read_dictionary_files(spark, dictionary_files)
    categories = ("uniquecarrier", "planemodel", "origin")
    encoded_df = dictionaries.encode(
        with_planes(reports_df, planes_df), label_maps_df, categories, how="inner"
    )
    output_columns = (
        name
        for category in categories
        for name in (category, dictionaries.index_column(category))
    )
    return encoded_df.select("report_id", "plane_id", *output_columns)


def prepare_training_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training table with its dictionaries and standard deviations, and return the stored rows."""
    source_paths = table_path(data_dir, "flights"), table_path(data_dir, "planes")
    return prepare(
        spark, *source_paths, resolve_output_path(spark, output, "training_table")
    ).rows


def fit_features_on_train_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the encoder on the training split only, save it, and return the features of both splits."""
    training_table = load_training_table(spark, data_dir, fit_on_train_split=True)
    training_table.encoder.save(resolve_output_path(spark, output, "encoder"))
    return with_split(training_table.rows).select(*ROW_KEY, "split", *FEATURES, LABEL)


def prepare_scoring_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    with_vectors: bool = False,
) -> DataFrame:
    """Build features for labelled reports using the dictionaries and standard deviations saved during training.

    ``with_vectors`` adds the MLlib vector ``features``, with the same feature order as in training.
    """
    encoder_dir = resolve_output_path(spark, output, "encoder")
    load_training_table(spark, data_dir).encoder.save(encoder_dir)
    reports_df, planes_df = read_tables(spark, data_dir, "flight_reports", "planes")
    scoring_df = build_scoring_features(
        filter_evaluable(reports_df), planes_df, FeatureEncoder.load(spark, encoder_dir)
    )
    return scoring_df.select(
        "dataset",
        "report_id",
        "plane_id",
        *FEATURES,
        LABEL,
        *([VECTOR_COL] if with_vectors else []),
    )


def legacy_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode labelled reports as the legacy scoring job did, to reproduce or audit its predictions."""
    reports_df, planes_df, label_maps_df = read_tables(
        spark, data_dir, "flight_reports", "planes", "label_maps"
    )
    scoring_df = build_legacy_features(
        filter_evaluable(reports_df), planes_df, label_maps_df
    )
    return scoring_df.select(
        "dataset", "report_id", "plane_id", *LEGACY_FEATURES, LABEL
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between new reports and the training data, per dataset and numeric model input."""
    return compute_input_drift(
        *read_tables(spark, data_dir, "flights", "flight_reports", "planes")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations among the numeric inputs and arrival delay."""
    return compute_input_correlations(
        *read_tables(spark, data_dir, "flights", "planes")
    )
