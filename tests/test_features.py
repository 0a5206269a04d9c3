"""Tests for the feature encoder and the training table."""

import numpy as np
import pytest
from pyspark.sql.functions import col
from offblock.models.features import FEATURES, VECTOR_COL, FeatureEncoder
from offblock.models.scoring import build_scoring_features
from offblock.models.training_table import ROW_KEY, TrainingTable
from offblock.operators.cleaning import filter_for_training
from offblock.operators.planes import with_planes
from offblock.queries.common_sql import MODEL_ROWS, minutes
from offblock.queries.features import fit_features_on_train_split
from offblock.sources.tables import read_tables
from tests.builders import flight, make_dataframe, make_plane
from tests.comparison import connect_duckdb


def test_encoder_fitted_on_train_split_matches_reference(spark, awkward_dir, tmp_path):
    result = (
        fit_features_on_train_split(spark, awkward_dir, str(tmp_path))
        .toPandas()
        .set_index(list(ROW_KEY))
    )
    with connect_duckdb(awkward_dir) as connection:
        time_exprs = f"{minutes('deptime')} AS dep_minutes, {minutes('crsdeptime')} AS crs_dep_minutes"
        rows = (
            connection.sql(f"SELECT *, {time_exprs} FROM {MODEL_ROWS}")
            .df()
            .set_index(list(ROW_KEY))
        )
    assert sorted(rows.index) == sorted(result.index)
    rows = rows.loc[result.index]
    train = rows[result.split == "train"]
    encoder = FeatureEncoder.load(spark, str(tmp_path / "encoder"))

    for category, cardinality in encoder.sizes.items():
        counts = train[category].value_counts()
        labels = sorted(counts.index, key=lambda label: (-counts[label], label))
        assert cardinality == len(labels)
        expected = [
            labels.index(label) if label in labels else cardinality
            for label in rows[category]
        ]
        assert result[f"{category}_index"].tolist() == expected
    for name, stddev in encoder.deviations.items():
        assert stddev == pytest.approx(train[name].fillna(0).std())
        assert result[f"{name}_scaled"].tolist() == pytest.approx(
            (rows[name].fillna(0) / stddev).tolist()
        )


def test_training_and_scoring_features_match_for_complete_records(
    spark, sample_dir, sample_table, tmp_path
):
    flights, planes = read_tables(spark, sample_dir, "flights", "planes")
    sample_table.encoder.save(str(tmp_path))
    july_flights = filter_for_training(flights).where(col("month") == 7)

    scoring_df = build_scoring_features(
        july_flights, planes, FeatureEncoder.load(spark, str(tmp_path))
    ).select(*ROW_KEY, VECTOR_COL)

    joined_rows = scoring_df.join(sample_table.rows, list(ROW_KEY), "left").collect()
    assert len(joined_rows) > 100
    assert all(
        row[VECTOR_COL].toArray().tolist() == [row[name] for name in FEATURES]
        for row in joined_rows
    )


def test_unseen_label_policies(spark):
    flights = make_dataframe(spark, "flights", [flight(1), flight(2, origin="NEW")])
    df = with_planes(flights, make_dataframe(spark, "planes", [make_plane(1)]))
    encoder = FeatureEncoder.fit(df.where(col("flight_id") == 1))

    def encode_origins(policy):
        return dict(
            encoder.transform(df, policy).select("flight_id", "origin_index").collect()
        )

    assert set(encoder.deviations.values()) == {0}
    assert encode_origins("null") == {1: 0, 2: None}
    assert encode_origins("skip") == {1: 0}
    assert encode_origins("keep") == {1: 0, 2: 1}
    with pytest.raises(Exception, match="unseen origin: NEW"):
        encode_origins("error")
    with pytest.raises(ValueError, match="unseen must be"):
        encode_origins("guess")


def test_incomplete_flights_are_filled_or_dropped(spark):
    flights = make_dataframe(
        spark, "flights", [flight(1), flight(2, taxiout=None), flight(3, arrdelay=None)]
    )
    planes = make_dataframe(spark, "planes", [make_plane(1)])
    for fill_missing, expected in ((True, {1: 15, 2: 0}), (False, {1: 15})):
        df = TrainingTable.build(flights, planes, fill_missing=fill_missing).rows
        assert dict(df.select("flight_id", "taxiout").collect()) == expected
