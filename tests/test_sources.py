"""Test readers and writers on synthetic files."""

import bz2
import gzip
import shutil

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, substring_index

from offblock.errors import InvalidInputError
from offblock.operators.csv_checks import require_valid, validate_files
from offblock.operators.merging import get_latest_per_key
from offblock.operators.planes import filter_usable_planes
from offblock.queries.features import encode_with_dictionaries
from offblock.queries.ingestion import validate_input_files
from offblock.schema import CATEGORY_INPUTS, FLIGHTS, RECORD_COLUMNS
from offblock.sources.csv_files import read_archives, read_csv
from offblock.sources.dictionary_files import (
    read_dictionaries,
    read_dictionary_files,
    write_dictionaries,
)
from offblock.sources.tables import (
    read_flights,
    read_planes,
    read_table,
    create_small_table,
)
from offblock.sources.uploads import read_flight_files, read_uploads
from offblock.sources.versioned import VersionedTable
from tests.builders import EDGE_CASE_LABELS, DEFAULT_RECORD, to_csv_text, flight
from tests.comparison import assert_same_rows

RECORDS = [
    DEFAULT_RECORD,
    DEFAULT_RECORD | {"flightnum": 8, "arrdelay": None, "tailnum": "000000"},
]


def collect_records(df):
    return [
        row.asDict()
        for row in df.select(*RECORD_COLUMNS).orderBy("flightnum").collect()
    ]


def test_reads_same_records_regardless_of_layout_and_compression(spark, tmp_path):
    (tmp_path / "more").mkdir()
    (tmp_path / "plain [1] 50%.csv").write_text(to_csv_text(RECORDS))
    (tmp_path / "more/windows.csv").write_bytes(
        to_csv_text(RECORDS).replace("\n", "\r\n").encode("utf-8-sig")
    )
    uppercase_header = [f" {name.upper()}" for name in reversed(RECORD_COLUMNS)]
    (tmp_path / "more/reversed.csv.gz").write_bytes(
        gzip.compress(to_csv_text(RECORDS, uppercase_header).encode())
    )
    (tmp_path / "more/sorted.csv.bz2").write_bytes(
        bz2.compress(to_csv_text(RECORDS, sorted(RECORD_COLUMNS)).encode())
    )

    df = read_flight_files(
        spark, [f"{tmp_path}/*.csv", f"{tmp_path}/more", f"{tmp_path}/more/windows.csv"]
    )

    assert collect_records(df) == [record for record in RECORDS for _ in range(4)]
    assert df.agg(
        *map(count_distinct, ["file_id", "line_id"]), F.max("malformed")
    ).first() == (4, 8, False)


def test_validation_reports_status_for_each_failure_type(spark, tmp_path):
    # Simulate a corrupt archive by writing uncompressed text to a .gz file.
    contents = {
        "broken.csv.gz": "not an archive",
        "good [1].csv": to_csv_text(RECORDS),
        "header_only.csv": to_csv_text([]),
        "no_bytes.csv": "",
        "unlabelled.csv": to_csv_text(
            RECORDS,
            [name for name in RECORD_COLUMNS if name not in ("taxiout", "arrdelay")],
        ),
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)

    validation_df = validate_files(
        *read_uploads(
            spark, [str(tmp_path / name) for name in ["absent.csv", *contents]]
        )
    )

    assert validation_df.orderBy(substring_index("file_path", "/", -1)).drop(
        "file_id", "file_path"
    ).collect() == [
        ("unreadable", 0, None),
        ("unreadable", 0, None),
        ("ok", 2, None),
        ("empty", 0, None),
        ("empty", 0, None),
        ("missing_columns", 2, "arrdelay,taxiout"),
    ]


def test_strict_validation_raises_with_file_name_and_failed_check(
    spark, tmp_path, sample_dir
):
    with pytest.raises(InvalidInputError, match="absent.csv: unreadable"):
        require_valid(
            validate_files(*read_uploads(spark, [str(tmp_path / "absent.csv")]))
        )
    with pytest.raises(InvalidInputError):
        validate_input_files(spark, sample_dir, strict=True)


def test_read_flights_resolves_archive_columns_by_name(spark, tmp_path):
    path = tmp_path / "2023.csv.bz2"
    path.write_bytes(
        bz2.compress(
            to_csv_text(
                RECORDS, [name.title() for name in sorted(RECORD_COLUMNS)]
            ).encode()
        )
    )
    flights = read_flights(spark, str(path))
    assert flights.schema == FLIGHTS
    assert collect_records(flights) == RECORDS
    assert flights.select("flight_id").distinct().count() == 2
    assert (
        dict(read_csv(spark, str(path), infer_types=True).dtypes)["arrdelay"] == "int"
    )
    assert list(tmp_path.iterdir()) == [path]


def test_read_archives_preserves_quoted_text_and_rejects_schema_mismatch(
    spark, tmp_path
):
    quoted_csv = to_csv_text([flight(1, origin='" a,""b"""', dest='""')], FLIGHTS.names)
    (tmp_path / "2023.csv.bz2").write_bytes(bz2.compress(quoted_csv.encode()))
    assert read_archives(spark, str(tmp_path)).first().asDict() == flight(
        1, origin=' a,"b"', dest=None
    )

    (tmp_path / "2024.csv.bz2").write_bytes(
        bz2.compress(to_csv_text([flight(2)], FLIGHTS.names[::-1]).encode())
    )
    with pytest.raises(Py4JJavaError, match="does not conform"):
        read_archives(spark, str(tmp_path)).collect()


def test_planes_csv_treats_only_empty_fields_as_null(spark, tmp_path):
    path = tmp_path / "planes.csv"
    path.write_text(
        "TailNum,PlaneModel,PlaneEngineType,PlaneYear,Status\nT1,0618,Jet,NA,Valid\nT2,M,Jet,1999,\nT3\n"
    )
    assert filter_usable_planes(read_planes(spark, str(path))).drop(
        "plane_id"
    ).collect() == [("T1", "0618", "Jet", None)]

    path.write_text("TailNum,PlaneModel\nT1,M\n")
    with pytest.raises(InvalidInputError, match="planeyear,planeenginetype"):
        read_planes(spark, str(path))


def test_dictionaries_round_trip_and_overwrite_existing_files(spark, tmp_path):
    schema = "category string, label string, label_index int"
    write_dictionaries(
        create_small_table(spark, [("retired", "x", 0)], schema), str(tmp_path)
    )
    dictionaries = create_small_table(
        spark,
        [("origin", label, n) for n, label in enumerate(EDGE_CASE_LABELS)],
        schema,
    )
    write_dictionaries(dictionaries, str(tmp_path))

    assert_same_rows(read_dictionaries(spark, str(tmp_path)), dictionaries)
    assert {path.read_bytes().split(b"\n")[0] for path in tmp_path.glob("*/*.csv")} == {
        b"label,index"
    }


def test_legacy_dictionary_labels_are_read_as_strings(spark, tmp_path):
    (tmp_path / "models.csv").write_bytes(b"label,index\r\n0618,0\r\n618,1\r\n")
    dictionaries = read_dictionary_files(
        spark, {"planemodel": str(tmp_path / "models.csv")}
    )
    assert dictionaries.collect() == [
        ("planemodel", "0618", 0),
        ("planemodel", "618", 1),
    ]


def test_encoding_from_dictionary_files_matches_encoding_from_table(
    spark, sample_dir, tmp_path
):
    write_dictionaries(read_table(spark, sample_dir, "label_maps"), str(tmp_path))
    dictionary_files = {
        name: str(tmp_path / f"category={name}") for name in CATEGORY_INPUTS
    }
    encoded_df = encode_with_dictionaries(spark, sample_dir, dictionary_files)
    assert_same_rows(encoded_df, encode_with_dictionaries(spark, sample_dir))


class TestVersionedTable:
    COLUMNS = "key int, stamp int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(
            spark,
            str(tmp_path),
            self.COLUMNS,
            lambda df: get_latest_per_key(df, "key", ["stamp"]),
        )

    def test_upserts_deduplicate_by_key_and_compact_parts(self, spark, table):
        assert table.version() is None and table.read().isEmpty()
        batches = [
            create_small_table(spark, [(n, 1), (100, n), (101, -n)], self.COLUMNS)
            for n in range(7)
        ]
        for version, batch_df in enumerate(batches):
            table.upsert(batch_df, version)
        expected = [*((key, 1) for key in range(7)), (100, 6), (101, 0)]
        assert sorted(table.read().collect()) == expected
        assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3

        assert table.superseded_folders()
        for folder in table.superseded_folders():
            shutil.rmtree(folder)
        table.upsert(batches[-1], table.version())
        assert sorted(table.read().collect()) == expected

    def test_failed_write_is_not_committed_and_can_be_retried(self, spark, table):
        df = create_small_table(spark, [(1, 1)], self.COLUMNS)
        table.replace(df, 0)
        with pytest.raises(Exception, match="stopped"):
            table.replace(
                spark.range(1).selectExpr(
                    "1 AS key", "CAST(raise_error('stopped') AS INT) AS stamp"
                ),
                1,
            )
        assert (table.version(), table.read().collect()) == (0, [(1, 1)])

        table.replace(create_small_table(spark, [(2, 2)], self.COLUMNS), 1)
        assert table.read().collect() == [(2, 2)]
        with pytest.raises(ValueError, match="is at version 1"):
            table.upsert(df, 0)
