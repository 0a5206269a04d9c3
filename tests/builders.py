"""Builders for small test tables. All flights, aircraft and files are synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from offblock.schema import RECORD_COLUMNS, TABLES

Record = dict[str, object]

# The evening before daylight saving time starts in North America.
START_TIME = datetime(2024, 3, 9, 22, tzinfo=timezone.utc)

DEFAULT_RECORD: Record = dict.fromkeys(RECORD_COLUMNS) | {
    "year": 2023,
    "month": 6,
    "dayofmonth": 15,
    "dayofweek": 4,
    "deptime": 1010,
    "crsdeptime": 1000,
    "crsarrtime": 1200,
    "uniquecarrier": "C1",
    "flightnum": 7,
    "tailnum": "T1",
    "crselapsedtime": 120,
    "arrdelay": 8,
    "depdelay": 10,
    "origin": "AAA",
    "dest": "BBB",
    "distance": 600,
    "taxiout": 15,
    "cancelled": 0,
    "diverted": 0,
}

# Synthetic labels that stress CSV handling and sorting: quotes, line breaks, padding and unusual characters.
EDGE_CASE_LABELS = (
    *(
        "0618",
        "618",
        "NA",
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "#hash",
    ),
    *("two\nlines", "return\r\nhere", "tab\t", "label", "é", "￮", "\U0001f6eb"),
)

_HHMM_TIMES = (
    0,
    5,
    59,
    1159,
    1200,
    1260,
    1345,
    1799,
    1800,
    2100,
    2355,
    2400,
    2515,
    -5,
    -130,
    2_000_000_000,
)
_BUILD_YEARS = ("1999", "2010", "2030", "0000") * 3 + (
    "None",
    "19x8",
    " 1999",
    "1999\n",
    "١٩٩٩",
)
_AIRPORTS = (
    "QHB",
    "QHB",
    "QHB",
    "ZZM",
    "ZEL",
    "zel",
    " ZEL",
    "A - B",
    "A",
    "B",
    *EDGE_CASE_LABELS[:8],
)
_EDGE_CASE_VALUES = {
    "year": (2022, 2023, 2023, 2024, 0, 10_000),
    "month": (1, 2, 2, 4, 6, 9, 12, 0, 13, 40_000),
    "dayofmonth": (1, 15, 28, 29, 30, 31, 0, -1),
    "dayofweek": (1, 5, 6, 7, 8),
    **dict.fromkeys(("deptime", "crsdeptime", "crsarrtime"), _HHMM_TIMES),
    "uniquecarrier": ("C1", "C1", "c1", "C2", "", "two\nlines"),
    "flightnum": (1, 32_767, 32_768, -40_000),
    "tailnum": (
        *(f"T{number}" for number in range(30)),
        "T1",
        "T1",
        "t1",
        "T1 ",
        "0",
        "",
    ),
    "crselapsedtime": (-3, 0, 95, 400, 70_000),
    "arrdelay": (
        *range(-20, 40, 3),
        0,
        0,
        -119,
        299,
        -120,
        300,
        -121,
        301,
        -829,
        2_000_000,
    ),
    "depdelay": (-9, -1, 0, 4, 55, 1_400, 2_000_000_000),
    "origin": _AIRPORTS,
    "dest": _AIRPORTS,
    "distance": (0, 120, 121, 2_500, None, None),
    "taxiout": (3, 15, 90),
    "cancelled": (0, 0, 0, 0, 0, 0, 1, 2),
    "cancellationcode": (None, "A"),
    "diverted": (0, 0, 0, 0, 0, 0, 1, -1),
}

# Synthetic field values that mimic poorly formatted CSV exports.
_EDGE_CASE_CSV_FIELDS = (
    *(
        "12",
        "0",
        "-7",
        "+8",
        "0905",
        " 15 ",
        "1345.0",
        "-0.5",
        "1.99999999999999999999",
        "999999999",
    ),
    *(
        "",
        " ",
        "NA",
        " NA",
        "na",
        "n/a",
        "NaN",
        "12.",
        ".5",
        "1e3",
        "12:45",
        "1 2",
        "7\t",
        "7\n",
        "٣",
        "1234567890",
    ),
)


def flight(flight_id: int, **changes: object) -> Record:
    return {"flight_id": flight_id, **DEFAULT_RECORD, **changes}


def make_plane(plane_id: int, **changes: object) -> Record:
    defaults = {
        "planeyear": "2003",
        "planemodel": "M1",
        "planeenginetype": "Jet",
        "manufacturer": "Maker",
    }
    return {
        "plane_id": plane_id,
        "tailnum": f"T{plane_id}",
        **defaults,
        "issuedate": "2004-01-01",
        **changes,
    }


def report(
    report_id: int, flight_id: int, kind: str, hours: float = 0, **changes: object
) -> Record:
    """Build a report timestamped ``hours`` after ``START_TIME``."""
    timestamp = START_TIME + timedelta(hours=hours)
    metadata = {
        "report_id": report_id,
        "dataset": "march",
        "kind": kind,
        "reported_at": timestamp,
        "received_at": timestamp,
    }
    return metadata | flight(flight_id, **changes)


def to_arrow_table(table_name: str, rows: Sequence[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[Record]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(folder: Path, **tables: Sequence[Record]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_csv_text(
    records: Sequence[Record], columns: Sequence[str] = RECORD_COLUMNS
) -> str:
    """Serialize flight records as CSV. ``columns`` sets the order and spelling of the header."""
    rows = ([record[name.strip().lower()] for name in columns] for record in records)
    lines = (
        ",".join("NA" if value is None else str(value) for value in row)
        for row in [columns, *rows]
    )
    return "\n".join(lines) + "\n"


def make_edge_case_tables() -> dict[str, list[Record]]:
    """Generate rows for every table with boundary values, nulls, duplicates and malformed data."""
    rng = random.Random(7)

    def sample_nullable(values: Sequence) -> object:
        return None if rng.random() < 0.04 else rng.choice(values)

    def make_record() -> Record:
        return {
            name: sample_nullable(values) for name, values in _EDGE_CASE_VALUES.items()
        }

    planes = [
        make_plane(
            plane_id,
            tailnum=sample_nullable([f"T{plane_id % 26}"]),
            planeyear=sample_nullable(_BUILD_YEARS),
            planemodel=sample_nullable(EDGE_CASE_LABELS),
            issuedate=sample_nullable(["None", "2001-02-03"]),
        )
        for plane_id in range(34)
    ]
    reports = [
        report(
            report_id,
            rng.choice([3, rng.randrange(500, 700), rng.randrange(500, 700)]),
            rng.choice(["takeoff", "takeoff", "final", "final", "correction", "Final"]),
            rng.choice([0, 1, 2, 23.5, 24, 25, 26, 48, 24 + 1e-6, 900, -500_000]),
            dataset=rng.choice(["2024-01", "2024-01", "Ünï/code", "a,b", " ", ""]),
            **make_record(),
        )
        for report_id in range(500)
    ]
    reports += [
        report(900, 900, "final", dataset="alone"),
        report(901, 901, "takeoff", dataset="bare", arrdelay=None),
    ]
    labels = {
        "origin": _AIRPORTS[:-2],
        "uniquecarrier": ("C1", "C2", "", "gone"),
        "planemodel": EDGE_CASE_LABELS[1:],
    }
    holidays = [
        date(2023, 1, 1),
        date(2023, 1, 1),
        date(2024, 2, 29),
        date(2023, 12, 15),
        None,
    ]
    return {
        "flights": [
            flight(flight_id, **make_record())
            for flight_id in rng.sample(range(600), 600)
        ],
        "flight_reports": reports + reports[::9],
        "planes": planes,
        "label_maps": [
            {"category": category, "label": label, "label_index": index}
            for category, values in labels.items()
            for index, label in enumerate(dict.fromkeys(values))
        ],
        "holidays": [{"holiday_date": day, "holiday_name": None} for day in holidays],
        **_make_edge_case_uploads(rng),
    }


def _make_edge_case_uploads(rng: random.Random) -> dict[str, list[Record]]:
    headers = [
        ",".join(RECORD_COLUMNS),
        " , ".join(reversed(RECORD_COLUMNS)).upper(),
        "ArrDelay,Origin,arrdelay,,Remarks",
        ";".join(RECORD_COLUMNS),
        "",
        None,
        " ",
        "small,large,fraction,marked,blank",
        "DepTime,Distance",
    ]
    lines = [(7, "1,1234567890,1234567890123456789,NA,"), (7, "+2,3,4.5,6")]
    for file_id, header in [*enumerate(headers[:7]), (99, headers[0])]:
        n_cols = (header or "").count(",") + 1
        lines += [(file_id, text) for text in ("", "   ", header or "", ",")]
        for _ in range(25):
            fields = rng.choices(
                _EDGE_CASE_CSV_FIELDS,
                k=rng.choice([n_cols, n_cols, n_cols // 2 + 1, n_cols + 2]),
            )
            lines.append((file_id, ",".join(fields)))
    return {
        "upload_files": [
            {
                "file_id": file_id,
                "file_path": f"in/{file_id % 2}/data.csv",
                "header_line": header,
            }
            for file_id, header in enumerate(headers)
        ],
        "upload_lines": [
            {"line_id": line_id, "file_id": file_id, "line_text": text}
            for line_id, (file_id, text) in enumerate(lines)
        ],
    }
