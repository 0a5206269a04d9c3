"""Input table schemas and the column groups used by the jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_INSTANT = TimestampType()


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


LABEL = "arrdelay"

# Marker for missing values in flight CSV files.
NULL_MARKER = "NA"

# Flight record fields, in the column order of the public on-time performance files.
_RECORD_TYPES = {
    "year": _INT,
    "month": _INT,
    "dayofmonth": _INT,
    "dayofweek": _INT,
    "deptime": _INT,
    "crsdeptime": _INT,
    "arrtime": _INT,
    "crsarrtime": _INT,
    "uniquecarrier": _TEXT,
    "flightnum": _INT,
    "tailnum": _TEXT,
    "actualelapsedtime": _INT,
    "crselapsedtime": _INT,
    "airtime": _INT,
    "arrdelay": _INT,
    "depdelay": _INT,
    "origin": _TEXT,
    "dest": _TEXT,
    "distance": _INT,
    "taxiin": _INT,
    "taxiout": _INT,
    "cancelled": _INT,
    "cancellationcode": _TEXT,
    "diverted": _INT,
    "carrierdelay": _INT,
    "weatherdelay": _INT,
    "nasdelay": _INT,
    "securitydelay": _INT,
    "lateaircraftdelay": _INT,
}
RECORD_COLUMNS = tuple(_RECORD_TYPES)

# Known only after landing. Exclude from all models and analyses to prevent target leakage.
LANDING_COLUMNS = (
    "arrtime",
    "actualelapsedtime",
    "airtime",
    "taxiin",
    "diverted",
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "securitydelay",
    "lateaircraftdelay",
)

# Local times encoded as hhmm integers.
CLOCK_COLUMNS = ("deptime", "crsdeptime", "crsarrtime")

# Durations (minutes) and distance (miles) used by the model. Uploads may contain fractional values.
MEASURE_COLUMNS = ("crselapsedtime", "depdelay", "taxiout", "distance", "arrdelay")

# Model input columns, available after joining flights to aircraft.
CATEGORY_INPUTS = ("origin", "uniquecarrier", "planemodel")
NUMERIC_INPUTS = (
    "month",
    "dayofmonth",
    "dayofweek",
    *CLOCK_COLUMNS,
    "crselapsedtime",
    "depdelay",
    "distance",
    "taxiout",
    "plane_age",
)

# Source columns for feature engineering, and the full set of record columns read for training.
FEATURE_SOURCES = tuple(
    name
    for name in _RECORD_TYPES
    if name in (*NUMERIC_INPUTS, *CATEGORY_INPUTS, "year", "tailnum")
)
TRAINING_INPUTS = (*FEATURE_SOURCES, LABEL, "cancelled", "diverted")

UPLOADED_RECORD = _struct(
    **(_RECORD_TYPES | dict.fromkeys(MEASURE_COLUMNS, DoubleType()))
)

FLIGHTS = _struct(flight_id=_LONG, **_RECORD_TYPES)
FLIGHT_REPORTS = _struct(
    report_id=_LONG,
    flight_id=_LONG,
    dataset=_TEXT,
    kind=_TEXT,
    reported_at=_INSTANT,
    received_at=_INSTANT,
    **_RECORD_TYPES,
)
FLIGHT_HISTORY = _struct(
    flight_id=_LONG,
    reported_at=_INSTANT,
    report_id=_LONG,
    merge_action=_TEXT,
    **_RECORD_TYPES,
)
PLANES = _struct(
    plane_id=_LONG,
    tailnum=_TEXT,
    planeyear=_TEXT,
    planemodel=_TEXT,
    planeenginetype=_TEXT,
    manufacturer=_TEXT,
    issuedate=_TEXT,
)
UPLOAD_FILES = _struct(file_id=_LONG, file_path=_TEXT, header_line=_TEXT)
UPLOAD_LINES = _struct(line_id=_LONG, file_id=_LONG, line_text=_TEXT)
LABEL_MAPS = _struct(category=_TEXT, label=_TEXT, label_index=_INT)
HOLIDAYS = _struct(holiday_date=DateType(), holiday_name=_TEXT)

TABLES = {
    "flights": FLIGHTS,
    "flight_reports": FLIGHT_REPORTS,
    "planes": PLANES,
    "upload_files": UPLOAD_FILES,
    "upload_lines": UPLOAD_LINES,
    "label_maps": LABEL_MAPS,
    "holidays": HOLIDAYS,
}
