"""Schemas for all tables that the jobs read or write."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CAPTURE_FIELDS = dict(
    capture_id=ID,
    subject_id=ID,
    capture_date=DATE,
    grid=TEXT,
    obs=TEXT,
    tag_left=TEXT,
    tag_right=TEXT,
    wgt=DOUBLE,
    locx=TEXT,
    locy=TEXT,
    comments=TEXT,
)
_SHEET_ROW_FIELDS = dict(
    sample_id=ID,
    source_file=TEXT,
    source_row=INT,
    grid=TEXT,
    sample_date=DATE,
    tag_left=TEXT,
    tag_right=TEXT,
    vial_id=TEXT,
    raw_time=TEXT,
)
_SHEET_DETAIL_FIELDS = dict(
    comments=TEXT, obs=TEXT, locx=TEXT, locy=TEXT, weight=DOUBLE
)
_SAMPLE_FIELDS = dict(
    layout=TEXT,
    sample_id=ID,
    grid=TEXT,
    sample_date=DATE,
    obs=TEXT,
    tag_left=TEXT,
    tag_right=TEXT,
    vial_id=TEXT,
    sample_time=INT,
    comments=TEXT,
    locx=TEXT,
    locy=TEXT,
    weight=DOUBLE,
)
_VIAL_FIELDS = dict(
    subject_id=ID,
    capture_id=ID,
    year=INT,
    vial_number=INT,
    vial_id=TEXT,
    sample_time=INT,
    comments=TEXT,
)

FULL_SHEET_SCHEMA = _table(**_SHEET_ROW_FIELDS, **_SHEET_DETAIL_FIELDS, sheet_year=INT)

SOURCE_SCHEMAS = {
    "captures": _table(**_CAPTURE_FIELDS, entered_at=TIMESTAMP_NTZ),
    "captures_2012": _table(
        capture_id=ID,
        subject_id=ID,
        capture_date=DATE,
        comments=TEXT,
        vial_id=TEXT,
        raw_time=TEXT,
    ),
    "capture_edits": _table(
        edit_id=ID, edited_at=TIMESTAMP_NTZ, edit_kind=TEXT, **_CAPTURE_FIELDS
    ),
    "sheet_2006": _table(**_SHEET_ROW_FIELDS, comments=TEXT),
    "sheet_2007": _table(**_SHEET_ROW_FIELDS),
    "sheet_2009_2011": FULL_SHEET_SCHEMA,
    "sheet_2010": _table(**_SHEET_ROW_FIELDS, **_SHEET_DETAIL_FIELDS),
    "lab_files": _table(
        file_id=ID, file_name=TEXT, received_at=TIMESTAMP_NTZ, content=BinaryType()
    ),
    "vial_records": _table(**_VIAL_FIELDS, delivered_at=TIMESTAMP_NTZ),
    "link_reviews": _table(
        review_id=ID, layout=TEXT, sample_id=ID, capture_id=ID, is_match=BOOLEAN
    ),
}

CAPTURES_BY_YEAR_SCHEMA = _table(**_CAPTURE_FIELDS, capture_year=INT)
WORKBOOK_SAMPLES_SCHEMA = _table(
    file_id=ID,
    source_row=INT,
    grid=TEXT,
    sample_date=DATE,
    obs=TEXT,
    tag_left=TEXT,
    tag_right=TEXT,
    vial_id=TEXT,
    raw_time=TEXT,
    comments=TEXT,
    locx=TEXT,
    locy=TEXT,
    weight=DOUBLE,
    sheet_year=INT,
)
VIALS_SCHEMA = _table(**_VIAL_FIELDS)
FLAGGED_VIALS_SCHEMA = _table(**_VIAL_FIELDS, problem_duplicate=BOOLEAN)
SAMPLES_SCHEMA = _table(**_SAMPLE_FIELDS)
SAMPLE_CANDIDATES_SCHEMA = _table(**_SAMPLE_FIELDS, capture_id=ID, subject_id=ID)

CAPTURE_COLUMNS = tuple(_CAPTURE_FIELDS)
SAMPLE_COLUMNS = tuple(_SAMPLE_FIELDS)
VIAL_COLUMNS = tuple(_VIAL_FIELDS)
