"""Column names and table schemas shared across the library."""

from __future__ import annotations

# Maps each raw CSV header to its raw column name.
RAW_HEADERS = {
    "@id": "measurement_uri",
    "sample.samplingPoint": "site_uri",
    "sample.samplingPoint.notation": "site_code",
    "sample.samplingPoint.label": "site_label",
    "sample.sampleDateTime": "sample_time",
    "determinand.label": "test_label",
    "determinand.definition": "test_definition",
    "determinand.notation": "test_code",
    "resultQualifier.notation": "qualifier",
    "result": "result_text",
    "Result": "result_text",
    "codedResultInterpretation.interpretation": "interpretation",
    "determinand.unit.label": "unit_label",
    "sample.sampledMaterialType.label": "material_label",
    "sample.isComplianceSample": "is_compliance",
    "sample.purpose.label": "purpose_label",
    "sample.samplingPoint.easting": "easting_text",
    "sample.samplingPoint.northing": "northing_text",
}

RAW_FIELDS = tuple(dict.fromkeys(RAW_HEADERS.values()))
FIELD_TO_HEADER = {field: header for header, field in reversed(RAW_HEADERS.items())}
REQUIRED_FIELDS = (
    "site_label",
    "material_label",
    "sample_time",
    "test_definition",
    "result_text",
    "unit_label",
)
GRID_FIELDS = ("easting_text", "northing_text")
MEASURED_FIELDS = REQUIRED_FIELDS + GRID_FIELDS
METADATA_FIELDS = tuple(name for name in RAW_FIELDS if name not in MEASURED_FIELDS)

SHORT_NAMES = {
    "site_label": "site",
    "material_label": "sample_type",
    "test_definition": "test",
    "unit_label": "unit",
}

# Unknown input columns are nested in this struct so that their names never collide with
# internal columns.
EXTRA_COLUMN = "extra"

_RAW_FIELDS_DDL = ", ".join(f"{name} STRING" for name in RAW_FIELDS)

# Explicit input schemas avoid a schema inference job and are required for streaming reads.
INPUT_SCHEMAS = {
    "measurements": f"record_id BIGINT, file_year INT, {_RAW_FIELDS_DDL}",
    "late_measurements": f"late_id BIGINT, received_at TIMESTAMP_NTZ, file_year INT, {_RAW_FIELDS_DDL}",
    "result_revisions": (
        "revision_id BIGINT, record_id BIGINT, revised_at TIMESTAMP_NTZ, change_kind STRING, "
        "result_text STRING, unit_label STRING, reason_text STRING"
    ),
    "archive_files": "file_name STRING, header_bytes BINARY",
    "archive_lines": "line_id BIGINT, file_name STRING, line_bytes BINARY",
    "export_lines": "line_id BIGINT, file_name STRING, line_bytes BINARY",
    "survey_readings": (
        "reading_id BIGINT, site STRING, sample_type STRING, test STRING, result DOUBLE, "
        "unit STRING, easting DOUBLE, northing DOUBLE"
    ),
    "sampling_points": (
        "site_code STRING, site_label STRING, site_kind STRING, area_name STRING, "
        "easting INT, northing INT"
    ),
    "determinands": (
        "test_code STRING, test_label STRING, test_definition STRING, unit_label STRING, "
        "test_group STRING"
    ),
}

SOURCE_ORDER = ("file_year", "record_id")
STATION_KEY = ("site", "sample_type")
SAMPLE_KEY = (*STATION_KEY, "sampled_at")
SERIES_KEY = (*STATION_KEY, "test")
# Deduplication key: rows that match on these columns (null-safe) are duplicates.
RESULT_KEY = (*SAMPLE_KEY, "test")

SEASONS = ("Winter", "Spring", "Summer", "Autumn")

# Maps each column of the clean dataset to its published name, in output order.
PUBLISHED_NAMES = {
    "site": "Sampling Point",
    "sample_type": "Type",
    "sampled_at": "Date",
    "test": "Test",
    "result": "result",
    "unit": "Unit",
    "season": "Season",
    "source_year": "SourceYear",
    "outlier_flag": "outlier_flag",
    "latitude": "Latitude",
    "longitude": "Longitude",
}
DATASET_COLUMNS = tuple(PUBLISHED_NAMES)
# The dataset columns before grid coordinates are converted to latitude and longitude.
CLEAN_COLUMNS = (
    *RESULT_KEY,
    "result",
    "unit",
    "season",
    "source_year",
    "easting",
    "northing",
    "outlier_flag",
)
