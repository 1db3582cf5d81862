"""Definitions of the seven CSV outputs written by the pipeline stages."""

from samplelink.schemas import (
    FLAGGED_VIALS_SCHEMA,
    SAMPLE_CANDIDATES_SCHEMA,
    SAMPLES_SCHEMA,
    VIALS_SCHEMA,
)
from samplelink.sources.csv_tables import CsvOutput

DATABASE_OUTPUT = CsvOutput("vials_database", VIALS_SCHEMA)
UNMATCHED_OUTPUT = CsvOutput("report_unmatched", SAMPLES_SCHEMA, null_text="NA")
AMBIGUOUS_OUTPUT = CsvOutput(
    "report_ambiguous", SAMPLE_CANDIDATES_SCHEMA, null_text="NA"
)
EXTERNAL_OUTPUT = CsvOutput("vials_external", VIALS_SCHEMA, null_text="NA")
COMBINED_OUTPUT = CsvOutput("vials_combined", VIALS_SCHEMA, null_text="NA")
DEDUPLICATED_OUTPUT = CsvOutput("vials_deduplicated", FLAGGED_VIALS_SCHEMA)
FINAL_OUTPUT = CsvOutput("vials_final", FLAGGED_VIALS_SCHEMA)
