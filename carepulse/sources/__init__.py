"""Readers of the landed sources and writers of the layer tables."""

from carepulse.sources.admissions import ADMISSION_FIELDS, CLAIM_COLUMNS, read_admission_files
from carepulse.sources.beds import BED_FIELDS, detect_delimiter, read_bed_csv, read_bed_reports
from carepulse.sources.landed import LandedSources

__all__ = [
    "ADMISSION_FIELDS",
    "BED_FIELDS",
    "CLAIM_COLUMNS",
    "LandedSources",
    "detect_delimiter",
    "read_admission_files",
    "read_bed_csv",
    "read_bed_reports",
]
