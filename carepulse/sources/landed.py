"""The three landed sources under one base location."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carepulse.sources.admissions import read_admission_files
from carepulse.sources.beds import read_bed_reports
from carepulse.sources.tables import path_exists


@dataclass(frozen=True)
class LandedSources:
    """Locates ``admission_claims``, ``bed_reports`` and ``registry_pages`` under ``base``.

    Each source is a Parquet table named after it; the bed file may instead be
    the published delimited text, ``bed_reports.csv``.
    """

    spark: SparkSession
    base: str

    def _path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}"

    def admission_claims(self, row_ids: bool = False) -> DataFrame:
        return read_admission_files(self.spark, [self._path("admission_claims.parquet")], row_ids=row_ids)

    def bed_reports(self) -> DataFrame:
        csv = self._path("bed_reports.csv")
        if path_exists(self.spark, csv):
            return read_bed_reports(self.spark, csv)
        return read_bed_reports(self.spark, self._path("bed_reports.parquet"))

    def registry_pages(self) -> DataFrame:
        return self.spark.read.parquet(self._path("registry_pages.parquet"))
