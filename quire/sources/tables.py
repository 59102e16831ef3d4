"""Access to the raw Parquet tables of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazily reads ``<folder>/<name>.parquet`` tables of one landing folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def survey_docs(self) -> DataFrame:
        return self.read("survey_docs")

    @property
    def response_lines(self) -> DataFrame:
        return self.read("response_lines")

    @property
    def survey_names(self) -> DataFrame:
        return self.read("survey_names")

    @property
    def label_mapping(self) -> DataFrame:
        return self.read("label_mapping")

    @property
    def parse_ledger(self) -> DataFrame:
        return self.read("parse_ledger")

    @property
    def audit_ledger(self) -> DataFrame:
        return self.read("audit_ledger")
