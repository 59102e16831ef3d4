"""Publishing jobs: write the codebook, fact, audit and catalogue to storage and return
what reads back. Each run writes under a new folder of the session's shared work root
(``spark.checkpoint.dir``) unless given an output location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quire.operators import audit as A
from quire.operators import catalogue as CT
from quire.plans.definitions import Definitions
from quire.plans.responses import Responses
from quire.session import new_run_folder
from quire.sources import sinks as S
from quire.sources.tables import Tables


def write_codebook_xml(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Codebook records published as XML, one folder per survey and version, read back."""
    output = output or new_run_folder(spark, "codebook-xml")
    S.write_codebook_xml(Definitions(Tables(spark, folder)).codebook, output)
    return S.read_codebook_xml(spark, output)


def write_fact_avro(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The response fact stored as Avro partitioned by survey, read back."""
    output = output or new_run_folder(spark, "fact-avro")
    S.write_fact_avro(Responses(Tables(spark, folder)).fact(), output)
    return S.read_fact_avro(spark, output)


def write_audit_text(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The change audit as one text report per version pair, read back line by line."""
    output = output or new_run_folder(spark, "audit-text")
    codebook = Definitions(Tables(spark, folder)).codebook
    S.write_audit_text(A.change_records(codebook), A.version_pairs(codebook), output)
    return S.read_audit_text(spark, output)


def write_codebook_delimited(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The pipe-delimited codebook export, read back."""
    output = output or new_run_folder(spark, "codebook-delimited")
    S.write_codebook_delimited(Definitions(Tables(spark, folder)).records, output)
    return S.read_codebook_delimited(spark, output)


def _catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return CT.latest_catalogue(Definitions(Tables(spark, folder)).latest_codebook)


def write_table(spark: SparkSession, folder: str, name: str | None = None, location: str | None = None,
                managed: bool = False) -> DataFrame:
    """The latest catalogue registered as a catalog table: Avro files at a location, or
    managed when ``managed`` is set and no location is given."""
    name = name or f"latest_catalogue_{uuid.uuid4().hex[:8]}"
    if location is None and not managed:
        location = new_run_folder(spark, "catalogue-table")
    return S.write_table(_catalogue(spark, folder), name, location)


def write_external_table(spark: SparkSession, folder: str, name: str | None = None,
                         location: str | None = None) -> DataFrame:
    """The latest catalogue written to an external table, replacing its contents."""
    name = name or f"latest_catalogue_ext_{uuid.uuid4().hex[:8]}"
    location = location or new_run_folder(spark, "catalogue-external")
    return S.write_external_table(_catalogue(spark, folder), name, location)
