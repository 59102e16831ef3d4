"""Audit jobs: what changed between consecutive questionnaire versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import audit as A
from quire.plans.definitions import Definitions
from quire.schemas import CHANGE_COLUMNS, CHANGE_TYPES
from quire.session import new_run_folder
from quire.sources import sinks as S
from quire.sources.tables import Tables


def _codebook(spark: SparkSession, folder: str) -> DataFrame:
    return Definitions(Tables(spark, folder)).codebook


def build_change_audit(spark: SparkSession, folder: str, strict: bool = False,
                       output: str | None = None) -> DataFrame:
    """Every change between consecutive versions of every survey, typed. The records are
    staged under ``output/changes`` and written as one text report per version pair under
    ``output/reports``."""
    output = (output or new_run_folder(spark, "change-audit")).rstrip("/")
    codebook = _codebook(spark, folder)
    changes = S.stage(A.change_records(codebook, strict), f"{output}/changes")
    S.write_audit_text(changes, A.version_pairs(codebook), f"{output}/reports")
    return changes


def version_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each survey version paired with its numeric predecessor."""
    return A.version_pairs(_codebook(spark, folder))


def audit_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Audit ledger entries with each survey's highest audited new version."""
    return A.audit_high_water(Tables(spark, folder).audit_ledger)


def survey_change_summary(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """How large each questionnaire revision is: change records and distinct questions
    per survey, version pair and change type."""
    return A.change_summary(A.change_records(_codebook(spark, folder), strict))


def _change_report(change: str):
    def report(spark: SparkSession, folder: str) -> DataFrame:
        return A.change_records(_codebook(spark, folder), only=change).select(*CHANGE_COLUMNS)
    report.__name__ = change
    report.__doc__ = f"Change records of type '{CHANGE_TYPES[change]}' between consecutive versions."
    return report


question_added = _change_report("question_added")
question_deleted = _change_report("question_deleted")
question_type_changed = _change_report("question_type_changed")
question_text_changed = _change_report("question_text_changed")
question_hidden = _change_report("question_hidden")
question_reinstated = _change_report("question_reinstated")
row_added = _change_report("row_added")
row_deleted = _change_report("row_deleted")
row_hidden = _change_report("row_hidden")
row_reinstated = _change_report("row_reinstated")
row_text_changed = _change_report("row_text_changed")
column_added = _change_report("column_added")
column_deleted = _change_report("column_deleted")
column_hidden = _change_report("column_hidden")
column_reinstated = _change_report("column_reinstated")
column_text_changed = _change_report("column_text_changed")
option_added = _change_report("option_added")
option_deleted = _change_report("option_deleted")
option_recoded = _change_report("option_recoded")
option_hidden = _change_report("option_hidden")
option_reinstated = _change_report("option_reinstated")


# Reference SQL (DuckDB) of the audit high-water mark; the tests compare the query with it.
AUDIT_HIGH_WATER_SQL = r"""
SELECT surveyid, logged_at::TIMESTAMP AS logged_at, report_path, old_version, new_version
FROM audit_ledger
QUALIFY new_version = max(new_version) OVER (PARTITION BY surveyid)
"""
