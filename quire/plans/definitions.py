"""Definition jobs: parse questionnaire documents, flatten them into codebooks and report
on their questions, items and versions."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.versions import version_from_file_name
from quire.functions.markers import version_number
from quire.operators import codebook as C
from quire.operators import questions as Q
from quire.operators.decode import latest_version_records
from quire.sources.definitions import parse_definitions
from quire.sources.names import survey_name_lookup, with_survey_name
from quire.session import new_run_folder
from quire.sources.sinks import stage, write_codebook_xml
from quire.sources.tables import Tables


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder under the session's shared work folder
    (``spark.checkpoint.dir``) and returns the table read back, cutting the lineage: later
    jobs neither recompute it (the XML stage runs once) nor carry its plan, and a lost
    executor does not force a recompute. One pass, unlike an RDD checkpoint, which
    computes its input twice unless it is cached."""
    return stage(df, new_run_folder(df.sparkSession, purpose))


class Definitions:
    """The chain from raw definition documents to codebook records of one landing folder.

    Each step is a lazy DataFrame; a job that uses the codebook more than once should
    persist or write it (``quire.plans.jobs``) so documents are parsed once."""

    def __init__(self, tables: Tables, parsed: DataFrame | None = None):
        self.tables = tables
        if parsed is not None:  # documents parsed before, which stand in for ``survey_docs``
            self.parsed = parsed

    @cached_property
    def parsed(self) -> DataFrame:
        return materialize(parse_definitions(self.tables.survey_docs), "parsed-definitions")

    @cached_property
    def chosen(self) -> DataFrame:
        return Q.chosen_definitions(self.parsed)

    @cached_property
    def names(self) -> DataFrame:
        return survey_name_lookup(self.tables.survey_names)

    @cached_property
    def questions(self) -> DataFrame:
        return Q.question_rows(self.chosen)

    @cached_property
    def kept(self) -> DataFrame:
        return Q.kept_questions(self.questions)

    @cached_property
    def named(self) -> DataFrame:
        """Chosen definitions of surveys found in the name master, with ``surveyname``."""
        return with_survey_name(self.chosen, self.names, "inner")

    @cached_property
    def records(self) -> DataFrame:
        """Codebook records (with internal shape columns) of named surveys."""
        kept = Q.kept_questions(Q.question_rows(self.named))
        return materialize(C.codebook_records(C.expand_loops(kept)), "codebook-records")

    @cached_property
    def codebook(self) -> DataFrame:
        return C.codebook(self.records)

    @cached_property
    def latest_codebook(self) -> DataFrame:
        """Codebook records of each survey's newest definition."""
        return latest_version_records(self.codebook, Q.latest_versions(self.chosen))

    @cached_property
    def unnamed_records(self) -> DataFrame:
        """Codebook records of every chosen definition, named or not (surveyname NULL when
        missing); used by the flattening reports, which do not depend on names."""
        named = with_survey_name(self.chosen, self.names, "left")
        return materialize(C.codebook_records(C.expand_loops(Q.kept_questions(Q.question_rows(named)))),
                           "codebook-records-all")


def _defs(spark: SparkSession, folder: str) -> Definitions:
    return Definitions(Tables(spark, folder))


def extract_questions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One row per question of every usable definition, with raw attributes and titles.
    Malformed and DOCTYPE documents go to a reject table (``doc_id``, ``reason``) under
    ``output/rejects``."""
    output = (output or new_run_folder(spark, "extract-questions")).rstrip("/")
    defs = _defs(spark, folder)
    Q.rejected_definitions(defs.parsed).write.mode("overwrite").parquet(f"{output}/rejects")
    return Q.extract_questions(defs.questions)


def definition_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Definition files that are not well-formed or carry a DOCTYPE, with the reason."""
    return Q.rejected_definitions(_defs(spark, folder).parsed)


def extract_axis_items(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows, columns and choices with 1-based positions, texts and answer codes."""
    return Q.axis_items(_defs(spark, folder).kept)


def drop_excluded(spark: SparkSession, folder: str) -> DataFrame:
    """Questions and items excluded from the data with ``notdp``."""
    return Q.excluded_elements(_defs(spark, folder).questions)


def flag_hidden(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient and strict hidden flags of each kept question, row and column."""
    return Q.visibility_flags(_defs(spark, folder).kept)


def expand_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Each looped question once per loop iteration, labels and variables substituted."""
    return C.loop_report(C.expand_loops(_defs(spark, folder).kept))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Question titles and alternative titles cleaned for publication."""
    return Q.cleaned_titles(_defs(spark, folder).questions)


def latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each survey's numerically newest questionnaire version."""
    return Q.latest_versions(_defs(spark, folder).chosen)


def latest_codebook(spark: SparkSession, folder: str) -> DataFrame:
    """The 29-column codebook records of each survey's numerically newest version, the
    codebook that answers are decoded against."""
    return _defs(spark, folder).latest_codebook


def version_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """The version in each definition file name checked against the one in the document."""
    parsed = _defs(spark, folder).parsed
    doc_version = F.when(F.col("status") == "ok", version_number("version"))
    file_version = version_from_file_name("path")
    return parsed.select(
        "doc_id", "path", file_version.alias("file_version"), doc_version.alias("doc_version"),
        F.coalesce(file_version == doc_version, F.lit(False)).alias("agrees"))


def _flatten(shapes):
    def report(spark: SparkSession, folder: str) -> DataFrame:
        return C.flatten_report(_defs(spark, folder).unnamed_records, shapes)
    return report


flatten_plain = _flatten(("plain",))
flatten_plain.__doc__ = "Codebook records of questions without answer items."
flatten_select = _flatten(("select",))
flatten_select.__doc__ = "Codebook records of drop-down questions: one record per choice."
flatten_select_grid = _flatten(("select_grid",))
flatten_select_grid.__doc__ = "Codebook records of drop-down grids: per row, every choice."
flatten_number = _flatten(("number", "number_grid"))
flatten_number.__doc__ = "Codebook records of numeric entries: per row, or per row and column."
flatten_checkbox = _flatten(("checkbox", "checkbox_grid"))
flatten_checkbox.__doc__ = "Codebook records of multi-selects: per row, or per row and column."
flatten_radio_cols = _flatten(("radio_cols",))
flatten_radio_cols.__doc__ = "Codebook records of single choices laid out as columns."
flatten_radio_rows = _flatten(("radio_rows",))
flatten_radio_rows.__doc__ = "Codebook records of single choices laid out as rows."
flatten_grid_by_row = _flatten(("grid_by_row",))
flatten_grid_by_row.__doc__ = "Codebook records of single-choice grids grouped by row."
flatten_grid_by_col = _flatten(("grid_by_col",))
flatten_grid_by_col.__doc__ = "Codebook records of single-choice grids grouped by column."
flatten_open_ends = _flatten(("open_end",))
flatten_open_ends.__doc__ = "Codebook records of the free-text boxes attached to rows and columns."


def build_codebook(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The 29-column codebook of every usable definition of a named survey, published as
    XML records under ``output``, one folder per survey and version (replacing only the
    versions written)."""
    output = (output or new_run_folder(spark, "codebook")).rstrip("/")
    codebook = _defs(spark, folder).codebook
    write_codebook_xml(codebook, output)
    return codebook
