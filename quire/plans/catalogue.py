"""Catalogue jobs: the latest variable list, declared-schema codebooks, key conflicts,
meta labels and the survey name master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import catalogue as CT
from quire.functions.versions import is_definition_path, is_response_path, survey_from_path
from quire.operators.wording import suggest_labels
from quire.plans.definitions import Definitions, materialize
from quire.plans.responses import Responses
from quire.sources.names import survey_name_lookup as name_lookup
from quire.session import new_run_folder
from quire.sources import sinks as S
from quire.sources.tables import Tables


def _defs(spark: SparkSession, folder: str) -> Definitions:
    return Definitions(Tables(spark, folder))


def build_latest_catalogue(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Distinct variable list of each survey's newest questionnaire version, published as
    one Avro catalogue per survey under ``output`` (an existing survey catalogue is never
    overwritten); returns the catalogue read back."""
    output = (output or new_run_folder(spark, "latest-catalogue")).rstrip("/")
    S.write_catalogue(CT.latest_catalogue(_defs(spark, folder).latest_codebook), output)
    return S.read_catalogue(spark, output)


def union_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """All codebooks combined under the declared 15-column codebook schema."""
    return CT.union_to_schema(_defs(spark, folder).codebook)


def codebook_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated option codes within a variable and labels differing only in case."""
    return CT.key_conflicts(_defs(spark, folder).codebook)


def map_meta_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each question with its cross-survey meta label."""
    t = Tables(spark, folder)
    return CT.meta_labels(Definitions(t).codebook, t.label_mapping)


def suggest_meta_labels(spark: SparkSession, folder: str) -> DataFrame:
    """A meta label for each question that has none, taken from the most similarly worded
    question of any survey that has one."""
    t = Tables(spark, folder)
    codebook = Definitions(t).codebook
    labels = CT.meta_labels(codebook, t.label_mapping).select("surveyid", "version", "qlabel", "meta_label").distinct()
    titles = codebook.select("surveyid", "version", "qlabel", "qtitle").distinct()
    questions = titles.join(labels, ["surveyid", "version", "qlabel"])
    return suggest_labels(materialize(questions.select("surveyid", "qlabel", "qtitle", "meta_label").distinct(), "question-titles"))


def survey_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One display name per case-insensitive survey id."""
    return name_lookup(Tables(spark, folder).survey_names)


def scan_by_survey(spark: SparkSession, folder: str, allow: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Files to process per survey folder, limited to an allow-list (empty: all surveys);
    files in deeper folders such as ``processed/`` are skipped."""
    t = Tables(spark, folder)
    docs = (t.survey_docs.where(is_definition_path("path"))
            .select("path", "arrived_at", F.lit("definition").alias("kind")))
    lines = (t.response_lines.where(is_response_path("path"))
             .select("path", "arrived_at", F.lit("responses").alias("kind")))
    files = docs.unionByName(lines).withColumn("surveyid", survey_from_path("path"))
    if allow:
        files = files.where(F.col("surveyid").isin(*allow))
    return files.groupBy("surveyid", "path", "kind").agg(
        F.count("*").alias("n_rows"), F.min("arrived_at").alias("first_arrived_at"))


def meta_label_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers and respondents per cross-survey meta label and survey."""
    t = Tables(spark, folder)
    resp = Responses(t)
    decoded = resp.decode_answers("latest").where(F.col("qlabel").isNotNull())
    labels = (CT.meta_labels(resp.latest_codebook, t.label_mapping).where(F.col("meta_label").isNotNull())
              .select("surveyid", "qlabel", "meta_label").distinct())
    j = decoded.join(F.broadcast(labels), ["surveyid", "qlabel"])
    return j.groupBy("meta_label", "surveyid").agg(
        F.count("*").alias("n_answers"), F.countDistinct("createdUid").alias("n_respondents"))


def prefix_codebook_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The response fact with codebook-derived columns prefixed ``datamap_``."""
    return CT.prefix_codebook_columns(Responses(Tables(spark, folder)).fact())


# Reference SQL (DuckDB) of the lookup and file-listing queries; the tests compare each
# query with its statement.
SURVEY_NAME_LOOKUP_SQL = r"""
SELECT survey_key, min(name) AS surveyname
FROM (SELECT lower(trim(survey_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS survey_key,
             trim(survey_friendly_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS name
      FROM survey_names)
WHERE survey_key IS NOT NULL AND survey_key <> ''
GROUP BY survey_key
"""

SCAN_BY_SURVEY_SQL = r"""
SELECT regexp_extract(path, '^/landing/surveys/([^/]+)/', 1) AS surveyid, path, kind, count(*) AS n_rows,
       min(arrived_at)::TIMESTAMP AS first_arrived_at
FROM (SELECT path, arrived_at, 'definition' AS kind FROM survey_docs
      WHERE regexp_matches(path, '^/landing/surveys/[^/]+/surveyxml/[^/]+$')
      UNION ALL
      SELECT path, arrived_at, 'responses' FROM response_lines
      WHERE regexp_matches(path, '^/landing/surveys/[^/]+/data/[^/]+$'))
GROUP BY ALL
"""
