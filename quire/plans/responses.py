"""Response jobs: read raw response lines, melt and decode answers, build the fact and
report on respondents and answers."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import swap_day_month
from quire.functions.markers import version_number
from quire.operators import decode as DE
from quire.operators import responses as R
from quire.operators.codebook import OPEN_END_TYPE
from quire.plans.definitions import Definitions
from quire.schemas import FACT_COLUMNS, RESPONSE_BASE_COLUMNS
from quire.sources.names import survey_key
from quire.sources.responses import bad_lines, classify_lines, line_texts, respondent_records
from quire.session import new_run_folder
from quire.sources import sinks as S
from quire.sources.tables import Tables

# Columns a decode report carries from the answer side.
RESPONDENT_COLUMNS = ["surveyid", "path", "record", "session", "createdUid", "r_version"]
ANSWER_COLUMNS = [*RESPONDENT_COLUMNS, "variable", "value"]
DECODE_COLUMNS = ANSWER_COLUMNS + ["outcome", "label", "qlabel", "qtitle", "values_title", "values_value",
                                   "Coalesced_Value"]
# Columns the fact carries from the respondent.
FACT_RESPONDENT_COLUMNS = ["path", "xMO", "dcua", "ipAddress", "markers", "qtime", "record", "session", "status", "url",
                           "userAgent", "uuid", "r_remerged", "r_version", "createdUid", "surveyid", "date_dmy", "start_dmy"]
# Control types whose answers are free text.
FREE_TEXT_TYPES = [OPEN_END_TYPE, "textarea"]
# A word of free text: a maximal run of ASCII letters, digits and underscores.
NON_WORD = r"[^A-Za-z0-9_]+"


class Responses:
    """The chain from raw response lines to respondents and melted answers."""

    def __init__(self, tables: Tables, definitions: Definitions | None = None):
        self.tables = tables
        self.definitions = definitions or Definitions(tables)

    @cached_property
    def classified(self) -> DataFrame:
        return classify_lines(self.tables.response_lines)

    @cached_property
    def texts(self) -> DataFrame:
        return line_texts(self.tables.response_lines)

    @cached_property
    def records(self) -> DataFrame:
        return respondent_records(self.texts)

    @cached_property
    def respondents(self) -> DataFrame:
        return R.with_respondent_fields(self.records)

    @cached_property
    def melted(self) -> DataFrame:
        return R.melt(self.respondents, "path", "line_no", "surveyid", "createdUid", "record", "session",
                      "r_version")

    @cached_property
    def latest_codebook(self) -> DataFrame:
        return self.definitions.latest_codebook

    def decode_answers(self, policy: str = "latest") -> DataFrame:
        """Answers decoded against each survey's latest codebook (``policy='latest'``) or
        against the version each respondent answered (``policy='respondent'``)."""
        cols = {"label": F.col("label"), "qlabel": F.col("qlabel"), "qtitle": F.col("qtitle")}
        coded = {**cols, "values_title": F.col("values_title"), "values_value": F.col("values_value")}
        if policy == "latest":
            return decoded_answers(self.respondents, self.latest_codebook)
        if policy == "respondent":
            versions = self.definitions.chosen.select("surveyid", "version")
            resolved = R.resolve_versions(self.respondents, versions)
            own = resolved.withColumn("r_version", F.col("dm_version"))
            answers = R.distinct_answers(own, *RESPONDENT_COLUMNS)
            out = DE.decode(answers, self.definitions.codebook, coded, cols, "r_version", describe_by_version=True)
        else:
            raise ValueError(f"unknown version policy {policy!r}")
        return _with_display_value(out)

    @cached_property
    def stored_lines(self) -> DataFrame:
        """Every line by its ``kind``, for jobs that need the bad ones and the fact: lines are read and parsed once.
        Good ones have what the fact takes of a respondent, bad ones their text."""
        lines = R.numbered(R.with_respondent_fields(respondent_records(self.classified)))
        lines = lines.select("kind", "line", "line_no", *FACT_RESPONDENT_COLUMNS, "answers", "_given", "_row")
        return S.stage(lines, new_run_folder(self.tables.spark, "parsed-lines"), "kind")

    def fact(self, respondents: DataFrame | None = None) -> DataFrame:
        """The 43-column response fact, decoded against each survey's latest codebook.
        Rows equal in every column are kept once per file. ``respondents`` stand in for those of the raw lines."""
        return response_fact(self.respondents if respondents is None else respondents, self.latest_codebook, self.definitions.names)


def response_fact(respondents: DataFrame, latest_codebook: DataFrame, names: DataFrame) -> DataFrame:
    """The 43-column fact of respondent records (``with_respondent_fields`` output):
    every answer decoded against ``latest_codebook``, with the survey's display name from
    the cleaned name master ``names`` (empty when missing). Rows equal in every column
    are kept once per file.

    Respondents are range-partitioned by survey, file and id before their answers are taken
    apart (ranges are sampled, so a large survey spreads over many tasks while a task holds few
    surveys). A respondent is many times smaller than its fact rows, which are never shuffled,
    and the survey-partitioned write makes about one file per task instead of one per task
    and survey."""
    resp = respondents.withColumn("_k", survey_key("surveyid")).join(
        F.broadcast(names.withColumnRenamed("survey_key", "_k")), "_k", "left").drop("_k")
    resp = resp.withColumn("survey_name", F.coalesce(F.col("surveyname"), F.lit("")))
    answers = R.distinct_answers(resp, *FACT_RESPONDENT_COLUMNS, "survey_name", by=("surveyid", "path", "createdUid"))
    shared = {"label": F.col("label"), "qlabel": F.col("qlabel"), "qtitle": F.btrim(F.col("qtitle")),
              "qalttitle": F.col("qalttitle"), "rowTitle": F.col("rowTitle"), "colTitle": F.col("colTitle"),
              "title": F.btrim(F.col("title")), "type": F.col("type"), "collabel": F.col("col"),
              "rowlabel": F.col("row"), "dm_version": F.col("version"), "dm_remerged": F.col("remerged")}
    coded = {**shared, **{c: F.col(c) for c in ["values_title", "values_value", "qwhere", "rowwhere", "colwhere",
                                                 "qcond", "rowcond", "colcond", "qrowcond", "qcolcond"]}}
    out = DE.decode(answers, latest_codebook, coded, shared, "r_version", describe_by_version=False)
    out = (out.withColumn("Coalesced_Value", F.when(F.col("outcome") == "decoded", F.col("values_title"))
                                               .otherwise(F.col("value")))
              .withColumnRenamed("date_dmy", "date").withColumnRenamed("start_dmy", "start_date"))
    return out.select(*FACT_COLUMNS)


def decoded_answers(respondents: DataFrame, latest_codebook: DataFrame, coded_only: bool = False) -> DataFrame:
    """Respondents' answers decoded against each survey's latest codebook, one row per answer
    and match, equal rows once (the ``decode_answers`` report); with ``coded_only`` those
    that match an option, and whether their ``createdUid`` may come ``again`` with it."""
    cols = {"label": F.col("label"), "qlabel": F.col("qlabel"), "qtitle": F.col("qtitle")}
    coded = {**cols, "values_title": F.col("values_title"), "values_value": F.col("values_value")}
    if not coded_only:
        answers = R.distinct_answers(respondents, *RESPONDENT_COLUMNS)
        return _with_display_value(DE.decode(answers, latest_codebook, coded, cols, "r_version", describe_by_version=False))
    answers = R.distinct_answers(respondents, *RESPONDENT_COLUMNS, person="createdUid")
    # An answer can match several records of one text.
    option = Window.partitionBy("surveyid", "label", "values_value", "values_title")
    records = F.collect_set(F.struct("version", "qlabel", "qtitle")).over(option)
    codebook = latest_codebook.where(F.col("values_value").isNotNull()).withColumn("twofold", F.size(records) > 1)
    out = DE.decode(answers, codebook, {**coded, "twofold": F.col("twofold")}, cols, "r_version", describe_by_version=False,
                    coded_only=True)
    return _with_display_value(out.withColumn("again", F.col("again") | F.col("twofold")), "again")


def _with_display_value(decoded: DataFrame, *more: str) -> DataFrame:
    return decoded.withColumn(
        "Coalesced_Value", F.when(F.col("outcome") == "decoded", F.col("values_title")).otherwise(F.col("value"))
    ).select(*DECODE_COLUMNS, *more)


def option_counts(decoded: DataFrame) -> DataFrame:
    """Respondents (distinct non-NULL ``createdUid``) and answers per decoded option text
    of each variable. Only respondents that may come ``again`` with an option are compared; the others are
    counted where they are."""
    d = decoded.where(F.col("outcome") == "decoded")
    once, others = F.when(~F.col("again"), F.col("createdUid")), F.when(F.col("again"), F.col("createdUid"))
    return d.groupBy("surveyid", "label", "Coalesced_Value").agg(
        (F.count(once) + F.countDistinct(others)).alias("n_respondents"), F.count("*").alias("n_answers"))


def _resp(spark: SparkSession, folder: str) -> Responses:
    return Responses(Tables(spark, folder))


def read_responses(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One typed row per readable respondent record: base variables and an answers map.
    Unreadable lines are quarantined (path, line number, text) as Parquet under
    ``output/quarantine``."""
    output = (output or new_run_folder(spark, "read-responses")).rstrip("/")
    resp = _resp(spark, folder)
    bad_lines(resp.classified).write.mode("overwrite").parquet(f"{output}/quarantine")
    return resp.records.select("surveyid", "path", "line_no", *RESPONSE_BASE_COLUMNS, "answers")


def bad_response_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine report: response lines that are not one JSON object."""
    return bad_lines(_resp(spark, folder).classified)


def respondent_uid(spark: SparkSession, folder: str) -> DataFrame:
    """The survey-qualified respondent id of every record."""
    return _resp(spark, folder).respondents.select("path", "line_no", "surveyid", "createdUid")


def melt_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Answers in long form: one row per respondent and answered variable."""
    return _resp(spark, folder).melted.select("path", "line_no", "surveyid", "createdUid", "variable", "value")


def marker_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Questionnaire version, revision stamp and floored version from the markers."""
    return _resp(spark, folder).respondents.select("path", "line_no", "surveyid", "markers", "r_version",
                                                  "r_remerged", "r_version_floor")


def reformat_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents' month-first dates in the published day-first forms."""
    return _resp(spark, folder).respondents.select("path", "line_no", "date", F.col("date_dmy"),
                                                  F.col("start_dmy"), swap_day_month("date").alias("date_swapped"))


def versions_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Questionnaire versions each response file's respondents answered, with counts."""
    r = _resp(spark, folder).respondents
    return (r.groupBy("surveyid", "path", "r_version").agg(F.count("*").alias("n_respondents"))
             .select("surveyid", "path", "r_version", version_number("r_version").alias("version_no"), "n_respondents"))


def resolve_version(spark: SparkSession, folder: str) -> DataFrame:
    """The codebook version that decodes each respondent."""
    resp = _resp(spark, folder)
    versions = resp.definitions.chosen.select("surveyid", "version")
    resolved = R.resolve_versions(resp.respondents, versions)
    return resolved.select("path", "line_no", "surveyid", "r_version", "dm_version",
                           F.col("dm_version").isNotNull().alias("resolved"))


def decode_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Every answer decoded against its survey's latest codebook."""
    return _resp(spark, folder).decode_answers("latest")


def decode_answers_respondent_version(spark: SparkSession, folder: str) -> DataFrame:
    """Every answer decoded against the codebook version its respondent answered."""
    return _resp(spark, folder).decode_answers("respondent")


def option_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents and answers per option of each question, in words."""
    resp = _resp(spark, folder)
    return option_counts(decoded_answers(resp.respondents, resp.latest_codebook, coded_only=True))


def decode_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Answers and respondents per survey, respondent version and decode outcome."""
    d = _resp(spark, folder).decode_answers("latest")
    return d.groupBy("surveyid", "r_version", "outcome").agg(
        F.count("*").alias("n_answers"), F.countDistinct("createdUid").alias("n_respondents"))


def unknown_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Answer keys that no codebook version of their survey defines."""
    resp = _resp(spark, folder)
    m = resp.melted.where(F.col("variable").isNotNull())
    known = resp.definitions.codebook.select("surveyid", DE.normalised_label("label").alias("_norm")).distinct()
    unknown = m.withColumn("_norm", DE.normalised_label("variable")).join(known, ["surveyid", "_norm"], "left_anti")
    return unknown.groupBy("surveyid", "variable").agg(
        F.count("*").alias("n_answers"), F.countDistinct("createdUid").alias("n_respondents"))


def respondent_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents, completes, empty records and mean answers per survey and version."""
    r = _resp(spark, folder).respondents.withColumn("_n", R.answer_count())
    return r.groupBy("surveyid", "r_version").agg(
        F.count("*").alias("n_respondents"),
        F.count(F.when(F.col("status") == "3", 1)).alias("n_complete"),
        F.count(F.when(F.col("_n") == 0, 1)).alias("n_empty"),
        F.avg("_n").alias("avg_answers"))


def duplicate_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """Respondent ids recorded on more than one line, with files and record variants."""
    r = _resp(spark, folder).records.where(F.col("uuid").isNotNull())
    g = r.groupBy("surveyid", "uuid").agg(
        F.count("*").alias("n_lines"), F.countDistinct("path").alias("n_files"),
        F.countDistinct(F.sha2("record_text", 256)).alias("n_versions"))
    return g.where(F.col("n_lines") >= 2)


def _open_ends(resp: Responses) -> DataFrame:
    text_vars = (resp.latest_codebook.where(F.col("type").isin(*FREE_TEXT_TYPES))
                 .select("surveyid", F.col("label").alias("variable")).distinct())
    m = resp.melted.where(F.regexp_replace("value", r"^\s+|\s+$", "") != "")
    return m.join(text_vars, ["surveyid", "variable"], "left_semi")


def open_end_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The free-text answers respondents typed."""
    o = _open_ends(_resp(spark, folder))
    return o.select("path", "line_no", "surveyid", "createdUid", "variable", "value",
                    F.char_length("value").cast("int").alias("n_chars"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word of the free-text answers, per survey (case counts)."""
    o = _open_ends(_resp(spark, folder))
    words = o.select("surveyid", F.explode(F.split("value", NON_WORD)).alias("word")).where(F.col("word") != "")
    return words.groupBy("surveyid", "word").agg(F.count("*").alias("n"))


def build_response_fact(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The 43-column response fact of every response file, written as Avro under
    ``output/fact`` partitioned by survey (replacing only the surveys written), with the
    unreadable lines quarantined under ``output/quarantine``; returns the fact read back."""
    output = (output or new_run_folder(spark, "response-fact")).rstrip("/")
    resp = _resp(spark, folder)
    lines = resp.stored_lines
    bad_lines(lines.where("kind = 'bad'")).write.mode("overwrite").parquet(f"{output}/quarantine")
    S.write_fact_avro(resp.fact(lines.where("kind = 'good'")), f"{output}/fact")
    return S.read_fact_avro(spark, f"{output}/fact")


# Reference SQL (DuckDB, tables registered as views under their names) stating what the
# respondent queries return, straight from the raw lines; the tests compare each query
# with its statement. RESPONDENT_LINES_SQL is the shared prefix: every good line with its
# record text, parsed map, base variables, answer count, marker version and dates.
RESPONDENT_LINES_SQL = r"""
WITH lines AS (
  SELECT path, line_no, line, arrived_at,
         regexp_extract(path, '^/landing/surveys/([^/]+)/', 1) AS surveyid,
         trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t
  FROM response_lines
  WHERE regexp_matches(path, '^/landing/surveys/[^/]+/data/[^/]+$')
), recs AS (
  SELECT *, CASE WHEN t IN ('[', ']', '') THEN NULL
                 WHEN starts_with(t, ',') THEN substr(t, 2)
                 WHEN ends_with(t, ',') THEN substr(t, 1, length(t) - 1)
                 ELSE t END AS rec
  FROM lines
), checked AS (
  SELECT *, CASE WHEN json_valid(rec) THEN json_type(rec::JSON) = 'OBJECT' ELSE false END AS one_object
  FROM recs WHERE rec IS NOT NULL
), good AS (
  SELECT surveyid, path, line_no, arrived_at, rec, json_transform(rec, '"MAP(VARCHAR, JSON)"') AS m
  FROM checked WHERE one_object
), base AS (
  SELECT surveyid, path, line_no, arrived_at, rec,
         json_extract_string(rec, '$.uuid') AS uuid, json_extract_string(rec, '$.status') AS status,
         json_extract_string(rec, '$.markers') AS markers, json_extract_string(rec, '$.date') AS date,
         json_extract_string(rec, '$.start_date') AS start_date,
         length(list_filter(map_entries(m), lambda e: e.value IS NOT NULL AND NOT list_contains(
           ['uuid', 'record', 'session', 'status', 'url', 'markers', 'date', 'start_date', 'qtime', 'userAgent',
            'ipAddress', 'source', 'list', 'vbrowser', 'vos', 'vmobiledevice', 'dcua', 'xMO', 'accnum',
            'createdUid', 'vlist', 'vmobileos', 'hIEversion', 'version', 'variable', 'value'], e.key))) AS n_answers
  FROM good
), marked AS (
  SELECT *, split_part(markers, ',', 1) AS m1,
         regexp_extract(date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})',
                        ['mo', 'd', 'y', 'h', 'mi']) AS dp,
         regexp_extract(start_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})',
                        ['mo', 'd', 'y', 'h', 'mi']) AS sp
  FROM base
), respondents AS (
  SELECT *,
         CASE WHEN m1 IS NULL OR m1 = '' OR strpos(m1, '_') = 0 THEN 'v1'
              ELSE regexp_extract(m1, '_([^_]*)$', 1) END AS r_version,
         CASE WHEN strpos(m1, '_') > 0 THEN m1 ELSE 'v26' END AS r_remerged,
         CASE WHEN dp.mo <> '' AND TRY_CAST(dp.h AS INTEGER) <= 23 AND TRY_CAST(dp.mi AS INTEGER) <= 59
              THEN TRY_CAST(dp.y || '-' || lpad(dp.mo, 2, '0') || '-' || lpad(dp.d, 2, '0') AS DATE) END AS day,
         CASE WHEN sp.mo <> '' AND TRY_CAST(sp.h AS INTEGER) <= 23 AND TRY_CAST(sp.mi AS INTEGER) <= 59
              THEN TRY_CAST(sp.y || '-' || lpad(sp.mo, 2, '0') || '-' || lpad(sp.d, 2, '0') AS DATE) END AS start_day
  FROM marked
)
"""

RESPONDENT_UID_SQL = RESPONDENT_LINES_SQL + """
SELECT path, line_no, surveyid, uuid || '_' || surveyid AS createdUid FROM respondents
"""

MARKER_VERSIONS_SQL = RESPONDENT_LINES_SQL + """
SELECT path, line_no, surveyid, markers, r_version, r_remerged,
       CASE WHEN regexp_matches(r_version, '^v[0-9]+$') AND TRY_CAST(substr(r_version, 2) AS INTEGER) >= 26
            THEN r_version ELSE 'v26' END AS r_version_floor
FROM respondents
"""

REFORMAT_DATES_SQL = RESPONDENT_LINES_SQL + """
SELECT path, line_no, date,
       CASE WHEN day IS NOT NULL THEN strftime(day, '%d/%m/%Y') || ' ' || lpad(dp.h, 2, '0') || ':' || lpad(dp.mi, 2, '0')
            END AS date_dmy,
       CASE WHEN start_day IS NOT NULL
            THEN strftime(start_day, '%d/%m/%Y') || ' ' || lpad(sp.h, 2, '0') || ':' || lpad(sp.mi, 2, '0') END AS start_dmy,
       CASE WHEN date IS NULL OR strpos(date, '/') = 0 THEN ''
            ELSE (WITH q AS (SELECT length(date) - strpos(reverse(date), '/') AS p)
                  SELECT CASE WHEN p >= 5 AND length(date) >= 10 AND p + 1 <= 10
                              THEN substr(date, p - 1, 3) || substr(date, p - 4, 2) || '/' || substr(date, p + 2, 9 - p)
                              ELSE '' END FROM q) END AS date_swapped
FROM respondents
"""

VERSIONS_IN_USE_SQL = RESPONDENT_LINES_SQL + """
SELECT surveyid, path, r_version,
       CASE WHEN regexp_matches(r_version, '^v[0-9]+$') THEN TRY_CAST(substr(r_version, 2) AS INTEGER) END AS version_no,
       count(*) AS n_respondents
FROM respondents GROUP BY surveyid, path, r_version
"""

RESPONDENT_COMPLETION_SQL = RESPONDENT_LINES_SQL + """
SELECT surveyid, r_version, count(*) AS n_respondents,
       count(*) FILTER (WHERE status = '3') AS n_complete,
       count(*) FILTER (WHERE n_answers = 0) AS n_empty,
       avg(n_answers) AS avg_answers
FROM respondents GROUP BY surveyid, r_version
"""

DUPLICATE_RESPONDENTS_SQL = RESPONDENT_LINES_SQL + """
SELECT surveyid, uuid, count(*) AS n_lines, count(DISTINCT path) AS n_files, count(DISTINCT rec) AS n_versions
FROM respondents WHERE uuid IS NOT NULL
GROUP BY surveyid, uuid HAVING count(*) >= 2
"""

BAD_RESPONSE_LINES_SQL = RESPONDENT_LINES_SQL + """
SELECT path, line_no, surveyid, line, count(*) OVER (PARTITION BY path) AS n_bad_in_file
FROM checked WHERE NOT one_object
"""
