"""Respondent-level fields and the wide-to-long melt of answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.dates import reformat_datetime, response_day, response_time, swap_day_month
from quire.functions.markers import (first_marker, marker_revision, marker_version, marker_version_floor,
                                     version_number)
from quire.session import new_run_folder
from quire.sources.sinks import stage


def with_respondent_fields(records: DataFrame) -> DataFrame:
    """Adds ``createdUid`` (uuid ``_`` survey, NULL without uuid), the marker version,
    revision stamp and floored version, and the day-first dates. Computed once per
    respondent, before answers are melted."""
    return (records
            .withColumn("createdUid", F.concat(F.col("uuid"), F.lit("_"), F.col("surveyid")))
            .withColumn("r_version", marker_version("markers"))
            .withColumn("r_remerged", marker_revision("markers"))
            .withColumn("r_version_floor", marker_version_floor("markers"))
            .withColumn("date_dmy", reformat_datetime("date"))
            .withColumn("start_dmy", reformat_datetime("start_date")))


def has_marker_version(markers) -> F.Column:
    """Whether the first marker carries a version (else ``v1`` is assumed)."""
    m = first_marker(markers)
    return F.coalesce(m.contains("_"), F.lit(False)) & (m != "")


def melt(respondents: DataFrame, *keep: str) -> DataFrame:
    """Wide to long: one row per respondent and non-NULL answer, keeping ``keep``
    columns. A respondent without answers keeps one row with NULL variable and value; an
    empty string is an answer."""
    answered = F.map_filter("answers", lambda k, v: v.isNotNull())
    return respondents.select(*keep, F.explode_outer(answered).alias("variable", "value"))


def numbered(respondents: DataFrame) -> DataFrame:
    """``respondents`` with their non-NULL ``answers`` only, a hash of these and a number, by which ``distinct_answers``
    tells them apart. Numbers hold only once they are stored."""
    own = respondents.withColumn("answers", F.map_filter("answers", lambda k, v: v.isNotNull()))
    return own.withColumn("_given", F.xxhash64(F.map_entries("answers"))).withColumn("_row", F.monotonically_increasing_id())


def distinct_answers(respondents: DataFrame, *keep: str, by: tuple[str, ...] = (), person: str | None = None) -> DataFrame:
    """The rows of ``melt``, equal ones once.

    Only respondents that are alike in all ``keep`` columns can have equal rows. Of those that also gave the same
    answers, the first stands for all; only the answers of those that differ are compared. All others are taken apart
    where they are. What is known of those that are alike is broadcast, because a join by shuffle would move every
    respondent twice to find them. Respondents are written once, unless they were stored ``numbered``, and, given ``by``,
    dealt out by ranges of these columns before they are taken apart.

    Given ``person``, one of ``keep``, a column ``again`` tells whether the person, or one of the variables of this
    respondent, may come more than once; where it is false, a person has each variable once at most."""
    spark = respondents.sparkSession
    stored = "_row" in respondents.columns
    own = respondents if stored else numbered(respondents)
    own = own.select(*keep, "answers", F.xxhash64(*keep).alias("_alike"), "_given", "_row")
    if not stored:
        own = stage(own, new_run_folder(spark, "respondents"))
    same = F.min("_given") == F.max("_given")
    alike = own.groupBy("_alike").agg(F.count("*").alias("n"), F.when(same, F.min("_row")).alias("_first")).where("n > 1")
    alike = F.broadcast(stage(alike.select("_alike", "_first", F.lit(True).alias("_several")), new_run_folder(spark, "alike-respondents")))
    if person:
        often = own.where(F.col(person).isNotNull()).groupBy(F.xxhash64(person).alias("_person")).agg(
            (~same | (F.min("_alike") != F.max("_alike"))).alias("_often")).where("_often")
        often = F.broadcast(stage(often, new_run_folder(spark, "persons-met-again")))
        names = F.map_keys("answers")
        own = own.withColumn("_person", F.xxhash64(person)).join(often, "_person", "left").withColumn(
            "again", F.col("_often").isNotNull() | (F.size(names) != F.size(F.array_distinct(names))))
        keep = (*keep, "again")
    alone = own.join(alike, "_alike", "left").where(F.col("_several").isNull() | (F.col("_first") == F.col("_row")))
    several = melt(own.join(alike.where(F.col("_first").isNull()), "_alike", "left_semi"), *keep)
    if by:
        alone, several = alone.repartitionByRange(*by), several.repartitionByRange(*by, "variable", "value")
    return melt(alone, *keep).unionByName(several.distinct())


def answer_count(answers_col: str = "answers") -> F.Column:
    return F.size(F.map_filter(answers_col, lambda k, v: v.isNotNull()))


def resolve_versions(respondents: DataFrame, versions: DataFrame) -> DataFrame:
    """Adds ``dm_version``: the codebook version that decodes the respondent. The survey's
    oldest version when the respondent's is at or below it, else their own version when
    it exists, else NULL. ``versions`` has one row per (surveyid, version); it is broadcast, because
    a join by shuffle would move every respondent with all answers."""
    numbered = versions.select("surveyid", version_number("version").alias("v")).where(F.col("v").isNotNull())
    summary = numbered.groupBy("surveyid").agg(F.min("v").alias("_min_v"), F.collect_set("v").alias("_all_v"))
    n = version_number("r_version")
    joined = respondents.join(F.broadcast(summary), "surveyid", "left")
    dm = (F.when(n.isNull() | F.col("_min_v").isNull(), F.lit(None))
           .when(n <= F.col("_min_v"), F.concat(F.lit("v"), F.col("_min_v").cast("string")))
           .when(F.array_contains("_all_v", n), F.concat(F.lit("v"), n.cast("string"))))
    return joined.withColumn("dm_version", dm.cast("string")).drop("_min_v", "_all_v")
