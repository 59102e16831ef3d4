"""Lookup tables: the survey name master and the cross-survey label mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import trim_whitespace


def survey_key(surveyid) -> Column:
    """How a survey id is matched against the name master: trimmed, lower case."""
    surveyid = F.col(surveyid) if isinstance(surveyid, str) else surveyid
    return F.lower(trim_whitespace(surveyid))


def survey_name_lookup(survey_names: DataFrame) -> DataFrame:
    """One display name per cleaned survey id. Ids differing only in case or surrounding
    white space are one survey; of several names the smallest (by code point) wins, so the
    result does not depend on file order."""
    cleaned = survey_names.select(survey_key("survey_id").alias("survey_key"),
                                  trim_whitespace("survey_friendly_name").alias("name"))
    return (cleaned.where(F.col("survey_key").isNotNull() & (F.col("survey_key") != ""))
                   .groupBy("survey_key").agg(F.min("name").alias("surveyname")))


def with_survey_name(df: DataFrame, names: DataFrame, how: str = "left") -> DataFrame:
    """Adds ``surveyname`` looked up by ``lower(trim(surveyid))``; ``how='inner'`` drops
    surveys missing from the master."""
    keyed = df.withColumn("_survey_key", survey_key("surveyid"))
    return keyed.join(names.withColumnRenamed("survey_key", "_survey_key"), "_survey_key", how).drop("_survey_key")
