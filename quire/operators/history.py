"""How long survey variables stayed the same over questionnaire versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.markers import version_number

DESCRIPTION = ["type", "title", "values_value", "values_title"]


def _distinct_texts(field: str):
    return F.array_distinct(F.filter(F.transform("description", lambda d: d[field]), lambda t: t.isNotNull()))


def variable_runs(codebook: DataFrame, versions: DataFrame) -> DataFrame:
    """The longest runs of successive versions in which a variable (``surveyid``, ``label``)
    has the same type, titles and options. ``versions`` holds every (surveyid, version), also
    those without the variable, which end a run."""
    of_survey = Window.partitionBy("surveyid")
    numbered = (versions.select("surveyid", "version", version_number("version").alias("number"))
                .where(F.col("number").isNotNull())
                .withColumn("nth", F.dense_rank().over(of_survey.orderBy("number")))
                .withColumn("newest", F.max("number").over(of_survey)))
    described = (codebook.where(F.col("label").isNotNull()).groupBy("surveyid", "version", "label")
                 .agg(F.array_sort(F.collect_set(F.struct(*DESCRIPTION))).alias("description"))
                 .join(numbered, ["surveyid", "version"]))
    in_order = Window.partitionBy("surveyid", "label").orderBy("nth")
    goes_on = ((F.lag("nth").over(in_order) == F.col("nth") - 1)
               & F.lag("description").over(in_order).eqNullSafe(F.col("description")))
    runs = (described.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(in_order)))
    return (runs.groupBy("surveyid", "label", "run")
            .agg(F.min("number").alias("from_version"), F.max("number").alias("to_version"),
                 F.count("*").cast("int").alias("n_versions"), F.first("newest").alias("newest"),
                 F.first("description").alias("description"))
            .select("surveyid", "label", "from_version", "to_version", "n_versions",
                    (F.col("to_version") == F.col("newest")).alias("is_current"),
                    F.array_sort(_distinct_texts("title")).alias("titles"),
                    F.size(_distinct_texts("values_value")).cast("long").alias("n_options")))
