"""Where respondents give up, question by question."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.decode import normalised_label
from quire.operators.responses import melt

COMPLETE = "3"


def question_positions(records: DataFrame) -> DataFrame:
    """Each version's questions (``surveyid``, ``version``, ``qlabel``) with their ``position``
    in the order asked, from codebook records with ``asked_at``."""
    questions = (records.where(F.col("qlabel").isNotNull()).groupBy("surveyid", "version", "qlabel")
                 .agg(F.min("asked_at").alias("asked_at")))
    order = Window.partitionBy("surveyid", "version").orderBy("asked_at", "qlabel")
    return questions.withColumn("position", F.row_number().over(order)).drop("asked_at")


def dropoff(records: DataFrame, positions: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per question, how many response lines answer it and how many incomplete ones answer none
    after it. ``resolved`` holds the lines with ``line_id`` and ``dm_version``; an answer
    belongs to every question that has a variable of its name.

    A line's answers are gathered before anything is shuffled, into the set of positions it
    answers, which is never larger than the questionnaire."""
    variables = (records.select("surveyid", "version", "qlabel", normalised_label("label").alias("name"))
                 .where(F.col("name").isNotNull()).distinct()
                 .join(positions, ["surveyid", "version", "qlabel"])
                 .select("surveyid", "version", "name", "position").distinct())
    lines = resolved.where(F.col("dm_version").isNotNull()).withColumn(
        "complete", F.coalesce(F.col("status") == COMPLETE, F.lit(False)))
    answers = (melt(lines, "line_id", "surveyid", F.col("dm_version").alias("version"), "complete")
               .where(F.col("value") != "").withColumn("name", normalised_label("variable")).drop("variable", "value"))
    per_line = (answers.join(variables, ["surveyid", "version", "name"])
                .groupBy("line_id", "surveyid", "version", "complete")
                .agg(F.collect_set("position").alias("answered"), F.max("position").alias("last")))
    stopped = ~F.col("complete") & (F.col("position") == F.col("last"))
    counts = (per_line.withColumn("position", F.explode("answered")).groupBy("surveyid", "version", "position")
              .agg(F.count("*").alias("n_answered"), F.count_if(stopped).alias("n_stopped")))
    zero = F.lit(0).cast("long")
    return positions.join(counts, ["surveyid", "version", "position"], "left").select(
        "surveyid", "version", "qlabel", "position", F.coalesce("n_answered", zero).alias("n_answered"),
        F.coalesce("n_stopped", zero).alias("n_stopped"))
