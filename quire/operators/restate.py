"""What a newer codebook changes in answers that were already published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.questions import latest_versions


def affected_surveys(chosen: DataFrame, parse_ledger: DataFrame) -> DataFrame:
    """Surveys whose newest definition is newer than the newest published one: ``new`` and
    ``old`` are the version texts, ``new_version`` and ``old_version`` their numbers (NULL when
    no version was published)."""
    published = chosen.join(parse_ledger.select("surveyid", "version").distinct(), ["surveyid", "version"], "left_semi")
    new = latest_versions(chosen).select("surveyid", F.col("version").alias("new"), F.col("version_no").alias("new_version"))
    old = latest_versions(published).select("surveyid", F.col("version").alias("old"),
                                            F.col("version_no").alias("old_version"))
    return new.join(old, "surveyid", "left").where(~F.col("old").eqNullSafe(F.col("new")))


def changed_answers(melted: DataFrame, codebook: DataFrame, affected: DataFrame) -> DataFrame:
    """Answers of affected surveys that read differently with the new codebook.

    A codebook only puts an answer into words when the respondent answered that very version;
    otherwise the answer keeps its own text. So the codebooks alone tell which options read differently.
    Answers meet these where they are, and only those found among them are counted."""
    either = F.col("r_version").eqNullSafe(F.col("old")) | F.col("r_version").eqNullSafe(F.col("new"))
    texts = (codebook.where(F.col("values_value").isNotNull() & F.col("label").isNotNull())
             .groupBy("surveyid", F.col("version").alias("r_version"), F.col("label").alias("variable"),
                      F.col("values_value").alias("value"))
             .agg(F.array_sort(F.collect_set("values_title")).alias("texts")))
    as_written = F.array("value")

    def reading(version: str):
        return F.when(F.col("r_version") == F.col(version), F.col("texts")).otherwise(as_written)

    option = ["surveyid", "r_version", "variable", "value"]
    changed = (texts.join(affected, "surveyid").where(either)
               .withColumn("old_texts", reading("old")).withColumn("new_texts", reading("new"))
               .where(F.col("old_texts") != F.col("new_texts"))
               .select(*option, "old_version", "new_version", "old_texts", "new_texts"))
    return (melted.join(F.broadcast(changed), option)
            .groupBy("surveyid", "old_version", "new_version", "r_version", "variable", "value", "old_texts", "new_texts")
            .agg(F.count("*").alias("n_answers")))
