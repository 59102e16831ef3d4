"""Lookup files as they are delivered: lines of text without a header or quotes.

Each reader returns the table and the lines it can't use, so that a damaged line is seen and
doesn't shift the fields of a good one. An empty field is NULL; blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAME_COLUMNS = ["survey_friendly_name", "survey_id"]
MAPPING_COLUMNS = ["survey_name", "question_label", "meta_label", "mapped_on", "source"]


def _split(spark: SparkSession, path: str, pattern: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")).where("trim(line) != ''")
    usable = F.col("line").rlike(pattern)
    fields = [F.nullif(F.regexp_extract("line", pattern, i), F.lit("")).alias(name) for i, name in enumerate(columns, 1)]
    return lines.where(usable).select(*fields), lines.where(~usable)


def read_survey_names(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Survey names from lines ``name,id``. A name may hold commas itself; the id follows the last one."""
    names, rejected = _split(spark, path, "^(.*),([^,]*)$", NAME_COLUMNS)
    return names.select("survey_id", "survey_friendly_name"), rejected


def read_label_mapping(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The label mapping from lines of five tab-separated fields."""
    return _split(spark, path, "^" + "\t".join(["([^\t]*)"] * len(MAPPING_COLUMNS)) + "$", MAPPING_COLUMNS)
