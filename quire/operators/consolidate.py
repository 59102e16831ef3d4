"""One current record per respondent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.schemas import RESPONSE_BASE_COLUMNS

RECORD_COLUMNS = ["line_id", "arrived_at", "surveyid", "path", "line_no", *RESPONSE_BASE_COLUMNS, "answers"]


def split_repeated(rows: DataFrame, *keys: str, among: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``keys`` no other row has, and the others. ``rows`` are read more than once, so they
    should be stored; only hashes of their keys are shuffled, and those found twice are broadcast. Repeated keys
    are looked for ``among`` a smaller table that has those of all ``rows``, if there is one."""
    hashed = rows.withColumn("_alike", F.xxhash64(*keys))
    among = hashed if among is None else among.select(F.xxhash64(*keys).alias("_alike"))
    alike = F.broadcast(among.groupBy("_alike").agg(F.count("*").alias("n")).where("n > 1").select("_alike"))
    return hashed.join(alike, "_alike", "left_anti").drop("_alike"), hashed.join(alike, "_alike", "left_semi").drop("_alike")


def current_records(records: DataFrame) -> DataFrame:
    """The newest record of each respondent (``surveyid``, ``uuid``), taken whole, and
    ``n_lines``, how many lines the respondent has. The latest arrival wins, then the largest
    ``line_id``. A record without a uuid can't be matched to another and stays as it is.
    Current records of parts of the lines, which have ``n_lines`` already, fold into those of all.

    ``records`` should be stored, as they are read more than once: only respondents with several
    records are brought together, all others stay where they are. An aggregate rather than a window: each
    task keeps one record a respondent before the shuffle, so a respondent with very many lines does
    not land whole in one task."""
    respondent = F.nullif(F.col("uuid"), F.lit(""))
    n_lines = F.col("n_lines") if "n_lines" in records.columns else F.lit(1).cast("long")
    keys = ["surveyid", "respondent", "lone_line"]
    keyed = records.select(*RECORD_COLUMNS, n_lines.alias("n_lines"), respondent.alias("respondent"),
                           F.when(respondent.isNull(), F.col("line_id")).alias("lone_line"))
    alone, several = split_repeated(keyed, *keys)
    newest = F.max_by(F.struct(*RECORD_COLUMNS), F.struct("arrived_at", "line_id"))
    folded = several.groupBy(*keys).agg(newest.alias("newest"), F.sum("n_lines").alias("n_lines")).select("newest.*", "n_lines")
    return alone.select(*RECORD_COLUMNS, "n_lines").unionByName(folded)
