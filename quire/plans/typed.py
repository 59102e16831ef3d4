"""Response records as typed tables, one for each survey."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from multiprocessing.pool import ThreadPool
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import new_run_folder
from quire.sources.sinks import stage
from quire.sources.tables import Tables
from quire.sources.typed import inferred_types, raw_fields, typed_records

#: Surveys written at the same time.
WRITERS = 8
PLACE = ["path", "line_no"]


def survey_table(output: str, surveyid: str) -> str:
    """Where a survey's typed records are."""
    return f"{output.rstrip('/')}/records/{quote(surveyid, safe='')}"


def infer_response_schema(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The type of every variable of every survey, inferred from all its records.

    Also writes each survey's records as a Parquet table with these column types under
    ``output/records``: a row for each good line, with its ``path`` and ``line_no``. Surveys have different
    columns, so each is a write of its own; a task reads only its survey's lines."""
    output = (output or new_run_folder(spark, "typed-records")).rstrip("/")
    lines = f"{output}/lines"
    (raw_fields(Tables(spark, folder).response_lines).withColumn("p_survey", F.col("surveyid")).hint("rebalance", "p_survey")
     .write.mode("overwrite").partitionBy("p_survey").parquet(lines))
    fields = spark.read.schema("surveyid string, path string, line_no int, fields map<string,string>, p_survey string").parquet(lines)
    types = stage(inferred_types(fields), f"{output}/schema")

    def surveys() -> Iterator[tuple[str, list[tuple[str, str]]]]:
        for surveyid, rows in groupby(types.orderBy("surveyid").toLocalIterator(), lambda r: r.surveyid):
            yield surveyid, [(r.key, r.data_type) for r in rows]

    def write(survey: tuple[str, list[tuple[str, str]]]) -> None:
        surveyid, own = survey
        rows = typed_records(fields.where(F.col("p_survey") == surveyid), own, *PLACE)
        rows.write.mode("overwrite").parquet(survey_table(output, surveyid))

    with ThreadPool(WRITERS) as writers:
        for _ in writers.imap_unordered(write, surveys()):
            pass
    return types
