"""Jobs on interviews as a whole: each respondent once, with the newest record, decoded by the
questionnaire version that the respondent answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import interviews as I
from quire.operators import responses as R
from quire.operators.consolidate import RECORD_COLUMNS, current_records
from quire.operators.routing import routing_report
from quire.plans.definitions import materialize
from quire.plans.responses import Responses
from quire.sources.tables import Tables


def _interviews(resp: Responses) -> DataFrame:
    """Interviews that have a codebook, with its ``version``."""
    current = R.with_respondent_fields(current_records(materialize(resp.records.select(*RECORD_COLUMNS), "records")))
    resolved = R.resolve_versions(current, resp.definitions.chosen.select("surveyid", "version"))
    return resolved.where(F.col("dm_version").isNotNull()).withColumnRenamed("dm_version", "version")


def _closed(spark: SparkSession, folder: str, *details: str) -> DataFrame:
    """Interviews that have a codebook, with their closed answers, written once."""
    resp = Responses(Tables(spark, folder))
    interviews = _interviews(resp).withColumn("network", I.network("ipAddress"))
    return materialize(I.closed_answers(interviews, resp.definitions.codebook, *details), "closed-answers")


def question_associations(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each two closed questions of a questionnaire version go together (Cramér's V,
    0 to 1), to find what drives an answer and which questions repeat each other."""
    return I.associations(_closed(spark, folder))


def anonymise_responses(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Closed answers for outside researchers: no ids, times or free text, and no combination of
    personal details that fewer than ``k`` respondents share. Rare details are left empty, the
    most telling first."""
    interviews = _closed(spark, folder, *I.DETAILS)
    groups = interviews.groupBy("surveyid", "version", *I.DETAILS).agg(F.count("*").alias("n"))
    return I.anonymised(interviews, I.details_given_up(materialize(groups, "equal-details"), k))


def check_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Questionnaire conditions against real interviews: who answered a question that its condition
    rules out, and who skipped one that they should have been asked."""
    resp = Responses(Tables(spark, folder))
    return routing_report(_interviews(resp), materialize(resp.definitions.codebook, "codebook"))
