"""Decoding answers against codebooks.

Every melted answer gets exactly one of four outcomes, and none is dropped:

* ``decoded``: a codebook record of the survey has the answer's variable as ``label``,
  its value as ``values_value`` and the matching version; the answer takes the option text.
* ``described``: no such record, but a record's label equals the variable after trimming
  spaces and lower-casing; the answer takes the question text and keeps its raw value.
* ``unknown``: neither; codebook columns are NULL.
* ``none``: the respondent answered nothing (NULL variable).

Both lookups are left joins chained on one scan of the answers; the second only applies
to rows the first missed. The codebook sides are small next to the answers and are made
distinct before joining, so that with distinct answers every output row is distinct and
no distinct is needed on the widest table. They are broadcast: their size depends on the
questionnaires, not on the number of respondents, and the answers, hundreds of times as
many, stay in the tasks that read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Stands between a label and a value. No codebook can hold it, as XML has no such character.
_BETWEEN = "\x00"


def option_key(label: Column, value: Column) -> Column:
    """A label and a value as one text, by which answers and options are matched within a row."""
    return F.concat(label, F.lit(_BETWEEN), value)


def key_label(key: Column) -> Column:
    """The label of an option's key."""
    return F.substring_index(key, _BETWEEN, 1)


def key_value(key: Column) -> Column:
    """The value of an option's key."""
    return F.substr(key, F.instr(key, _BETWEEN) + 1)


def normalised_label(c) -> Column:
    """How a variable name is matched when it has no exact code: trimmed of spaces,
    lower case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.btrim(c, F.lit(" ")))


def decode(answers: DataFrame, codebook: DataFrame, decoded_columns: dict[str, Column],
           described_columns: dict[str, Column], answer_version: str | None,
           describe_by_version: bool, coded_only: bool = False) -> DataFrame:
    """Joins ``answers`` (``surveyid``, ``variable``, ``value`` and, when given, the version
    column ``answer_version``) to ``codebook`` records.

    ``decoded_columns`` and ``described_columns`` map output names to expressions over
    codebook columns, taken from the matched record for decoded and for described answers
    (NULL otherwise). With ``answer_version`` a decoded match needs the record's version to
    equal it; with ``describe_by_version`` so does a described match. With ``coded_only``
    just the decoded answers are returned, found by a single join."""
    coded = codebook.where(F.col("values_value").isNotNull()).select(
        F.col("surveyid").alias("_dk_survey"), F.col("version").alias("_dk_version"),
        F.col("label").alias("_dk_label"), F.col("values_value").alias("_dk_code"),
        *[expr.alias(f"_d_{name}") for name, expr in decoded_columns.items()]).distinct()
    dims = codebook.select(
        F.col("surveyid").alias("_sk_survey"), F.col("version").alias("_sk_version"),
        normalised_label("label").alias("_sk_norm"),
        *[expr.alias(f"_s_{name}") for name, expr in described_columns.items()])
    if not describe_by_version:
        dims = dims.drop("_sk_version")
    dims = F.broadcast(dims.distinct().withColumn("_s_hit", F.lit(True)))
    coded = F.broadcast(coded.withColumn("_d_hit", F.lit(True)))

    a = answers
    on_code = ((a["surveyid"] == coded["_dk_survey"]) & (a["variable"] == coded["_dk_label"])
               & (a["value"] == coded["_dk_code"]))
    if answer_version is not None:
        on_code = on_code & (a[answer_version] == coded["_dk_version"])
    if coded_only:
        return a.join(coded, on_code).select(
            *[a[c] for c in a.columns], F.lit("decoded").alias("outcome"),
            *[coded[f"_d_{name}"].alias(name) for name in decoded_columns])
    j = a.join(coded, on_code, "left").drop("_dk_survey", "_dk_version", "_dk_label", "_dk_code")
    on_name = ((j["surveyid"] == dims["_sk_survey"]) & (normalised_label(j["variable"]) == dims["_sk_norm"])
               & j["_d_hit"].isNull())
    if describe_by_version:
        on_name = on_name & (j[answer_version] == dims["_sk_version"])
    j = j.join(dims, on_name, "left").drop("_sk_survey", "_sk_version", "_sk_norm")

    decoded = F.coalesce(F.col("_d_hit"), F.lit(False))
    described = F.coalesce(F.col("_s_hit"), F.lit(False))
    outcome = (F.when(F.col("variable").isNull(), "none").when(decoded, "decoded")
                .when(described, "described").otherwise("unknown"))
    out = j.withColumn("outcome", outcome)
    names = list(dict.fromkeys(list(decoded_columns) + list(described_columns)))
    for name in names:
        from_decoded = F.col(f"_d_{name}") if name in decoded_columns else F.lit(None).cast("string")
        from_described = F.col(f"_s_{name}") if name in described_columns else F.lit(None).cast("string")
        out = out.withColumn(name, F.when(decoded, from_decoded).when(described, from_described))
    drop = [c for c in out.columns if c.startswith(("_d_", "_s_", "_dk_", "_sk_"))]
    return out.drop(*drop)


def latest_version_records(codebook: DataFrame, latest: DataFrame) -> DataFrame:
    """Codebook records of each survey's version in ``latest`` (surveyid, version). A newest
    version without any variable gives no records; older ones don't stand in for it."""
    keep = latest.select("surveyid", "version")
    return codebook.join(keep, ["surveyid", "version"], "left_semi").select(*codebook.columns)
