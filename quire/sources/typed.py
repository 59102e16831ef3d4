"""Types of the values in raw response records, worked out over all of them.

Every value has a kind, a survey variable's kinds are joined with a bitwise or, and the type follows
from the result. So each task folds its own lines, and neither order nor splits matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.sources.responses import JSON_NUMBER, JSON_STRING, line_texts, with_fields

BOOLEAN, WHOLE, DECIMAL, TEXT = 1, 2, 4, 8
TYPES = {BOOLEAN: "boolean", WHOLE: "bigint", DECIMAL: "double", WHOLE | DECIMAL: "double"}
# A bare true or false is quoted behind a NUL character, which tells it from the same word as text.
_BARE_WORD = r'\G((?:[^"tf]++|' + JSON_STRING + r")*+)(true|false)"
_MARK = "\x00"
#: Digits that a double always holds.
DOUBLE_DIGITS = 15


def raw_fields(response_lines: DataFrame) -> DataFrame:
    """The fields of every good line: ``surveyid``, ``path``, ``line_no`` and the map ``fields``."""
    marked = F.regexp_replace("record_text", _BARE_WORD, r'$1"\\u0000$2"')
    texts = line_texts(response_lines).where("record_text IS NOT NULL").select("surveyid", "path", "line_no", marked.alias("record_text"))
    whole = F.filter(F.array("fields"), lambda m: m.isNotNull())  # a filter on the parse would repeat it
    return with_fields(texts).select("surveyid", "path", "line_no", F.explode(whole).alias("fields"))


def _kind(value: Column) -> Column:
    number = value.rlike(f"^{JSON_NUMBER}\\z")
    whole = ~value.rlike("[.eE]") & value.try_cast("bigint").isNotNull()
    short = F.length(F.regexp_replace(value, "[^0-9]", "")) <= DOUBLE_DIGITS
    return F.when(value.startswith(_MARK), BOOLEAN).when(number & whole, WHOLE).when(number & short, DECIMAL).otherwise(TEXT)


def inferred_types(fields: DataFrame) -> DataFrame:
    """Type and number of values of every key of every survey. Null and empty values have no say."""
    values = fields.select("surveyid", F.explode("fields").alias("key", "value"))
    given = F.coalesce(F.col("value") != "", F.lit(False))
    kinds = values.groupBy("surveyid", "key").agg(F.bit_or(F.when(given, _kind(F.col("value")))).alias("kinds"), F.count_if(given).alias("n_values"))
    kind = F.col("kinds")
    data_type = F.lit("string")
    for known, name in TYPES.items():
        data_type = F.when(kind == known, name).otherwise(data_type)
    return kinds.select("surveyid", "key", data_type.alias("data_type"), "n_values")


def typed_records(fields: DataFrame, types: list[tuple[str, str]], *keep: str) -> DataFrame:
    """``fields`` as one column for each (key, type) pair, beside ``keep``. A name that is taken, in
    whatever case, gets a number.

    A lookup in a map passes over all its keys, so one for each column would take time with the square of
    their number. Instead a record becomes a row of all its values in one pass, by way of JSON."""
    types = sorted(types)
    row = F.from_json(F.to_json("fields"), T.StructType([T.StructField(key, T.StringType()) for key, _ in types]), {"columnNameOfCorruptRecord": _MARK})
    # Keys may differ only in case, so the values go by their numbers.
    values = fields.select(*keep, F.inline(F.array(row))).toDF(*keep, *[f"_{i}" for i in range(len(types))])
    used, out = {name.lower() for name in keep}, []
    for i, (key, data_type) in enumerate(types):
        name, n = key or "_", 1
        while name.lower() in used:
            n += 1
            name = f"{key}_{n}"
        used.add(name.lower())
        value = F.ltrim(F.col(f"_{i}"), F.lit(_MARK))
        out.append((value if data_type == "string" else value.try_cast(data_type)).alias(name))
    return values.select(*keep, *out)
