"""Response files: JSON arrays written one object per line, or JSON lines.

The files arrive as a table of text lines (``path``, ``line_no``, ``line``). Lines are
parsed independently, so the work splits across tasks however the lines are
partitioned; no file has to be read whole by one task, unlike a multi-line JSON read.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.versions import is_response_path, survey_from_path
from quire.schemas import NON_ANSWER_KEYS, RESPONSE_BASE_COLUMNS
from quire.session import new_run_folder
from quire.sources.sinks import stage

# White space trimmed from the ends of a line (the characters of the regular expression
# class \s).
WHITESPACE = " \t\n\r\f\u000b"
# A JSON number outside string literals, matched from where the previous match ended so
# that string contents are consumed whole and never searched. It is quoted before parsing
# so that a bare number keeps the text it was written with (``12.50`` stays ``12.50``).
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_BARE_NUMBER = r'\G((?:[^"0-9-]++|' + JSON_STRING + r")*+)(" + JSON_NUMBER + r")"
# What a record needs for its bare numbers to be quoted: a number that the parser would write in another way
# (a fraction, an exponent, minus zero or very many digits), or a value with values inside. Every value
# of a record follows a quote and a colon, so a short search finds them; most records have none.
_REWRITTEN = r'"\s*+:\s*+(?:[\[{]|-0|-?[0-9]++[.eE]|-?[0-9]{18})'
# A one-key object that a record cannot plausibly contain (its key is the NUL character).
_SENTINEL = '{"\\u0000":""}'


def _line_id(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c == "line_id"]


def line_texts(response_lines: DataFrame) -> DataFrame:
    """Every line of a file directly in a survey's ``data`` folder, with ``surveyid`` and
    ``record_text``: the trimmed line without one leading, else one trailing, comma; NULL
    for lines that are skipped (array brackets and blank lines). ``line_id`` is kept where the
    lines have one."""
    lines = response_lines.where(is_response_path("path"))
    # Trimming looks at every character, so only lines with white space at an end are trimmed.
    padded = reduce(or_, [F.col("line").startswith(c) | F.col("line").endswith(c) for c in WHITESPACE])
    trimmed = F.when(padded, F.btrim(F.col("line"), F.lit(WHITESPACE))).otherwise(F.col("line"))
    skipped = trimmed.isin("[", "]", "")
    record = (F.when(trimmed.startswith(","), trimmed.substr(F.lit(2), F.length(trimmed)))
              .when(trimmed.endswith(","), trimmed.substr(F.lit(1), F.length(trimmed) - 1))
              .otherwise(trimmed))
    return lines.select(*_line_id(lines), "path", "line_no", "line", "arrived_at", survey_from_path("path").alias("surveyid"),
                        F.when(~skipped, record).alias("record_text"))


def _record_objects(record_text) -> Column:
    """The record text parsed as the first element of an array whose second element is a
    sentinel object (bare numbers quoted first). The JSON parser stops at the end of the
    first value and ignores what follows, so trailing text or a second object makes the
    array invalid or moves the sentinel."""
    record_text = F.col(record_text) if isinstance(record_text, str) else record_text
    quoted = F.when(record_text.rlike(_REWRITTEN), F.regexp_replace(record_text, _BARE_NUMBER, '$1"$2"')).otherwise(record_text)
    return F.from_json(F.concat(F.lit("["), quoted, F.lit("," + _SENTINEL + "]")), "array<map<string,string>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _one_object(objects) -> Column:
    """The first element of a ``_record_objects`` array when the text was exactly one JSON
    object, else NULL."""
    objects = F.col(objects) if isinstance(objects, str) else objects
    last = F.get(objects, 1)
    whole = (F.size(objects) == 2) & (F.size(last) == 1) & (F.try_element_at(last, F.lit("\x00")) == "")
    return F.when(whole, F.get(objects, 0))


def parse_record(record_text) -> Column:
    """The JSON object of a record as a map of strings, NULL when the text is not exactly
    one JSON object. As one expression it refers to the parse several times; jobs use
    ``with_fields``, which parses each line once."""
    return _one_object(_record_objects(record_text))


def with_fields(df: DataFrame, record_text: str = "record_text", name: str = "fields") -> DataFrame:
    """``df`` with the parsed record map ``name`` (NULL for a text that is not one JSON
    object). The parse is a projection of its own and the checks a second one over its
    result; the optimizer does not merge the two, because that would repeat the parse."""
    parsed = df.withColumn("_objects", _record_objects(record_text))
    return parsed.withColumn(name, _one_object("_objects")).drop("_objects")


def classify_lines(response_lines: DataFrame) -> DataFrame:
    """``line_texts`` with the parsed ``fields`` map and ``kind``: ``skipped``, ``good`` or
    ``bad``."""
    parsed = with_fields(line_texts(response_lines))
    return parsed.withColumn("kind", F.when(F.col("record_text").isNull(), "skipped")
                                      .when(F.col("fields").isNull(), "bad").otherwise("good"))


def respondent_records(texts: DataFrame) -> DataFrame:
    """One typed row per good line of ``line_texts``: the base variables as columns and
    every other key in ``answers`` (spelled as written, JSON null kept as a NULL value).

    Each line is parsed once, in a projection below the generator: a bad line parses to
    NULL and the generator over the one-element array of its parse drops it. A filter
    on the parse would be pushed below the projection and parse every line twice, and a
    parse inside the generator expression is evaluated once per reference.

    Lines of ``classify_lines`` are parsed already. Of them all stay, with their ``kind`` and, if bad, their
    ``line``, so that one pass can store the records and the bad lines."""
    if "kind" in texts.columns:
        good, told = texts, ["kind", F.when(F.col("kind") == "bad", F.col("line")).alias("line")]
    else:
        parsed = with_fields(texts.where(F.col("record_text").isNotNull())
                             .select(*_line_id(texts), "surveyid", "path", "line_no", "record_text", "arrived_at"))
        good, told = parsed.select(*_line_id(parsed), "surveyid", "path", "line_no", "record_text", "arrived_at",
                                   F.explode(F.filter(F.array("fields"), lambda m: m.isNotNull())).alias("fields")), []
    base = [F.try_element_at("fields", F.lit(k)).alias(k) for k in RESPONSE_BASE_COLUMNS]
    excluded = F.array(*[F.lit(k) for k in NON_ANSWER_KEYS])
    answers = F.map_filter("fields", lambda k, v: ~F.array_contains(excluded, k))
    return good.select(*_line_id(good), "surveyid", "path", "line_no", *base, answers.alias("answers"),
                       "record_text", "arrived_at", *told)


def bad_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor one JSON object, with the bad-line count of
    their file. The count is an aggregate joined back by path, so a file with very many
    bad lines is counted with partial aggregation instead of in one task. The lines are picked
    by a generator, because a filter would be pushed below the parse and repeat it, and the few
    found are staged, so that the raw lines are read and parsed once."""
    found = F.when(F.col("kind") == "bad", F.struct("path", "line_no", "surveyid", "line"))
    bad = classified.select(F.explode(F.filter(F.array(found), lambda b: b.isNotNull())).alias("bad")).select("bad.*")
    bad = stage(bad, new_run_folder(classified.sparkSession, "bad-lines"))
    per_file = bad.groupBy("path").agg(F.count("*").alias("n_bad_in_file"))
    return bad.join(per_file, "path").select("path", "line_no", "surveyid", "line", "n_bad_in_file")
