"""Questionnaire definitions: XML documents turned into nested question rows.

Spark has no XML reader that keeps mixed title text in order together with absent
attributes, so one small Python stage (``mapInArrow``) turns each document into a row of
nested columns: its questions, their row/col/choice items in document order and the
iterations of their loop. Every rule after that (exclusion, positions, codes, loops,
flattening, cleaning) is a DataFrame expression in ``quire.operators``.

Each document is parsed inside one task; documents are independent, so the stage scales
with the number of executors. Parsing stops at a DOCTYPE, before any entity is expanded, and
whatever goes wrong with one document rejects that document only.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.versions import is_definition_path, survey_from_path

# Element names of the seven question controls.
QUESTION_TAGS = ("radio", "select", "checkbox", "textarea", "number", "float", "text")
# Element names of answer items below a question.
ITEM_TAGS = ("row", "col", "choice")
# Question attributes read, with their names in the parsed row.
QUESTION_ATTRIBUTES = {"label": "label", "cond": "cond", "rowCond": "rowCond", "colCond": "colCond",
                       "choiceCond": "choiceCond", "where": "where", "grouping": "grouping"}
ITEM_ATTRIBUTES = ("label", "alt", "value", "cond", "where", "open", "looprows")

ITEM_TYPE = T.StructType(
    [T.StructField("axis", T.StringType()), T.StructField("item_index", T.IntegerType())]
    + [T.StructField(a, T.StringType()) for a in ITEM_ATTRIBUTES]
    + [T.StructField("text", T.StringType())])

ITERATION_TYPE = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("vars", T.MapType(T.StringType(), T.StringType())),
])

QUESTION_TYPE = T.StructType(
    [T.StructField("q_index", T.IntegerType()), T.StructField("type", T.StringType())]
    + [T.StructField(n, T.StringType()) for n in QUESTION_ATTRIBUTES.values()]
    + [T.StructField("title_raw", T.StringType()),
       T.StructField("alt_raw", T.StringType()),
       T.StructField("in_loop", T.BooleanType()),
       T.StructField("loop_start", T.IntegerType()),
       T.StructField("items", T.ArrayType(ITEM_TYPE)),
       T.StructField("iterations", T.ArrayType(ITERATION_TYPE))])

PARSED_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("root_tag", T.StringType()),
    T.StructField("version_attr", T.StringType()),
    T.StructField("remerged", T.StringType()),
    T.StructField("questions", T.ArrayType(QUESTION_TYPE)),
])

_OUTPUT_CHUNK = 256


def _text(element) -> str:
    return "".join(element.itertext())


def _question_row(q, q_index: int, loop, loop_start: int | None) -> dict:
    row = {"q_index": q_index, "type": q.tag, "loop_start": loop_start}
    for attr, name in QUESTION_ATTRIBUTES.items():
        row[name] = q.get(attr)
    titles = [t for t in q.iter("title")]
    row["title_raw"] = "".join(_text(t) for t in titles) if titles else None
    alts = [a for a in q if a.tag == "alt"]
    row["alt_raw"] = "".join(_text(a) for a in alts) if alts else None
    row["in_loop"] = loop is not None
    items = []
    for element in q.iter():
        if element is not q and element.tag in ITEM_TAGS:
            item = {"axis": element.tag, "item_index": len(items)}
            for attr in ITEM_ATTRIBUTES:
                item[attr] = element.get(attr)
            item["text"] = _text(element)
            items.append(item)
    row["items"] = items
    if loop is not None:
        row["iterations"] = [
            {"label": lr.get("label"),
             "vars": [(v.get("name"), _text(v)) for v in lr.iter("loopvar") if v.get("name") is not None]}
            for lr in loop.iter("looprow")]
    else:
        row["iterations"] = None
    return row


def _questions(root) -> list[dict]:
    """Question rows in document order; a stack instead of recursion, so nesting may be deep."""
    questions: list[dict] = []
    starts: dict = {None: None}  # index of the first question of each loop
    waiting = [(root, root if root.tag == "loop" else None)]
    while waiting:
        element, loop = waiting.pop()
        if element is not root and element.tag in QUESTION_TAGS:
            questions.append(_question_row(element, len(questions), loop, starts.setdefault(loop, len(questions))))
        waiting += [(child, child if child.tag == "loop" else loop) for child in reversed(element) if isinstance(child.tag, str)]
    return questions


class _Builder(ET.TreeBuilder):
    """Builds the element tree, but refuses a DOCTYPE."""

    def doctype(self, name, pubid, system):
        raise ValueError("document has a DOCTYPE")


def parse_document(xml: str | None) -> dict:
    """Parse one definition document into status, root attributes and question rows."""
    if xml is None:
        return {"status": "malformed", "reason": "empty document"}
    try:
        root = ET.fromstring(xml, ET.XMLParser(target=_Builder()))
        questions = _questions(root)
    except ET.ParseError as error:
        return {"status": "malformed", "reason": f"not well-formed: {error}"}
    except Exception as error:  # one bad document never stops the others
        return {"status": "malformed", "reason": str(error) or type(error).__name__}
    return {"status": "ok", "reason": None, "root_tag": root.tag, "version_attr": root.get("version"),
            "remerged": root.get("remerged"), "questions": questions}


def _parse_batches(batches):
    fields = ["status", "reason", "root_tag", "version_attr", "remerged", "questions"]
    for batch in batches:
        xmls = batch.column("xml").to_pylist()
        for start in range(0, len(xmls), _OUTPUT_CHUNK):
            stop = min(start + _OUTPUT_CHUNK, len(xmls))
            parsed = [parse_document(x) for x in xmls[start:stop]]
            arrays = [batch.column("doc_id").slice(start, stop - start),
                      batch.column("path").slice(start, stop - start),
                      batch.column("arrived_at").slice(start, stop - start)]
            for name in fields:
                field = PARSED_SCHEMA[name]
                arrow_type = _arrow_type(field.dataType)
                arrays.append(pa.array([p.get(name) for p in parsed], type=arrow_type))
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "path", "arrived_at"] + fields)


def _arrow_type(dt):
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.MapType):
        return pa.map_(_arrow_type(dt.keyType), _arrow_type(dt.valueType))
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


def parse_definitions(survey_docs: DataFrame) -> DataFrame:
    """One row per definition file lying directly in a survey's ``surveyxml`` folder, with
    ``surveyid``, parse ``status`` (``ok`` or ``malformed``), ``reason``, root attributes
    and nested ``questions``. The XML text itself is dropped after parsing."""
    # Ship this module's code with the task so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    docs = survey_docs.where(is_definition_path("path")).select("doc_id", "path", "xml", "arrived_at")
    parsed = docs.mapInArrow(_parse_batches, PARSED_SCHEMA)
    return parsed.withColumn("surveyid", survey_from_path("path")).withColumn(
        "version",
        F.when(F.col("status") == "ok",
               F.concat(F.lit("v"), F.coalesce(F.nullif(F.col("version_attr"), F.lit("")), F.lit("1")))))
