"""Writers of the published tables. Each writes in parallel (one file per task and
partition, never through a single task or the driver) and replaces only the partitions
it writes, so re-running one survey or version leaves the others intact."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.schemas import CATALOGUE_COLUMNS, CODEBOOK_COLUMNS, CODEBOOK_SCHEMA, DELIMITED_COLUMNS, FACT_COLUMNS

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 16
XML_OPTIONS = {"rootTag": "records", "rowTag": "record"}


def write_codebook_xml(codebook: DataFrame, path: str) -> None:
    """``<records><record>…`` files, one folder per survey and version. The folders are
    partitioned by copies of the two columns so every record keeps its own."""
    (codebook.select(*CODEBOOK_COLUMNS, F.col("surveyid").alias("p_survey"), F.col("version").alias("p_version"))
     .repartition("p_survey", "p_version")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("p_survey", "p_version")
     .format("xml").options(**XML_OPTIONS).save(path))


def read_codebook_xml(spark: SparkSession, path: str) -> DataFrame:
    """Codebook records read back as 29 text columns; empty elements are NULL."""
    schema = T.StructType(CODEBOOK_SCHEMA.fields + [T.StructField("p_survey", T.StringType()),
                                                    T.StructField("p_version", T.StringType())])
    return (spark.read.schema(schema).format("xml").option("rowTag", "record").option("nullValue", "")
            .option("ignoreSurroundingSpaces", "false").load(path).select(*CODEBOOK_COLUMNS))


@contextmanager
def partitions_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Within it, a task that writes few partitions keeps a file open for each instead of sorting its
    rows by partition first. A task that meets more sorts the rest."""
    before = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, str(MOST_OPEN_FILES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES)
        else:
            spark.conf.set(OPEN_FILES, before)


def write_fact_avro(fact: DataFrame, path: str) -> None:
    """The response fact as Avro, one folder per survey (a copy of ``surveyid``). The rows of a
    respondent repeat most columns, which Zstandard stores in a fraction of Snappy's space."""
    with partitions_side_by_side(fact.sparkSession):
        (fact.withColumn("p_survey", F.col("surveyid"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("p_survey")
         .format(AVRO).option("compression", "zstandard").save(path))


def read_fact_avro(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in FACT_COLUMNS + ["p_survey"]])
    return spark.read.schema(schema).format(AVRO).load(path).select(*FACT_COLUMNS)


def write_catalogue(catalogue: DataFrame, path: str) -> None:
    """Avro catalogue files, one folder per survey. A survey whose catalogue already
    exists under ``path`` is never overwritten: the write is refused before anything is
    written, and other surveys' catalogues are left alone."""
    spark = catalogue.sparkSession
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CATALOGUE_COLUMNS + ["p_survey"]])
    existing = read_or_empty(spark, path, schema, AVRO).select("p_survey").distinct()
    clash = (catalogue.select("surveyid").distinct()
             .join(existing, F.col("surveyid") == F.col("p_survey"), "left_semi").limit(5).collect())
    if clash:
        raise FileExistsError(f"catalogues already exist for surveys {[r.surveyid for r in clash]} under {path}")
    (catalogue.withColumn("p_survey", F.col("surveyid"))
     .write.mode("append").partitionBy("p_survey").format(AVRO).save(path))


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CATALOGUE_COLUMNS + ["p_survey"]])
    return spark.read.schema(schema).format(AVRO).load(path).select(*CATALOGUE_COLUMNS)


def audit_lines(changes: DataFrame) -> DataFrame:
    """Report lines ``(QLABEL,CHANGE_TYPE),DETAIL`` per version pair, repeated lines once."""
    line = F.format_string("(%s,%s),%s", F.col("qlabel"), F.col("change_type"), F.coalesce("detail", F.lit("")))
    return changes.select("surveyid", "old_version", "new_version", line.alias("line")).distinct()


def write_audit_text(changes: DataFrame, pairs: DataFrame, path: str) -> None:
    """One plain-text report per survey version pair of ``pairs``: all lines of a pair are
    brought to one task, so each pair folder holds exactly one file. The report of a pair
    without changes is one empty line."""
    keys = ["surveyid", "old_version", "new_version"]
    lines = (pairs.select(*keys).distinct().join(audit_lines(changes), keys, "left")
             .select(F.col("surveyid").alias("p_survey"), *keys[1:], F.coalesce("line", F.lit("")).alias("line")))
    (lines.repartition("p_survey", "old_version", "new_version")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("p_survey", "old_version", "new_version").text(path))


def read_audit_text(spark: SparkSession, path: str) -> DataFrame:
    schema = "value string, p_survey string, old_version int, new_version int"
    return spark.read.schema(schema).text(path).where("value != ''").select(
        F.col("p_survey").alias("surveyid"), "old_version", "new_version", F.col("value").alias("line"))


def delimited_rows(records: DataFrame) -> DataFrame:
    """The 16 export columns of codebook records (with their raw ``alt_row`` and
    ``alt_col``); a ``-`` value is exported empty."""
    mapping = {
        "remerged": "version", "datamap_date": "remerged", "type": "type", "qlabel": "qlabel", "rowlabel": "row",
        "collabel": "col", "label": "label", "qtitle": "qtitle", "rowtitle": "rowTitle", "coltitle": "colTitle",
        "title": "title", "values_title": "values_title", "values_value": "values_value", "altTitle": "qalttitle",
        "altRowTitle": "alt_row", "altColTitle": "alt_col",
    }
    return records.select(*[F.nullif(F.col(mapping[c]), F.lit("-")).alias(c) for c in DELIMITED_COLUMNS])


def write_codebook_delimited(records: DataFrame, path: str) -> None:
    """Pipe-delimited export with a header line; fields holding ``|``, quotes or line
    breaks are quoted."""
    (delimited_rows(records).write.mode("overwrite").option("header", "true").option("sep", "|")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_codebook_delimited(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in DELIMITED_COLUMNS])
    return (spark.read.schema(schema).option("header", "true").option("sep", "|").option("quote", '"')
            .option("escape", '"').option("multiLine", "true").csv(path))


def write_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Registers ``df`` as catalog table ``name``: managed, or Avro files at ``location``."""
    writer = df.write.mode("overwrite")
    if location is not None:
        writer = writer.format(AVRO).option("path", location)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def write_external_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Creates external table ``name`` at ``location`` if absent (column names lose one
    leading ``_``) and replaces its contents with ``df``."""
    spark = df.sparkSession
    renamed = df.toDF(*[c[1:] if c.startswith("_") else c for c in df.columns])
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet", schema=renamed.schema)
    renamed.write.insertInto(name, overwrite=True)
    return spark.table(name)


def stage(df: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns the table read back: a result fixed
    before later steps of the same job change its inputs (a ledger, say), and a cut in
    the lineage that survives lost executors. Each of the few values of ``partition`` gets a folder of its
    own, so that who reads one of them skips the others."""
    if partition is None:
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)
    with partitions_side_by_side(df.sparkSession):
        df.write.mode("overwrite").partitionBy(partition).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # without rows there is no file to take it from


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path`` (Parquet unless ``fmt`` says otherwise), or an empty one of
    ``schema`` when nothing was written there yet (the first run of an incremental job)."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except Exception as error:  # absent folder
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise


def append_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_xml_records(spark: SparkSession, path: str, row_tag: str, schema: T.StructType | str | None = None) -> DataFrame:
    """One row per ``row_tag`` element of XML files, with types inferred from all of them unless
    ``schema`` gives them. Attributes start with ``_``. A damaged element keeps its text in
    ``_corrupt_record`` and leaves the other columns NULL."""
    reader = spark.read.format("xml").option("rowTag", row_tag).option("mode", "PERMISSIVE")
    reader = reader.option("columnNameOfCorruptRecord", "_corrupt_record")
    return (reader.schema(schema) if schema else reader).load(path)
