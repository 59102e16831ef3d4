"""Shared fixtures: one local Spark session, and helpers that lay small tables out as a
landing folder of Parquet files, the way the jobs receive them."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from golden import T0
from quire.schemas import RESPONSE_LINES_SCHEMA, SURVEY_DOCS_SCHEMA
from quire.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("quire-tests")
               .config("spark.sql.shuffle.partitions", "8").config("spark.ui.enabled", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quire-tests-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


class Landing:
    """Writes the raw tables of one landing folder from Python rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def write(self, name: str, rows, schema) -> None:
        self.spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{self.folder}/{name}.parquet")

    def docs(self, docs: list[tuple[int, str, str, dt.datetime]]) -> None:
        self.write("survey_docs", docs, SURVEY_DOCS_SCHEMA)

    def lines(self, files: dict[str, list[str]], start: dt.datetime = T0) -> None:
        rows, line_id = [], 0
        for f_index, (path, lines) in enumerate(files.items()):
            for i, line in enumerate(lines):
                at = start + dt.timedelta(days=f_index, milliseconds=i)
                rows.append((line_id, path, i + 1, line, at))
                line_id += 1
        self.write("response_lines", rows, RESPONSE_LINES_SCHEMA)

    def names(self, pairs: list[tuple[str | None, str | None]]) -> None:
        self.write("survey_names", pairs, "survey_id string, survey_friendly_name string")

    def mapping(self, rows) -> None:
        self.write("label_mapping", rows,
                   "survey_name string, question_label string, meta_label string, mapped_on string, source string")

    def parse_ledger(self, rows) -> None:
        self.write("parse_ledger", rows,
                   "logged_at timestamp, input_path string, output_path string, surveyid string, version string")

    def audit_ledger(self, rows) -> None:
        self.write("audit_ledger", rows,
                   "logged_at timestamp, report_path string, old_version int, new_version int, surveyid string")


@pytest.fixture()
def landing(spark, tmp_path):
    folder = str(tmp_path / "landing")
    os.makedirs(folder, exist_ok=True)
    land = Landing(spark, folder)
    land.names([])
    land.mapping([])
    land.parse_ledger([])
    land.audit_ledger([])
    land.docs([])
    land.lines({})
    return land
