"""Tables written once in the session's shared work folder, so that later steps read them
instead of repeating the work, also after the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quire.session import new_run_folder


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Writes a DataFrame as Parquet under the shared work folder and reads it back."""
    path = new_run_folder(frame.sparkSession, purpose) + "/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class Scratch:
    """Staged tables of one iterative job; ``drop`` removes those that this object wrote."""

    def __init__(self, frame: DataFrame, purpose: str):
        self.spark = frame.sparkSession
        self.root = new_run_folder(self.spark, purpose)
        self.count = 0

    def write(self, frame: DataFrame) -> tuple[DataFrame, str]:
        self.count += 1
        path = f"{self.root}/{self.count}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path), path

    def drop(self, path: str) -> None:
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
