"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns a DataFrame, which ``run``
writes as Parquet and reads again, so that a lost executor never sends the work back to an
earlier stage. Stages keep every column of the documents; the last returns where each piece of
a document stands in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quire.llm.mixing import mixed_documents
from quire.llm.packing import pack_documents
from quire.llm.passages import without_passages
from quire.llm.queries import TOXICITY
from quire.llm.simhash import one_of_each
from quire.llm.staging import staged
from quire.llm.toxicity import fit_toxicity, without_category


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier chain, trained on the folder's labels, doesn't find toxic."""
    chain = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"), TOXICITY)
    return without_category(docs, chain, "toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by 4 or fewer bits."""
    return one_of_each(docs, words=4, bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 50 or more words that another one keeps."""
    return without_passages(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
