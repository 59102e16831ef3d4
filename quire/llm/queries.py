"""Jobs over the tables ``documents``, ``labels``, ``pages``, ``conversations`` and ``embeddings`` of a folder.

Each function takes (spark, folder), reads whole tables and returns a DataFrame. The operators
they call have wider interfaces; see their modules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quire.llm import (collocations, fingerprints, html_text, language, mixing, packing, passages, prefix_trie, quality_rules, simhash,
                       token_counts, toxicity, vectors)

#: In chain order: toxic text, and toxic text that is also of low quality.
TOXICITY = {"toxic": "toxic = 1", "toxic_junk": "toxic = 1 AND quality = 0"}


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of a half-changed form of each, with their likeness."""
    return fingerprints.compare_with_edits(_read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of all documents and the verdict of the quality rules learned from the labels."""
    return quality_rules.judge_documents(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and assignment of each toxicity category for all documents."""
    docs = _read(spark, folder, "documents")
    chain = toxicity.fit_toxicity(docs, _read(spark, folder, "labels"), TOXICITY)
    return toxicity.predict_toxicity(docs, chain, ["doc_id"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents, learned from three quarters of them."""
    return language.identify_languages(_read(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of all documents and the group of near-duplicates each is in."""
    return simhash.group_documents(_read(spark, folder, "documents"), words=4, bits=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1,024 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix_sources(_read(spark, folder, "documents"), ["doc_id"])


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    return token_counts.count_tokens(_read(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of all pages, laid out in lines."""
    return html_text.extract_text(_read(spark, folder, "pages"), ["page_id", "url"])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another, also with edits."""
    return passages.find_passages(_read(spark, folder, "documents")).drop("row")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most beyond chance."""
    return collocations.collocations(_read(spark, folder, "documents"))


def shared_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """Trie of the beginnings that conversations share once each starts with the head of another."""
    return prefix_trie.conversation_trie(_read(spark, folder, "conversations"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-duplicates each embedding has under its label, and the group it is in."""
    return vectors.link_vectors(_read(spark, folder, "embeddings"))
