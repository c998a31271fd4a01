"""From raw documents to token ids: filter, deduplicate, mix and encode.

``STAGES`` lists the stages in order. Each takes the session, the documents its
predecessor kept and the tables folder, and returns what it keeps. ``run``
applies them to the document table and writes every stage's result to the
shared folder that the session names, so a lost executor costs at most part of
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.llm import bpe, language_id, mixing, simhash, toxicity
from ticketlens.llm.texts import read_documents
from ticketlens.sources.storage import materialize
from ticketlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model, fitted on the labelled ones, finds clean."""
    return toxicity.keep_clean(docs, toxicity.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is identified with enough confidence."""
    return language_id.keep_identified(docs, language_id.fit_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return simhash.keep_first_of_groups(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources meet their target weights."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table; returns ``doc_id, ids``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
