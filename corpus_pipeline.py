"""Prepare a corpus of documents for training, stage by stage.

Documents whose language cannot be told go first, then copies and near copies; what stays is
mixed to the target weights of its sources and encoded.  Each stage reads the table that the
stage before it wrote, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entigraph.llm import exact_dedup, language, mixing, ngram_join, tokenization
from entigraph.llm.queries import MIX_WEIGHTS, mix_levels
from entigraph.runtime import Tables, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages that the corpus names."""
    return language.drop_unidentified(docs, language.fit(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's token budget allows."""
    return mixing.repeat_by_epochs(mixing.mix(docs, mix_levels(), MIX_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token IDs of every document."""
    return tokenization.encode_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = Tables(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
