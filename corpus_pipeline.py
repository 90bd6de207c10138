"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables, and returns a DataFrame. ``run`` writes each
stage's result to the shared work folder, from which the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm import language_model, minhash, mixing, pieces, repeats
from sensorlake.llm.common import read, staged


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike trusted text in their language."""
    return language_model.drop_low_quality(docs, read(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that the corpus still holds more than once."""
    return repeats.drop_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate removal", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
