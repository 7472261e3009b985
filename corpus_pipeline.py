"""Turn raw documents into a shuffled, sharded training mix.

The stages drop low-quality documents, keep one of each group of near copies,
drop documents that contain benchmark items, repeat or thin out sources to their
target weights, and deal the rest into shards. Each stage takes
(spark, docs, folder) and returns a DataFrame; ``run`` stores every stage's
result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscal_lens.llm.decontamination import without_leaks
from fiscal_lens.llm.mixing import mixed_documents
from fiscal_lens.llm.near_duplicates import without_near_duplicates
from fiscal_lens.llm.quality_model import good_documents
from fiscal_lens.llm.queries import table
from fiscal_lens.llm.sharding import content_size, shuffle_into_shards
from fiscal_lens.session import materialize

N_SHARDS = 40


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The model learns from the labelled documents of the folder, so that a rerun
    on part of them judges alike."""
    return good_documents(docs, table(spark, folder, "documents"), table(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_leaks(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return shuffle_into_shards(docs, N_SHARDS, content_size(F.col("text")))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
