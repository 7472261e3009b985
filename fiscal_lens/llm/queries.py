"""The text operators applied to the tables of one folder.

Each function takes (spark, folder) and returns one row per document, page or
match, with production parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fiscal_lens.llm import decontamination, html_text, language_model, licenses, mixing
from fiscal_lens.llm import near_duplicates as duplicates
from fiscal_lens.llm import personal_data, quality_model, quality_rules, repeated_passages, sharding
from fiscal_lens.llm import source_divergence as divergence
from fiscal_lens.llm import whitening


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, and where."""
    return licenses.license_report(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return duplicates.near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share they cover."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document."""
    return sharding.sharding_digest(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by the labels of its nearest neighbours."""
    return quality_model.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without long passages that occur elsewhere."""
    return repeated_passages.repeats_report(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of sources takes from each document."""
    return mixing.mixing_digest(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.page_texts(table(spark, folder, "pages"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log-likelihood of each document under a trained language model."""
    return language_model.text_likelihoods(table(spark, folder, "documents"))


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict of the quality rules for each document."""
    return quality_rules.quality_digest(table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the vocabulary of each source differs from the others of its language."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_data_report(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of each embedding."""
    return whitening.whitening_report(table(spark, folder, "embeddings"))
