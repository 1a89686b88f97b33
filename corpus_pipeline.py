"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written and read
again before the next stage, so a lost executor never repeats an earlier stage. All but the last
return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.llm.jobs import learn_languages, pack_by_words
from pointscope.llm.language_id import identified
from pointscope.llm.near_duplicates import keep_one_per_group
from pointscope.llm.quality_rules import apply_quality_rules, fit_quality_rules
from pointscope.runtime import filter_computed, fresh_path
from pointscope.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rules = fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    judged = apply_quality_rules(docs.select(F.struct(*docs.columns).alias("doc"), "text"), rules)
    return filter_computed(judged, F.col("kept")).select("doc.*")


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents teach."""
    found = docs.select(F.struct(*docs.columns).alias("doc"), identified(learn_languages(docs), "text").alias("found"))
    return filter_computed(found, ~F.col("found.rejected")).select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return keep_one_per_group(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequence of every piece of every remaining document."""
    return pack_by_words(docs)


STAGES = [
    ("quality rules", good_documents),
    ("language identification", known_languages),
    ("near duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
