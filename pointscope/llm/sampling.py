"""Bounded, repeatable samples for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, size: int, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """At most ``size`` documents with a known label, as rows (text, label).

    Ids are taken in hash order, so the sample is spread over the corpus and is the same on
    every run. Only the chosen ids travel to the documents; ``size`` bounds that broadcast.
    An id that occurs on several rows gives one row.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.min(label).alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(size)
    )
    found = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "_id")
    return found.groupBy("_id").agg(F.min(F.struct("text", "label")).alias("row")).select("row.*")


def sample_per_class(
    docs: DataFrame, label: str, size: int, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """At most ``size`` documents of every value of ``label``, as rows (text, label).

    Suited to labels with few distinct values, such as languages. The documents are those whose ids
    come first in hash order. How many there are of a value tells below which hash they must lie, so
    only a few times ``size`` ids of it are ever ranked, however common it is.
    """
    keys = docs.select(F.col(id_col).alias("_id"), F.col(label).alias("label")).where("label is not null and _id is not null")
    share = keys.groupBy("label").agg((F.lit(4.0 * size + 100) / F.count(F.lit(1))).alias("_share"))
    place = (F.xxhash64("_id").cast("double") + 2.0**63) / 2.0**64  # from 0 to 1 in hash order
    early = keys.join(F.broadcast(share), "label").where(place <= F.col("_share"))
    ranked = early.withColumn("_rank", F.expr("row_number() over (partition by label order by xxhash64(_id), _id)"))
    return labelled_sample(docs, ranked.where(F.col("_rank") <= size).select(F.col("_id").alias(id_col), "label"), "label", 2**31 - 1, id_col, text)
