"""Jobs over a folder of text tables: each reads its whole table and returns one result.

``documents`` holds doc_id, text, lang and source; ``labels`` marks some of them as good (1) or
bad (0) in ``quality``. Languages and quality are learnt from the rows outside a held-out part,
chosen by a checksum of the id, so that accuracy can be measured on rows no model has seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.llm.centroid_clusters import cluster_vectors
from pointscope.llm.common_lines import drop_common_lines
from pointscope.llm.fill_in_middle import digests, fill_in_middle, store_texts
from pointscope.llm.html_text import article_text
from pointscope.llm.language_id import LanguageModel, fit_language_model, identified
from pointscope.llm.near_duplicates import near_duplicate_groups
from pointscope.llm.packing import pack_documents
from pointscope.llm.pieces import encode_pieces
from pointscope.llm.quality_classifier import fit_quality_classifier, quality_score
from pointscope.llm.quality_rules import apply_quality_rules, fit_quality_rules
from pointscope.llm.token_counts import count_tokens
from pointscope.llm.vector_search import quantised, top_k_inner_product
from pointscope.runtime import fresh_path
from pointscope.sources.tables import read_table

#: Words in one training sequence.
SEQUENCE_WORDS = 1024
#: Documents with more tokens than this do not fit one context.
CONTEXT_TOKENS = 1024


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part that no model may learn from; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def learn_languages(docs: DataFrame) -> LanguageModel:
    """A language model fitted on the labelled documents that are not held out."""
    return fit_language_model(docs.where(~held_out("doc_id", 4, 2)))


def count_words(text: Column | str) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the fixed limits."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    rules = fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, rules).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it is too far from all of them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    found = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), identified(learn_languages(docs), "text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pack_by_words(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of ``SEQUENCE_WORDS`` words; only equal texts are duplicates.

    Meant for documents that have lost their near duplicates.
    """
    measured = docs.select("doc_id", "source", count_words("text").alias("n_words"), F.xxhash64("text").alias("cluster"))
    return pack_documents(measured, SEQUENCE_WORDS)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence of every piece of every document; near duplicates are kept apart."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    # The text's hash tells rows without an id apart, so that no two groups get one name.
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash"), "source", count_words("text").alias("n_words"))
    groups = near_duplicate_groups(docs.select(doc.alias("doc"), "text"), "doc")
    return pack_documents(groups.select("doc.*", F.col("component_id").alias("cluster")), SEQUENCE_WORDS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, learnt outside the held-out third."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 3, 1))
    scored = docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), quality_score(fit_quality_classifier(docs, labels), "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token counts of every document, through a cache that starts empty.

    Production jobs call ``count_tokens`` with a lasting cache folder; this one always encodes
    the whole table once.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    counts = count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), fresh_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentence pieces of every document, and whether decoding gives the text back."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    encoded = encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), "restored")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    texts = pages.select("page_id", "url", article_text("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    vectors = vectors.select("vec_id", quantised("embedding").alias("vector"))
    return top_k_inner_product(vectors, F.col("vec_id") % 20 == 0, 20)


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every 64-component embedding among 16, with the spread of the clusters and a
    digest of each centroid by which runs can be compared."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]).select("vec_id", quantised("embedding").alias("vector"))
    clustered = cluster_vectors(vectors, width=64, k=16, rounds=3)
    numbers = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return clustered.withColumn("centroid_sha256", F.sha2(numbers, 256)).drop("centroid")


def document_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that 10 documents or more share: how many lines it had and
    lost, and a digest of what is left."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    left = drop_common_lines(docs, fresh_path(spark, "line-runs"), min_docs=10, min_chars=1)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill-in-the-middle sample of every document: its form, where it is cut, and digests of
    the sample and of the text that it gives back."""
    store = store_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), fresh_path(spark, "framed-texts"))
    samples = fill_in_middle(store, seed=1)
    lengths = [F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars")]
    return samples.select("doc_id", "n", "form", *lengths, digests("sample", "form").alias("digests")).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "digests.*")
