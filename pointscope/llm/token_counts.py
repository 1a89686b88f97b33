"""Token counts of whole texts, with a cache of counts by content digest.

Texts are joined to the stored counts by the digest of their content and of the tokenizer file.
Only texts that the cache lacks are encoded, each distinct one once, and their counts are
appended for the next run. Any change to the tokenizer file gives new digests, so old counts are
never used for it.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"
#: Pieces whose counts one task remembers before it starts afresh.
_REMEMBERED = 500_000
#: Characters handed to the tokenizer at once, which bounds the memory of its results.
_BATCH_CHARS = 1 << 18

#: White space as the tokenizers library sees it, which leaves out four control characters.
_SPACE = r"[^\S\x1c-\x1f]"
_PIECE = re.compile(rf"{_SPACE}*[\S\x1c-\x1f]+|{_SPACE}+")


def _cuts_at_spaces(definition: str) -> bool:
    """Whether a text's tokens are those of its pieces, each cut before white space."""
    d = json.loads(definition)
    pre = d.get("pre_tokenizer") or {}
    byte_level = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
    plain = all(not re.search(r"\s", t["content"]) and not t["lstrip"] and not t["rstrip"] and not t["single_word"] for t in d.get("added_tokens", ()))
    return byte_level and plain and d.get("normalizer") is None


class TokenCounter:
    """Counts tokens as the tokenizer does, without added special tokens, cuts or padding."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_piece = _cuts_at_spaces(definition)
        self.known: dict[str, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        counts, start, chars = [], 0, 0
        for end, text in enumerate(texts, 1):
            chars += len(text)
            if chars >= _BATCH_CHARS or end == len(texts):
                counts += map(len, self.tokenizer.encode_batch_fast(texts[start:end], add_special_tokens=False))
                start, chars = end, 0
        return counts

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_piece:
            return self._encoded(texts)
        totals = []
        for text in texts:
            pieces = _PIECE.findall(text)
            if new := set(pieces).difference(self.known):
                if len(self.known) > _REMEMBERED:
                    self.known, new = {}, set(pieces)
                self.known.update(zip(ordered := list(new), self._encoded(ordered)))
            totals.append(sum(map(self.known.__getitem__, pieces)))
        return totals


@functools.lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (id, n_bytes, n_tokens), one for each row of ``docs``; a null text counts as empty.

    ``cache_path`` is a folder that all executors reach. It is created if missing, and counts
    are only ever appended to it. If two runs store the same text at once, both rows agree.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    version = "sha-" + hashlib.sha256(definition.encode()).hexdigest()
    shipped = spark.sparkContext.broadcast(definition)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(shipped.value)
        for frame in frames:
            yield pd.DataFrame({"digest": frame["digest"], "n_tokens": counter.count(frame["text"].tolist())})

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache_path)

    def stored() -> DataFrame:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        return cache.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.col(id_col), F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("text"))
    distinct = keyed.groupBy("digest").agg(F.first("text").alias("text"))
    missing = distinct.join(stored(), "digest", "left_anti")
    missing.mapInPandas(encode, "digest binary, n_tokens long").withColumn("tokenizer", F.lit(version)).write.mode("append").parquet(cache_path)
    sized = keyed.select(id_col, "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sized.join(stored(), "digest").select(id_col, "n_bytes", "n_tokens")
