"""Best-fit packing of documents into training sequences of a fixed length.

Two documents of one source or of one duplicate cluster never share a sequence, so a model does
not see the same voice or the same text twice in one context. Documents are dealt by hash over
many shards of a few thousand rows, each packed on its own; a source that holds a third of all
documents is spread over all of them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents per shard: enough choice for tight fits, few enough to search bin by bin.
SHARD_ROWS = 4096


def best_fit(pieces: Iterable[tuple[int, int, int]], capacity: int) -> list[int]:
    """The bin of each piece (length, source, cluster), given longest first.

    Open bins are kept in order of the room left in them, each with one bitmap of its sources
    and one of its clusters. The search starts at the tightest bin with enough room and goes on
    to its successors until both bitmaps allow the piece; failing that, a new bin is opened.
    """
    open_bins: list[tuple[int, int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    placed = []
    for length, source, cluster in pieces:
        source_bit, cluster_bit = 1 << source, 1 << cluster
        for at in range(bisect_left(open_bins, (length, -1)), len(open_bins)):
            room, number = open_bins[at]
            if not (sources[number] & source_bit or clusters[number] & cluster_bit):
                del open_bins[at]
                break
        else:
            room, number = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        sources[number] |= source_bit
        clusters[number] |= cluster_bit
        if room > length:
            insort(open_bins, (room - length, number))
        placed.append(number)
    return placed


def _pack_shard(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Cut one shard's documents into pieces of at most ``capacity`` and pack them."""
    rows = rows.sort_values(["length", "id", "cluster", "source"], ascending=[False, True, True, True], ignore_index=True)
    n_pieces = (-(-rows.length // capacity)).clip(lower=1)
    pieces = rows.loc[rows.index.repeat(n_pieces)]
    start = pieces.groupby(level=0).cumcount() * capacity
    pieces = pieces.assign(start=start, n=(pieces.length - start).clip(upper=capacity))
    pieces = pieces.sort_values("n", ascending=False, kind="stable", ignore_index=True)
    keys = (pieces.n, pd.factorize(pieces.source)[0], pd.factorize(pieces.cluster)[0])
    pieces["bin"] = best_fit(zip(*(k.tolist() for k in keys)), capacity)
    return pieces


def pack_documents(
    docs: DataFrame,
    capacity: int,
    length: str = "n_words",
    id_col: str = "doc_id",
    source: str = "source",
    cluster: str = "cluster",
) -> DataFrame:
    """Rows (bin_id, id, start, n_words) that give each piece of each document its sequence.

    A document longer than ``capacity`` is cut into pieces of that length and a rest, which go
    to different bins. ``start`` is the piece's offset in the document. Null and zero lengths
    take up no room but are placed as well. A null source or cluster conflicts with nothing.
    """
    alone = F.xxhash64(id_col, F.lit("alone"))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(length), F.lit(0)).cast("long").alias("length"),
        F.when(F.col(source).isNull(), alone).otherwise(F.xxhash64(source)).alias("source"),
        F.when(F.col(cluster).isNull(), alone).otherwise(F.xxhash64(cluster)).alias("cluster"),
    )
    shards = max(1, -(-docs.count() // SHARD_ROWS))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id", "length", "cluster"), F.lit(shards)))

    def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        packed = _pack_shard(part, capacity)
        return pd.DataFrame({"bin_id": (int(key[0]) << 32) + packed["bin"], id_col: packed["id"].astype(part["id"].dtype), "start": packed["start"], "n_words": packed["n"]})

    schema = f"bin_id long, `{id_col}` {dict(docs.dtypes)[id_col]}, start long, n_words long"
    return dealt.groupBy("shard").applyInPandas(pack, schema)
