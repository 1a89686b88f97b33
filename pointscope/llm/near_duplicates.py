"""Near-duplicate documents by SimHash.

Fingerprints that differ in few bits also have nearly equal numbers of set bits in each short
segment: the Manhattan distance between those counts never exceeds the number of differing
bits. Cutting the segments into halves, two fingerprints within three bits differ by at most
one in the counts of one half, so each fingerprint is placed in the grid cell of its own counts
and in the cells one step above, and near pairs always meet in a cell. Pairs that meet are
verified on the exact bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pointscope.llm.components import connected_components
from pointscope.runtime import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENT_BITS = 2
_SLICE = 1 << 16
#: Longest run of rows in one cell that is compared offset by offset.
_SHORT_RUN = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A bit is set if it is set in over half of the shingles' hashes. A text with fewer words is
    one shingle, and one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    hashed = partial(xxhash.xxh64_intdigest, seed=42)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _SLICE):
        part = words[start : start + min(_SLICE, count - start) + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(min(shingle_words, len(words)))))
        hashes = np.fromiter(map(hashed, map(b" ".join, shingles)) if len(words) >= shingle_words else [hashed(b" ".join(words))], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def simhash(text: Column | str) -> Column:
    """The fingerprint of each whole text, as a long; never null."""
    return _fingerprints(text)


def grid_cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cell, fingerprint, home) for every cell that a fingerprint is placed in.

    ``home`` marks the cell of the fingerprint's own counts, as against a neighbouring one.
    """
    bits = np.unpackbits(prints.astype(np.int64).view(np.uint8).reshape(-1, 8), axis=1)
    counts = bits.reshape(len(prints), -1, SEGMENT_BITS).sum(2, dtype=np.int64)
    half = counts.shape[1] // 2
    weights = (SEGMENT_BITS + 1) ** np.arange(half, dtype=np.int64)
    cells, owners, homes = [], [], []
    for side in range(2):
        own = counts[:, side * half : (side + 1) * half]
        home = (own @ weights) * 2 + side
        cells.append(home)
        owners.append(prints)
        homes.append(np.ones(len(prints), bool))
        row, segment = np.nonzero(own < SEGMENT_BITS)
        cells.append(home[row] + 2 * weights[segment])
        owners.append(prints[row])
        homes.append(np.zeros(len(row), bool))
    return np.concatenate(cells), np.concatenate(owners), np.concatenate(homes)


def spanning_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect distinct fingerprints exactly as all their near pairs would.

    Walks outwards from one fingerprint after another and compares each only with those not
    reached yet, so a dense group costs little and gives one link per member.
    """
    waiting = np.unique(prints)
    left, right = [], []
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            here = reached.pop()
            near = np.bitwise_count(waiting ^ here) <= max_bits
            found, waiting = waiting[near], waiting[~near]
            reached.extend(found)
            left.append(np.full(len(found), here))
            right.append(found)
    return (np.concatenate(left), np.concatenate(right)) if left else (waiting, waiting)


def cell_links(cell: np.ndarray, prints: np.ndarray, home: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Verified links among rows sorted by cell; every cell must be whole."""
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else np.zeros(0, int)
    lengths = np.diff(np.append(starts, len(cell)))
    left, right = [], []
    for start, length in zip(starts[lengths > _SHORT_RUN], lengths[lengths > _SHORT_RUN]):
        if home[start : start + length].any():
            a, b = spanning_links(prints[start : start + length], max_bits)
            left.append(a)
            right.append(b)
    short = np.repeat(lengths <= _SHORT_RUN, lengths)
    cell, prints, home = cell[short], prints[short], home[short]
    for step in range(1, int(lengths[lengths <= _SHORT_RUN].max(initial=1))):
        met = (cell[step:] == cell[:-step]) & (home[step:] | home[:-step])
        near = met & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= max_bits)
        left.append(prints[:-step][near])
        right.append(prints[step:][near])
    return (np.concatenate(left), np.concatenate(right)) if left else (prints[:0], prints[:0])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in the column ``fingerprint``.

    Any two within ``max_bits`` (3 at most) are connected by the links, though not always
    directly, and every link joins two fingerprints within ``max_bits``.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid finds pairs that differ in at most 3 bits")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in grid_cells(batch.column(0).to_numpy())], ["cell", "fingerprint", "home"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[np.ndarray]) -> pa.RecordBatch:
            a, b = cell_links(*rows, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        held: list[list[np.ndarray]] = []
        for batch in batches:
            rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            if not len(rows[0]):
                continue
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            if held and (last or held[-1][0][-1] != rows[0][0]):
                held.append([x[:last] for x in rows])
                yield out([np.concatenate(x) for x in zip(*held)])
                held = []
            elif last:
                yield out([x[:last] for x in rows])
            held.append([x[last:] for x in rows])
        if held:
            yield out([np.concatenate(x) for x in zip(*held)])

    placed = prints.select("fingerprint").mapInArrow(place, "cell long, fingerprint long, home boolean")
    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (id, fingerprint, component_id), one for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of ``max_bits`` differing
    bits or fewer. Documents without words share fingerprint 0. A null id never names a
    component unless all its documents lack one.
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"), simhash(text).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(distinct, max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    lookup = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(lookup, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row left of every near-duplicate group, its columns unchanged.

    The row with the group's smallest id stays; rows without an id stand behind those that have
    one. Rows that repeat an id are one document only if their texts are equal too.
    """
    keyed = docs.withColumn("_key", F.struct(F.isnull(id_col).alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash")))
    groups = near_duplicate_groups(keyed, "_key", text)
    kept = groups.where("_key = component_id").select("_key").distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
