"""Removal of lines that many documents share, such as menus and licence notes.

Lines are counted in *runs*: tables of line hashes, sorted by hash, with the number of documents
that hold each line. Every new batch of documents is merged against the runs, leaves out the lines
already known to be common, and adds the rest as a run of its own. When a level has ``fanout``
runs, they are merged into one run of the next level, so there are never many and each count is
rewritten only a few times. Batches can arrive over months: nothing counted is ever read as text
again.

A line's hash has 64 bits. Among 10^12 different lines with 10^8 common ones, about five lines
would be taken for a common one by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from pointscope.runtime import fresh_path
from pointscope.sources.tables import new_version

_KEPT = StructType([StructField("changed", BinaryType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())])


def line_key(line: bytes, min_chars: int = 1) -> int | None:
    """The hash by which a UTF-8 line is compared: ASCII white space at its ends and ASCII case do
    not matter. None if fewer than ``min_chars`` code points are left."""
    bare = line.strip().lower()
    if len(bare) < min_chars or min_chars > 1 and len(bare.decode("utf-8", "replace")) < min_chars:
        return None
    key = xxhash.xxh3_64_intdigest(bare)
    return key - 2**64 if key >= 2**63 else key


class LineRuns:
    """Document counts of lines under the folder ``home``, which all executors reach.

    ``log`` lists each finished run with the batches it covers. A run is in use unless another one
    covers more of the same batches. What a stopped job left behind is not listed and is ignored.
    ``min_docs`` must stay the same for one folder, as common lines are no longer counted.
    """

    def __init__(self, spark: SparkSession, home: str, min_docs: int = 10, fanout: int = 4):
        self.spark, self.home, self.min_docs, self.fanout = spark, home, min_docs, fanout
        spark.createDataFrame([], "run string, level int, batches array<string>").write.mode("ignore").parquet(f"{home}/log")
        self.finished = [(r.run, r.level, frozenset(r.batches)) for r in spark.read.parquet(f"{home}/log").collect()]

    def _in_use(self, level: int | None = None) -> list[tuple[str, int, frozenset]]:
        runs = [r for r in self.finished if not any(r[2] < other[2] for other in self.finished)]
        return [r for r in runs if level is None or r[1] == level]

    def _read(self, runs: list[tuple[str, int, frozenset]]) -> DataFrame:
        paths = [f"{self.home}/runs/{run}" for run, _, _ in runs]
        return self.spark.read.schema("line long, n_docs long").parquet(*paths) if paths else self.spark.createDataFrame([], "line long, n_docs long")

    def _write(self, counts: DataFrame, level: int, batches: frozenset) -> None:
        run = new_version()
        counts.sortWithinPartitions("line").write.parquet(f"{self.home}/runs/{run}")
        self.spark.createDataFrame([(run, level, sorted(batches))], "run string, level int, batches array<string>").coalesce(1).write.mode("append").parquet(f"{self.home}/log")
        self.finished.append((run, level, batches))

    def add(self, lines: DataFrame, batch: str) -> None:
        """Count a batch given as one row (line) for each document and different line in it.

        A batch that has been counted before adds nothing.
        """
        if any(batch in batches for _, _, batches in self.finished):
            return
        common = self._read(self._in_use()).where(F.col("n_docs") >= self.min_docs).select("line")
        counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"))
        self._write(counts.join(common.hint("merge"), "line", "left_anti"), 0, frozenset([batch]))
        level = 0
        while len(full := self._in_use(level)) >= self.fanout:
            merged = self._read(full).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))
            self._write(merged, level := level + 1, frozenset().union(*(r[2] for r in full)))

    def common(self) -> DataFrame:
        """Lines found in ``min_docs`` documents or more, over all batches so far."""
        totals = self._read(self._in_use()).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))
        return totals.where(F.col("n_docs") >= self.min_docs).select("line")


def _named(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Rows (id, text_hash, text); equal ids with equal texts have equal results."""
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(content).alias("text_hash"), content.cast("binary").alias("text"))


def document_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_chars: int = 1) -> DataFrame:
    """Rows (id, text_hash, lines): the different lines of every document, as hashes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list({line_key(line, min_chars) for line in value.as_py().split(b"\n")} - {None}) for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(keys, pa.list_(pa.int64()))], ["id", "text_hash", "lines"])

    named = _named(docs, id_col, text)
    return named.mapInArrow(hashed, StructType([*named.schema.fields[:2], *StructType.fromDDL("lines array<long>")]))


def without_lines(
    docs: DataFrame, lines: DataFrame, common: DataFrame, id_col: str = "doc_id", text: str = "text", min_chars: int = 1, spread: int = 10
) -> DataFrame:
    """Rows (id, text, n_lines, n_dropped): every document without the lines in ``common``.

    ``lines`` is what :func:`document_lines` gave for the same documents. Only hashes are joined to
    the common lines; each text then meets the few that it holds. Every common line is dealt to
    ``spread`` places, so that one in a third of all documents is not looked up in a single task.
    With at most as many places as a common line has documents, the copies never outnumber the
    rows they meet.
    """

    @F.pandas_udf(_KEPT)
    def kept(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for value, drop in zip(texts, found):
            if drop is None:
                rows.append((None, value.count(b"\n") + 1, 0))
                continue
            drop, whole = set(drop.tolist()), value.split(b"\n")
            left = [line for line in whole if line_key(line, min_chars) not in drop]
            rows.append((b"\n".join(left), len(whole), len(whole) - len(left)))
        return pd.DataFrame(rows, columns=_KEPT.names)

    placed = lines.select("id", "text_hash", F.pmod("text_hash", F.lit(spread)).alias("place"), F.explode("lines").alias("line"))
    copies = common.select("line", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))).alias("place"))
    pairs = placed.join(copies, ["line", "place"])
    found = pairs.groupBy("id", "text_hash").agg(F.collect_set("line").alias("found"))
    named = _named(docs, id_col, text)
    same = named["id"].eqNullSafe(found["id"]) & (named["text_hash"] == found["text_hash"])
    judged = named.join(found, same, "left").select(named["id"], "text", kept("text", "found").alias("kept"))
    whole = F.coalesce("kept.changed", "text").cast("string")
    return judged.select(F.col("id").alias(id_col), whole.alias("text"), "kept.n_lines", "kept.n_dropped")


def drop_common_lines(
    docs: DataFrame, home: str, min_docs: int = 10, min_chars: int = 1, batches: int = 4, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Rows (id, text, n_lines, n_dropped), one for each row of ``docs``.

    Lines that ``min_docs`` rows or more hold are dropped everywhere, whatever their case or the
    white space around them; lines with fewer than ``min_chars`` code points stay. The documents
    are counted in ``batches`` parts on top of what ``home`` has counted before. A null or empty
    text is one empty line. A repeated row counts again and has its own result. ``home`` is a
    folder that all executors reach.
    """
    spark = docs.sparkSession
    path, part = fresh_path(spark, "document-lines"), F.pmod(F.xxhash64("text_hash"), F.lit(batches)).cast("int")
    document_lines(docs, id_col, text, min_chars).withColumn("part", part).write.partitionBy("part").parquet(path)
    lines = spark.read.schema(f"id {docs.schema[id_col].dataType.simpleString()}, text_hash long, lines array<long>, part int").parquet(path)
    runs, name = LineRuns(spark, home, min_docs), new_version()
    for number in range(batches):
        runs.add(lines.where(F.col("part") == number).select(F.explode("lines").alias("line")), f"{name}-{number}")
    return without_lines(docs, lines, runs.common(), id_col, text, min_chars, spread=min_docs)
