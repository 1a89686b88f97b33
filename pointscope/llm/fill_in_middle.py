"""Fill-in-the-middle samples, cut from a store of compressed texts.

A sample moves the middle of a text to its end, so that a model learns to fill a gap from both
sides. :func:`store_texts` writes every text once as frames (:mod:`pointscope.llm.text_frames`).
:func:`fill_in_middle` then draws the cuts of one seed from that store: it opens the two frames
that are cut and passes the others on still compressed. Another seed, such as the next epoch's,
reads the same store again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pointscope.llm.text_frames import Frame, FramedText, frame_text, frames

#: What stands before the prefix, the suffix and the middle of a sample.
MARKS = ("<P>", "<S>", "<M>")
#: Order of the parts of a sample, by its form.
ORDERS = {"psm": "PSM", "spm": "SPM"}
#: Compressed bytes that a task returns at once.
_BATCH_BYTES = 1 << 24


def store_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text: str = "text", marks: Sequence[str] = MARKS) -> DataFrame:
    """Write (id, frames, ends, marked) for every row of ``docs`` to ``path`` and return that table.

    ``ends`` counts the code points up to the end of each frame, and ``marked`` tells whether the
    text contains one of ``marks``. A null text is stored as an empty one.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, marked = batch.columns
            start, size, kept = 0, 0, []
            for row, value in enumerate(texts):
                kept.append(frames(value.as_py()))
                size += sum(len(f.data) for f in kept[-1])
                if size >= _BATCH_BYTES or row == len(texts) - 1:
                    data = pa.array([[f.data for f in fs] for fs in kept], pa.list_(pa.binary()))
                    ends = pa.array([list(accumulate(f.units for f in fs)) for fs in kept], pa.list_(pa.int64()))
                    here = slice(start, row + 1)
                    yield pa.RecordBatch.from_arrays([ids[here], data, ends, marked[here]], [id_col, "frames", "ends", "marked"])
                    start, size, kept = row + 1, 0, []

    content = F.coalesce(F.col(text), F.lit(""))
    has_mark = F.lit(False)
    for mark in marks:
        has_mark = has_mark | F.contains(content, F.lit(mark))
    chosen = docs.select(F.col(id_col), content.alias("text"), has_mark.alias("marked"))
    schema = StructType([chosen.schema[id_col], *StructType.fromDDL("frames array<binary>, ends array<long>, marked boolean")])
    chosen.mapInArrow(compress, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def drawn(seed: int, id_col: str) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 for each row, drawn from the seed and the id alone."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(name, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    store: DataFrame, seed: int, id_col: str = "doc_id", marks: Sequence[str] = MARKS, cut_percent: int = 90, spm_percent: int = 20
) -> DataFrame:
    """Rows (id, n, form, prefix_units, middle_units, sample), one for each row of the store.

    Of the texts, ``cut_percent`` are cut at two places drawn from the seed and the id, and
    ``spm_percent`` of those begin with the suffix (form ``spm``), the others with the prefix
    (``psm``). The rest, empty texts and texts that contain a mark stay as they are (``plain``,
    with null lengths). ``sample`` holds the frames of the result in order (:func:`sample_text`).
    Rows that share an id are cut by the same numbers; a null id counts as no text.
    """
    signs = dict(zip("PSM", ([Frame(len(m), frames(m)[0].data)] for m in marks)))
    h1, h2, h3, h4 = drawn(seed, id_col)
    n = F.coalesce(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1), F.lit(0))
    a, b = h1 % (n + 1), h2 % (n + 1)
    plain = (n == 0) | F.col("marked") | (h3 % 100 >= cut_percent)
    form = F.when(plain, "plain").when(h4 % 100 < spm_percent, "spm").otherwise("psm")
    planned = store.select(id_col, n.alias("n"), form.alias("form"), F.least(a, b).alias("first"), F.greatest(a, b).alias("second"), "frames", "ends")

    def arranged(form: str, first: int, second: int, data: list[bytes], ends: list[int]) -> list[bytes]:
        if form == "plain":
            return data
        text = FramedText(data, ends)
        parts = {"P": text.part(0, first), "M": text.part(first, second), "S": text.part(second, len(text))}
        return [frame.data for name in ORDERS[form] for part in (signs[name], parts[name]) for frame in part]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size, samples = 0, 0, []
            for row in range(batch.num_rows):
                samples.append(arranged(*(batch.column(i)[row].as_py() for i in range(2, 7))))
                size += sum(map(len, samples[-1]))
                if size >= _BATCH_BYTES or row == batch.num_rows - 1:
                    done = batch.slice(start, len(samples)).select(range(5))
                    yield pa.RecordBatch.from_arrays([*done.columns, pa.array(samples, pa.list_(pa.binary()))], [*done.schema.names, "sample"])
                    start, size, samples = row + 1, 0, []

    schema = StructType([*planned.schema.fields[:5], *StructType.fromDDL("sample array<binary>")])
    made = planned.mapInArrow(cut, schema)
    length = F.when(F.col("form") != "plain", F.col("first"))
    return made.select(id_col, "n", "form", length.alias("prefix_units"), (F.col("second") - length).alias("middle_units"), "sample")


def _bytes_between(data: Sequence[bytes], ends: Sequence[int], start: int, stop: int) -> Iterator[bytes]:
    """The bytes of the decompressed frames from ``start`` up to ``stop``, one frame at a time."""
    first = 0
    for frame, end in zip(data, ends):
        if start < end and first < stop:
            yield frame_text(frame).encode()[max(0, start - first) : stop - first]
        first = end


def sample_digests(data: Sequence[bytes], form: str, marks: Sequence[str] = MARKS) -> tuple[str, str]:
    """SHA-256 of a sample, and of the text that its marks and form give back.

    Frames are decompressed one by one: once in the sample's order, to find the marks, and once in
    the order of the original text.
    """
    whole, ends, parts = hashlib.sha256(), [], {}
    ahead = [(name, dict(zip("PSM", marks))[name].encode()) for name in ORDERS.get(form, "")]
    unread, position, opened = b"", 0, None  # bytes in which the next mark may begin, and where they start
    for frame in data:
        raw = frame_text(frame).encode()
        whole.update(raw)
        ends.append((ends[-1] if ends else 0) + len(raw))
        unread += raw
        while ahead and (at := unread.find(ahead[0][1])) >= 0:
            name, mark = ahead.pop(0)
            if opened:
                parts[opened[0]] = (opened[1], position + at)
            position += at + len(mark)
            unread, opened = unread[at + len(mark) :], (name, position)
        read = max(0, len(unread) - (len(ahead[0][1]) - 1 if ahead else 0))
        position, unread = position + read, unread[read:]
    if not opened:
        return whole.hexdigest(), whole.hexdigest()
    parts[opened[0]] = (opened[1], ends[-1])
    original = hashlib.sha256()
    for name in "PMS":
        for piece in _bytes_between(data, ends, *parts[name]):
            original.update(piece)
    return whole.hexdigest(), original.hexdigest()


@F.pandas_udf(StringType())
def sample_text(sample: pd.Series) -> pd.Series:
    """The text of a sample."""
    return sample.map(lambda data: "".join(map(frame_text, data)))


@F.pandas_udf(StructType([StructField("output_sha256", StringType()), StructField("restored_sha256", StringType())]))
def digests(sample: pd.Series, form: pd.Series) -> pd.DataFrame:
    """:func:`sample_digests` of every row."""
    return pd.DataFrame(list(map(sample_digests, sample, form)), columns=["output_sha256", "restored_sha256"])
