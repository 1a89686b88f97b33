"""Counts that rules and classifiers read off one whole document.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return, which is what ``bytes.split()`` gives on UTF-8 text. Most counts come from a
single histogram of the text's bytes, so a document is scanned once however many there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_lower",
    "n_digits",
    "n_marks",
    "n_distinct_words",
)

_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_MARKS = np.frombuffer(b"!\"'(),-./:;?@[\\]^_`{}~+=", np.uint8)
_SLICE = 1 << 20


def byte_histogram(data: bytes) -> np.ndarray:
    """How often each byte value occurs, counted in slices so that memory stays flat."""
    view = np.frombuffer(data, np.uint8)
    counts = np.zeros(256, np.int64)
    for start in range(0, len(view), _SLICE):
        counts += np.bincount(view[start : start + _SLICE], minlength=256)
    return counts


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """(words inside a three-word window that occurs at least twice, distinct words).

    Every occurrence of such a window counts, the first included; a word under several
    repeated windows counts once.
    """
    ids: dict[bytes, int] = {}
    sequence = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(words) < 4:
        return 0, len(ids)
    pairs = sequence[:-1] * len(ids) + sequence[1:]
    if len(ids) >= 1 << 21:  # three ids no longer fit one integer: number the pairs first
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(ids) + sequence[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(words), bool)
    for ends in (order[1:][same], order[:-1][same]):
        for shift in range(3):
            covered[ends + shift] = True
    return int(covered.sum()), len(ids)


def line_counts(text: str) -> tuple[int, int]:
    """(lines that hold a word, such lines equal to an earlier line)."""
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines), len(lines) - len(set(lines))


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values named in ``STATISTICS`` for one text; null counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    counts = byte_histogram(data)
    n_lines, n_dup_lines = line_counts(text)
    n_repeat_words, n_distinct = repeated_words(words)
    return (
        len(words),
        int(counts.sum() - counts[128:192].sum() - counts[_SPACES].sum()),
        int(counts[_SYMBOLS].sum()),
        n_dup_lines,
        n_repeat_words,
        n_lines,
        int(counts[65:91].sum()),
        int(counts[97:123].sum()),
        int(counts[48:58].sum()),
        int(counts[_MARKS].sum()),
        n_distinct,
    )


def count_texts(texts: pd.Series) -> pd.DataFrame:
    """``text_statistics`` of each text, one column per name."""
    return pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS), dtype="int64")


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def _statistics(texts: pd.Series) -> pd.DataFrame:
    return count_texts(texts)


def statistics(text: Column | str) -> Column:
    """A struct column with one field for each name in ``STATISTICS``; never null."""
    return _statistics(text)
