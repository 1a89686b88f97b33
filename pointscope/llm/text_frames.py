"""Texts as independent zstandard frames that can be entered anywhere.

A text is cut into pieces of ``FRAME_UNITS`` code points, and each piece becomes a frame of its
own. The number of code points up to the end of every frame tells which frame holds a position, so
a part of a text is found by decompressing only the frames it begins and ends in. Frames between
them are handed on as they are: frames in a row are again a valid zstandard stream.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import zstandard

#: Code points in one frame.
FRAME_UNITS = 1 << 14
LEVEL = 1


class Frame(NamedTuple):
    units: int
    data: bytes


@lru_cache(maxsize=1)
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=LEVEL), zstandard.ZstdDecompressor()


def frames(text: str, frame_units: int = FRAME_UNITS) -> list[Frame]:
    """``text`` as frames; an empty text has none."""
    pieces = (text[i : i + frame_units] for i in range(0, len(text), frame_units))
    return [Frame(len(piece), _codec()[0].compress(piece.encode())) for piece in pieces]


def frame_text(data: bytes) -> str:
    return _codec()[1].decompress(data).decode()


class FramedText:
    """A text whose frames end after ``ends`` code points, counted from the text's start."""

    def __init__(self, data: list[bytes], ends: list[int]):
        self.data, self.ends = data, ends

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def part(self, start: int, stop: int) -> Iterator[Frame]:
        """The frames of the code points from ``start`` up to ``stop``; only cut ones are remade."""
        number = bisect_right(self.ends, start)
        while start < stop:
            first, end = self.ends[number - 1] if number else 0, self.ends[number]
            if start == first and end <= stop:
                yield Frame(end - first, self.data[number])
            else:
                yield from frames(frame_text(self.data[number])[start - first : stop - first])
            start, number = end, number + 1
