"""SentencePiece encoding and decoding with forward scores shared by common prefixes.

Texts are cut into marked words (a word with its leading space marks). The distinct words of a
batch, in sorted order, are the depth-first walk of their trie: from one word to the next, the
Viterbi table is cut back to the common prefix and only the new characters are scored.

The table holds the one valid path to each prefix. In a merge (BPE) model, a path is valid when no
two neighbouring pieces would have been merged differently, so a step is allowed only between
such neighbours, and the ids are exactly those of the sentencepiece library.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Words, and pairs of neighbouring pieces, that one task remembers before it starts afresh.
_REMEMBERED = 200_000
#: Characters at the end of a piece by which possible pieces are looked up.
_TAIL = 4
#: Texts whose distinct words are sorted together.
_BATCH = 1000


class PackedIds(dict):
    """The ids of each piece as packed 32-bit integers; characters without a piece are spelt out."""

    def __init__(self, ids: dict[str, int], byte_ids: dict[int, int], unknown: int):
        super().__init__((piece, array("i", [i]).tobytes()) for piece, i in ids.items())
        self.byte_ids, self.unknown = byte_ids, unknown

    def __missing__(self, piece: str) -> bytes:
        return array("i", [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]).tobytes()


def lengths_by_tail(pieces: Iterable[str]) -> dict[str, list[int]]:
    """For the last characters of a text (up to ``_TAIL``): how long a piece that ends there may
    be, longest first. A single character is always possible."""
    found: dict[str, set[int]] = {}
    for piece in pieces:
        found.setdefault(piece[-_TAIL:], {1}).add(len(piece))
    for tail, lengths in found.items():
        lengths.update(n for n in range(2, len(tail)) if tail[-n:] in found and n in found[tail[-n:]])
    return {tail: sorted(lengths, reverse=True) for tail, lengths in found.items()}


class PieceCodec:
    """Encodes and decodes with the vocabulary of a sentencepiece model file's content."""

    def __init__(self, content: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(content)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.processor = SentencePieceProcessor(model_proto=content)
        if proto.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE:
            raise ValueError("only merge (BPE) models are supported")
        usable = [(i, p) for i, p in enumerate(proto.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        self.ids = {p.piece: i for i, p in usable}
        self.scores = {p.piece: p.score for _, p in usable}
        self.lengths = lengths_by_tail(self.ids)
        self.full_run = max((len(p) for p in self.ids if not p.strip(MARK)), default=1)
        self.longest = max(map(len, self.ids), default=1)
        self.unknown = self.processor.unk_id()
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.packed = PackedIds(self.ids, self.byte_ids, self.unknown)
        self.surface = [p.piece.replace(MARK, " ").encode() for p in proto.pieces]
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.CONTROL:
                self.surface[i] = b""
        self.surface[self.unknown] = proto.trainer_spec.unk_surface.encode()
        for byte, i in self.byte_ids.items():
            self.surface[i] = bytes([byte])
        self.prefixed = proto.normalizer_spec.add_dummy_prefix
        #: The ids of words met before, as packed 32-bit integers.
        self.known: dict[str, bytes] = {}
        #: For each piece, the pieces tried after it and whether they may follow.
        self.follow: dict[str, dict[str, bool]] = {}
        self.built: dict[str, tuple | None] = {}

    def merges(self, word: str) -> Iterator[tuple[float, list[str]]]:
        """Merge neighbouring pieces by best score, leftmost first, until none can be: the score and
        the pieces after each merge. The list is changed in place."""
        parts = list(word)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            top = max(scores)
            if top == -np.inf:
                break
            best = scores.index(top)
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
            yield top, parts

    def merged(self, word: str) -> list[str]:
        """The pieces of a word after all merges."""
        parts = list(word)
        for _, parts in self.merges(word):
            pass
        return parts

    def edges(self, piece: str) -> tuple[list[tuple[float, str]], list[tuple[float, str]]] | None:
        """The first and the last part of a piece, each with the score of the merge that ends it.

        None if merging the characters of the piece does not give the piece.
        """
        if piece not in self.built:
            first, last, parts = [], [], list(piece)
            ends = parts[0], parts[-1]
            for score, parts in self.merges(piece):
                first.append((score, ends[0]))
                last.append((score, ends[1]))
                ends = parts[0], parts[-1]
            whole = (-np.inf, piece)
            self.built[piece] = ([*first, whole], [*last, whole]) if len(parts) == 1 else None
        return self.built[piece]

    def stays_apart(self, last: str, piece: str) -> bool:
        """Whether merging ``last`` and ``piece`` from their characters gives back these two.

        Each merges as it would alone until a merge across their border comes first.
        """
        right = self.edges(piece)
        left = self.edges(last) if last else right
        if not last or left is None or right is None:
            return left is not None and right is not None
        i = j = 0
        while True:
            (left_score, a), (right_score, b) = left[1][i], right[0][j]
            across = self.scores.get(a + b, -np.inf)
            if across > left_score and across >= right_score:
                return False
            if left_score == right_score == -np.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def packed_ids(self, pieces: Iterable[str]) -> bytes:
        return b"".join(map(self.packed.__getitem__, pieces))

    def encode_run(self, word: str) -> bytes:
        """Packed ids of a word behind several marks, in linear time.

        Marks merge from the left, so all but the end of a long run is blocks of the longest piece of
        marks, if a short run turns out that way. The rest is merged plainly as far as a piece can
        reach from the marks into the word; from there it goes on as any other word.
        """
        marks = len(word) - len(word.lstrip(MARK))
        blocks = marks // self.full_run - 2
        if blocks < 2 or self.merged(MARK * self.full_run * 4) != [MARK * self.full_run] * 4:
            blocks = 0
        rest = word[blocks * self.full_run :]
        plain = marks - blocks * self.full_run + self.longest
        if len(rest) <= 2 * plain:
            return self.packed_ids([MARK * self.full_run] * blocks + self.merged(rest))
        table = ["", *(self.merged(rest[:end])[-1] for end in range(1, plain + 1))]
        ((_, ids),) = self.encode_sorted([rest], rest[:plain], table)
        return self.packed_ids([MARK * self.full_run] * blocks) + ids

    def encode_sorted(self, words: Iterable[str], previous: str = "", table: Iterable[str] = ("",)) -> Iterator[tuple[str, bytes]]:
        """(word, packed ids) for distinct words in sorted order.

        ``table[i]`` is the last piece of the path over the first i characters; the piece before it
        stands where it starts. ``after[i]`` tells which pieces may follow it. The table of a
        ``previous`` word may be given to begin with.
        """
        ids, lengths, short, follow = self.ids, self.lengths, range(_TAIL - 1, 0, -1), self.follow
        table = list(table)
        after = [follow.setdefault(piece, {}) for piece in table]
        for word in words:
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del table[shared + 1 :], after[shared + 1 :]
            for end in range(len(table), len(word) + 1):
                for length in lengths.get(word[end - _TAIL if end > _TAIL else 0 : end], short):
                    if length > end:
                        continue
                    start = end - length
                    piece = word[start:end]
                    allowed = after[start].get(piece)
                    if allowed is None and (length == 1 or piece in ids):
                        allowed = after[start][piece] = self.stays_apart(table[start], piece)
                    if allowed:
                        table.append(piece)
                        after.append(follow.get(piece) or follow.setdefault(piece, {}))
                        break
            previous = word
            path, end = [], len(word)
            while end:
                path.append(table[end])
                end -= len(table[end])
            yield word, self.packed_ids(reversed(path))

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each whole text, without begin or end; none for null and empty texts."""
        split = [_WORD.findall(self.processor.normalize(t)) if t else [] for t in texts]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        if sum(map(len, self.follow.values())) > _REMEMBERED:
            self.follow.clear()
            self.built.clear()
        new = set(chain.from_iterable(split)).difference(self.known)
        # Runs of marks tie in score, and ties depend on the place in the run: merge those plainly.
        runs = {w for w in new if w.startswith(MARK * 2)}
        self.known.update((w, self.encode_run(w)) for w in runs)
        self.known.update(self.encode_sorted(sorted(new - runs)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: Iterable[int] | None) -> str:
        """The text of a sequence of ids; empty for null."""
        text = b"".join(map(self.surface.__getitem__, () if ids is None else np.asarray(ids).tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefixed and text.startswith(" ") else text


@functools.lru_cache(maxsize=2)
def codec(content: bytes) -> PieceCodec:
    """One codec per process and model."""
    return PieceCodec(content)


def _shipped(df: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", ids: str = "token_ids", restored: str = "restored") -> DataFrame:
    """``docs`` with the piece ids of each whole text in the column ``ids``, never null.

    ``restored`` tells whether decoding the ids gives the text back; it fails for texts that hold
    the vocabulary's own space mark. Columns of these names are replaced.
    """
    content = _shipped(docs, model_file)
    others = [f for f in docs.schema.fields if f.name not in (ids, restored)]
    names = [f.name for f in others]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(content.value)
        for part in (batch.slice(start, _BATCH) for batch in batches for start in range(0, batch.num_rows, _BATCH)):
            texts = part.column(names.index(text)).to_pylist()
            found = pieces.encode(texts)
            same = [pieces.decode(x) == (t or "") for x, t in zip(found, texts)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([*part.columns, listed, pa.array(same)], [*names, ids, restored])

    return docs.drop(ids, restored).mapInArrow(encode, StructType([*others, StructField(ids, ArrayType(IntegerType())), StructField(restored, BooleanType())]))


def decode_pieces(docs: DataFrame, model_file: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``docs`` with the text of the piece ids in the column ``text``, which is replaced."""
    content = _shipped(docs, model_file)

    @F.pandas_udf(StringType())
    def decode(sequences: pd.Series) -> pd.Series:
        return pd.Series([codec(content.value).decode(x) for x in sequences], dtype=object)

    return docs.withColumn(text, decode(F.col(ids) if isinstance(ids, str) else ids))
