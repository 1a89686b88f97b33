"""Conversations rebuilt from messages that quote each other.

Replies in mail and forums repeat earlier messages behind ``>`` marks. Every quoted sentence is
normalised and hashed, and its hash finds the message that first said it, so replies can be
ordered under what they answer and the quotes dropped.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from pointscope.runtime import checkpoint_dir

_MARKS = re.compile(r"^(?:[ \t]?>)+")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
#: Lines that introduce a quote in several languages, such as "On Monday Ann wrote:".
_INTRODUCTION = re.compile(r"(wrote|writes|said|schrieb|écrit|escribió)\s?:\s*$", re.I)


def quote_level(line: str) -> tuple[int, str]:
    """(number of quote marks before a line, the line without them)."""
    marks = _MARKS.match(line)
    return (marks[0].count(">"), line[marks.end() :]) if marks else (0, line)


def passage_hashes(lines: list[str]) -> list[int]:
    """One hash per sentence of lines that belong together, blind to case and line breaks."""
    sentences = _SENTENCE_END.split(" ".join(" ".join(lines).lower().split()))
    return [int(np.uint64(xxhash.xxh64_intdigest(s)).astype(np.int64)) for s in sentences if s]


def parse_message(text: str | None) -> tuple[str, list[int], list[tuple[int, int]]]:
    """(own text, hashes of its sentences, (level, hash) of each quoted sentence).

    Runs of lines with equal quote level are read together. A line that introduces a quote goes
    with the quote. A null text is empty.
    """
    lines = [quote_level(line) for line in (text or "").split("\n")]
    own: list[str] = []
    quoted: list[tuple[int, int]] = []
    own_hashes: list[int] = []
    start = 0
    for end in range(1, len(lines) + 1):
        if end < len(lines) and lines[end][0] == lines[start][0]:
            continue
        level, run = lines[start][0], [body for _, body in lines[start:end]]
        if level == 0 and end < len(lines) and _INTRODUCTION.search(run[-1]):
            run = run[:-1]
        if level:
            quoted += [(level, h) for h in passage_hashes(run)]
        else:
            own += run
            own_hashes += passage_hashes(run)
        start = end
    return "\n".join(own).strip(), own_hashes, quoted


_PARSED = StructType(
    [
        StructField("text", StringType()),
        StructField("own", ArrayType(LongType())),
        StructField("levels", ArrayType(IntegerType())),
        StructField("quotes", ArrayType(LongType())),
    ]
)


@F.pandas_udf(_PARSED)
def _parsed(texts: pd.Series) -> pd.DataFrame:
    rows = [(own, said, [q[0] for q in quoted], [q[1] for q in quoted]) for own, said, quoted in map(parse_message, texts)]
    return pd.DataFrame(rows, columns=_PARSED.names)


def message_id() -> Column:
    """What tells a message from all others: a hash of conv_id, turn, role and text."""
    return F.xxhash64("conv_id", F.isnull("conv_id"), "turn", F.isnull("turn"), "role", F.isnull("role"), "text")


def link_replies(messages: DataFrame) -> DataFrame:
    """Messages without quotes, each with the message it answers.

    Takes conv_id, turn, role and text; returns conv_id, message_id, turn, role, text, reply_to,
    reply_to_id, reply_level and n_quotes. The message answered, given by its turn and its id, is the
    one that said most of the sentences quoted at ``reply_level`` (the latest one, if several said
    equally many), or null. That level is the shallowest at which any quoted sentence is found:
    the answered message may be missing or have no text but a quote of its own. Only earlier turns
    of the same conversation count, so a message without a turn is kept but not linked. A turn may
    have several messages; only rows equal in all four columns are one message.
    """
    checkpoint_dir(messages.sparkSession)
    single = messages.select("conv_id", "turn", "role", "text").distinct()
    parsed = single.select("conv_id", message_id().alias("message_id"), "turn", "role", _parsed("text").alias("p")).checkpoint()
    timed = parsed.where("turn is not null")
    said = timed.select("conv_id", F.struct("turn", "message_id").alias("source"), F.explode(F.array_distinct("p.own")).alias("hash"))
    quotes = timed.select("conv_id", "message_id", "turn", F.explode(F.arrays_zip("p.levels", "p.quotes")).alias("q"))
    quotes = quotes.groupBy("conv_id", "message_id", "turn", F.col("q.levels").alias("level"), F.col("q.quotes").alias("hash")).count()
    speakers = said.groupBy("conv_id", "hash").agg(F.count(F.lit(1)).alias("speakers"), F.min("source.turn").alias("first"))
    passages = quotes.join(speakers, ["conv_id", "hash"]).groupBy("conv_id", "message_id", "turn", "level")
    # The rarest sentence comes first. Replies that quote the same sentences share one search.
    passages = passages.agg(F.min("first").alias("first"), F.sort_array(F.collect_list(F.struct("speakers", "hash", "count"))).alias("quote"))
    replies = passages.where("first < turn").groupBy("conv_id", "message_id", "turn").agg(F.min(F.struct("level", "quote")).alias("p"))
    replies = replies.select("conv_id", "message_id", "turn", "p.*", F.xxhash64("p.quote").alias("quote_id")).checkpoint()
    found = _speakers_of_most(replies, said).selectExpr("conv_id", "quote_id", "source.turn as turn", "struct(votes, source) as candidate")
    before = Window.partitionBy("conv_id", "quote_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    both = replies.drop("quote").unionByName(found, allowMissingColumns=True)
    best = both.withColumn("best", F.max("candidate").over(before)["source"]).where("message_id is not null")
    best = best.selectExpr("conv_id", "message_id", "best.turn as reply_to", "best.message_id as reply_to_id", "level as reply_level")
    joined = parsed.join(best, ["conv_id", "message_id"], "left")
    return joined.select("conv_id", "message_id", "turn", "role", "p.text", "reply_to", "reply_to_id", "reply_level", F.size("p.quotes").alias("n_quotes"))


def _speakers_of_most(replies: DataFrame, said: DataFrame) -> DataFrame:
    """Per quote (conv_id, quote_id), messages with the number of its sentences that they said.

    No message that some reply could answer is missing. Speakers of the rarest sentence are counted
    first. A message that did not say the first few sentences can only have said the others, so
    speakers of a further sentence are looked up only if it and those after it are enough to draw
    level. A greeting in every message therefore costs nothing where a rarer sentence decides.
    """
    quote = ["conv_id", "quote_id"]
    distinct = replies.groupBy(quote).agg(F.min("turn").alias("since"), F.max("turn").alias("until"), F.first("quote").alias("quote"))
    after = Window.partitionBy(quote).orderBy("place").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    sentences = distinct.select(*quote, "since", "until", F.posexplode("quote").alias("place", "s")).select(*quote, "since", "until", "place", "s.hash", "s.count")
    sentences = sentences.withColumn("left", F.sum("count").over(after)).checkpoint()

    def count_votes(chosen: DataFrame) -> DataFrame:
        pairs = chosen.join(said, ["conv_id", "hash"]).where("source.turn < until").select(*quote, "source").distinct()
        shared = pairs.join(sentences, quote).join(said, ["conv_id", "source", "hash"])
        return shared.groupBy(*quote, "since", "source").agg(F.sum("count").alias("votes"))

    rarest = count_votes(sentences.where("place = 0")).checkpoint()
    reached = rarest.where("source.turn < since").groupBy(quote).agg(F.max("votes").alias("reached"))
    further = sentences.where("place > 0").join(reached, quote, "left").where("left >= coalesce(reached, 0)")
    return rarest.unionByName(count_votes(further.drop("reached")))


def reply_threads(linked: DataFrame) -> DataFrame:
    """``linked`` with the message that its replies lead back to, and ``depth`` below it.

    ``thread`` is that message's turn and ``thread_id`` its id. Each round doubles how far a
    message looks back, so a chain of a thousand replies takes ten rounds, and no conversation is
    gathered in one place.
    """
    checkpoint_dir(linked.sparkSession)
    linked = linked.checkpoint()
    pending = linked.where("reply_to_id is not null").selectExpr("conv_id", "message_id", "reply_to as thread", "reply_to_id as thread_id", "1 as depth")
    finished = pending.limit(0)
    while pending.limit(1).count():
        # Only messages still on their way look further; the others are just looked up.
        known = finished.union(pending).toDF("_conv", "_id", "_thread", "_thread_id", "_depth")
        met = (F.col("conv_id") == F.col("_conv")) & (F.col("thread_id") == F.col("_id"))
        looked = pending.join(known, met, "left").checkpoint()
        finished = finished.union(looked.where("_id is null").select(*pending.columns))
        further = looked.where("_id is not null")
        pending = further.selectExpr("conv_id", "message_id", "_thread as thread", "_thread_id as thread_id", "depth + _depth as depth")
    joined = linked.join(finished, ["conv_id", "message_id"], "left")
    first = {"thread": F.coalesce("thread", "turn"), "thread_id": F.coalesce("thread_id", "message_id"), "depth": F.coalesce("depth", F.lit(0))}
    return joined.select(*(F.col(c) for c in linked.columns), *(column.alias(name) for name, column in first.items()))


def quoted_conversations(messages: DataFrame) -> DataFrame:
    """Reply-ordered conversations without quotes: one row per message, sorted by conversation,
    thread and turn, so that a message always follows the one it answers."""
    return reply_threads(link_replies(messages)).orderBy("conv_id", "thread", "thread_id", "turn", "message_id")
