"""Replies to sentences that several messages said. The conversations are made up."""

from __future__ import annotations

import random
from collections import Counter

from pointscope.llm.quotations import link_replies, quoted_conversations


def test_a_repeated_sentence_links_to_its_latest_speaker_unless_more_was_quoted(spark):
    rows = [
        (1, 0, "user", "Is it open? Is it far?"),
        (1, 1, "bot", "Yes."),
        (1, 2, "user", "Is it far?"),
        (1, 3, "bot", "Yes."),
        (1, 4, "user", "> Yes.\nThen no."),
        (1, 5, "bot", "> Is it open? Is it far?\nIt is."),
        (1, 6, "bot", "Yes."),
        (2, 1, "user", "> Yes.\nSaid elsewhere."),
        (None, 1, "user", "> Yes.\nNo conversation."),
    ]
    got = quoted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn): r.reply_to for r in got if r.reply_to is not None} == {(1, 4): 3, (1, 5): 0}
    assert len(got) == len(rows)


def test_a_speaker_between_the_first_and_the_last_can_be_answered(spark):
    texts = ["Is it far?", "Is it open? Is it far?", "Is it far?", "> Is it open? Is it far?\nIt is."]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    got = link_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: r.reply_to for r in got} == {0: None, 1: None, 2: None, 3: 1}


def test_every_reply_answers_the_latest_message_that_said_most_of_its_quote(spark):
    rng = random.Random(5)
    sentences = ["Yes."] * 6 + [f"Made up {i}." for i in range(12)]
    rows, expected = [], {}
    for conv in range(12):
        own = []
        for turn in range(25):
            said, quoted = rng.choices(sentences, k=rng.randint(1, 4)), rng.choices(sentences, k=rng.randint(1, 4))
            votes = [(sum(n for s, n in Counter(quoted).items() if s in earlier), t) for t, earlier in enumerate(own)]
            most, answered = max(votes, default=(0, None))
            expected[conv, turn] = answered if most else None
            own.append(said)
            rows.append((conv, turn, "user", f"> {' '.join(quoted)}\n{' '.join(said)}"))
    got = link_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn): r.reply_to for r in got} == expected
