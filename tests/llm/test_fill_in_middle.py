"""Framed texts and fill-in-the-middle samples against plain string slices. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from pointscope.llm import fill_in_middle as fim
from pointscope.llm.text_frames import FramedText, frame_text, frames

TEXTS = [None, "", "x", "é中🦄 mixed\nlines " * 40, "a <P> inside", "<S", "<M>", "<P" + "<" * 50, "long 🦄 text " * 9000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_sample(doc_id, text, seed):
    text = text or ""
    name = sha(f"{seed}:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(name[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in fim.MARKS) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_parts_of_framed_texts():
    text = "0123456789é中🦄" * 5
    made = frames(text, 7)
    ends = [min(len(text), 7 * i) for i in range(1, len(made) + 1)]
    framed, rng = FramedText([f.data for f in made], ends), random.Random(1)
    for _ in range(300):
        a, b = sorted((rng.randint(0, len(text)), rng.randint(0, len(text))))
        part = list(framed.part(a, b))
        assert "".join(frame_text(f.data) for f in part) == text[a:b] and sum(f.units for f in part) == b - a
    assert next(framed.part(7, 20)).data is made[1].data  # a whole frame is passed on as it is


def test_digests_find_marks_across_frames():
    for form, order in (("psm", "<P>né<S>suffix 中<M>🦄 mid"), ("spm", "<S>suffix 中<P>né<M>🦄 mid")):
        for size in (1, 2, 3, 5, 100):
            data = [f.data for f in frames(order, size)]
            assert fim.sample_digests(data, form) == (sha(order), sha("né🦄 midsuffix 中"))
    assert fim.sample_digests([], "plain") == (sha(""), sha(""))


@pytest.mark.parametrize("seed", [1, 2])
def test_samples_equal_plain_slices(spark, scratch, seed):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash") for i in range(120)] + [(None, "no id", "x"), (3, TEXTS[3], "again"), (3, "other", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fim.fill_in_middle(fim.store_texts(docs.repartition(3), f"{scratch}/store"), seed)
    got = made.select("*", fim.sample_text("sample").alias("text"), fim.digests("sample", "form").alias("sha")).collect()
    expected = [(i, *plain_sample(i, t, seed), sha(t or "")) for i, t, _ in rows]
    found = [(r.doc_id, r.n, r.form, r.prefix_units, r.middle_units, r.text, r.sha.restored_sha256) for r in got]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert all(r.sha.output_sha256 == sha(r.text) for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(fim.store_texts(docs, f"{scratch}/store"), 1).count() == 0
