"""Removal of common lines against a plain count over all documents. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from pointscope.llm.common_lines import LineRuns, drop_common_lines

SPACE = " \t\n\v\f\r"


def plain_key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain_drop(texts, min_docs, min_chars):
    keys = Counter(k for t in texts for k in {plain_key(line) for line in (t or "").split("\n")})
    common = {k for k, n in keys.items() if n >= min_docs and len(k) >= min_chars}
    for text in texts:
        lines = (text or "").split("\n")
        left = [line for line in lines if plain_key(line) not in common]
        yield "\n".join(left), len(lines), len(lines) - len(left)


def corpus():
    rng = random.Random(2)
    shared = ["Menu", " menu\t", "MENU\r", "É", "é", "\x85Menu", "terms of use", "", "ab", "中文"]
    texts = ["\n".join(rng.choice(shared) if rng.random() < 0.4 else f"line {rng.randint(0, 90)}" for _ in range(rng.randint(0, 9))) for _ in range(200)]
    texts += [None, "", "\n", "\n\n", "only menu", "menu", "menu\nmenu", "\n".join(["menu", "own line"] * 20_000)] + ["a copy\nof one text"] * 30
    return [(i if i % 50 else None, t, "clash") for i, t in enumerate(texts)] + [(5, texts[5], "again")]


def test_lines_are_dropped_as_a_plain_count_says(spark, scratch):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string").repartition(4)
    for number, (min_docs, min_chars) in enumerate([(10, 1), (3, 3)]):
        got = drop_common_lines(docs, f"{scratch}/{number}", min_docs, min_chars).collect()
        expected = [(i, *x) for (i, _, _), x in zip(rows, plain_drop([t for _, t, _ in rows], min_docs, min_chars))]
        assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
        assert any(r.n_dropped for r in got)


def test_runs_are_merged_by_level_and_survive_restarts(spark, scratch):
    rng, total = random.Random(6), Counter()
    for batch in range(11):
        lines = [rng.randint(0, 40) for _ in range(30)]
        total.update(lines)
        runs = LineRuns(spark, scratch, min_docs=10, fanout=3)  # opened anew, as by another job
        table = spark.createDataFrame([(x,) for x in lines], "line long")
        runs.add(table, f"day {batch}")
        runs.add(table, f"day {batch}")  # sent twice, counted once
        assert {r.line for r in runs.common().collect()} == {k for k, n in total.items() if n >= 10}
    assert sorted(level for _, level, _ in runs._in_use()) == [0, 0, 2]


def test_later_documents_meet_the_lines_of_earlier_ones(spark, scratch):
    first = spark.createDataFrame([(i, f"shared\nown {i}") for i in range(9)], "doc_id long, text string")
    assert drop_common_lines(first, scratch).agg(F.sum("n_dropped")).first()[0] == 0
    later = spark.createDataFrame([(100, "SHARED\nlast")], "doc_id long, text string")
    assert [tuple(r) for r in drop_common_lines(later, scratch).collect()] == [(100, "last", 2, 1)]
    assert drop_common_lines(later.limit(0), scratch).count() == 0
