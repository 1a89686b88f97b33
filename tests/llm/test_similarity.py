"""Near duplicates, components and vector search against brute force on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from pointscope.llm.components import connected_components
from pointscope.llm.near_duplicates import fingerprint, keep_one_per_group, near_duplicate_groups, near_links
from pointscope.llm.vector_search import quantised, top_k_inner_product


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_fingerprints_follow_their_definition():
    for text in (None, "", "One", "one two", "Ä b c", "a b c d e f g a b c", "x " * 70_000):
        assert fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(60)] + [(100, 101 + i) for i in range(50)] + [(7, 7)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    expected = components(edges)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {k: v for k, v in expected.items() if k in got} == got
    assert {k for k, v in expected.items() if list(expected.values()).count(v) > 1} == set(got)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_connect_exactly_the_near_fingerprints(spark):
    rng = random.Random(5)
    prints = {0, 7, 15, 2**63}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(8):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(base)
    crowd = rng.getrandbits(64)  # a dense group, larger than a short run
    prints |= {crowd ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(20)}
    signed = np.array(sorted(prints), np.uint64).astype(np.int64)
    near = [(int(a), int(b)) for i, a in enumerate(signed) for b in signed[i + 1 :][np.bitwise_count(signed[i + 1 :] ^ a) <= 3]]
    links = [tuple(r) for r in near_links(spark.createDataFrame([(int(x),) for x in signed], "fingerprint long")).collect()]
    assert {tuple(sorted(x)) for x in links} <= {tuple(sorted(x)) for x in near}
    assert components(links) == components(near)


def test_groups_and_survivors_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(900))
    near = next(t for k in range(99) if (t := f"{text} more{k}") and 0 < (fingerprint(t) ^ fingerprint(text)).bit_count() <= 3)
    rows = [(5, text), (3, text.upper()), (9, near), (4, "other words entirely here"), (4, "other words entirely here"), (8, None), (6, ""), (None, "no id here"), (None, text)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (4, 4), (4, 4), (5, 3), (6, 6), (8, 6), (9, 3)]
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 6]


def test_different_texts_with_one_id_both_stay(spark):
    rows = [(1, "a text of its own"), (1, "quite another thing to read"), (1, "a text of its own"), (2, "a text of its own")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted(rows[:2])


def test_top_k_equals_full_scoring(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (900, 16))
    vectors[100:300] = vectors[100]  # many equal vectors, so ties go to the smaller id
    vectors[40] = 0
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [None] * 16), (1040, [float("nan")] * 16), (1060, [float("inf")] * 16), (60, rows[60][1])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", quantised("embedding").alias("vector"))
    got: dict[int, list] = {}
    for r in top_k_inner_product(docs, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * vectors).astype(int)
    scores = whole @ whole.T
    expected = {q: sorted(((i, int(scores[q, i])) for i in range(900) if i != q), key=lambda x: (-x[1], x[0]))[:20] for q in range(0, 900, 20)}
    assert got == expected
    assert top_k_inner_product(docs.limit(0), F.col("vec_id") % 20 == 0, 20).count() == 0
