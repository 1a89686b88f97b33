"""Columns of the jobs over whole tables, recomputed row by row without Spark."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from pointscope.llm import jobs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(folder):
    return {r.doc_id: r.text or "" for r in pd.read_parquet(f"{folder}/documents.parquet").itertuples()}


def test_clustered_embeddings(spark, sf0001):
    table = pd.read_parquet(f"{sf0001}/embeddings.parquet")
    ids, vectors = table.vec_id.tolist(), np.floor(64 * np.stack(table.embedding).astype("float64")).astype("int64")
    order = sorted(range(len(ids)), key=lambda i: sha(f"1:{ids[i]}"))
    centroids = vectors[order[:16]]
    for _ in range(4):
        squares = ((vectors[:, None] - centroids[None]) ** 2).sum(-1)
        nearest, last = squares.argmin(axis=1), centroids.copy()
        for c in set(nearest):
            centroids[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    distance = squares.min(axis=1)
    expected = {
        i: (c, d, distance[nearest == c].sum(), distance.sum(), sha(",".join(map(str, last[c])))) for i, c, d in zip(ids, nearest, distance)
    }
    assert {r[0]: tuple(r[1:]) for r in jobs.clustered_embeddings(spark, sf0001).collect()} == expected


def test_document_common_lines(spark, sf001):
    texts = documents(sf001)

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    found = Counter(k for t in texts.values() for k in {key(line) for line in t.split("\n")})
    expected = {}
    for i, text in texts.items():
        lines = text.split("\n")
        left = [line for line in lines if not key(line) or found[key(line)] < 10]
        expected[i] = (len(lines), len(lines) - len(left), sha("\n".join(left)))
    got = {r.doc_id: tuple(r[1:]) for r in jobs.document_common_lines(spark, sf001).collect()}
    assert got == expected and any(dropped for _, dropped, _ in got.values())


def test_document_fill_in_middle(spark, sf001):
    expected = {}
    for i, text in documents(sf001).items():
        h = [int(sha(f"1:{i}")[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        parts = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}
        expected[i] = (len(text), form, *((None, None) if plain else (a, b - a)), sha(parts[form]), sha(text))
    assert {r.doc_id: tuple(r[1:]) for r in jobs.document_fill_in_middle(spark, sf001).collect()} == expected


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_document_token_counts(spark, sf0001):
    counts = jobs.document_token_counts(spark, sf0001).collect()
    assert {r.doc_id: r.n_bytes for r in counts} == {i: len(t.encode()) for i, t in documents(sf0001).items()}
    assert all(r.over_limit == (r.n_tokens > 1024) for r in counts)


def test_flags_follow_their_columns(spark, sf0001):
    texts = documents(sf0001)

    def part(i, parts):
        return zlib.crc32(str(i).encode()) % parts

    quality = jobs.document_quality(spark, sf0001).collect()
    assert all(r.held_out == (part(r.doc_id, 3) == 1) and r.predicted == (r.score >= 0.5) for r in quality) and len(quality) == len(texts)
    languages = jobs.document_languages(spark, sf0001).collect()
    assert all(r.held_out == (part(r.doc_id, 4) == 2) and 0 <= r.score <= 1 for r in languages) and len(languages) == len(texts)
    assert all(r.n_chars == len(r.text) for r in jobs.page_articles(spark, sf0001).collect())
