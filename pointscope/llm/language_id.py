"""Language identification by nearest centroid.

A text becomes the unit-length TF-IDF vector of its hashed letter trigrams. Each language is
described by several centroids, the clusters of its sample texts, so that a language written
in different styles is not averaged into one blurred direction. The best cosine names the
language; a text too far from every centroid is rejected.

A short text has few of a centroid's trigrams, so its cosine is low in any language. Rejection
therefore looks at closeness: the cosine as a share of the highest one that a text with as many
different trigrams can reach.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField, StructType

from pointscope.llm.sampling import sample_per_class

UNDETERMINED = "und"
DIMENSIONS = 2048
_SLICE = 1 << 20
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint64)


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of hashed trigrams over lower-cased letters, with other runs read as one space.

    All zero exactly when the text is null or has no letter.
    """
    counts = np.zeros(DIMENSIONS)
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(codes), _SLICE):
        part = codes[start : start + _SLICE + 2]
        letter = _letters()[part]
        if not letter.any():
            continue
        part = np.where(letter, part, 32)
        part = np.concatenate([[32], part[letter | np.concatenate([[True], letter[:-1]])], [32]]).astype(np.uint64)
        mixed = part[:-2] * _MIX[0] + part[1:-1] * _MIX[1] + part[2:] * _MIX[2]
        counts += np.bincount((mixed >> np.uint64(20)) % np.uint64(DIMENSIONS), minlength=DIMENSIONS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def cluster_centroids(rows: np.ndarray, k: int, steps: int = 10, seed: int = 42) -> np.ndarray:
    """Unit-length means of up to ``k`` clusters of unit vectors, grouped by cosine."""
    centres = rows[np.random.default_rng(seed).choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(steps):
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = _unit(np.stack([rows[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    return centres


@dataclass(frozen=True)
class LanguageModel:
    """Weights per trigram, centroids with their languages, and each language's least closeness."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    least: dict[str, float]

    def vectors(self, texts) -> np.ndarray:
        return self.weighted(np.stack([trigram_counts(t) for t in texts]) if len(texts) else np.zeros((0, DIMENSIONS)))

    def weighted(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.weights)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(language, cosine, closeness) of each vector's best centroid."""
        cosines = rows @ self.centroids.T
        best = np.argmax(cosines, axis=1)
        cosine = cosines[np.arange(len(rows)), best]
        reachable = np.sqrt(np.cumsum(np.sort(self.centroids**2, axis=1)[:, ::-1], axis=1))
        return self.languages[best], cosine, cosine / reachable[best, np.maximum((rows > 0).sum(1), 1) - 1]

    def predict(self, texts) -> pd.DataFrame:
        """Columns lang_pred, score (cosine, 0 to 1) and rejected."""
        rows = self.vectors(texts)
        blank = ~rows.any(axis=1)
        if not len(self.centroids):
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": np.zeros(len(rows)), "rejected": True})
        lang, cosine, closeness = self.nearest(rows)
        score = np.clip(cosine, 0, 1)
        far = closeness < np.array([self.least[x] for x in lang], float)
        return pd.DataFrame({"lang_pred": np.where(blank, UNDETERMINED, lang), "score": np.where(blank, 0.0, score), "rejected": blank | far})


def _learn(counts: np.ndarray, names: np.ndarray, clusters: int) -> LanguageModel:
    """Weights and centroids of labelled trigram counts, without limits."""
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    rows = _unit(np.log1p(counts) * weights)
    centroids, languages = [np.zeros((0, DIMENSIONS))], []
    for name in sorted(set(names)):
        centroids.append(cluster_centroids(rows[names == name], clusters))
        languages += [name] * len(centroids[-1])
    return LanguageModel(weights, np.concatenate(centroids), np.array(languages, object), {})


def least_closeness(model: LanguageModel, counts: np.ndarray, names: np.ndarray, clusters: int, tolerance: float) -> dict[str, float]:
    """For each language, the closeness under which a text is rejected.

    Each language is left out in turn, to see how close texts in an unknown language come to the
    others. The limit lies between what 99 % of them stay under and what 99 % of the language's
    own texts reach: at the former for a ``tolerance`` of 0, at the latter for 1, and never above
    the latter.
    """
    strangers = 0.0
    for name in set(names) if len(set(names)) > 1 else ():
        others = _learn(counts[names != name], names[names != name], clusters)
        strangers = max(strangers, float(np.quantile(others.nearest(others.weighted(counts[names == name]))[2], 0.99)))
    least = {}
    for name in set(names):
        own = float(np.quantile(model.nearest(model.weighted(counts[names == name]))[2], 0.01))
        least[name] = own - (1 - tolerance) * max(own - strangers, 0.0)
    return least


def fit_language_model(
    docs: DataFrame,
    lang: str = "lang",
    sample_per_language: int = 500,
    clusters: int = 4,
    tolerance: float = 0.5,
) -> LanguageModel:
    """Learn from at most ``sample_per_language`` documents of each language in ``lang``.

    ``tolerance`` places the limit for rejection between texts in unknown languages and those in
    known ones (see ``least_closeness``). Rows without a language or without letters teach
    nothing; with no usable row the model rejects every text.
    """

    @F.pandas_udf(BinaryType())
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series([trigram_counts(t).astype(np.float32).tobytes() for t in texts])

    sample = sample_per_class(docs, lang, sample_per_language)
    got = sample.select(F.col("label").cast("string").alias("label"), counts("text").alias("counts")).toPandas()
    rows = np.frombuffer(b"".join(got["counts"]), np.float32).reshape(-1, DIMENSIONS)
    used = rows.any(axis=1)
    rows, names = rows[used], got["label"].to_numpy(object)[used] if len(got) else np.array([], object)
    order = np.lexsort((rows.sum(1), names)) if len(rows) else []
    rows, names = rows[order], names[order]
    model = _learn(rows, names, clusters)
    return replace(model, least=least_closeness(model, rows, names, clusters, tolerance))


def identified(model: LanguageModel, text: Column | str) -> Column:
    """A struct column (lang_pred, score, rejected) for each whole text.

    Null texts and texts without a letter are ``und`` with score 0, and rejected.
    """
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]

    @F.pandas_udf(StructType(fields))
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [model.predict(texts.iloc[i : i + 1000]) for i in range(0, max(len(texts), 1), 1000)]
        return pd.concat(parts, ignore_index=True)

    return predict(text)
