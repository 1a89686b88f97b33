"""Quality classifier: regularised quadratic discriminant over document statistics.

Good and bad documents are each described by a normal distribution of transformed statistics.
Shrinking the covariances towards a common diagonal keeps them invertible when a statistic
hardly varies within a class. The score compares the two Mahalanobis log-densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pointscope.llm.sampling import labelled_sample
from pointscope.llm.text_statistics import count_texts, statistics


def features(s: pd.DataFrame) -> np.ndarray:
    """Transformed statistics, one row per document: a length and shares on a root scale."""
    words, chars, lines = (np.maximum(s[c].to_numpy(float), 1) for c in ("n_words", "word_chars", "n_lines"))
    letters = np.maximum((s.n_upper + s.n_lower).to_numpy(float), 1)
    columns = (
        np.log1p(s.n_words),
        np.log(np.maximum(s.word_chars / words, 0.5)),
        np.log(words / lines),
        np.sqrt(s.n_symbols / chars),
        np.sqrt(s.n_marks / chars),
        np.sqrt(s.n_digits / chars),
        np.sqrt(s.n_upper / letters),
        np.sqrt(s.n_repeat_words / words),
        np.sqrt(s.n_dup_lines / lines),
        np.sqrt(s.n_distinct_words / words),
    )
    return np.stack([np.asarray(x, float) for x in columns], axis=1)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Scaling, then per class (bad, good): log prior, mean and inverse Cholesky factor."""

    centre: np.ndarray
    spread: np.ndarray
    classes: tuple[tuple[float, np.ndarray, np.ndarray], ...]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        rows = (rows - self.centre) / self.spread
        density = []
        for prior, mean, whiten in self.classes:
            distance = (((rows - mean) @ whiten.T) ** 2).sum(1)
            density.append(prior + np.log(np.diag(whiten)).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_discriminant(rows: np.ndarray, labels: np.ndarray, shrinkage: float = 0.05) -> QuadraticDiscriminant:
    """Fit on rows labelled 0 or 1; ``shrinkage`` mixes each covariance with the identity.

    Rows are first scaled to unit variance, so the identity is the diagonal of the pooled
    covariance. A class without rows takes the distribution of all rows, which leaves only the
    priors to decide.
    """
    width = rows.shape[1]
    centre = rows.mean(0) if len(rows) else np.zeros(width)
    spread = np.maximum(rows.std(0), 1e-6) if len(rows) else np.ones(width)
    scaled = (rows - centre) / spread
    classes = []
    for label in (0, 1):
        own = scaled[labels == label]
        prior = np.log((len(own) + 1) / (len(rows) + 2))
        own = own if len(own) else scaled
        mean = own.mean(0) if len(own) else np.zeros(width)
        covariance = np.cov(own, rowvar=False, bias=True) if len(own) > 1 else np.eye(width)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * np.eye(width))
        classes.append((prior, mean, np.linalg.inv(factor)))
    return QuadraticDiscriminant(centre, spread, tuple(classes))


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, shrinkage: float = 0.05) -> QuadraticDiscriminant:
    """Learn from at most ``sample_rows`` documents marked in ``labels`` (doc_id, quality)."""
    sample = labelled_sample(docs, labels, "quality", sample_rows).select("label", statistics("text").alias("s"))
    rows = sample.select("label", "s.*").toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    return fit_discriminant(features(rows), rows.label.to_numpy(), shrinkage)


def quality_score(model: QuadraticDiscriminant, text: Column | str) -> Column:
    """The probability that a whole text is good. Null and empty texts get the score that the
    model gives to a document without words; equal texts get equal scores."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(features(count_texts(texts))))

    return score(text)
