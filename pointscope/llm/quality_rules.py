"""Quality rules: fixed limits, then isolation forests over rule statistics.

Each rule is a share read off the whole text (symbols, repeated words, capitals and so on).
One isolation forest per rule measures how quickly random splits separate a document from the
corpus, and the limit on that score is set so that labelled good documents stay. One forest
over all rules together was tried first; usual variation in one rule then hid clear faults in
another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from pointscope.llm.isolation_forest import IsolationForest, fit_isolation_forest
from pointscope.llm.text_statistics import count_texts, statistics
from pointscope.runtime import filter_computed

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

RULES = ("word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "marks")


def rule_values(s: pd.DataFrame) -> np.ndarray:
    """One row per document and one column per name in ``RULES``."""
    words, chars, lines = (np.maximum(s[c].to_numpy(float), 1) for c in ("n_words", "word_chars", "n_lines"))
    shares = (
        s.word_chars / words,
        s.n_symbols / chars,
        s.n_dup_lines / lines,
        s.n_repeat_words / words,
        s.n_upper / chars,
        s.n_marks / chars,
    )
    return np.stack([np.asarray(x, float) for x in shares], axis=1)


def fails_base_rules(n_words, n_repeat_words):
    """Too short, or mostly repeated. Works on Spark columns and on pandas columns."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


@dataclass(frozen=True)
class QualityRules:
    """One forest per rule with the highest anomaly score that still passes."""

    forests: tuple[IsolationForest, ...]
    limits: tuple[float, ...]

    def passes(self, s: pd.DataFrame) -> np.ndarray:
        values = rule_values(s)
        kept = np.ones(len(s), bool)
        for k, (forest, limit) in enumerate(zip(self.forests, self.limits)):
            kept &= forest.score(values[:, [k]]) <= limit
        return kept


def _labelled_values(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(place, good, rules) of every labelled document that passes the fixed limits: a number that
    puts the documents in random order, whether it is good, and its value for each rule."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))

    @F.pandas_udf("array<double>")
    def rules(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(list(rule_values(counts)))

    # Texts are measured where they lie, so that only numbers are moved to meet their labels.
    measured = docs.select("doc_id", statistics("text").alias("s"))
    passing = filter_computed(measured.join(known, "doc_id"), ~fails_base_rules(F.col("s.n_words"), F.col("s.n_repeat_words")))
    return passing.select(F.xxhash64("doc_id").alias("place"), (F.col("label") == 1).alias("good"), rules("s").alias("rules"))


def _count_leaves(values: DataFrame, forests: list[IsolationForest]) -> list[np.ndarray]:
    """For each rule's forest, how many rows end at each node of each tree."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros(f.feature.shape, np.int64) for f in forests]
        for batch in batches:
            rows = np.stack(batch.rules) if len(batch) else np.zeros((0, len(forests)))
            for k, (forest, total) in enumerate(zip(forests, totals)):
                for tree, ends in zip(total, forest.leaves(rows[:, [k]])):
                    tree += np.bincount(ends, minlength=len(tree))
        for k, total in enumerate(totals):
            tree, node = np.nonzero(total)
            yield pd.DataFrame({"rule": k, "tree": tree, "node": node, "n": total[tree, node]})

    counts = [np.zeros(f.feature.shape, np.int64) for f in forests]
    ends = values.select("rules").mapInPandas(count, "rule long, tree long, node long, n long")
    for rule, tree, node, n in ends.groupBy("rule", "tree", "node").agg(F.sum("n")).collect():
        counts[rule][tree, node] = n
    return counts


def _score_limits(good: DataFrame, forests: list[IsolationForest], good_loss: float) -> list[float]:
    """For each rule, the score that all but a share ``good_loss`` of the rows stay within.

    A forest gives few different scores, however many rows there are, so the exact limit comes from
    how often each occurs.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.stack(batch.rules) if len(batch) else np.zeros((0, len(forests)))
            for k, forest in enumerate(forests):
                score, n = np.unique(forest.score(rows[:, [k]]), return_counts=True)
                yield pd.DataFrame({"rule": k, "score": score, "n": n})

    found = good.select("rules").mapInPandas(count, "rule long, score double, n long").groupBy("rule", "score").agg(F.sum("n").alias("n")).toPandas()
    limits = []
    for k in range(len(forests)):
        scores = found[found.rule == k].sort_values("score")
        up_to = scores.n.cumsum().to_numpy()
        rank = np.ceil((1 - good_loss) * (up_to[-1] - 1)) if len(scores) else 0
        limits.append(float(scores.score.iloc[np.searchsorted(up_to, rank, side="right")]) + 1e-9 if len(scores) else np.inf)
    return limits


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    good_loss: float = 0.0002,
    trees: int = 50,
    seed: int = 42,
) -> QualityRules:
    """Fit on all labelled documents (``labels``: doc_id, quality 0 or 1).

    An isolation tree splits a small random subset by its nature; ``sample_rows`` random documents
    supply those of all trees. Path lengths and limits come from every labelled document.
    ``good_loss`` is the share of good documents that each rule may reject. Without any good
    labelled document that passes the fixed limits, no forest rejects anything.
    """
    values = _labelled_values(docs, labels).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        share = min(1.0, (2 * sample_rows + 100) / max(values.count(), 1))
        early = values.where(F.col("place") <= 2.0**64 * share - 2.0**63)  # keeps most rows out of the ranking
        drawn = early.orderBy("place", "rules").limit(sample_rows).select("rules").collect()
        rows = np.array(sorted(r.rules for r in drawn)).reshape(-1, len(RULES))
        forests = [fit_isolation_forest(rows[:, [k]], trees=trees, seed=seed + k) for k in range(len(RULES))]
        forests = [forest.with_counts(n) for forest, n in zip(forests, _count_leaves(values, forests))]
        return QualityRules(tuple(forests), tuple(_score_limits(values.where("good"), forests, good_loss)))
    finally:
        values.unpersist()


def apply_quality_rules(docs: DataFrame, rules: QualityRules, text: str = "text") -> DataFrame:
    """``docs`` with the columns n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed and kept, which replace columns of the same name.

    Null and empty texts have no words and fail the fixed limits. Equal texts always get equal
    verdicts.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fields = [StructField(n, LongType()) for n in names] + [StructField("passes", BooleanType())]

    @F.pandas_udf(StructType(fields))
    def judge(texts: pd.Series) -> pd.DataFrame:
        counts = count_texts(texts)
        return counts[list(names)].assign(passes=rules.passes(counts))

    judged = docs.withColumn("_judged", judge(text))
    failed = fails_base_rules(F.col("_judged.n_words"), F.col("_judged.n_repeat_words"))
    verdict = {n: F.col(f"_judged.{n}") for n in names}
    return judged.withColumns(verdict | {"base_failed": failed, "kept": ~failed & F.col("_judged.passes")}).drop("_judged")
