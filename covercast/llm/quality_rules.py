"""Interpretable quality rules, learned from labelled texts by sequential covering.

Each rule is grown on two thirds of the examples by greedily adding the condition with the highest
information gain, then pruned on the remaining third. The examples it covers are removed before
the next rule is learned. See Cohen, "Fast Effective Rule Induction" (1995).
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.llm.tasks import store
from covercast.llm.text_statistics import text_rates, text_counts

Values = TypeVar("Values", Column, pd.Series)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Mapping[str, Values]) -> Values:
        """Evaluate the predicate on Spark columns or a pandas DataFrame."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A row is rejected by the first matching rule, and kept if none matches."""

    rules: tuple[Rule, ...]

    def rejected_by(self, statistics: Mapping[str, Column]) -> Column:
        """Build a ``CASE WHEN`` that returns the first matching rule as a string, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _covers(rule, statistics), " AND ".join(map(str, rule))
            )
        return case_expr


@dataclass(frozen=True)
class SequentialCoveringLearner:
    """Learns rules until the next one would reject fewer than ``min_support`` low-quality
    examples or have a precision below ``min_precision``.

    Training uses at most ``max_examples`` labelled rows, sampled deterministically by row hash.
    """

    max_rules: int = 16
    max_conditions: int = 4
    min_support: int = 2
    min_precision: float = 0.8
    max_examples: int = 100_000

    def fit(
        self, examples: DataFrame, statistics: Mapping[str, Column], is_bad: Column
    ) -> DecisionList:
        """Learn to reject rows where ``is_bad`` is true. Rows with a null input are skipped."""
        feature_cols = [column.alias(name) for name, column in statistics.items()]
        sample_key = (
            F.pmod(F.xxhash64(F.struct("*").cast("string")), F.lit(2**53)) / 2**53
        )
        train_df = examples.select(
            *feature_cols, is_bad.alias("_bad"), sample_key.alias("_lot")
        ).dropna()
        fraction = self.max_examples / max(train_df.count(), 1)
        sample_df = (
            train_df.where(F.col("_lot") < fraction)
            .orderBy("_lot")
            .limit(self.max_examples)
        )
        sample_pdf = sample_df.drop("_lot").toArrow().to_pandas()
        return self.learn(
            sample_pdf.drop(columns="_bad"), sample_pdf["_bad"].to_numpy(bool)
        )

    def learn(self, features: pd.DataFrame, is_bad: np.ndarray) -> DecisionList:
        """Learn a decision list from in-memory examples, which must be in random order."""
        rules = []
        while is_bad.any() and len(rules) < self.max_rules:
            prune_mask = (
                np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
            )
            rule = self._grow(features[~prune_mask], is_bad[~prune_mask])
            if not rule:
                break
            rule = _prune_rule(rule, features, is_bad, prune_mask)
            covered = _covers(rule, features).to_numpy()
            if (
                is_bad[covered].sum() < self.min_support
                or is_bad[covered].mean() < self.min_precision
            ):
                break
            rules.append(rule)
            features = features[~covered]
            is_bad = is_bad[~covered]
        return DecisionList(tuple(rules))

    def _grow(self, features: pd.DataFrame, is_bad: np.ndarray) -> Rule:
        rule = ()
        while len(rule) < self.max_conditions and not is_bad.all():
            splits = [
                _find_best_split(features[name], is_bad, above)
                for name in features
                for above in (True, False)
            ]
            gain, _, condition = max(splits, key=lambda split: split[:2])
            if gain <= 0:
                break
            rule += (condition,)
            covered = condition.holds(features).to_numpy()
            features, is_bad = features[covered], is_bad[covered]
        return rule


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    learner: SequentialCoveringLearner = SequentialCoveringLearner(),
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> DataFrame:
    """Return each input row's id, text counts, ``base_failed``, ``rejected_by`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or
    if more than half its words are in repeated trigrams. For the remaining texts, a decision list
    is learned from ``labels``, where 0 means low quality. A text is kept if it passes both stages.

    Null labels and ids are excluded from training, and an id with several labels uses the lowest.
    No rules are learned unless both classes are present. Texts are not truncated, duplicate rows
    get the same result, other columns are ignored, and empty input produces an empty result.
    """
    counts_df = store(
        docs.select(id_column, text_counts(text)).toDF("id", "counts"), "counts"
    )
    counts = F.col("counts")
    too_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    base_failed = (counts.n_words < MIN_WORDS) | too_repetitive
    min_labels = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.min(label).alias("label")
    )
    examples = counts_df.where(~base_failed).join(store(min_labels, "labels"), "id")
    statistics = text_rates(counts)
    rejected_by = learner.fit(examples, statistics, F.col("label") == 0).rejected_by(
        statistics
    )
    return counts_df.select(
        F.col("id").alias(id_column),
        "counts.*",
        base_failed.alias("base_failed"),
        F.when(~base_failed, rejected_by).alias("rejected_by"),
        (~base_failed & rejected_by.isNull()).alias("kept"),
    )


def _covers(rule: Rule, statistics: Mapping[str, Values]) -> Values:
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _find_best_split(values: pd.Series, is_bad: np.ndarray, above: bool) -> tuple:
    """Return ``(gain, margin, condition)`` for a statistic's best split. The margin breaks ties."""
    order = np.argsort(-values.to_numpy() if above else values.to_numpy())
    sorted_values = values.to_numpy()[order]
    split_indices = np.flatnonzero(np.diff(sorted_values))
    if not len(split_indices):
        return 0, 0, None
    true_positives = np.cumsum(is_bad[order])[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / is_bad.mean()
    )
    best_index = split_indices[np.argmax(gains)]
    low, high = sorted(sorted_values[best_index : best_index + 2].tolist())
    margin = (high - low) / sorted_values.std()
    return (
        gains.max(),
        margin,
        Condition(values.name, above, _choose_round_threshold(low, high)),
    )


def _choose_round_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (value for value in candidates if abs(value - midpoint) < (high - low) / 4), low
    )


def _prune_rule(
    rule: Rule, features: pd.DataFrame, is_bad: np.ndarray, prune_mask: np.ndarray
) -> Rule:
    """Greedily drop conditions while doing so improves the score on the held-out pruning set.

    On a tie, a condition is kept only if it nets more than one correct example in the growing set.
    """

    def score_rule(conditions: Rule) -> tuple[int, int]:
        gains = np.where(is_bad, 1, -1) * _covers(conditions, features).to_numpy()
        return gains[prune_mask].sum(), gains.sum() - len(conditions)

    while len(rule) > 1:
        pruned_rule = max(
            (rule[:i] + rule[i + 1 :] for i in range(len(rule))), key=score_rule
        )
        if score_rule(pruned_rule) < score_rule(rule):
            break
        rule = pruned_rule
    return rule
