"""Tests that text statistics are exact and both quality learners generalize to unlabelled text."""

import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from covercast.llm.positive_unlabelled import PositiveUnlabelledLearner
from covercast.llm.quality_classifier import THRESHOLD, drop_low_quality, score_quality
from covercast.llm.quality_rules import (
    Condition,
    DecisionList,
    SequentialCoveringLearner,
    apply_quality_rules,
)
from covercast.sources.scratch import create_small_df
from tests.llm.samples import (
    row_multiset,
    documents,
    make_corrupted_text,
    edge_case_documents,
    prose,
    reference_words,
)

GOOD, BAD = range(500), range(500, 620)
ROWS = [
    *((n, prose(n, 55 + n % 200)) for n in GOOD),
    *((n, make_corrupted_text(n, 60 + n % 150)) for n in BAD),
    (8000, "a b c a b c\n\n \n \na b c a b c\na b c a b c \n<é|🍜>"),
    *((8000 + n, prose("short", n)) for n in (49, 50)),
    *((8100 + n, "again " * n + prose("half", 100 - n)) for n in (50, 51)),
    *edge_case_documents(),
]
# Label a third of the documents, then add nulls, a duplicate and an unknown document ID.
LABELS = [(n, int(n in GOOD)) for n in (*GOOD, *BAD) if n % 3 == 0]
LABELS += [(None, 1), (1, None), (0, 1), (7777, 0)]


@pytest.fixture(scope="module")
def labels(spark):
    return create_small_df(spark, LABELS, "doc_id long, quality int")


@pytest.fixture(scope="module")
def verdicts(spark, labels):
    return apply_quality_rules(documents(spark, ROWS), labels)


def reference_base_counts(text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_and_base_rules_match_reference(verdicts):
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert row_multiset(verdicts, "doc_id", *columns) == Counter(
        (n, *reference_base_counts(text)) for n, text in ROWS
    )
    assert verdicts.where("kept != (NOT base_failed AND rejected_by IS NULL)").isEmpty()


def test_learned_rules_reject_only_low_quality_documents(verdicts):
    kept_by_id = dict(verdicts.select("doc_id", "kept").collect())
    assert all(kept_by_id[n] for n in GOOD) and not any(kept_by_id[n] for n in BAD)


def test_sequential_covering_learns_conjunction_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    is_bad = ((features.a > 0.6) & (features.b <= 0.5) | (features.c > 0.9)).to_numpy()
    rules = (
        SequentialCoveringLearner()
        .learn(features, is_bad ^ (rng.random(6000) < 0.02))
        .rules
    )

    condition_sets = [
        {(c.statistic, c.above, round(c.threshold, 1)) for c in rule} for rule in rules
    ]
    assert len(condition_sets) == 2
    assert {("a", True, 0.6), ("b", False, 0.5)} in condition_sets and {
        ("c", True, 0.9)
    } in condition_sets


@pytest.mark.parametrize("seed", range(5))
def test_each_rule_maximizes_gain_on_uncovered_rows(seed):
    rng = np.random.default_rng(seed)
    features = pd.DataFrame(rng.integers(0, 12, (300, 3)), columns=list("abc")).astype(
        float
    )
    is_bad = (
        (features.a > 9) | (features.b <= 1) | (rng.random(300) < 0.03)
    ).to_numpy()
    rules = SequentialCoveringLearner(max_conditions=1).learn(features, is_bad).rules

    def foil_gain(covered):
        """Compute FOIL gain on the growing set (two of every three rows in each class)."""
        in_growing_set = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 > 0
        hits = is_bad[in_growing_set & covered]
        return (
            hits.sum() * np.log2(hits.mean() / is_bad[in_growing_set].mean())
            if hits.any()
            else 0
        )

    assert len(rules) >= 2
    for (condition,) in rules:
        splits = [
            (features[name] > threshold) == above
            for name in features
            for threshold in range(12)
            for above in (0, 1)
        ]
        covered = condition.holds(features)
        assert foil_gain(covered) == pytest.approx(max(map(foil_gain, splits)))
        features, is_bad = features[~covered], is_bad[~covered]


def test_decision_list_returns_first_matching_rule(spark):
    rules = (
        (Condition("x", True, 2.5),),
        (Condition("x", True, 0.5), Condition("x", False, 9)),
    )
    rejected_by = DecisionList(rules).rejected_by({"x": F.col("id")})
    assert [row[0] for row in spark.range(4).select(rejected_by).collect()] == [
        None,
        "x > 0.5 AND x <= 9",
        "x > 0.5 AND x <= 9",
        "x > 2.5",
    ]


def test_training_sample_is_capped_at_max_examples(spark, monkeypatch):
    monkeypatch.setattr(
        SequentialCoveringLearner,
        "learn",
        lambda _self, features, _is_bad: len(features),
    )
    learner = SequentialCoveringLearner(max_examples=200)
    assert (
        150
        < learner.fit(spark.range(50_000), {"x": F.col("id")}, F.col("id") > 9)
        <= 200
    )


def test_classifier_detects_low_quality_from_positive_labels_only(spark, labels):
    docs = documents(spark, ROWS)
    positive_labels = labels.where("quality = 1")
    scores = score_quality(docs, positive_labels).collect()
    passing = Counter(doc_id for doc_id, score in scores if score >= THRESHOLD)

    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(passing[n] for n in GOOD) and not any(passing[n] for n in BAD)
    filtered_df = drop_low_quality(docs.repartition(7), positive_labels)
    assert filtered_df.dtypes == docs.dtypes
    assert row_multiset(filtered_df, "doc_id", "score") == {
        (n, "score"): count for n, count in passing.items()
    }


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_pu_learner_recovers_prior_and_classes(spark, prior):
    df = spark.range(20_000, numPartitions=4).select(
        (F.rand(1) < prior).alias("positive"),
        F.randn(20).alias("x"),
        F.randn(40).alias("y"),
    )
    features = [F.col("x") + 4 * F.col("positive").cast("int"), F.col("y"), F.lit(1.0)]
    model = PositiveUnlabelledLearner().fit(
        df, features, F.col("positive") & (F.rand(60) < 0.3)
    )
    is_correct = (model.score(features) > 0.5) == F.col("positive")

    assert model.prior == pytest.approx(prior, abs=0.04)
    assert df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.96


def test_pu_weights_match_gradient_descent_on_non_negative_risk(spark):
    rng = np.random.default_rng(0)
    is_positive = rng.random(3000) < 0.6
    x = np.column_stack(
        [rng.normal(2 * is_positive), rng.normal(size=3000), np.ones(3000)]
    )
    is_labelled = is_positive & (rng.random(3000) < 0.3)

    def risk(weights):
        negative_loss = np.logaddexp(0, x @ weights)
        positive_loss = np.logaddexp(0, -x @ weights)
        negative_risk = max(
            negative_loss.mean() - 0.6 * negative_loss[is_labelled].mean(), 0
        )
        return (
            0.6 * positive_loss[is_labelled].mean()
            + negative_risk
            + 0.01 * sum(weights[:2] ** 2) / 2
        )

    expected = np.zeros(3)
    for _ in range(600):
        expected -= (
            np.array(
                [
                    risk(expected + delta) - risk(expected - delta)
                    for delta in 1e-6 * np.eye(3)
                ]
            )
            / 2e-6
        )
    df = spark.createDataFrame(
        pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "trusted": is_labelled})
    )
    learner = PositiveUnlabelledLearner(penalty=0.01, tolerance=1e-10, prior=0.6)
    model = learner.fit(df, [F.col("a"), F.col("b")], F.col("trusted"))

    fitted = np.array([*model.weights, model.intercept])
    np.testing.assert_allclose(fitted, expected, atol=1e-4)
    assert risk(fitted) == pytest.approx(risk(expected))


def test_random_letters_score_lower_and_blank_texts_score_zero(spark, labels):
    rng = random.Random(0)
    original_ids = range(1, 13, 3)

    def randomize_letters(text):
        """Replace lowercase letters at random, corrupting words but preserving text statistics."""
        return re.sub("[a-z]", lambda _: rng.choice(ascii_lowercase), text)

    rows = ROWS + [(10_000 + n, randomize_letters(ROWS[n][1])) for n in original_ids]
    scores = dict(
        score_quality(documents(spark, rows), labels.where("quality = 1")).collect()
    )
    assert all(scores[10_000 + n] < scores[n] - 0.2 for n in original_ids)
    assert [scores[n] for n in (9001, 9002, 9003)] == [0, 0, 0]


def test_empty_labels_fall_back_to_base_rules_and_neutral_scores(spark, labels):
    docs = documents(spark, ROWS[495:505])
    empty_labels = labels.limit(0)
    assert apply_quality_rules(docs, empty_labels).where("kept = base_failed").isEmpty()
    assert row_multiset(score_quality(docs, empty_labels), "score") == {(0.5,): 10}


def test_clean_corpus_is_fully_retained(spark, labels):
    docs = documents(spark, ROWS[:200])
    assert drop_low_quality(docs, labels.where("quality = 1")).count() == 200


def test_empty_input_returns_no_rows(spark, labels):
    for operator in (apply_quality_rules, score_quality, drop_low_quality):
        assert operator(documents(spark, []), labels).collect() == []
