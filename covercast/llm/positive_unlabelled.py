"""Positive-unlabelled (PU) logistic regression, trained without negative labels.

If a fraction ``prior`` of all rows is positive, the loss on the unknown negatives equals the
negative-class loss on all rows minus ``prior`` times the negative-class loss on the trusted rows.
This estimate is unbiased, but a model overfits by driving it negative, so it is clamped at zero.
See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). The prior
is the best-bin estimate of Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).

All aggregations run in Spark over every row. The collected totals scale only with feature count.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.llm.tasks import store

# Step sizes for the Newton line search, all evaluated in a single pass over the data.
_STEP_SIZES = np.array([2, 1, 1 / 2, 1 / 8])
_SCORE_BINS = 1000
_CONFIDENCE_DELTA = 0.1


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression coefficients and the class prior they were fitted with."""

    weights: tuple[float, ...]
    intercept: float
    prior: float | None = None

    def score(self, features: Sequence[Column]) -> Column:
        """Return the positive-class probability as a native Spark expression."""
        terms = (
            feature * weight
            for feature, weight in zip(features, self.weights, strict=True)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


@dataclass(frozen=True)
class _Expansion:
    """A function's value, gradient (``slope``) and Hessian (``curvature``) at given weights."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray | float

    def plus(self, other: "_Expansion", scale: float = 1) -> "_Expansion":
        return _Expansion(
            self.value + scale * other.value,
            self.slope + scale * other.slope,
            self.curvature + scale * other.curvature,
        )


# Takes a penalty and three mean losses: trusted rows as positive, trusted rows as negative, and
# all rows as negative. Returns the risk as a base term and a term to be clamped at zero.
RiskFunction = Callable[
    [_Expansion, _Expansion, _Expansion, _Expansion], tuple[_Expansion, _Expansion]
]


@dataclass(frozen=True)
class PositiveUnlabelledLearner:
    """Minimises the non-negative PU risk with L2 regularisation of strength ``penalty``.

    Features should be on comparable scales. They are not standardised, because that would amplify
    noise among the positives until the model mistook it for a negative class.

    Each of the two fits stops after ``max_passes`` over the data, or when a pass improves the risk
    by less than ``tolerance``. Supplying ``prior`` skips the first fit.
    """

    penalty: float = 3e-4
    max_passes: int = 20
    tolerance: float = 1e-4
    prior: float | None = None

    def fit(
        self, df: DataFrame, features: Sequence[Column], is_trusted: Column
    ) -> LogisticModel:
        """Fit a model on ``df``, where ``is_trusted`` marks a random sample of the positives.

        Features must not be null. If there are no trusted rows, every score is 0.5.
        """
        columns = [F.col(f"x{n}") for n in range(len(features))]
        inputs = [
            feature.cast("double").alias(f"x{n}") for n, feature in enumerate(features)
        ]
        table = df.select(is_trusted.eqNullSafe(True).alias("trusted"), *inputs)
        table = store(table.hint("rebalance"), "features")
        trusted_mean = (
            table.where("trusted").agg(*map(F.avg, [*columns, F.lit(1.0)])).first()
        )
        prior, weights = self.prior, np.zeros(len(features) + 1)
        if trusted_mean[0] is None:
            return _build_model(weights)
        loss_fn = partial(_compute_losses, table, np.array(trusted_mean))

        def trusted_vs_all_risk(
            penalty, positive_loss, _negative_loss, unlabelled_loss
        ):
            return penalty.plus(positive_loss), unlabelled_loss

        if prior is None:
            weights = self._minimise(loss_fn, trusted_vs_all_risk, weights)
            prior = estimate_prior(
                table, _build_model(weights).score(columns), F.col("trusted")
            )

        def non_negative_risk(penalty, positive_loss, negative_loss, unlabelled_loss):
            return penalty.plus(positive_loss, prior), unlabelled_loss.plus(
                negative_loss, -prior
            )

        return _build_model(self._minimise(loss_fn, non_negative_risk, weights), prior)

    def _minimise(
        self, loss_fn: Callable, risk_fn: RiskFunction, weights: np.ndarray
    ) -> np.ndarray:
        """Run Newton's method. With the logistic loss, even the clamped risk is convex."""
        ridge = np.diag([self.penalty] * (len(weights) - 1) + [1e-9])
        trials, best_risk = weights[None], math.inf
        for _ in range(self.max_passes):
            risk_terms = [
                risk_fn(
                    _Expansion(trial @ ridge @ trial / 2, ridge @ trial, ridge), *losses
                )
                for trial, losses in zip(trials, loss_fn(trials))
            ]
            risks = [base.value + max(clamped.value, 0) for base, clamped in risk_terms]
            best_index = int(np.argmin(risks))
            improvement = best_risk - risks[best_index]
            if improvement > 0:
                weights = trials[best_index]
                best_risk = risks[best_index]
            if improvement < self.tolerance:
                break
            trials = weights + np.outer(
                _STEP_SIZES, _newton_step(*risk_terms[best_index])
            )
        return weights


def estimate_prior(df: DataFrame, score: Column, is_trusted: Column) -> float:
    """The share of positive rows, from a score between 0 and 1 that ranks them high.

    Above a cut that only positives pass, the share of all rows is the prior times the share of the
    trusted ones. The cut with the lowest upper confidence bound on that ratio is taken. Too high a
    prior would force negatives in, so the ratio is lowered by two standard errors.
    """
    bins = df.groupBy(F.floor(score * _SCORE_BINS)).agg(
        F.count("*"), F.count_if(is_trusted)
    )
    tail_counts = np.cumsum(
        np.array(sorted(bins.collect(), reverse=True))[:, 1:], axis=0
    )
    totals = tail_counts[-1]
    all_fraction, trusted_fraction = (tail_counts[tail_counts[:, 1] > 0] / totals).T
    error_bound = np.sqrt(math.log(4 / _CONFIDENCE_DELTA) / (2 * totals)).sum()
    best_bin = np.argmin((all_fraction + error_bound) / trusted_fraction)
    ratio = min(
        all_fraction[best_bin] / trusted_fraction[best_bin], totals[1] / (totals[1] + 1)
    )
    return float(max(ratio - 2 * math.sqrt(ratio * (1 - ratio) / totals[1]), ratio / 2))


def _build_model(weights: np.ndarray, prior: float | None = None) -> LogisticModel:
    *coefficients, intercept = weights.tolist()
    return LogisticModel(tuple(coefficients), intercept, prior)


def _compute_losses(
    table: DataFrame, trusted_mean: np.ndarray, trials: np.ndarray
) -> Iterator[tuple[_Expansion, ...]]:
    """Yield the risk's three loss terms for each weight vector in ``trials``, in a single pass."""
    sums = table.mapInArrow(
        partial(_compute_partial_losses, trials), "place long, total double"
    )
    totals = sums.groupBy("place").sum("total").toArrow().sort_by("place")[1].to_numpy()
    for trial, trial_totals in zip(trials, totals.reshape(len(trials), 2, -1)):
        dim = len(trial)
        trusted_loss, unlabelled_loss = (
            _Expansion(means[0], means[1 : dim + 1], means[dim + 1 :].reshape(dim, dim))
            for means in trial_totals[:, 1:] / trial_totals[:, :1]
        )
        margin = _Expansion(trial @ trusted_mean, trusted_mean, 0)
        yield trusted_loss.plus(margin, -1), trusted_loss, unlabelled_loss


def _compute_partial_losses(
    trials: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum count, negative-class loss, gradient and Hessian per trial, for trusted and all rows."""
    dim = trials.shape[1]
    totals = np.zeros((len(trials), 2, 2 + dim + dim * dim))
    for batch in batches:
        is_trusted, *columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        inputs = np.column_stack([*columns, np.ones(len(batch))])
        for subset, x in enumerate((inputs[is_trusted], inputs)):
            for trial, margin in enumerate(trials @ x.T):
                loss = np.logaddexp(0, margin)
                prob = np.exp(margin - loss)
                hessian = (x.T * prob * (1 - prob)) @ x
                totals[trial, subset] += np.hstack(
                    [len(x), loss.sum(), prob @ x, *hessian]
                )
    yield pa.record_batch({"place": np.arange(totals.size), "total": totals.ravel()})


def _newton_step(base: _Expansion, clamped: _Expansion) -> np.ndarray:
    """Compute the Newton step for ``base + max(clamped, 0)``.

    The clamped term has weight 1 if it stays positive, 0 if it stays negative, and otherwise the
    weight that brings it to exactly zero. The weight is found by bisection.
    """
    low, high = 0.0, 1.0
    for _ in range(30):
        mid = (low + high) / 2
        total = base.plus(clamped, mid)
        step = -np.linalg.solve(total.curvature, total.slope)
        low, high = (
            (mid, high) if clamped.value + clamped.slope @ step > 0 else (low, mid)
        )
    return step
