"""Weak supervision: estimate rule accuracies from their agreement alone, without labelled data.

Each row has a latent label, good or bad. Each rule either abstains or votes with its own accuracy,
independently of the other rules given the label. Expectation-maximisation estimates the accuracies
and the fraction of good rows that best explain the votes (Dawid and Skene, 1979).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

# Rows are aggregated by vote pattern, so at most 3^12 counts are collected to the driver.
MAX_RULES = 12

# The prior on each rule's accuracy is equivalent to 16 correct votes out of 20.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
# Clip estimates so no rule is inverted or acts as a veto, and the class prior never dominates.
_ACCURACY_BOUNDS = (0.5, 0.99)
_SHARE_BOUNDS = (0.1, 0.9)
_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class VotingRule:
    """A rule that votes bad if ``bad`` is true, else good if ``good`` is; false or null abstains."""

    name: str
    good: Column | bool = False
    bad: Column | bool = False

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad and 0 to abstain."""
        return when(lit(self.bad), -1).when(lit(self.good), 1).otherwise(0)


def _logit(probability: np.ndarray | float) -> np.ndarray | float:
    return np.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good rows and the accuracy of each rule, keyed by rule name."""

    good_share: float
    accuracies: dict[str, float]

    def posterior(self, rules: Sequence[VotingRule]) -> Column:
        """Return the probability a row is good given its votes, or ``good_share`` if all abstain."""
        log_odds = lit(float(_logit(self.good_share)))
        for rule in rules:
            log_odds += rule.vote() * float(_logit(self.accuracies[rule.name]))
        return 1 / (1 + exp(-log_odds))


def _expectation_maximisation(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    good_share = 0.5
    accuracy = np.full(votes.shape[1], _PRIOR_ACCURACY)
    n_votes = counts @ (votes != 0) + _PRIOR_VOTES
    while True:
        n_good = counts / (1 + np.exp(-_logit(good_share) - votes @ _logit(accuracy)))
        n_correct = n_good @ (votes > 0) + (counts - n_good) @ (votes < 0)
        prev_params = np.append(accuracy, good_share)
        accuracy = np.clip(
            (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / n_votes, *_ACCURACY_BOUNDS
        )
        good_share = np.clip((n_good.sum() + 1) / (counts.sum() + 2), *_SHARE_BOUNDS)
        if np.abs(np.append(accuracy, good_share) - prev_params).max() < _TOLERANCE:
            return float(good_share), accuracy


def fit_label_model(df: DataFrame, rules: Sequence[VotingRule]) -> LabelModel:
    """Fit the model to the votes on all rows in a single pass. Empty input returns the priors."""
    names = [rule.name for rule in rules]
    if not 0 < len(set(names)) == len(names) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules with distinct names.")
    votes_df = df.select(
        *(rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules))
    )
    pattern_counts = votes_df.groupBy(*votes_df.columns).count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [(name, "ascending") for name in votes_df.columns]
    )
    *votes, counts = (values.to_numpy() for values in pattern_counts.columns)
    good_share, accuracies = _expectation_maximisation(np.column_stack(votes), counts)
    return LabelModel(good_share, dict(zip(names, accuracies.tolist())))
