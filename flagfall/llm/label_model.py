"""Estimate the accuracy of labeling rules from their agreement, without ground-truth labels.

Each rule has a single accuracy, and errors are independent (the one-coin model of Dawid and Skene, "Maximum
Likelihood Estimation of Observer Error-Rates Using the EM Algorithm", 1979).
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors, and their weight as a pseudo-count of documents.
PRIOR_ACCURACY = 0.85
PRIOR_GOOD_FRACTION = 0.7
PRIOR_SAMPLE_SIZE = 10

TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document with these votes is good."""
        evidence = sum(
            vote * _log_odds(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return 1 / (1 + math.exp(-_log_odds(self.good_share) - evidence))

    def posterior_of(self, votes: Column) -> Column:
        """Compute :meth:`posterior` for an array column of votes."""
        evidence = sum(
            votes[rule] * _log_odds(accuracy)
            for rule, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + exp(-_log_odds(self.good_share) - evidence))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> LabelModel:
    """Run expectation-maximisation to convergence on the document counts per vote pattern."""
    model = LabelModel(PRIOR_GOOD_FRACTION, (PRIOR_ACCURACY,) * num_rules)
    sorted_counts = sorted(pattern_counts.items())
    while True:
        posteriors = [
            (votes, count, model.posterior(votes)) for votes, count in sorted_counts
        ]
        good_fraction = _smoothed_mean(
            [(count, p_good) for _, count, p_good in posteriors], PRIOR_GOOD_FRACTION
        )
        updated = LabelModel(
            good_fraction,
            tuple(_estimate_accuracy(rule, posteriors) for rule in range(num_rules)),
        )
        if (
            math.dist(
                (good_fraction, *updated.accuracies),
                (model.good_share, *model.accuracies),
            )
            < TOLERANCE
        ):
            return updated
        model = updated


def _estimate_accuracy(
    rule: int, posteriors: Sequence[tuple[tuple[int, ...], int, float]]
) -> float:
    """Estimate a rule's accuracy, clamped to at least 0.5 so that its votes are never inverted."""
    p_correct = [
        (count, p if votes[rule] == GOOD else 1 - p)
        for votes, count, p in posteriors
        if votes[rule]
    ]
    return max(0.5, _smoothed_mean(p_correct, PRIOR_ACCURACY))


def _smoothed_mean(observations: Sequence[tuple[int, float]], prior: float) -> float:
    observations = [*observations, (PRIOR_SAMPLE_SIZE, prior)]
    return sum(count * value for count, value in observations) / sum(
        count for count, _ in observations
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
