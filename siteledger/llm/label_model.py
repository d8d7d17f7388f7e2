"""Estimate the accuracy of each heuristic without labels, from their agreements and disagreements.

The model has a prior probability that a document is good, and per-class rates of correct and incorrect votes for each
heuristic. Expectation-maximisation alternates between computing document posteriors and re-estimating the rates from
them (Dawid and Skene, 1979). It needs only the count of each vote pattern, regardless of corpus size. Abstentions are
not treated as evidence, which prevents a clean corpus from being split by document length.
"""

from dataclasses import dataclass

import numpy as np

from siteledger.llm.linear import sigmoid

# Prior pseudocounts for each heuristic: four correct votes and one incorrect vote per ten documents of each class.
PRIOR_RIGHT = 4
PRIOR_WRONG = 1
PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each heuristic's rates of correct (`right`) and incorrect (`wrong`) votes.

    Both arrays have one column per heuristic, with row 0 for good documents and row 1 for bad documents.
    """

    good_share: float
    right: np.ndarray
    wrong: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The fraction of each heuristic's votes that are correct."""
        class_priors = np.array([self.good_share, 1 - self.good_share])
        return class_priors @ self.right / (class_priors @ (self.right + self.wrong))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good given its votes, each 1, 0 or -1.

        Vote weights are clipped at zero, so a vote can be ignored but never inverted.
        """
        good_weights, bad_weights = np.log(self.right / self.wrong[::-1]).clip(min=0)
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes > 0) @ good_weights
            - (votes < 0) @ bad_weights
        )


def fit_label_model(
    patterns: np.ndarray, doc_counts: np.ndarray, max_iterations: int = 500
) -> LabelModel:
    """Fit a label model to vote `patterns`, one per row, weighted by `doc_counts`."""
    posteriors = sigmoid(patterns.sum(axis=1) * np.log(PRIOR_RIGHT / PRIOR_WRONG))
    for _ in range(max_iterations):
        model = _maximize_likelihood(
            patterns, doc_counts * posteriors, doc_counts * (1 - posteriors)
        )
        previous_posteriors = posteriors
        posteriors = model.posterior(patterns)
        if np.allclose(previous_posteriors, posteriors, rtol=0, atol=1e-9):
            break
    return model


def _maximize_likelihood(
    patterns: np.ndarray, good_counts: np.ndarray, bad_counts: np.ndarray
) -> LabelModel:
    """Run the M-step: estimate the rates from each pattern's expected counts of good and bad documents."""
    class_sizes = np.array([[good_counts.sum()], [bad_counts.sum()]]) + PRIOR_DOCUMENTS
    correct = (
        np.array([good_counts @ (patterns > 0), bad_counts @ (patterns < 0)])
        + PRIOR_RIGHT
    )
    incorrect = (
        np.array([good_counts @ (patterns < 0), bad_counts @ (patterns > 0)])
        + PRIOR_WRONG
    )
    return LabelModel(
        float(class_sizes[0, 0] / class_sizes.sum()),
        correct / class_sizes,
        incorrect / class_sizes,
    )
