"""Logistic regression on sparse features and soft labels, trained by iterative parameter mixing.

In each round, every task runs stochastic gradient descent on its partition, and the resulting weights are averaged
(McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron", 2010). Spark ML's estimator
accepts only hard labels and standardizes each feature, which stalls convergence on rare hashed words.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TRAINING_ROUNDS = 3
INITIAL_LEARNING_RATE = 1.0

# A task with fewer examples than this makes multiple passes over its partition.
MIN_STEPS = 10_000


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds, which may be infinite, to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(examples: DataFrame, num_features: int) -> np.ndarray:
    """Fit weights to materialized rows of distinct `features`, their `values` and a soft `label`, P(positive).

    Each task holds its partition in memory and returns one weight vector per round. Empty input produces zero weights.
    """
    weights = np.zeros(num_features)
    for round_number in range(1, TRAINING_ROUNDS + 1):
        train_partition = partial(
            _run_sgd, start=weights, rate=INITIAL_LEARNING_RATE / round_number
        )
        if results := examples.mapInArrow(
            train_partition, "weights binary, examples long"
        ).collect():
            partition_weights = [np.frombuffer(row.weights) for row in results]
            weights = np.average(
                partition_weights, axis=0, weights=[row.examples for row in results]
            )
    return weights


def _run_sgd(
    batches: Iterator[pa.RecordBatch], start: np.ndarray, rate: float
) -> Iterator[pa.RecordBatch]:
    examples = [
        example
        for batch in batches
        for example in zip(
            *(
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("features", "values", "label")
            )
        )
    ]
    weights = start.copy()
    for features, values, label in islice(
        cycle(examples), max(len(examples), MIN_STEPS)
    ):
        predicted = (1 + math.tanh(weights[features] @ values / 2)) / 2
        weights[features] += rate * (label - predicted) * values
    if examples:
        yield pa.record_batch(
            {"weights": [weights.tobytes()], "examples": [len(examples)]}
        )
