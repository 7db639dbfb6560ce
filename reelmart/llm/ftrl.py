"""Sparse multinomial logistic regression, trained with follow-the-regularized-leader (FTRL).

The update follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). Tasks
train on shards of the examples, and Spark averages their optimizer states after each epoch.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEMPERATURES = np.geomspace(0.02, 50, 400)

Example = tuple[np.ndarray, np.ndarray, int]


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximizes the likelihood of held-out labels, or 1 without any.

    Labels are smoothed as in Platt scaling, so perfect accuracy doesn't yield 100% confidence.
    """
    num_examples, num_classes = logits.shape
    if not num_examples or num_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (num_examples + 2) / (num_classes - 1))
    targets[np.arange(num_examples), labels] = (num_examples + 1) / (num_examples + 2)
    return float(
        max(TEMPERATURES, key=lambda t: (targets * log_softmax(logits / t)).sum())
    )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with elastic-net penalties ``l1`` and ``l2``; ``l1`` zeroes most weights."""

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3
    shards: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, state: np.ndarray, examples: Iterable[Example]) -> None:
        """Update the accumulators of each feature and class in place.

        As in the paper, ``z`` sums the adjusted gradients and ``n`` sums the squared gradients.
        """
        for features, values, label in examples:
            z, n = state[:, features]
            weights = self.weights(z, n)
            errors = np.exp(log_softmax(values @ weights))
            errors[label] -= 1
            gradient = np.outer(values, errors)
            new_n = n + gradient**2
            z += gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.rate * weights
            state[0, features], state[1, features] = z, new_n

    def _epoch(self, examples: DataFrame, initial_state: np.ndarray) -> np.ndarray:
        broadcast_state = examples.sparkSession.sparkContext.broadcast(initial_state)

        def train_shard(shard: pa.Table) -> pa.Table:
            shard, state = shard.sort_by("draw"), broadcast_state.value.copy()
            columns = (
                shard[name].to_numpy() for name in ("features", "values", "label")
            )
            self.learn(state, zip(*columns))
            delta_z, delta_n = (state - broadcast_state.value).reshape(2, -1)
            indices = np.flatnonzero((delta_z != 0) | (delta_n != 0))
            return pa.table(
                {"cell": indices, "pull": delta_z[indices], "squares": delta_n[indices]}
            )

        sharded = examples.withColumn("shard", F.pmod("draw", F.lit(self.shards)))
        by_shard = sharded.repartition(4 * self.shards, "shard").groupBy("shard")
        deltas = by_shard.applyInArrow(
            train_shard, "cell long, pull float, squares float"
        )
        totals = deltas.groupBy("cell").agg(F.sum("pull"), F.sum("squares")).toArrow()
        broadcast_state.unpersist()
        indices, *delta_sums = (column.to_numpy() for column in totals.columns)
        state = initial_state.copy()
        state.reshape(2, -1)[:, indices] += np.array(delta_sums) / self.shards
        return state

    def fit(
        self, examples: DataFrame, num_features: int, num_classes: int
    ) -> np.ndarray:
        """Train the model and return weights of shape ``(num_features, num_classes)``.

        Examples have sparse ``features`` and ``values``, a zero-based ``label``, and a random
        integer ``draw`` that determines their shard and order.
        """
        state = np.zeros((2, num_features, num_classes), np.float32)
        for _ in range(self.epochs):
            state = self._epoch(examples, state)
        return self.weights(*state)
