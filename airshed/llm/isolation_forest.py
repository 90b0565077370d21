"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored as arrays, one row per tree. Node ``n`` has children ``2n`` and ``2n + 1``.

    An unsplit node has an infinite threshold in ``cuts``, which routes every point to its left child.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        n_trees: int = 200,
        sample_size: int = 64,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit each tree on a random subsample of ``sample_size`` points. Requires at least two points.

        Small subsamples reduce masking, where a cluster of similar anomalies becomes hard to isolate.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        height = (sample_size - 1).bit_length()
        shape = (n_trees, 1 << height)
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            _average_path_length(sample_size),
        )
        for tree in range(n_trees):
            stack = [
                (1, 0, points[rng.choice(len(points), sample_size, replace=False)])
            ]
            while stack:
                node, depth, samples = stack.pop()
                low = samples.min(axis=0, initial=np.inf)
                high = samples.max(axis=0, initial=-np.inf)
                splittable_features = np.flatnonzero(low < high)
                if depth == height or not len(splittable_features):
                    leaf = (node << (height - depth)) - (1 << height)
                    forest.path_lengths[tree, leaf] = depth + _average_path_length(
                        len(samples)
                    )
                    continue
                feature = forest.features[tree, node] = splittable_features[
                    rng.integers(len(splittable_features))
                ]
                threshold = forest.cuts[tree, node] = rng.uniform(
                    low[feature], high[feature]
                )
                right_mask = samples[:, feature] > threshold
                stack += [
                    (2 * node, depth + 1, samples[~right_mask]),
                    (2 * node + 1, depth + 1, samples[right_mask]),
                ]
        return forest

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score between 0 and 1. Inliers score 0.5 or less."""
        n_leaves = self.cuts.shape[1]
        rows = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total_path_length += path_lengths[nodes - n_leaves]
        return 2 ** (-total_path_length / len(self.cuts) / self.usual_length)


def _average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    if n_points <= 2:
        return max(n_points - 1, 0)
    return 2 * (np.log(n_points - 1) + np.euler_gamma - (n_points - 1) / n_points)
