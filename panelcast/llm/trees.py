"""Gradient-boosted decision trees as flat numpy arrays, for scoring many rows at once."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class BoostedTrees:
    """Trees of equal depth for a 0/1 label.

    Level by level, a row goes to the right child where its feature exceeds the node's threshold.  ``directions`` holds
    1, -1 or 0 for each feature: the score then never falls, never rises, or may do either as that feature grows.
    """

    def __init__(self, features: np.ndarray, labels: np.ndarray, directions: list[int] | None = None,
                 trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64):
        count, width = features.shape if len(features) else (0, len(directions or [0]))
        self.depth, ways = depth, np.array(directions or [0] * width)
        prior = (labels.sum() + 0.5) / (count + 1)
        self.start = np.log(prior / (1 - prior))
        self.feature = np.zeros((trees, 2 ** depth - 1), np.int32)
        self.threshold = np.full((trees, 2 ** depth - 1), np.inf)
        self.leaf = np.zeros((trees, 2 ** depth))
        if count == 0 or labels.min() == labels.max():
            return
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in features.T]
        binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, features.T)])
        total = np.full(count, self.start)
        for tree in range(trees):
            chance = sigmoid(total)
            slope, curve = chance - labels, chance * (1 - chance) + 1e-6
            node, low, high = np.zeros(count, np.int64), np.full(1, -np.inf), np.full(1, np.inf)
            for level in range(depth):
                best = self._splits(binned, bins, node, slope, curve, low, high, ways)
                at = slice(2 ** level - 1, 2 ** (level + 1) - 1)
                gain, which, cut, left, right = best
                self.feature[tree, at] = which
                self.threshold[tree, at] = [edges[f][c] if g > 1e-6 else np.inf for g, f, c in zip(gain, which, cut)]
                cut = np.where(gain > 1e-6, cut, bins)
                node = 2 * node + (binned[which[node], np.arange(count)] > cut[node])
                middle, way = (left + right) / 2, np.where(gain > 1e-6, ways[which], 0)
                low = np.stack([np.where(way < 0, np.maximum(low, middle), low),
                                np.where(way > 0, np.maximum(low, middle), low)], axis=1).ravel()
                high = np.stack([np.where(way > 0, np.minimum(high, middle), high),
                                 np.where(way < 0, np.minimum(high, middle), high)], axis=1).ravel()
            sums = [np.bincount(node, x, 2 ** depth) for x in (slope, curve)]
            self.leaf[tree] = rate * np.clip(-sums[0] / (sums[1] + 1), low, high)
            total += self.leaf[tree][node]

    @staticmethod
    def _splits(binned, bins, node, slope, curve, low, high, ways):
        """For each node the best split: its gain, feature, bin, and the values left and right of it."""
        nodes = len(low)
        best = [np.zeros(nodes), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64), np.zeros(nodes), np.zeros(nodes)]

        def worth(s, c):
            value = np.clip(-s / (c + 1), low[:, None], high[:, None])
            return value, -(s * value + (c + 1) * value ** 2 / 2)

        for number, column in enumerate(binned):
            s, c = (np.bincount(node * bins + column, x, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                    for x in (slope, curve))
            last = column.max()
            if last == 0:
                continue
            all_s, all_c, s, c = s[:, -1:], c[:, -1:], s[:, :last], c[:, :last]
            (left, a), (right, b), (_, whole) = worth(s, c), worth(all_s - s, all_c - c), worth(all_s, all_c)
            gain = np.where((ways[number] * (right - left) >= 0) & (c > 0.5) & (all_c - c > 0.5), a + b - whole, 0)
            cut = gain.argmax(axis=1)
            rows = np.arange(nodes)
            better = gain[rows, cut] > best[0]
            for kept, new in zip(best, (gain[rows, cut], number, cut, left[rows, cut], right[rows, cut])):
                kept[better] = new[better] if isinstance(new, np.ndarray) else new
        return best

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row."""
        trees = np.arange(len(self.leaf))[None, :]
        rows = np.arange(len(features))[:, None]
        node = np.zeros((len(features), len(self.leaf)), np.int64)
        for level in range(self.depth):
            at = 2 ** level - 1 + node
            node = 2 * node + (features[rows, self.feature[trees, at]] > self.threshold[trees, at])
        return self.start + self.leaf[trees, node].sum(axis=1)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of a rising curve from scores to label shares, by pooling neighbours that fall.

    Two invented rows, one of each label, keep the ends of the curve off 0 and 1.  Rows of equal score share a pool.
    """
    order = np.lexsort((-labels, scores))
    pools: list[list[float]] = []  # label sum, rows, score sum
    for score, label in zip(scores[order], labels[order]):
        pools.append([label, 1, score])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            pools[-2:] = [[a + b for a, b in zip(*pools[-2:])]]
    if not pools:
        return np.zeros(1), np.full(1, 0.5)
    share = np.array([(ones + 0.5) / (rows + 1) for ones, rows, _ in pools])
    return np.array([total / rows for _, rows, total in pools]), np.maximum.accumulate(share)
