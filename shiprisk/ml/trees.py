"""A histogram-based decision tree with level-wise growth.

Row statistics (*totals*) are packed into a complex number: the real part is the total weight and the imaginary part
is the weighted label sum. This lets a single indexed addition update both.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shiprisk.ml.binning import BINS

# The top levels have so few nodes that comparing whole columns is faster than a per-row split lookup.
_TOP_LEVELS = 4


def round_for_exact_sum(values: np.ndarray, largest_sum: float) -> np.ndarray:
    """Round off the precision that a sum as large as ``largest_sum`` would lose, making sums order-independent."""
    shift = 2.0 ** (math.frexp(largest_sum)[1] + 1)
    return values + shift - shift


def apply_class_weights(
    totals: np.ndarray, class_weights: Sequence[float] | None
) -> np.ndarray:
    """Reweight ``totals`` with the class weights for labels 0 and 1, if given."""
    if class_weights is None:
        return totals
    return class_weights[0] * (totals.real - totals.imag) + class_weights[
        1
    ] * totals.imag * (1 + 1j)


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as per-node arrays in level order. Nodes from ``first_open`` onward can still be split.

    A row goes to child ``left``, or to ``left + 1`` if its ``feature`` bin exceeds ``cut``. A leaf points to itself.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    totals: np.ndarray
    first_open: int = 0
    depth: int = 0

    @classmethod
    def root(cls) -> "Tree":
        """Create an unfitted tree with only a root node."""
        return cls(
            np.array([0]),
            np.array([BINS], np.uint8),
            np.array([0]),
            np.zeros(1),
            np.zeros(1, complex),
        )

    @property
    def open_nodes(self) -> int:
        """The number of nodes that can still be split."""
        return len(self.left) - self.first_open

    @property
    def means(self) -> np.ndarray:
        """Each node's mean label."""
        return self.totals.imag / self.totals.real

    def leaves(
        self, bins: np.ndarray, row_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf node index for each row of a block, or only for ``row_indices`` if given."""
        nodes = np.zeros(bins.shape[1], np.uint8)
        for node, left in enumerate(self.left[: 2**_TOP_LEVELS - 1].tolist()):
            if left != node:
                goes_right = (bins[self.feature[node]] > self.cut[node]).view(np.uint8)
                nodes += (nodes == node).view(np.uint8) * (goes_right + (left - node))
        nodes = (nodes if row_indices is None else nodes.take(row_indices)).astype(
            np.intp
        )
        for _ in range(_TOP_LEVELS, self.depth):
            row_indices = np.arange(len(nodes)) if row_indices is None else row_indices
            row_bins = bins.take(
                (self.feature * bins.shape[1]).take(nodes) + row_indices
            )
            nodes = self.left.take(nodes) + (row_bins > self.cut.take(nodes))
        return nodes

    def split(
        self,
        histograms: np.ndarray,
        tried: np.ndarray,
        class_weights: Sequence[float] | None = None,
        min_rows: int = 1,
    ) -> "Tree":
        """Return a new tree with one more level.

        ``histograms`` holds totals by open node, candidate feature and bin. ``tried`` lists each node's candidates.
        Each node takes the split with the largest variance reduction. For binary labels, variance is half the Gini
        impurity.
        """
        cumulative = histograms.cumsum(axis=-1)
        child_totals = np.stack(
            [cumulative, cumulative[..., -1:] - cumulative]
        ).reshape(2, self.open_nodes, -1)
        lhs, rhs = apply_class_weights(child_totals, class_weights)
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                lhs.real
                * rhs.real
                * ((lhs.imag / lhs.real - rhs.imag / rhs.real) / (lhs.real + rhs.real))
                ** 2
            )
        gains[child_totals.real.min(axis=0) < min_rows] = 0
        splittable = np.flatnonzero(gains.max(axis=1) > 0)
        best_splits = gains.argmax(axis=1)[splittable]
        parents = self.first_open + splittable

        size, added = len(self.left), 2 * len(splittable)
        feature = np.pad(self.feature, (0, added))
        gain = np.pad(self.gain, (0, added))
        cut = np.pad(self.cut, (0, added), constant_values=BINS)
        left = np.r_[self.left, np.arange(size, size + added)]
        feature[parents], cut[parents] = (
            tried[splittable, best_splits // BINS],
            best_splits % BINS,
        )
        left[parents], gain[parents] = left[size::2], gains[splittable, best_splits]
        totals = np.r_[self.totals, child_totals[:, splittable, best_splits].T.ravel()]
        totals[self.first_open : size] = cumulative[:, 0, -1]
        return Tree(feature, cut, left, gain, totals, size, self.depth + 1)
