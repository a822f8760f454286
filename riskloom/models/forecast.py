"""Estimate how a residual histogram changes when earlier trees change, using a bounded sample of the training rows.

The change is independent of the labels and varies little between similar rows, so a few thousand rows are enough.
Estimates only guide speculative tree construction; a tree is never accepted based on an estimate.
"""

from collections.abc import Sequence

import numpy as np

from riskloom.models import histograms


class BinnedSample:
    """A sample of binned rows. ``bins`` has one row per input; ``starts`` holds each input's split candidate offset.

    ``leaves`` maps each sampled row to its leaf in a given tree.
    """

    def __init__(self, bins: np.ndarray, starts: np.ndarray):
        self.n = bins.shape[1]
        self.leaves = histograms.make_router(bins)
        # Each input has one histogram cell per bin, which is one more than its number of split candidates.
        self._firsts = starts[:-1] + np.arange(len(bins))
        self._cells = int(starts[-1]) + len(bins)
        self._candidates = np.arange(starts[-1]) + np.arange(len(bins)).repeat(
            np.diff(starts)
        )
        most_frequent_bins = np.array(
            [np.bincount(input_bins, minlength=1).argmax() for input_bins in bins], int
        )
        self._usual = self._firsts + most_frequent_bins
        row_ids, positions = np.nonzero(bins.T != most_frequent_bins)
        self._unusual = self._firsts[positions] + bins[positions, row_ids]
        self._unusual_per_row = np.bincount(row_ids, minlength=self.n)

    def shift(
        self,
        hists: Sequence[np.ndarray],
        slots: np.ndarray,
        old_log_odds: np.ndarray,
        new_log_odds: np.ndarray,
    ) -> None:
        """Adjust residual sums in place for a change in log-odds. ``slots`` maps each sampled row to its histogram."""
        residual_deltas = (np.tanh(old_log_odds / 2) - np.tanh(new_log_odds / 2)) * (
            histograms.RESIDUAL_SCALE / 2
        )
        sample_sizes = np.maximum(np.bincount(slots, minlength=len(hists)), 1)
        means = np.bincount(slots, residual_deltas, len(hists)) / sample_sizes
        cells = (slots * self._cells).repeat(self._unusual_per_row) + self._unusual
        deviations = (residual_deltas - means[slots]).repeat(self._unusual_per_row)
        bin_sums = np.bincount(cells, deviations, len(hists) * self._cells).reshape(
            len(hists), self._cells
        )
        # Deviations from the mean sum to 0, which determines the most frequent bin and lets all inputs share a cumsum.
        bin_sums[:, self._usual] = -np.add.reduceat(bin_sums, self._firsts, axis=1)
        left_sums = bin_sums.cumsum(axis=1)[:, self._candidates]
        for (counts, sums), mean, sample_size, left_sum in zip(
            hists, means, sample_sizes, left_sums, strict=True
        ):
            adjustment = counts * mean
            adjustment[:-1] += left_sum * (counts[-1] / sample_size)
            sums += adjustment.astype(np.int64)
