"""Build sparse suffix arrays with mergesort, comparing suffixes by their prefix hashes (Karp and Rabin, 1987)."""

import random

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from topicmill.llm.batches import expand_counts

MODULUS = 2**31 - 1
MAX_ATTEMPTS = 100


class SuffixSorter:
    """Sorts selected suffixes of a byte array.

    Binary search over polynomial hashes finds the longest common prefix (LCP) of two suffixes, so each comparison takes
    logarithmic time. The result is verified against the raw bytes. If a hash collision has corrupted it, the sort is
    retried with a different base.
    """

    def __init__(self, modulus: int = MODULUS) -> None:
        self.modulus = modulus
        self.collisions = 0
        self._powers = np.ones(1, np.int64)

    def sort(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        group_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes at ``starts``, truncated to ``lengths``, within consecutive groups of ``group_sizes``.

        Returns the sort order and the LCP array: the number of leading bytes each sorted suffix shares with its
        predecessor, or -1 at the start of a group.
        """
        non_first = np.flatnonzero(expand_counts(group_sizes)[1] > 0)
        for _ in range(MAX_ATTEMPTS):
            suffixes = _HashedSuffixes(
                data, starts, lengths, self._powers_for(len(data) + 1), self.modulus
            )
            order = _mergesort(suffixes, group_sizes)
            previous = order[non_first - 1]
            current = order[non_first]
            lcp = np.full(len(order), -1)
            lcp[non_first] = suffixes.common_extension(previous, current)
            if suffixes.verify(previous, current, lcp[non_first]):
                return order, lcp
            self.collisions += 1
            self._powers = self._powers[:1]
        raise RuntimeError(
            f"{MAX_ATTEMPTS} hash bases in a row collided modulo {self.modulus}"
        )

    def _powers_for(self, count: int) -> np.ndarray:
        base = random.Random(self.collisions).randrange(2, self.modulus)
        while (n_cached := len(self._powers)) < count:
            new_powers = (
                self._powers[: count - n_cached]
                * pow(base, n_cached, self.modulus)
                % self.modulus
            )
            self._powers = np.concatenate([self._powers, new_powers])
        return self._powers


class _HashedSuffixes:
    """Vectorized comparison of suffix pairs. Suffixes are identified by their index in ``starts``."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        powers: np.ndarray,
        modulus: int,
    ):
        self.starts = starts
        self.lengths = lengths
        self.modulus = modulus
        self.longest = int(lengths.max(initial=0))
        self.data = np.concatenate([data, np.zeros(self.longest + 1, np.uint8)])
        self.scales = powers[starts]
        self.prefixes = np.zeros(len(data) + 1, np.int64)
        np.multiply(data, powers[: len(data)], out=self.prefixes[1:])
        np.cumsum(self.prefixes, out=self.prefixes)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, based on hash equality."""
        limit = np.minimum(self.lengths[left], self.lengths[right])
        starts = np.stack([self.starts[left], self.starts[right]])
        # Scaling each hash by the power at the other suffix's start makes the two comparable without a division.
        start_hashes = self.prefixes[starts]
        scales = np.stack([self.scales[right], self.scales[left]])
        lcp = np.zeros_like(limit)
        for bit in reversed(range(self.longest.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            hashes = (
                (self.prefixes[starts + candidate] - start_hashes)
                % self.modulus
                * scales
            )
            lcp = np.where((hashes[0] - hashes[1]) % self.modulus == 0, candidate, lcp)
        return lcp

    def precedes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return whether ``left`` sorts strictly before ``right``, given their LCP length."""
        return self._symbol(left, lcp) < self._symbol(right, lcp)

    def verify(
        self, previous: np.ndarray, current: np.ndarray, lcp: np.ndarray
    ) -> bool:
        """Check against the raw bytes that adjacent suffixes share their hash-based LCP and are correctly ordered."""
        windows = sliding_window_view(self.data, self.longest)
        mismatches = windows[self.starts[previous]] != windows[self.starts[current]]
        in_prefix = np.arange(self.longest) < lcp[:, None]
        return (
            not (mismatches & in_prefix).any()
            and not self.precedes(current, previous, lcp).any()
        )

    def _symbol(self, suffixes: np.ndarray, pos: np.ndarray) -> np.ndarray:
        return np.where(
            pos < self.lengths[suffixes],
            self.data[self.starts[suffixes] + pos].astype(np.int16),
            -1,
        )


def _mergesort(suffixes: _HashedSuffixes, group_sizes: np.ndarray) -> np.ndarray:
    """Sort all groups at once with bottom-up mergesort, binary searching the right run for each left-run suffix."""
    groups, ranks = expand_counts(group_sizes)
    ends = np.cumsum(group_sizes)[groups]
    order = np.arange(len(groups))
    width = 1
    while width < group_sizes.max(initial=0):
        midpoints = np.arange(len(order)) - ranks % (2 * width) + width
        left = np.flatnonzero((ranks % (2 * width) < width) & (midpoints < ends))
        low = midpoints[left]
        high = np.minimum(midpoints[left] + width, ends[left])
        while len(active := np.flatnonzero(low < high)):
            probe = (low[active] + high[active]) // 2
            pair = order[probe], order[left[active]]
            is_less = suffixes.precedes(*pair, suffixes.common_extension(*pair))
            low[active[is_less]], high[active[~is_less]] = (
                probe[is_less] + 1,
                probe[~is_less],
            )

        # The running maximum keeps the result a valid permutation even if a hash collision corrupts a binary search.
        targets = left + np.maximum.accumulate(low) - midpoints[left]
        order = np.insert(
            np.delete(order, left), targets - np.arange(len(left)), order[left]
        )
        width *= 2
    return order
