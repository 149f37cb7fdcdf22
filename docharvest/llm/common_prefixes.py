"""Longest common prefixes of any two suffixes of a long sequence of numbers.

Only suffixes that start at sampled positions are sorted.  The samples form a
difference cover: for any two positions there is a small shift that takes both
to sampled ones.  So two suffixes are compared number by number over that
shift at most, and the rest is the smallest common prefix of neighbours
between two places in the sorted order, which a table answers at once.
"""

from __future__ import annotations

import numpy as np

#: Positions whose remainder by PERIOD is here are sampled; the differences of these remainders are all numbers below PERIOD.
PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])

_PLACE = np.full(PERIOD, -1)
_PLACE[COVER] = np.arange(len(COVER))
_SAMPLED = _PLACE >= 0
_BOTH = _SAMPLED[(np.arange(PERIOD)[:, None, None] + np.arange(PERIOD)) % PERIOD] & _SAMPLED[(np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD]
#: By both remainders: the smallest shift to sampled positions.
SHIFT = _BOTH.argmax(axis=2)


class CommonPrefixes:
    """Common prefixes of suffixes of ``codes``.

    ``codes`` are positive and the last one differs from all others, so that no
    suffix is the beginning of another.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = np.append(codes, np.zeros(2 * PERIOD, codes.dtype))
        whole = np.arange(0, len(codes), PERIOD)[:, None] + COVER
        self.positions = whole[whole < len(codes)]
        self._sort()
        self.table = [self.common]
        while 2 ** len(self.table) < len(self.common):
            last, half = self.table[-1], 2 ** (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _sample(self, position: np.ndarray) -> np.ndarray:
        """Number of the sample at a sampled position."""
        return position // PERIOD * len(COVER) + _PLACE[position % PERIOD]

    def _sort(self) -> None:
        """``rank``: places of the samples in order; ``common``: numbers that each place shares with the one before."""
        position = self.positions
        order = np.arange(len(position))
        self.rank = np.zeros(len(position), np.int64)  # first place of the samples that are equal so far
        tied = order.copy()
        bits = max(int(self.codes.max()), 1).bit_length()
        packed = min(63 // bits, PERIOD)
        levels: list[tuple[int, np.ndarray]] = []  # how many numbers equal ranks stand for, and the ranks
        depth = 0
        while len(tied):
            sample = order[tied]
            if depth < PERIOD:
                key = self.codes[position[sample] + depth].astype(np.int64)
                for k in range(1, packed):
                    key = key << bits | self.codes[position[sample] + depth + k]
                depth += packed
            else:
                levels.append((depth // PERIOD * PERIOD, self.rank.copy()))
                key = self.rank[self._sample(position[sample] + levels[-1][0])]
                depth += levels[-1][0]
            group = self.rank[sample]
            by = np.lexsort((key, group))
            sample, key, group = sample[by], key[by], group[by]
            order[tied] = sample
            new = np.ones(len(tied), bool)
            new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
            self.rank[sample] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
            alone = new & np.append(new[1:], True)
            tied = tied[~alone]
        before, after = position[order[:-1]], position[order[1:]]
        length = np.zeros(len(before), np.int64)
        for step, ranks in reversed(levels):
            equal = np.flatnonzero(length >= 0)
            same = ranks[self._sample(before + length)] == ranks[self._sample(after + length)]
            length[equal[same]] += step
        going = np.arange(len(before))
        while len(going):
            going = going[self.codes[before[going] + length[going]] == self.codes[after[going] + length[going]]]
            length[going] += 1
        self.common = np.append(np.zeros(1, np.int64), length)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers are equal from positions ``a`` and ``b`` on; ``a`` and ``b`` differ."""
        length = SHIFT[a % PERIOD, b % PERIOD]
        going = np.arange(len(a))
        reached = [going[:0]]
        shift = 0
        while len(going):
            there = length[going] == shift
            reached.append(going[there])
            going = going[~there]
            differ = self.codes[a[going] + shift] != self.codes[b[going] + shift]
            length[going[differ]] = shift
            going = going[~differ]
            shift += 1
        both = np.concatenate(reached)
        if len(both):
            one, two = (self.rank[self._sample(x[both] + length[both])] for x in (a, b))
            low, high = np.minimum(one, two) + 1, np.maximum(one, two) + 1
            level = np.frexp((high - low).astype(float))[1] - 1
            for k in np.unique(level):
                own = level == k
                length[both[own]] += np.minimum(self.table[k][low[own]], self.table[k][high[own] - 2**k])
        return length
