"""Trees as balanced parentheses: a node opens before its children and closes after them.

The excess at a place is the number of nodes still open there.  Its least value is kept for each
block of 64 parentheses and for pairs of blocks, pairs of pairs and so on, so that the end of any
subtree is found by looking at one block, some of these values, and one more block.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    """``bits`` holds 1 for each opening and 0 for each closing parenthesis, in order."""

    def __init__(self, bits: np.ndarray):
        self.opens = np.flatnonzero(bits)  # the place of every node, in the order in which they open
        self.excess = np.cumsum(bits.astype(np.int64) * 2 - 1)
        padded = np.full(-(-len(bits) // BLOCK) * BLOCK, np.iinfo(np.int64).max)
        padded[: len(bits)] = self.excess
        self.least = [padded.reshape(-1, BLOCK).min(1)]
        while len(self.least[-1]) > 1:
            below = self.least[-1]
            if len(below) % 2:
                below = np.append(below, np.iinfo(np.int64).max)
            self.least.append(below.reshape(-1, 2).min(1))

    def find_close(self, places: np.ndarray) -> np.ndarray:
        """Where each of the parentheses that open at ``places`` closes."""
        goal = self.excess[places] - 1
        found = self._in_block(places + 1, goal)
        open_yet = np.flatnonzero(found < 0)
        block = self._next_block(places[open_yet] // BLOCK, goal[open_yet])
        found[open_yet] = self._in_block(block * BLOCK, goal[open_yet])
        return found

    def subtree_ends(self) -> np.ndarray:
        """For every node, the number of nodes that open before it closes."""
        return np.searchsorted(self.opens, self.find_close(self.opens))

    def _in_block(self, start: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """The first place from ``start`` to the end of its block whose excess is the goal; else -1."""
        found, left, at = np.full(len(start), -1), np.arange(len(start)), start.copy()
        end = np.minimum((start // BLOCK + 1) * BLOCK, len(self.excess))
        while len(left):
            left = left[at[left] < end[left]]
            hit = self.excess[at[left]] == goal[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
        return found

    def _next_block(self, block: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """The first later block in which the excess falls to the goal."""
        at, level = block.copy(), np.zeros(len(block), int)
        climbing = np.arange(len(block))
        for k, least in enumerate(self.least):
            right = at[climbing] + 1
            inside = (at[climbing] % 2 == 0) & (right < len(least))
            stop = inside & (least[np.minimum(right, len(least) - 1)] <= goal[climbing])
            at[climbing[stop]] += 1
            level[climbing[stop]] = k
            climbing = climbing[~stop]
            at[climbing] //= 2
        for k in range(len(self.least) - 1, 0, -1):
            down = np.flatnonzero(level >= k)
            left = at[down] * 2
            at[down] = np.where(self.least[k - 1][left] <= goal[down], left, left + 1)
        return at
