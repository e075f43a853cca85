"""A growing table from text pieces to token ids, filled a batch at a time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tallybook.llm.common import spread

LIMIT = 1 << 18  # pieces remembered before the table starts anew; some 60 MB


class PieceTable:
    """Remembers the ids of pieces of text, since words recur.

    ``encode`` takes distinct new pieces and returns their ids in one array and
    the number of ids of each; a negative number marks a piece that must not be
    encoded by itself.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.counts = np.zeros(1 << 16, np.int64)
        self.used = 0

    def look_up(self, pieces: list[str]) -> np.ndarray:
        """The table row of every piece, after adding the unknown ones."""
        if len(self.place) > LIMIT:
            self.clear()
        new = list(set(pieces).difference(self.place))
        if new:
            self._add(new)
        return np.fromiter(map(self.place.__getitem__, pieces), np.int64, len(pieces))

    def _add(self, new: list[str]) -> None:
        ids, counts = self.encode(new)
        first = len(self.place)
        self.place.update(zip(new, range(first, first + len(new)), strict=True))
        while first + len(new) > len(self.starts):
            self.starts, self.counts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.counts))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        sizes = np.maximum(counts, 0)
        self.starts[first : first + len(new)] = self.used + np.cumsum(sizes) - sizes
        self.counts[first : first + len(new)] = counts
        self.used += len(ids)

    def gather(self, rows: np.ndarray) -> np.ndarray:
        """The ids of the given table rows, one after the other."""
        return self.ids[spread(self.starts[rows], np.maximum(self.counts[rows], 0))]
