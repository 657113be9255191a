"""A worker's memory of the ids of texts it has already encoded."""

from __future__ import annotations

from itertools import chain

import numpy as np

from dialmart.llm.text import offsets, ragged


class RememberedIds:
    """Runs of ids by text.  Entry 0 is the run given at the start."""

    def __init__(self, first: list[int], most_bytes: int):
        self.first, self.most_bytes = first, most_bytes
        self.forget()

    def forget(self) -> None:
        self.entries: dict[str, int] = {}
        self.bytes = 0
        self.ids = np.array(self.first, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.counts = np.array([len(self.first)], np.int64)

    def make_room(self) -> None:
        """Start afresh when the texts take more than ``most_bytes``."""
        if self.bytes > self.most_bytes:
            self.forget()

    def add(self, texts: list[str], ids: list[list[int]]) -> None:
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        self.add_runs(texts, np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum())), counts)

    def add_runs(self, texts: list[str], flat: np.ndarray, counts: np.ndarray) -> None:
        first = len(self.starts)
        self.entries.update(zip(texts, range(first, first + len(texts))))
        self.starts = np.concatenate([self.starts, offsets(counts)[:-1] + len(self.ids)])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, flat])
        self.bytes += sum(map(len, texts))

    def find(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(map(self.entries.__getitem__, texts), np.int64, len(texts))

    def read(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries' ids end to end, and each entry's number of ids."""
        counts = self.counts[entries]
        return self.ids[ragged(self.starts[entries], counts)], counts
