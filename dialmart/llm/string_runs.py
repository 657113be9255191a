"""Sorted runs of byte strings that never spell or compare a known prefix twice.

A run is front-coded: of each string only the length that it shares with the
string before it, and its remaining bytes, are written.  Runs are combined by a
loser tree that knows how far every waiting string agrees with the last one put
out, so a comparison starts where the strings first can differ.
"""

from __future__ import annotations

import numpy as np


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of strings known to agree up to ``start``."""
    end = min(len(a), len(b))
    step = 16
    while start < end:
        if a[start:start + step] == b[start:start + step]:
            start = min(start + step, end)
            step *= 2
        elif step == 1:
            break
        else:
            step = max(1, step // 4)
    return start


def write_run(strings: list[bytes]) -> bytes:
    """Front-code strings in ascending order."""
    shared = [0] + [common_prefix(a, b) for a, b in zip(strings, strings[1:])]
    rest = [s[n:] for s, n in zip(strings, shared)]
    numbers = np.array([len(strings), *shared, *map(len, rest)], "<i4")
    return numbers.tobytes() + b"".join(rest)


def read_run(run: bytes) -> tuple[list[bytes], list[int]]:
    """The strings of a run, and what each shares with the one before it."""
    count = int(np.frombuffer(run, "<i4", 1)[0])
    numbers = np.frombuffer(run, "<i4", 2 * count, 4).tolist()
    shared, at, strings, before = numbers[:count], 4 + 8 * count, [], b""
    for n, length in zip(shared, numbers[count:]):
        before = before[:n] + run[at:at + length]
        strings.append(before)
        at += length
    return strings, shared


class LoserTree:
    """Merges sorted runs.  ``agreed[r]`` is how far the next string of run ``r``
    agrees with the string that last won against it, or came before it."""

    def __init__(self, runs: list[tuple[list[bytes], list[int]]]):
        self.runs = runs
        self.next = [0] * len(runs)
        self.agreed = [0] * len(runs)
        self.losers = [-1] * len(runs)
        winners = [-1] * len(runs) + list(range(len(runs)))
        for node in range(len(runs) - 1, 0, -1):
            winners[node], self.losers[node] = self.play(winners[2 * node], winners[2 * node + 1])
        self.winner = winners[1] if len(runs) > 1 else 0

    def play(self, a: int, b: int) -> tuple[int, int]:
        """Winner, with the smaller string, and loser."""
        if self.next[a] == len(self.runs[a][0]):
            return b, a
        if self.next[b] == len(self.runs[b][0]):
            return a, b
        if self.agreed[a] != self.agreed[b]:  # the one that agrees longer comes first
            return (a, b) if self.agreed[a] > self.agreed[b] else (b, a)
        x, y = self.runs[a][0][self.next[a]], self.runs[b][0][self.next[b]]
        known = common_prefix(x, y, self.agreed[a])
        first, second = (a, b) if x[known:known + 1] <= y[known:known + 1] else (b, a)
        self.agreed[second] = known
        return first, second

    def merge(self):
        """Run and place of each string in ascending order, and how far it agrees
        with the string before it."""
        for _ in range(sum(len(strings) for strings, _ in self.runs)):
            run = self.winner
            place = self.next[run]
            yield run, place, self.agreed[run]
            self.next[run] = place + 1
            shared = self.runs[run][1]
            self.agreed[run] = shared[place + 1] if place + 1 < len(shared) else 0
            node = (run + len(self.runs)) // 2
            while node:
                self.winner, self.losers[node] = self.play(self.winner, self.losers[node])
                node //= 2
