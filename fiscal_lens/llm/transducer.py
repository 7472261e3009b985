"""A vocabulary as a minimal acyclic transducer: sorted terms in, ordinals out.

Each path from the start to an accepting state spells a term, and the skips along the
path add up to the term's place in the sorted vocabulary. Terms share the states of
their common beginnings and endings, so millions of them take a few bytes each.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Transducer:
    """``arcs`` holds state * 256 + byte of all arcs in ascending order; ``targets`` the
    state that each leads to, and ``skips`` how many terms sort before those behind it."""

    arcs: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    accepting: np.ndarray
    start: int

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From distinct terms in ascending order. A state is closed when no later term
        can change it; closed states with equal arcs are one."""
        states: dict[tuple, int] = {}
        sizes: list[int] = []  # terms accepted from a closed state on

        def close(accepts: bool, arcs: tuple) -> int:
            state = states.setdefault((accepts, arcs), len(states))
            if state == len(sizes):
                sizes.append(accepts + sum(sizes[target] for _, target in arcs))
            return state

        # Open states along the last term: whether it ends there, and the closed arcs.
        path: list[tuple[bool, list]] = [(False, [])]
        last = b""
        for term in terms:
            common = next((i for i, (x, y) in enumerate(zip(last, term)) if x != y), min(len(last), len(term)))
            for at in range(len(last), common, -1):
                accepts, arcs = path.pop()
                path[-1][1].append((last[at - 1], close(accepts, tuple(arcs))))
            path += [(False, []) for _ in range(len(term) - common)]
            path[-1] = (True, path[-1][1])
            last = term
        for at in range(len(last), 0, -1):
            accepts, arcs = path.pop()
            path[-1][1].append((last[at - 1], close(accepts, tuple(arcs))))
        start = close(path[0][0], tuple(path[0][1]))

        keys, targets, skips = [], [], []
        for (accepts, arcs), state in states.items():
            before = int(accepts)
            for byte, target in arcs:
                keys.append(state * 256 + byte)
                targets.append(target)
                skips.append(before)
                before += sizes[target]
        accepting = np.fromiter((accepts for accepts, _ in states), bool, len(states))
        return cls(np.array(keys, np.int64), np.array(targets, np.int32), np.array(skips, np.int32), accepting, start)

    def ordinals(self, words: pa.Array) -> np.ndarray:
        """The ordinal of each word, -1 for those that are not in the vocabulary. All words
        advance together, byte by byte, and leave when no arc goes on."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        at, ends = offsets[:-1].astype(np.int64), offsets[1:]
        found = np.full(len(words), -1, np.int64)
        rows, state, ordinal = np.arange(len(words)), np.full(len(words), self.start), np.zeros(len(words), np.int64)
        while len(rows):
            ended = at == ends[rows]
            done = ended & self.accepting[state]
            found[rows[done]] = ordinal[done]
            rows, at, state, ordinal = (x[~ended] for x in (rows, at, state, ordinal))
            if not len(rows) or not len(self.arcs):
                break
            wanted = state.astype(np.int64) * 256 + data[at]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            goes_on = self.arcs[arc] == wanted
            arc = arc[goes_on]
            rows, at = rows[goes_on], at[goes_on] + 1
            state, ordinal = self.targets[arc], ordinal[goes_on] + self.skips[arc]
        return found
