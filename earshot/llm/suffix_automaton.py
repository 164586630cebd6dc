"""A generalised suffix automaton over sequences of word ids, stored as flat arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

UNKNOWN = -1
ROOT = 0

# The input is split into lanes of this many words, which are processed together in vectorized steps.
LANE = 128


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts every substring of its items. ``marks`` records the states where item windows end."""

    keys: np.ndarray  # per transition, sorted: state << 32 | word
    targets: np.ndarray  # per transition: target state
    link: (
        np.ndarray
    )  # per state: suffix link (longest suffix that also ends at other positions)
    length: np.ndarray  # per state: length of its longest string
    marks: np.ndarray  # sorted rows of (state, window length, item index)
    mark_bounds: np.ndarray  # per state: offset of its first row in marks
    shortest: (
        np.ndarray
    )  # per state: minimum window length marked on it or along its suffix links
    longest_window: int

    @classmethod
    def of(
        cls, items: Sequence[Sequence[int]], windows: Sequence[int]
    ) -> SuffixAutomaton:
        """Build the automaton. ``windows`` gives each item's match length in consecutive words."""
        builder = _AutomatonBuilder()
        for item in items:
            state = ROOT
            for word in item:
                state = builder.extend(state, word)
        marks = sorted(
            (state, window, item_index)
            for item_index, (item, window) in enumerate(zip(items, windows))
            for state in set(builder.window_states(item, window))
        )
        min_window = [np.iinfo(np.int32).max] * len(builder.link)
        for state, window, _ in marks:
            min_window[state] = min(min_window[state], window)
        for state in np.argsort(builder.length)[1:].tolist():
            min_window[state] = min(min_window[state], min_window[builder.link[state]])
        transitions = [
            (state << 32 | word, target)
            for state, outgoing in enumerate(builder.moves)
            for word, target in sorted(outgoing.items())
        ]
        keys, targets = np.array(transitions, np.int64).reshape(-1, 2).T.copy()
        mark_table = np.array(marks, np.int32).reshape(-1, 3)
        mark_bounds = np.searchsorted(
            mark_table[:, 0], np.arange(len(builder.link) + 1)
        )
        link, length, min_window = np.array(
            [builder.link, builder.length, min_window], np.int32
        )
        return cls(
            keys,
            targets,
            link,
            length,
            mark_table,
            mark_bounds,
            min_window,
            max([1, *windows]),
        )

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, item index) for every occurrence of an item window in ``words``."""
        states, match_lengths = self.stream(words)
        for end in np.flatnonzero(match_lengths >= self.shortest[states]).tolist():
            state = states[end]
            while self.shortest[state] <= match_lengths[end]:
                state_marks = self.marks[
                    self.mark_bounds[state] : self.mark_bounds[state + 1]
                ]
                for _, window, item_index in state_marks.tolist():
                    if window <= match_lengths[end]:
                        yield end + 1 - window, end + 1, item_index
                state = self.link[state]

    def stream(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state after each word and the length of the longest match ending there.

        Each lane starts one window early, so lengths are exact up to the longest window.
        """
        overlap = self.longest_window - 1
        padded = np.pad(
            words, (overlap, LANE - len(words) % LANE), constant_values=UNKNOWN
        )
        lanes = sliding_window_view(padded, overlap + LANE)[::LANE].T.copy()
        states, lengths = np.zeros((2, len(lanes) + 1, lanes.shape[1]), np.int64)
        for step, step_words in enumerate(lanes):
            pending = np.flatnonzero(step_words != UNKNOWN)
            state = states[step, pending]
            length = lengths[step, pending]
            while len(pending):
                query_keys = state << 32 | step_words[pending]
                indices = np.minimum(
                    np.searchsorted(self.keys, query_keys), len(self.keys) - 1
                )
                has_transition = self.keys[indices] == query_keys
                states[step + 1, pending[has_transition]] = self.targets[
                    indices[has_transition]
                ]
                lengths[step + 1, pending[has_transition]] = length[has_transition] + 1
                pending = pending[~has_transition]
                state = self.link[state[~has_transition]].astype(np.int64)
                length = self.length[state]
        states, lengths = (
            values[overlap + 1 :].T.ravel() for values in (states, lengths)
        )
        return states[: len(words)], lengths[: len(words)]


class _AutomatonBuilder:
    """Online suffix automaton construction; each item is inserted starting from the root."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def extend(self, last_state: int, word: int) -> int:
        if word in self.moves[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add(self.length[last_state] + 1, ROOT, {})
        while last_state != -1 and word not in self.moves[last_state]:
            self.moves[last_state][word] = new_state
            last_state = self.link[last_state]
        if last_state != -1:
            self.link[new_state] = self._exact_target(last_state, word)
        return new_state

    def window_states(self, item: Sequence[int], window: int) -> Iterator[int]:
        state = ROOT
        for n_words, word in enumerate(item, start=1):
            state = self.moves[state][word]
            while self.length[self.link[state]] >= window:
                state = self.link[state]
            if n_words >= window:
                yield state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the state whose longest string is ``state``'s plus ``word``, cloning if needed."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state != -1 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.moves.append(transitions)
        return len(self.link) - 1
