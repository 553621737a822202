"""An Aho-Corasick automaton (CACM, 1975) over word IDs, stored in flat arrays.

All patterns are spans of a single word sequence, so a state's ID is derived from the first span that reaches it:
span position * maximum pattern length + span length. The root is 0. Extending that span by one word
increments the state ID, so only the remaining transitions, at most one per pattern, are stored explicitly.
"""

from typing import NamedTuple

import numpy as np

# A state depends only on the last few words, so the scan is vectorised across lanes of this many words.
_LANE_WORDS = 64


def bytes_per_word(max_length: int) -> int:
    """Estimate the automaton's memory usage in bytes per word of its sequence."""
    return 4 * max_length + 24


class Automaton(NamedTuple):
    """Multi-pattern matcher. Word ID 0 never matches. ``links`` holds ``2 * failure_link + has_match`` for each state."""

    longest: int
    words: np.ndarray
    lengths: np.ndarray
    from_root: np.ndarray
    branches: np.ndarray
    targets: np.ndarray
    links: np.ndarray

    def scan(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions in ``words`` and the states of candidate matches, a superset of all pattern matches."""
        overlap = self.longest - 1
        padded = np.pad(words, (overlap, _LANE_WORDS - len(words) % _LANE_WORDS))
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + _LANE_WORDS)[
            ::_LANE_WORDS
        ]
        visited = np.empty(lanes.T.shape, np.int32)
        states = np.zeros(len(lanes), np.int64)
        for offset, column in enumerate(lanes.T.copy()):
            visited[offset] = states = self.step(states, column)

        states = visited[overlap:].T.ravel()
        positions, candidates = np.arange(len(states)), []
        while len(positions):
            match_indices = np.flatnonzero(self.links[states] & 1)
            candidates.append(
                (positions[match_indices], states[match_indices].astype(np.int64))
            )
            positions = positions[match_indices]
            states = self.links[states[match_indices]] >> 1
        return tuple(map(np.concatenate, zip(*candidates)))

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, word) pair, following failure links as needed."""
        next_states = self.from_root[words].astype(np.int64)
        active_indices = np.flatnonzero((states > 0) & (words > 0))
        states = states[active_indices]
        while len(states):
            targets = self._goto(states, words[active_indices])
            next_states[active_indices[targets > 0]] = targets[targets > 0]
            states = np.where(targets > 0, 0, self.links[states] >> 1).astype(np.int64)
            active_indices = active_indices[states > 0]
            states = states[states > 0]
        return next_states

    def depth(self, states: np.ndarray) -> np.ndarray:
        return (states - 1) % self.longest + 1

    def _goto(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        position = (states - 1) // self.longest
        depth = self.depth(states)
        extends_span = (depth < self.lengths[position]) & (
            self.words[position + depth] == words
        )
        keys = states << 32 | words
        indices = np.searchsorted(self.branches, keys)
        return np.where(
            extends_span,
            states + 1,
            np.where(self.branches[indices] == keys, self.targets[indices], 0),
        )


def build_automaton(
    words: np.ndarray, lengths: np.ndarray
) -> tuple[Automaton, np.ndarray]:
    """Return the automaton for the patterns ``words[i : i + lengths[i]]`` and each pattern's final state (0 if empty)."""
    max_length = int(lengths.max(initial=1))
    words = np.append(words, 0).astype(np.int32)
    if len(words) * max_length >= 1 << 31:
        raise ValueError("The patterns need more states than 32 bits can number.")
    links = np.zeros(len(words) * max_length, np.uint32)
    from_root = np.zeros(words.max() + 1, np.int32)

    # Build the trie level by level. Until the failure links are computed, ``links`` holds each state's parent.
    end_states = np.zeros(len(lengths), np.int32)
    branches = [[np.iinfo(np.int64).max]]
    targets = [np.zeros(1, np.int32)]
    for depth in range(1, max_length + 1):
        positions = np.flatnonzero(lengths >= depth).astype(np.int32)
        keys = (
            end_states[positions].astype(np.int64) << 32 | words[positions + depth - 1]
        )
        sort_order = np.argsort(keys, kind="stable")
        keys = keys[sort_order]
        positions = positions[sort_order]
        is_new = np.diff(keys, prepend=-1) != 0
        keys = keys[is_new]
        states = positions[is_new] * max_length + depth
        end_states[positions], links[states] = states[np.cumsum(is_new) - 1], keys >> 32
        if depth == 1:
            from_root[keys] = states
        else:
            branches.append(keys[links[states] != states - 1])
            targets.append(states[links[states] != states - 1])

    branches = np.concatenate(branches)
    targets = np.concatenate(targets)
    sort_order = np.argsort(branches)
    lengths = lengths.astype(np.min_scalar_type(max_length))
    automaton = Automaton(
        max_length,
        words,
        lengths,
        from_root,
        branches[sort_order],
        targets[sort_order],
        links,
    )
    for depth in range(1, max_length + 1):
        positions = np.flatnonzero(links[depth::max_length])
        for chunk in np.array_split(positions, len(positions) // 100_000 + 1):
            states = chunk * max_length + depth
            failure_links = automaton.step(
                (links[links[states]] >> 1).astype(np.int64), words[chunk + depth - 1]
            )
            links[states] = 2 * failure_links + (links[failure_links] & 1)
        links[end_states[lengths == depth]] |= 1
    return automaton, end_states
