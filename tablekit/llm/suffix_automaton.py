"""Suffix automaton over one shard of passages, pruned to repeated word sequences."""

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np

from tablekit.llm.arrays import offsets_to_row_indices, run_offsets


@dataclass(frozen=True)
class RepeatAutomaton:
    """Automaton that accepts exactly the word sequences occurring at least twice in its input.

    Each state represents the sequences that share the same end positions. ``lengths`` holds the
    length of each state's longest sequence and ``links`` its suffix link (Blumer et al., "The
    smallest automaton recognizing the subwords of a text", 1985). ``edges`` holds the sorted
    transition keys ``state * 2**32 + symbol`` and ``targets`` their destination states, where a
    symbol is a word's index in ``alphabet``.
    """

    alphabet: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray

    # A word adds at most one symbol, three edges and two states.
    MAX_BYTES_PER_WORD = 8 + 3 * 12 + 2 * 8

    @classmethod
    def of(
        cls, words: np.ndarray, offsets: np.ndarray, row_counts: np.ndarray
    ) -> "RepeatAutomaton":
        """Build from a ragged array of word hashes, where row i occurs ``row_counts[i]`` times."""
        alphabet, symbols = np.unique(words, return_inverse=True)
        transitions, links, lengths, end_states = _build_automaton(
            symbols.tolist(), offsets.tolist()
        )
        links = np.array(links, np.int32)
        lengths = np.array(lengths, np.int32)

        occurrences = np.bincount(
            end_states, row_counts[offsets_to_row_indices(offsets)], len(transitions)
        )
        longest_first = np.argsort(-lengths)[:-1]
        for start, end in pairwise(run_offsets(lengths[longest_first])):
            states = longest_first[start:end]
            np.add.at(occurrences, links[states], occurrences[states])

        sources = np.repeat(
            np.arange(len(transitions)), np.fromiter(map(len, transitions), np.int64)
        )
        edges = sources << 32 | np.fromiter(chain.from_iterable(transitions), np.int64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        # Every substring of a repeated sequence also repeats, so other states are safe to prune.
        repeated_edges = np.flatnonzero(occurrences[targets] > 1)
        repeated_edges = repeated_edges[np.argsort(edges[repeated_edges])]
        return cls(
            alphabet, edges[repeated_edges], targets[repeated_edges], links, lengths
        )

    def matching_statistics(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length of the longest match ending at each word of a ragged array.

        Vectorised across rows, advancing one word per step.
        """
        symbols = _find(self.alphabet, words)
        row_lengths = np.diff(offsets)
        states, match_lengths = np.zeros((2, len(row_lengths)), np.int64)
        statistics = np.zeros(len(words), np.int64)
        for step in range(row_lengths.max(initial=0)):
            rows = pending = np.flatnonzero(row_lengths > step)
            while len(pending):
                edge = _find(
                    self.edges, states[pending] << 32 | symbols[offsets[pending] + step]
                )
                matched_rows = pending[edge >= 0]
                states[matched_rows] = self.targets[edge[edge >= 0]]
                match_lengths[matched_rows] += 1
                pending = pending[(edge < 0) & (states[pending] > 0)]
                states[pending] = self.links[states[pending]]
                match_lengths[pending] = self.lengths[states[pending]]
            statistics[offsets[rows] + step] = match_lengths[rows]
        return statistics

    def spans(
        self, words: np.ndarray, offsets: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start and length of maximal matches of at least ``min_length`` words."""
        statistics = self.matching_statistics(words, offsets)
        ends = np.flatnonzero(
            (statistics >= min_length) & (np.diff(statistics, append=0) <= 0)
        )
        rows = np.searchsorted(offsets, ends, side="right") - 1
        return rows, ends + 1 - statistics[ends] - offsets[rows], statistics[ends]


def _find(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_values, values)
    return np.where(sorted_values.take(indices, mode="clip") == values, indices, -1)


def _build_automaton(
    symbols: list[int], offsets: list[int]
) -> tuple[list[dict], list, list, list]:
    """Build incrementally; return transitions, links, lengths and the state after each word."""
    transitions: list[dict[int, int]] = [{}]
    links, lengths, end_states = [-1], [0], []

    def get_or_clone_target(state: int, symbol: int) -> int:
        """Follow an existing transition, cloning its target if that also holds longer sequences."""
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        lengths.append(lengths[state] + 1)
        links.append(links[target])
        links[target] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
        return clone

    for start, end in pairwise(offsets):
        last = 0
        for length, symbol in enumerate(symbols[start:end], 1):
            if symbol in transitions[last]:
                last = get_or_clone_target(last, symbol)
            else:
                state, last = last, len(transitions)
                transitions.append({})
                lengths.append(length)
                links.append(0)
                while state >= 0 and symbol not in transitions[state]:
                    transitions[state][symbol] = last
                    state = links[state]
                if state >= 0:
                    links[last] = get_or_clone_target(state, symbol)
            end_states.append(last)
    return transitions, links, lengths, end_states
