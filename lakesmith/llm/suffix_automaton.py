"""Suffix automaton over an integer sequence, stored as flat arrays."""

from typing import NamedTuple

import numpy as np


class SuffixAutomaton(NamedTuple):
    """Automaton that accepts the substrings of a sequence. State 0 is the empty string.

    An edge is encoded as `state << 32 | symbol`; `edges` is sorted and `targets` holds each edge's
    target state. For every state, `length` is the length of its longest string, `link` is its
    suffix link, and `first_end` is the end position of its first occurrence. There are fewer than
    two states and three edges per input symbol.
    """

    edges: np.ndarray
    targets: np.ndarray
    length: np.ndarray
    link: np.ndarray
    first_end: np.ndarray


def build_automaton(symbols: list[int]) -> SuffixAutomaton:
    """Build the suffix automaton online, one symbol at a time (Blumer et al., 1985)."""
    transitions = [{}]
    length = [0]
    link = [-1]
    first_end = [-1]
    last = 0
    for position, symbol in enumerate(symbols):
        state, last = last, len(transitions)
        transitions.append({})
        length.append(position + 1)
        link.append(0)
        first_end.append(position)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last)) == last
        ):
            state = link[state]
        if state < 0:
            continue
        if length[target] == length[state] + 1:
            link[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        length.append(length[state] + 1)
        link.append(link[target])
        first_end.append(first_end[target])
        link[target] = link[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = link[state]

    sources = np.repeat(np.arange(len(transitions)), [len(out) for out in transitions])
    edges = sources << 32 | np.array(
        [symbol for out in transitions for symbol in out], np.int64
    )
    targets = np.array(
        [target for out in transitions for target in out.values()], np.int32
    )
    order = np.argsort(edges)
    state_arrays = (np.array(values, np.int32) for values in (length, link, first_end))
    return SuffixAutomaton(edges[order], targets[order], *state_arrays)


def matching_statistics(
    automaton: SuffixAutomaton,
    symbols: np.ndarray,
    sizes: np.ndarray,
    end_limits: np.ndarray,
) -> np.ndarray:
    """Return the length of the longest match ending at each symbol.

    `symbols` holds concatenated texts of the given `sizes`, which are processed in lockstep. A
    match counts only if its end position in the automaton's sequence is less than the symbol's
    entry in `end_limits`.
    """
    edges, targets, length, link, first_end = automaton
    statistics = np.zeros(len(symbols), np.int64)
    stop = np.cumsum(sizes)
    pos, state, match_len = stop - sizes, np.zeros_like(stop), np.zeros_like(stop)
    while (is_active := pos < stop).any():
        pos, stop, state, match_len = (
            values[is_active] for values in (pos, stop, state, match_len)
        )
        pending = np.arange(len(pos))
        while len(pending):
            keys = state[pending] << 32 | symbols[pos[pending]]
            edge = np.minimum(np.searchsorted(edges, keys), len(edges) - 1)
            can_extend = (edges[edge] == keys) & (
                first_end[targets[edge]] < end_limits[pos[pending]]
            )
            state[pending[can_extend]] = targets[edge[can_extend]]
            match_len[pending[can_extend]] += 1
            pending = pending[~can_extend & (state[pending] > 0)]
            state[pending] = link[state[pending]]
            match_len[pending] = length[state[pending]]
        statistics[pos] = match_len
        pos += 1
    return statistics
