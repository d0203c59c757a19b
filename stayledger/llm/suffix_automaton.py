"""Suffix automaton construction for byte strings, and vectorized greedy parsing of texts."""

from collections.abc import Sequence

import numpy as np

# Texts are split into blocks of this size and parsed in parallel, so phrases never span blocks.
BLOCK_BYTES = 512


def build_automaton(exemplar: bytes) -> np.ndarray:
    """Build the suffix automaton of `exemplar` as (state, byte, next state) rows, rooted at 0."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0

    def add_state(outgoing: dict, link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_link.append(link)
        max_length.append(length)
        return len(transitions) - 1

    for byte in exemplar:
        state, last = last, add_state({}, 0, max_length[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_link[target], max_length[state] + 1
            )
            suffix_link[last] = suffix_link[target] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    edges = (
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    )
    return np.fromiter(edges, (np.int32, 3))


def _build_transition_table(automaton: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column map and a flat table of (2 * next row offset + new-phrase flag).

    Column 0 is reserved for padding, and column 1 for bytes that are not in the exemplar.
    """
    states, symbols, targets = automaton.T
    alphabet = np.flatnonzero(np.bincount(symbols))
    width = len(alphabet) + 2
    byte_to_column = np.ones(256, np.int32)
    byte_to_column[alphabet] = np.arange(2, width)
    byte_to_column[0] = 0

    is_root = states == 0
    entries = targets * (2 * width) + is_root
    default_row = np.minimum(np.arange(width, dtype=np.int32), 1)
    default_row[byte_to_column[symbols[is_root]]] = entries[is_root]
    table = np.tile(default_row, targets.max(initial=0) + 1)
    table[states * width + byte_to_column[symbols]] = entries
    return byte_to_column, table


def count_phrases(automata: Sequence[np.ndarray], texts: Sequence[bytes]) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each text against each automaton.

    A byte that is not in the exemplar counts as one phrase. Texts must not contain NUL bytes.
    """
    block_counts = np.array([len(text) // BLOCK_BYTES + 1 for text in texts])
    padded = b"".join(
        text.ljust(n * BLOCK_BYTES, b"\0") for text, n in zip(texts, block_counts)
    )
    bytes_by_offset = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
    phrase_counts = np.zeros((len(automata), block_counts.sum()), np.int32)
    for automaton, counts in zip(automata, phrase_counts):
        byte_to_column, table = _build_transition_table(automaton)
        entries = np.zeros_like(counts)
        for symbols in bytes_by_offset:
            entries = table.take((entries >> 1) + byte_to_column.take(symbols))
            counts += entries & 1
    return np.add.reduceat(
        phrase_counts, np.cumsum(block_counts) - block_counts, axis=1
    ).T
