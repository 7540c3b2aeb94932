"""Suffix automaton of a reference text, packed into a table for vectorized parsing of many texts with NumPy."""

from collections.abc import Sequence
from itertools import groupby

import numpy as np

from airshed.llm.arrays import sizes_to_offsets

# Texts are split into lanes of this many bytes, which are parsed in lockstep. Phrases never cross lane boundaries.
LANE_BYTES = 512

# Byte 0 marks empty table slots and byte 1 pads the end of a lane. Neither may occur in any text.
_PADDING_BYTE = b"\x01"
_ROOT, _DEAD = 0, 1


def build_automaton(reference: bytes) -> np.ndarray:
    """Build the automaton that accepts exactly the substrings of ``reference`` (Blumer et al., 1985).

    A state is an offset into the returned table. Slot ``state + byte`` holds ``next_state << 8 | byte`` if that
    transition exists. State rows are interleaved, so the table takes about 25 bytes per byte of reference text.
    """
    transitions = _build_transitions(reference)
    offsets = _assign_state_offsets(transitions)
    table = [0] * (max(offsets) + 257)
    for offset, row in zip(offsets, transitions):
        for byte, target in row.items():
            table[offset + byte] = offsets[target] << 8 | byte
    return np.array(table, np.int64)


def count_phrases(texts: Sequence[bytes], automata: Sequence[np.ndarray]) -> np.ndarray:
    """Count the phrases in a greedy parse of each text into substrings of each automaton's reference text.

    Each phrase is the longest match starting where the previous one ended. A byte missing from the reference text
    counts as one phrase.
    """
    pad_sizes = np.array([-len(text) % LANE_BYTES for text in texts])
    padded = [
        text + _PADDING_BYTE * size for text, size in zip(texts, pad_sizes.tolist())
    ]
    bounds = sizes_to_offsets([len(text) // LANE_BYTES for text in padded])
    steps = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, LANE_BYTES).T.copy()
    return np.array(
        [
            np.diff(sizes_to_offsets(_parse_lanes(steps, table))[bounds]) - pad_sizes
            for table in automata
        ]
    )


def _parse_lanes(steps: np.ndarray, table: np.ndarray) -> np.ndarray:
    root_slots = table[_ROOT : _ROOT + 256]
    restart_states = np.where(
        root_slots & 255 == np.arange(256), root_slots >> 8, _DEAD
    )
    states = np.full(steps.shape[1], _DEAD)
    phrase_counts = np.zeros(steps.shape[1], np.int16)
    for step in steps:
        symbols = step.astype(np.int64)
        slots = table.take(states + symbols)
        is_mismatch = slots & 255 != symbols
        states = np.where(is_mismatch, restart_states.take(symbols), slots >> 8)
        phrase_counts += is_mismatch
    return phrase_counts


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last_state = [-1], [0], 0
    for byte in reference:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        lengths.append(lengths[state] + 1)
        suffix_links.append(0)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last_state] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        lengths.append(lengths[state] + 1)
        suffix_links.append(suffix_links[target])
        suffix_links[target] = suffix_links[last_state] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


def _assign_state_offsets(transitions: list[dict[int, int]]) -> list[int]:
    """Assign each state a distinct offset so that no two transitions share a slot. Denser rows are placed first."""
    offsets = [_ROOT] * len(transitions)
    used_offsets = {_ROOT, _DEAD}
    used_slots = {_ROOT + byte for byte in transitions[0]}
    states_by_degree = sorted(
        range(1, len(transitions)), key=lambda state: -len(transitions[state])
    )
    for _, states in groupby(
        states_by_degree, key=lambda state: len(transitions[state])
    ):
        offset = 0
        for state in states:
            while offset in used_offsets or not used_slots.isdisjoint(
                slots := [offset + byte for byte in transitions[state]]
            ):
                offset += 1
            offsets[state] = offset
            used_offsets.add(offset)
            used_slots.update(slots)
    return offsets
