"""Compile regular expressions to minimal deterministic finite automata (DFAs) over bytes.

Patterns are parsed with Python's regex parser. Each character becomes a position in a Glushkov NFA,
subset construction converts that to a DFA, and Moore's algorithm merges equivalent states.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# Separator for concatenated texts. This byte never occurs in UTF-8 and no pattern matches it.
BOUNDARY = b"\xff"

_LANE_BYTES = 500
_WINDOW_BYTES = 4000 * _LANE_BYTES
_START = 1


class Automaton(NamedTuple):
    """A DFA with start state 0. ``classes`` maps each byte to its column in ``transitions``."""

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray


class _Fragment(NamedTuple):
    """Whether a subpattern matches the empty string, and the bitsets of its first and last positions."""

    optional: bool = True
    first: int = 0
    last: int = 0


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield (bitset & -bitset).bit_length() - 1
        bitset &= bitset - 1


class _PositionAutomaton:
    """A Glushkov NFA that stores the matching bytes and follow set of each position. Position 0 is the start."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.reads: list[set[int]] = [set()]
        self.follow = [0]

    def allow(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follow[position] |= targets

    def add(self, subpattern: _parser.SubPattern) -> _Fragment:
        nodes = subpattern.data[::-1] if self.backwards else subpattern.data
        return self._chain(self._node(subpattern.state, node) for node in nodes)

    def _chain(self, fragments: Iterable[_Fragment]) -> _Fragment:
        result = _Fragment()
        for fragment in fragments:
            self.allow(result.last, fragment.first)
            first = result.first | fragment.first if result.optional else result.first
            last = result.last | fragment.last if fragment.optional else fragment.last
            result = _Fragment(result.optional and fragment.optional, first, last)
        return result

    def _node(self, state: _parser.State, node: tuple) -> _Fragment:
        match str(node[0]), node[1]:
            case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY", _:
                char_pattern = _compiler.compile(_parser.SubPattern(state, [node]))
                self.reads.append(
                    {
                        byte
                        for byte in range(BOUNDARY[0])
                        if char_pattern.match(bytes([byte]))
                    }
                )
                self.follow.append(0)
                position_mask = 1 << len(self.reads) - 1
                return _Fragment(False, position_mask, position_mask)
            case "SUBPATTERN", (_, 0, 0, inner):
                return self.add(inner)
            case "BRANCH", (_, alternatives):
                return _Fragment(
                    *(
                        reduce(or_, values)
                        for values in zip(*map(self.add, alternatives))
                    )
                )
            case "MAX_REPEAT", (min_count, max_count, inner):
                is_unbounded = max_count == _parser.MAXREPEAT
                copies = [
                    self.add(inner)
                    for _ in range(max(min_count, 1) if is_unbounded else max_count)
                ]
                if is_unbounded:
                    self.allow(copies[-1].last, copies[-1].first)
                return self._chain(
                    [
                        *copies[:min_count],
                        *(copy._replace(optional=True) for copy in copies[min_count:]),
                    ]
                )
        raise ValueError(
            f"an automaton cannot express {node[0]}: use characters, groups, choices and greedy repeats"
        )


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a DFA by partitioning its states on accepted patterns and transitions until no group splits."""
    signatures, num_groups = accepts, 0
    while True:
        group_ids: dict[bytes, int] = {}
        state_groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures],
            np.int32,
        )
        if len(group_ids) == num_groups:
            _, representatives = np.unique(state_groups, return_index=True)
            return state_groups[transitions[representatives]], accepts[representatives]
        signatures, num_groups = np.column_stack(
            [state_groups, state_groups[transitions]]
        ), len(group_ids)


def compile_automaton(
    patterns: Sequence[re.Pattern], *, anywhere: bool, backwards: bool = False
) -> Automaton:
    """Compile byte patterns into one DFA whose states record which patterns match the input read so far.

    With ``anywhere``, matching is unanchored: a pattern only has to match a suffix of that input.
    """
    nfa = _PositionAutomaton(backwards)
    fragments = [
        nfa.add(_parser.parse(pattern.pattern, pattern.flags)) for pattern in patterns
    ]
    for pattern, fragment in zip(patterns, fragments):
        if fragment.optional:
            raise ValueError(f"{pattern.pattern!r} matches the empty text")
        nfa.allow(_START, fragment.first)
    byte_masks = [
        sum(1 << pos for pos, byte_set in enumerate(nfa.reads) if byte in byte_set)
        for byte in range(256)
    ]
    classes = list(dict.fromkeys(byte_masks))

    subsets = [_START]
    state_ids = {_START: 0}
    transitions = []
    for subset in subsets:
        follow_set = reduce(
            or_, (nfa.follow[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [
            follow_set & class_mask | (_START if anywhere else 0)
            for class_mask in classes
        ]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    accepts = np.array(
        [
            [bool(subset & fragment.last) for fragment in fragments]
            for subset in subsets
        ],
        bool,
    )
    return Automaton(
        bytes(map(classes.index, byte_masks)),
        *_minimise(np.array(transitions), accepts),
    )


def _compute_states(automaton: Automaton, data: bytes, start: int) -> np.ndarray:
    """Return the DFA state after each byte.

    The input is split into vectorized lanes, each run speculatively from state ``start``. If a lane's actual
    start state differs, it is recomputed until the two runs converge, usually within a few bytes.
    """
    symbols = (data + BOUNDARY * (-len(data) % _LANE_BYTES)).translate(
        automaton.classes
    )
    steps = np.frombuffer(symbols, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
    table = automaton.transitions.ravel()
    width = automaton.transitions.shape[1]
    states_by_step = np.empty(steps.shape, np.int32)
    lane_states = np.full(steps.shape[1], start, np.int32)
    for step, step_symbols in enumerate(steps):
        states_by_step[step] = lane_states = table.take(
            lane_states * width + step_symbols
        )
    states = np.ascontiguousarray(states_by_step.T).ravel()

    states_view = memoryview(states)
    table_view = memoryview(table)
    for pos in range(_LANE_BYTES, len(data), _LANE_BYTES):
        while (
            pos < len(data)
            and (state := table_view[states_view[pos - 1] * width + symbols[pos]])
            != states_view[pos]
        ):
            states_view[pos] = state
            pos += 1
    return states[: len(data)]


def find_accepting_positions(
    automaton: Automaton, data: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the bytes after which the DFA accepts, and its states there. Scans one window at a time."""
    offsets = [np.empty(0, np.intp)]
    accepting_states = [np.empty(0, np.int32)]
    state = 0
    for window_start in range(0, len(data), _WINDOW_BYTES):
        states = _compute_states(
            automaton, data[window_start : window_start + _WINDOW_BYTES], state
        )
        window_offsets = np.flatnonzero(automaton.accepts.any(axis=1)[states])
        state = states[-1]
        offsets.append(window_start + window_offsets)
        accepting_states.append(states[window_offsets])
    return np.concatenate(offsets), np.concatenate(accepting_states)


def longest_match(automaton: Automaton, data: bytes, start: int) -> int:
    """Return the end offset of the longest match at ``start``. Requires an anchored, single-pattern DFA."""
    transitions = memoryview(automaton.transitions)
    accepts = memoryview(automaton.accepts)
    state = 0
    end = start
    dead_state = transitions[0, automaton.classes[BOUNDARY[0]]]
    for pos in range(start, len(data)):
        state = transitions[state, automaton.classes[data[pos]]]
        if state == dead_state:
            break
        if accepts[state, 0]:
            end = pos + 1
    return end
