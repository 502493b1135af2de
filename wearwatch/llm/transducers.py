"""Two deterministic finite-state transducers that implement a word-level BPE tokenizer.

``Splitter`` consumes character classes and marks the start of each pre-token. ``Merger`` consumes the bytes of a
pre-token, and each of its transitions outputs a token count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from wearwatch.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Character classes distinguished by the pattern. All values >= LETTER are letters.
SPACE, NUMBER, MARK, APOSTROPHE, LETTER, _STMD, _RV, _L, _E = range(9)
NAMED_CHARACTERS = {
    "'": APOSTROPHE,
    **dict.fromkeys("stmd", _STMD),
    "r": _RV,
    "v": _RV,
    "l": _L,
    "e": _E,
}

_BETWEEN, _IN_WORD, _IN_MARKS, _AFTER_APOSTROPHE, _AWAITING_E, _AWAITING_L = _STATES = (
    range(6)
)
_NO_CUT, _CUT_HERE, _CUT_BEFORE = 0, 1, 2


def _split_step(state: int, char_class: int) -> tuple[int, int]:
    """Return the next state and bit flags marking a pre-token start at the current or previous character."""
    if state in (_AWAITING_E, _AWAITING_L):
        if char_class == (_E if state == _AWAITING_E else _L):
            return _BETWEEN, _NO_CUT
        next_state, split_flags = _split_step(_IN_WORD, char_class)
        return next_state, split_flags | _CUT_BEFORE
    if state == _AFTER_APOSTROPHE and char_class in (_STMD, _RV, _L):
        return {_STMD: _BETWEEN, _RV: _AWAITING_E, _L: _AWAITING_L}[char_class], _NO_CUT
    if state in (_IN_MARKS, _AFTER_APOSTROPHE) and char_class in (MARK, APOSTROPHE):
        return _IN_MARKS, _NO_CUT
    if state == _IN_WORD and char_class >= LETTER:
        return _IN_WORD, _NO_CUT
    if char_class == SPACE:
        return _BETWEEN, _NO_CUT
    return {NUMBER: _BETWEEN, MARK: _IN_MARKS, APOSTROPHE: _AFTER_APOSTROPHE}.get(
        char_class, _IN_WORD
    ), _CUT_HERE


class Splitter:
    """A transducer for ``SPLIT_PATTERN``, evaluated with a parallel prefix scan.

    Each chunk of text maps a start state to an end state. Few such maps are possible, so they are enumerated and
    composed through a lookup table. The up-sweep composes the maps of increasingly large chunks, and the down-sweep
    propagates each chunk's start state to its halves. Each level is one vectorised step.
    """

    def __init__(self) -> None:
        steps = np.array(
            [
                [_split_step(state, char_class) for state in _STATES]
                for char_class in range(_E + 1)
            ],
            np.uint8,
        )
        class_maps = [tuple(states) for states in steps[:, :, 0].tolist()]
        maps = [tuple(_STATES)]
        for state_map in maps:
            maps += sorted(
                {_compose_transitions(state_map, class_map) for class_map in class_maps}
                - set(maps)
            )
        self._map_of_kind = np.array(
            [maps.index(class_map) for class_map in class_maps], np.uint16
        )
        self._composed = np.array(
            [
                [maps.index(_compose_transitions(first, second)) for second in maps]
                for first in maps
            ],
            np.uint16,
        )
        self._applied = np.array(maps, np.uint8)
        self._cuts = steps[:, :, 1].copy()

    def piece_starts(self, char_classes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the characters that start a pre-token. The last character must be a space."""
        split_flags = _look_up(
            self._cuts,
            char_classes,
            self._states_before(self._map_of_kind.take(char_classes)),
        )
        return (
            (split_flags & _CUT_HERE) | (np.roll(split_flags, -1) & _CUT_BEFORE)
        ) > 0

    def _states_before(self, maps: np.ndarray) -> np.ndarray:
        states = np.full(len(maps), _BETWEEN, np.uint8)
        if len(maps) > 1:
            n_pairs = len(maps) // 2
            left, right = maps[: 2 * n_pairs : 2], maps[1::2]
            states[::2] = self._states_before(
                np.append(_look_up(self._composed, left, right), maps[2 * n_pairs :])
            )
            states[1::2] = _look_up(self._applied, left, states[: 2 * n_pairs : 2])
        return states


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * table.shape[1] + columns)


class Merges(NamedTuple):
    """The merge rules of a BPE model. Tokens are strings of bytes, with a pre-token's last byte offset by 256.

    ``ranks`` maps each pair to its merge rank, ``origins`` maps each merged token to its rank and source pair, and
    ``prefixes`` holds the proper prefixes of the merged tokens.
    """

    ranks: dict[tuple[str, str], int]
    origins: dict[str, tuple[int, str, str]]
    prefixes: set[str]

    @classmethod
    def of(cls, pairs: Sequence[tuple[str, str]]) -> Merges:
        """Build the index from merge pairs in rank order, omitting unreachable tokens."""
        merges = cls({pair: rank for rank, pair in enumerate(pairs)}, {}, set())
        seen: set[str] = set()
        for rank, (left, right) in enumerate(pairs):
            token, merged_parts = left + right, [
                part for part in (left, right) if len(part) > 1
            ]
            if token in seen or not seen.issuperset(merged_parts):
                raise ValueError("Every merge must make a new token from earlier ones")
            seen.add(token)
            if all(
                part in merges.origins for part in merged_parts
            ) and merges.stay_apart(left, right, rank):
                merges.origins[token] = rank, left, right
                merges.prefixes.update(
                    token[:length] for length in range(1, len(token))
                )
        return merges

    def stay_apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked before ``rank_limit`` would cross the boundary between two tokens.

        Undoes the tokens' merges in reverse order, checking the pair at the boundary after each step.
        """
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            left_origin = self.origins.get(left)
            right_origin = self.origins.get(right)
            if left_origin and (not right_origin or left_origin[0] > right_origin[0]):
                rank_limit, left = left_origin[0], left_origin[2]
            elif right_origin:
                # On a rank tie, the leftmost pair merges first.
                rank_limit = right_origin[0] + 1
                right = right_origin[1]
            else:
                return True
        return False


# A candidate tokenization of the input so far: (last complete token, pending bytes, count of unemitted tokens).
_MergerHypothesis = tuple[str, str, int]


class Merger:
    """A deterministic BPE transducer that maps the bytes of a pre-token to token counts.

    A token sequence is the BPE output if and only if all adjacent pairs satisfy ``Merges.stay_apart``. A state is the
    set of hypotheses that are still viable, and a transition emits the number of tokens completed in all of them.
    The state space is finite but far larger than a corpus visits, so transitions are compiled lazily, and the cache
    is reset between pre-tokens once it exceeds ``max_states``.
    """

    def __init__(self, merges: Merges, max_states: int = 200_000):
        self._merges = merges
        self._max_states = max_states
        self._start_afresh()

    def count(self, pretokens: Iterable[bytes]) -> list[int]:
        """Return the token count of each pre-token. The last byte always transitions back to the initial state."""
        counts = []
        for pretoken in pretokens:
            if len(self._states) > self._max_states:
                self._start_afresh()
            arcs, state, total = self._arcs, 0, 0
            for symbol in (*pretoken[:-1], pretoken[-1] + 256):
                state, emitted = arcs[state].get(symbol) or self._compile(state, symbol)
                total += emitted
            counts.append(total)
        return counts

    def _start_afresh(self) -> None:
        self._states: list[tuple[_MergerHypothesis, ...]] = [(("", "", 0),)]
        self._numbers = {self._states[0]: 0}
        self._arcs: list[dict[int, tuple[int, int]]] = [{}]

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        merges, byte = self._merges, chr(symbol)
        extended = [
            (last, pending + byte, unemitted)
            for last, pending, unemitted in self._states[state]
        ]
        token, unemitted = next(
            (pending, unemitted + 1)
            for last, pending, unemitted in extended
            if (pending in merges.origins or pending == byte)
            and merges.stay_apart(last, pending)
        )
        if symbol >= 256:
            arc = 0, unemitted
        else:
            hypotheses = [
                *(hyp for hyp in extended if hyp[1] in merges.prefixes),
                (token, "", unemitted),
            ]
            emitted = min(unemitted for _, _, unemitted in hypotheses)
            next_state = tuple(
                (last, pending, unemitted - emitted)
                for last, pending, unemitted in hypotheses
            )
            if next_state not in self._numbers:
                self._numbers[next_state] = len(self._states)
                self._states.append(next_state)
                self._arcs.append({})
            arc = self._numbers[next_state], emitted
        self._arcs[state][symbol] = arc
        return arc
