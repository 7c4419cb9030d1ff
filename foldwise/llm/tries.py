"""Tries over whole numbers as double arrays, which NumPy walks for many places at once.

A state's child for digit c is state ``base[state] + c``, if ``parent`` there names the state. A
symbol is followed digit by digit, so that the children of a state lie close together; only first
symbols are states by themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIGIT_BITS = 8
#: Rounds in which groups of children try random places before each left gets an area of its own.
TRIES = 24
#: New places for each new child before that.
ROOM = 2


@dataclass
class Trie:
    """``keys`` are the symbols' sorted 64-bit keys; symbol k is state k, and 0 is no symbol."""

    keys: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    digits: int

    def symbols(self, keys: np.ndarray) -> np.ndarray:
        """The symbol of each key, 0 for keys that the trie lacks."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at + 1, 0)

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the states have a child for their symbol, and these children."""
        alive = np.flatnonzero(symbols)
        states, symbols = states[alive], symbols[alive]
        for k in reversed(range(self.digits)):
            to = self.base[states] + (symbols >> (k * DIGIT_BITS) & ((1 << DIGIT_BITS) - 1))
            fits = self.parent[to] == states
            alive, states, symbols = alive[fits], to[fits], symbols[fits]
        return alive, states


def _place(groups: np.ndarray, digits: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A base for each group of children, so that no two children share a place.

    ``groups`` numbers the children's groups from 0 in ascending order. ``free`` says which places
    are. Returns the bases and the longer array of what is free afterwards.
    """
    base = np.zeros(int(groups[-1]) + 1, np.int64)
    free = np.concatenate([free, np.ones(ROOM * len(groups) + (1 << DIGIT_BITS), bool)])
    rng = np.random.default_rng(len(free))
    for _ in range(TRIES):
        guess = rng.integers(0, len(free) - (1 << DIGIT_BITS) + 1, len(base))
        place = guess[groups] + digits
        first = np.full(len(free), len(base), np.int32)
        np.minimum.at(first, place, groups.astype(np.int32))
        bad = np.zeros(len(base), bool)
        bad[groups[~free[place] | (first[place] != groups)]] = True
        good = ~bad[groups]
        base[groups[good]] = guess[groups[good]]
        free[place[good]] = False
        groups, digits = groups[~good], digits[~good]
    left, own = np.unique(groups, return_inverse=True)
    base[left] = len(free) + (np.arange(len(left)) << DIGIT_BITS)
    free = np.concatenate([free, np.ones(len(left) << DIGIT_BITS, bool)])
    free[base[left][own] + digits] = False
    return base, free


def build_trie(sequences: np.ndarray) -> Trie:
    """A trie of the rows of a two-dimensional array of keys, each ended by zeros."""
    keys = np.unique(sequences)
    keys = keys[keys != 0]
    codes = np.where(sequences != 0, np.searchsorted(keys, sequences) + 1, 0)
    digits = max(1, -(-int(len(keys)).bit_length() // DIGIT_BITS))
    free = np.zeros(len(keys) + 1, bool)
    parents, places, bases = [], [], []
    states = codes[:, 0]
    for column in range(1, codes.shape[1]):
        has = codes[:, column] > 0
        codes, states = codes[has], states[has]
        for k in reversed(range(digits)):
            if not len(states):
                break
            digit = codes[:, column] >> (k * DIGIT_BITS) & ((1 << DIGIT_BITS) - 1)
            child, of = np.unique(states << DIGIT_BITS | digit, return_inverse=True)
            parent, group = np.unique(child >> DIGIT_BITS, return_inverse=True)
            digit = child & ((1 << DIGIT_BITS) - 1)
            base, free = _place(group, digit, free)
            place = base[group] + digit
            parents.append(child >> DIGIT_BITS)
            places.append(place)
            bases.append((parent, base))
            states = place[of]
    size = len(free) + (1 << DIGIT_BITS)
    trie = Trie(keys, np.zeros(size, np.int32), np.full(size, -1, np.int32), digits)
    for parent, place in zip(parents, places, strict=True):
        trie.parent[place] = parent
    for parent, base in bases:
        trie.base[parent] = base
    return trie
