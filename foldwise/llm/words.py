"""Words and word shingles of whole Arrow columns, hashed with NumPy.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r; A-Z count as a-z. Hashes are 64 bits
wide and depend on the text alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in pieces of about this many bytes, which keeps the scratch arrays in cache.
PIECE_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
#: Only letters, digits and bytes outside ASCII: words without the punctuation around them.
BARE_WORD = np.zeros(256, dtype=bool)
BARE_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: What a byte adds to a hash: as it is, and with A-Z as a-z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLDED = EXACT[_LOWER]
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the odd base and of its inverse modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) <= n:
        size = max(n + 1, PIECE_BYTES * 2)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """Words of consecutive texts ``first .. first + len(bounds) - 2`` of a column.

    Text i has the words ``bounds[i]:bounds[i + 1]``. ``start`` and ``end`` are byte positions
    in ``data``; text i begins at byte ``origin[i]`` of it.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    origin: np.ndarray
    data: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data, offsets


def pieces(offsets: np.ndarray, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``piece_bytes`` together; a longer text is a range of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + piece_bytes, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def cut_long(column: pa.Array, is_word: np.ndarray = _IS_WORD) -> tuple[pa.Array, np.ndarray]:
    """The column with texts over PIECE_BYTES cut between words, and which text each part is of."""
    data, offsets = text_bytes(column)
    cuts, parts = [], np.ones(len(column), np.int64)
    for i in np.flatnonzero(np.diff(offsets) > PIECE_BYTES):
        at, end = int(offsets[i]), int(offsets[i + 1])
        while end - at > PIECE_BYTES:
            reach = PIECE_BYTES
            while not len(gaps := np.flatnonzero(~is_word[data[at : min(at + reach, end)]])) and at + reach < end:
                reach *= 2  # a word may be longer than a piece
            if not len(gaps) or at + gaps[-1] + 1 >= end:
                break
            at += int(gaps[-1]) + 1
            cuts.append(at)
            parts[i] += 1
    bounds = np.sort(np.concatenate([offsets, np.array(cuts, np.int64)]))
    cut = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
    return cut, np.repeat(np.arange(len(column)), parts)


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of each byte range ``start:end``; equal bytes have equal hashes wherever they stand."""
    up, down = _power_tables(len(raw) + 1)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(values[raw] * up[: len(raw)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def hashed_words(column: pa.Array, is_word: np.ndarray = _IS_WORD, values: np.ndarray = FOLDED, side: np.ndarray | None = None) -> Iterator[Words]:
    """The words of every text of the column, piece by piece; ``is_word`` says which bytes make them.

    With ``side``, words are also cut between a byte of side 1 and one of side 2.
    """
    data, offsets = text_bytes(column)
    for i, j in pieces(offsets):
        lo, hi = int(offsets[i]), int(offsets[j])
        raw, origin = data[lo:hi], offsets[i : j + 1] - lo
        inside = np.zeros(len(raw) + 1, dtype=bool)
        inside[:-1] = is_word[raw]
        before = np.zeros(len(raw) + 1, dtype=bool)
        before[1:] = inside[:-1]
        before[origin] = False  # a word ends with its text
        change = np.zeros(0, np.int64)
        if side is not None:
            of = side[raw]
            change = np.flatnonzero(of[1:] + of[:-1] == 3)
        before[change + 1] = False
        start = np.flatnonzero(inside & ~before)
        after = np.zeros(len(raw) + 1, dtype=bool)
        after[:-1] = inside[1:]
        cut = origin[(origin > 0)] - 1
        after[cut] = False
        after[change] = False
        end = np.flatnonzero(inside & ~after) + 1
        yield Words(i, np.searchsorted(start, origin), span_hashes(raw, start, end, values), start, end, origin, raw)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words, by its first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * _STEP + words[k : k + n]
    return mix(total)


def hashes_at(words: np.ndarray, begin: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each place on, as ``window_hashes`` gives it."""
    total = np.zeros(len(begin), dtype=np.uint64)
    for k in range(width):
        total = total * _STEP + words[begin + k]
    return mix(total)


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """(text number, its distinct shingle hashes in ascending order).

    A shorter text with words has its whole word sequence as the only shingle; a text without
    words has none.
    """
    for w in hashed_words(column):
        runs = window_hashes(w.hashes, width)
        for i in range(len(w.bounds) - 1):
            a, b = int(w.bounds[i]), int(w.bounds[i + 1])
            if b - a >= width:
                found = np.sort(runs[a : b - width + 1])
                keep = np.empty(len(found), dtype=bool)
                keep[0] = True
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield w.first + i, found[keep]
            else:
                yield w.first + i, window_hashes(w.hashes[a:b], b - a) if b > a else runs[:0]


class Remembered:
    """Results for byte strings by hash, in a table of fixed size.

    ``work`` gets the numbers of the strings that are not in the table and returns one integer
    each. A string that finds its place taken replaces what was there, so memory stays bounded
    and a string that returns later is worked out again.
    """

    def __init__(self, log2_places: int = 22):
        self.mask = np.uint64((1 << log2_places) - 1)
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(int(self.mask) + 1, np.uint64)
        self.values = np.zeros(int(self.mask) + 1, np.int64)

    def look_up(self, hashes: np.ndarray, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        place = hashes & self.mask
        found = self.values[place]
        missing = np.flatnonzero(self.keys[place] != hashes)
        if len(missing):
            new, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            results = work(missing[first])
            found[missing] = results[inverse]
            # The last of several strings for one place stays, with its own result.
            self.keys[new & self.mask], self.values[new & self.mask] = new, results
        return found
