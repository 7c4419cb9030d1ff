"""Finding benchmark passages in documents, also where some words differ.

An item that may have n edits is cut into n + 1 runs of words. Each edit changes one run at most, so
every passage that counts still holds one of them unchanged. The runs of all items are looked up in
every document, and each hit is checked by the exact edit distance of the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.words import BARE_WORD, Words, hashed_words, window_hashes
from foldwise.storage import materialize

#: Words of a run at most.
LONGEST_RUN = 16
#: Words of benchmark text that one pass over the documents looks for.
BLOCK_WORDS = 400_000

_TABLE_BITS = 22


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some stretch of ``text``, and where that one ends."""
    row, steps = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    for k, word in enumerate(item, 1):
        here = np.empty_like(row)
        here[0] = k
        here[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(here - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


class _Items:
    """Runs of some benchmark items, ready for lookup."""

    def __init__(self, rows: list[tuple[int, str]], edits: float):
        self.ids, self.words = [], []
        for w in hashed_words(pa.array([text for _, text in rows], pa.large_string()), BARE_WORD):
            for i in range(len(w.bounds) - 1):
                if w.bounds[i + 1] > w.bounds[i]:
                    self.ids.append(rows[w.first + i][0])
                    self.words.append(w.hashes[w.bounds[i] : w.bounds[i + 1]].copy())
        keys, items, places, spans = [], [], [], set()
        for k, words in enumerate(self.words):
            runs = int(len(words) * edits) + 1
            span = min(max(len(words) // runs, 1), LONGEST_RUN)
            spans.add(span)
            place = np.arange(0, len(words) - span + 1, span)[:runs]
            keys.append(window_hashes(words, span)[place])
            items.append(np.full(len(place), k))
            places.append(place)
        order = np.argsort(all_keys := np.concatenate([*keys, np.zeros(0, np.uint64)]), kind="stable")
        self.spans, self.keys = sorted(spans), all_keys[order]
        self.items, self.places = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64)[order] for x in (items, places))
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - _TABLE_BITS)] = True

    def hits(self, w: Words) -> np.ndarray:
        """Distinct (text, item, word of the piece where the item would begin)."""
        found = []
        for span in self.spans:
            keys = window_hashes(w.hashes, span)
            at = np.flatnonzero(self.seen[keys >> np.uint64(64 - _TABLE_BITS)])
            low, high = (np.searchsorted(self.keys, keys[at], side=side) for side in ("left", "right"))
            at, low, count = at[high > low], low[high > low], (high - low)[high > low]
            if len(at):
                row = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
                at = np.repeat(at, count)
                text = np.searchsorted(w.bounds, at, side="right") - 1
                found.append(np.stack([text, self.items[row], at - self.places[row]], axis=1))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)


def _find(items: _Items, edits: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for w in hashed_words(batch.column(1), BARE_WORD):
                best: dict[tuple[int, int], tuple[int, int]] = {}
                checked: dict[tuple[int, int], int] = {}
                for text, item, begin in items.hits(w).tolist():
                    words = items.words[item]
                    slack = int(len(words) * edits) + 1
                    if (text, item) in checked and checked[text, item] >= begin:  # the last check reached this far
                        continue
                    lo, hi = max(int(w.bounds[text]), begin - slack), min(int(w.bounds[text + 1]), begin + len(words) + 3 * slack)
                    checked[text, item] = begin + slack
                    near = np.sort(w.hashes[lo:hi])
                    missing = np.count_nonzero(near[np.minimum(np.searchsorted(near, words), len(near) - 1)] != words)
                    if missing > edits * len(words):  # each of these takes an edit
                        continue
                    distance, end = edit_distance_within(words, w.hashes[lo:hi])
                    if distance <= edits * len(words) and (distance, end) < best.get((text, item), (len(words) + 1, 0)):
                        best[text, item] = distance, lo + end - int(w.bounds[text])
                rows += [(w.first + text, items.ids[item], distance, len(items.words[item]), end) for (text, item), (distance, end) in best.items()]
            at, ids, *rest = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.record_batch(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(ids, pa.int64()), *(pa.array(x, pa.int64()) for x in rest)],
                names=["doc_id", "item_id", "edits", "item_words", "end_word"],
            )

    return run


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in groups of at most BLOCK_WORDS words or so; one group at a time is on the driver."""
    block, words = [], 0
    for item_id, text in benchmark.toLocalIterator():
        block.append((item_id, text))
        words += text.count(" ") + 1
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2) -> DataFrame:
    """Which documents hold which benchmark items, with at most ``edits`` edits for each item word.

    ``docs`` has doc_id (long) and text, ``benchmark`` has item_id (long) and text; other columns
    are ignored. Words are letters and digits, with A-Z as a-z, so case, punctuation and white
    space never matter. Null or wordless texts and items match nothing. Returns one row for each
    document row and item found: doc_id, item_id, edits, item_words and end_word (words of the
    text up to the passage's end, for the best match). Every word of every text is searched; items
    beyond BLOCK_WORDS words are looked for in further passes.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    wanted = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    sc = docs.sparkSession.sparkContext

    def found(block: list[tuple[int, str]]) -> DataFrame:
        """Written before the next block is read, so that one block at a time is sent out."""
        sent = sc.broadcast(_Items(block, edits))
        matches = rows.mapInArrow(lambda batches: _find(sent.value, edits)(batches), "doc_id long, item_id long, edits long, item_words long, end_word long")
        written = materialize(matches, "benchmark-passages")
        sent.destroy()
        return written

    return reduce(DataFrame.union, map(found, _blocks(wanted)))
