"""Passages of many words that several documents share, found with a sparse suffix array.

A suffix array sorts every position of all texts by what follows it, so that repeats become
neighbours. This one keeps only positions that the content itself selects: those where the hash of
the next GRAM words is the least of SPREAD neighbouring ones. Two documents with a common passage
select the same positions in it. The sorted positions are compared with their neighbours and the
matches extended to the right and to the left.

Where a run of words stands in more places than a position has neighbours, a line that thousands
of documents hold for example, documents that agree mainly before it lie far apart. There every
stretch of LEAST_WORDS words around the run is looked up by its hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.bits import broadcast_bits, has_bit
from foldwise.llm.words import EXACT, Words, hashed_words, hashes_at, window_hashes
from foldwise.storage import materialize

#: Words of a passage that counts.
LEAST_WORDS = 50
GRAM = 16
SPREAD = LEAST_WORDS - GRAM - 2
#: Words kept on either side of a selected run of GRAM words. A longer passage has several
#: selected positions, less than SPREAD words apart, and their matches are joined.
SIDE = LEAST_WORDS - GRAM
#: Sorted neighbours that each position is compared with, which are all others of its run of words.
NEIGHBOURS = 8
LOG2_BITS = 26

_ROW = "key long, after binary, before binary, doc_id long, place long, n_after long, n_before long"


def _selected(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of GRAM words, and the selected positions among them."""
    grams = window_hashes(w.hashes, GRAM)
    if len(grams) < SPREAD:
        return grams, np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, SPREAD)
    end = np.repeat(w.bounds[1:], np.diff(w.bounds))[: len(windows)]
    at = np.flatnonzero(np.arange(len(windows)) + SPREAD + GRAM - 1 <= end)  # within one text
    return grams, np.unique(at + windows[at].argmin(axis=1))


def _owners(w: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(w.bounds, at, side="right") - 1


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch.column(0).to_numpy()
        for w in hashed_words(batch.column(1), values=EXACT):
            grams, at = _selected(w)
            yield pa.record_batch([pa.array(grams[at].view(np.int64)), pa.array(doc_ids[w.first + _owners(w, at)])], names=["key", "doc_id"])


def _fixed(table: np.ndarray) -> pa.Array:
    """Rows of 32-bit words as binary values that sort word by word."""
    width = table.shape[1] * 4
    offsets = np.arange(len(table) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(table), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(table.astype(">u4")))])


def _suffixes(shared: Broadcast, crowded: Broadcast):
    """Selected positions whose run of words may stand in several documents, with their sides;
    without those of crowded runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for w in hashed_words(batch.column(1), values=EXACT):
                grams, at = _selected(w)
                at = at[has_bit(shared.value, grams[at]) & ~has_bit(crowded.value, grams[at])]
                text = _owners(w, at)
                words = np.concatenate([np.zeros(SIDE, np.uint32), (w.hashes >> np.uint64(32)).astype(np.uint32), np.zeros(SIDE + GRAM, np.uint32)])
                side = np.arange(SIDE)
                columns = [
                    pa.array(grams[at].view(np.int64)),
                    _fixed(words[(at + SIDE + GRAM)[:, None] + side]),
                    _fixed(words[(at + SIDE - 1)[:, None] - side]),
                    pa.array(doc_ids[w.first + text]),
                    pa.array(at - w.bounds[text]),
                    pa.array(np.minimum(w.bounds[text + 1] - at - GRAM, SIDE)),
                    pa.array(np.minimum(at - w.bounds[text], SIDE)),
                ]
                yield pa.record_batch(columns, names=[x.split()[0] for x in _ROW.split(", ")])

    return run


def _stretches(crowded: Broadcast):
    """Every stretch of LEAST_WORDS words that holds a selected run which is crowded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for w in hashed_words(batch.column(1), values=EXACT):
                grams, at = _selected(w)
                at = at[has_bit(crowded.value, grams[at])]
                at = at[np.diff(w.bounds)[_owners(w, at)] >= LEAST_WORDS]  # a run may be selected in a shorter text
                text = _owners(w, at)
                lo, hi = np.maximum(at - SIDE, w.bounds[text]), np.minimum(at, w.bounds[text + 1] - LEAST_WORDS) + 1
                steps = np.zeros(len(w.hashes) + 1, np.int64)
                np.add.at(steps, lo, 1)
                np.add.at(steps, hi, -1)
                begin = np.flatnonzero(np.cumsum(steps))
                text = _owners(w, begin)
                columns = [pa.array(hashes_at(w.hashes, begin, LEAST_WORDS).view(np.int64)), pa.array(doc_ids[w.first + text]), pa.array(begin - w.bounds[text])]
                yield pa.record_batch(columns, names=["stretch", "doc_id", "lo"])

    return run


def _common(side: np.ndarray, length: np.ndarray, lag: int) -> np.ndarray:
    """Equal leading words of each row and the one ``lag`` before it."""
    differs = side[lag:] != side[:-lag]
    equal = np.where(differs.any(axis=1), differs.argmax(axis=1), side.shape[1])
    return np.minimum(equal, np.minimum(length[lag:], length[:-lag]))


def compare_neighbours(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes: how far matches of LEAST_WORDS or more with other documents reach before
    and after each place, in words; 0 and 0 where there is none. The two may come from different
    documents, since every match covers the run of words at the place itself."""
    column = {name: rows.column(k) for k, name in enumerate(rows.schema.names)}
    key, doc, n_after, n_before, place = (column[k].to_numpy() for k in ("key", "doc_id", "n_after", "n_before", "place"))
    after, before = (np.frombuffer(b"".join(column[k].to_pylist()), np.uint32).reshape(len(key), SIDE) for k in ("after", "before"))
    same = np.zeros(len(key), bool)  # as the row before, in the same document: one of them is compared
    same[1:] = (key[1:] == key[:-1]) & (doc[1:] == doc[:-1]) & (after[1:] == after[:-1]).all(axis=1) & (before[1:] == before[:-1]).all(axis=1)
    one, of = np.flatnonzero(~same), np.cumsum(~same) - 1
    left, right = np.zeros(len(one), np.int64), np.zeros(len(one), np.int64)
    for lag in range(1, min(NEIGHBOURS, len(one) - 1) + 1):
        a, b = _common(before[one], n_before[one], lag), _common(after[one], n_after[one], lag) + GRAM
        fits = (key[one][lag:] == key[one][:-lag]) & (doc[one][lag:] != doc[one][:-lag]) & (a + b >= LEAST_WORDS)
        for part in (slice(lag, None), slice(None, -lag)):
            left[part] = np.maximum(left[part], np.where(fits, a, 0))
            right[part] = np.maximum(right[part], np.where(fits, b, 0))
    return np.minimum(left[of], place), right[of]


_MATCH = "doc_id long, lo long, hi long"


def _matches(rows: pa.Table) -> pa.RecordBatch:
    """(doc_id, lo, hi) of the rows with a match."""
    left, right = compare_neighbours(rows)
    at = np.flatnonzero(right)
    place = rows.column("place").to_numpy()[at]
    return pa.record_batch([rows.column("doc_id").combine_chunks().take(pa.array(at)), pa.array(place - left[at]), pa.array(place + right[at])], names=["doc_id", "lo", "hi"])


def _compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches within one sorted partition, which has all rows of each of its keys."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        yield _matches(rows)
        held = rows.slice(max(0, rows.num_rows - NEIGHBOURS))


def find_repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of LEAST_WORDS words or more that stand in more than one document.

    ``docs`` has doc_id (long) and text; other columns are ignored. Words are runs without ASCII
    white space and must agree in every byte. Returns doc_id, start_word and end_word (exclusive),
    one row for each stretch of a document that such passages cover; stretches that touch are one.
    Null and short texts have none, nor do passages that only one doc_id repeats. A null doc_id is
    left out.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    runs = rows.mapInArrow(_keys, "key long, doc_id long").groupBy("key").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"), F.count(F.lit(1)).alias("n"))
    keys = materialize(runs.filter("lo < hi").select("key", "n"), "shared-runs")
    shared = broadcast_bits(keys, F.col("key"), LOG2_BITS)
    crowded = broadcast_bits(keys.filter(F.col("n") > NEIGHBOURS + 1), F.col("key"), LOG2_BITS)
    suffixes = rows.mapInArrow(_suffixes(shared, crowded), _ROW).repartition("key").sortWithinPartitions("key", "after", "before", "doc_id", "place")
    stretches = materialize(rows.mapInArrow(_stretches(crowded), "stretch long, doc_id long, lo long"), "crowded-stretches")
    repeated = stretches.groupBy("stretch").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most")
    around = stretches.join(repeated, "stretch", "left_semi").select("doc_id", "lo", (F.col("lo") + LEAST_WORDS).alias("hi"))
    spans = suffixes.mapInArrow(_compare_sorted, _MATCH).union(around).groupBy("doc_id", "lo").agg(F.max("hi").alias("hi"))
    earlier = Window.partitionBy("doc_id").orderBy("lo")
    reach = F.max("hi").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begun = spans.withColumn("new", F.when(F.col("lo") <= reach, 0).otherwise(1)).withColumn("stretch", F.sum("new").over(earlier))
    return begun.groupBy("doc_id", "stretch").agg(F.min("lo").alias("start_word"), F.max("hi").alias("end_word")).drop("stretch")
