"""Phrases whose words stand together more often than their parts do apart, for each language.

First the frequent phrases are found length by length, as rows of word keys: a phrase can only be
as frequent as its two parts that lack one word, so each pass over the texts counts the phrases
whose parts passed. The keys are enough to score the phrases and to choose each language's best.
These and their parts are then put into a trie, and each task walks all its places through it at
once and counts where they arrive. So the trie and what tasks return stay small, however many
phrases are frequent. The counts of all tasks are added up by phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.bits import broadcast_bits, has_bit
from foldwise.llm.tries import Trie, build_trie
from foldwise.llm.words import EXACT, cut_long, hashed_words, hashes_at, mix, pieces, span_hashes, text_bytes, window_hashes
from foldwise.storage import materialize

LONGEST = 4
#: Texts are read in stretches of about this many bytes.
STRETCH_BYTES = 1 << 21
#: Candidates in one trie. More candidates take more tries, each sent out and used by itself.
TRIE_PHRASES = 1 << 19
#: Bits of the arrays that say which shorter phrases passed (8 MB each).
LOG2_BITS = 26
#: A language's phrases are first ranked in this many parts.
RANK_PARTS = 32

_STOP = np.zeros(256, bool)
_STOP[[*b".,;:!?\n\v\f\r"]] = True
_IS_WORD = ~_STOP
_IS_WORD[[*b" \t"]] = False


@dataclass
class _Places:
    """Words of consecutive texts in order, with one place of key 0 wherever a phrase must end.

    ``text`` is the row of the whole batch that a word stands in."""

    keys: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def phrase(self, at: int, words: int) -> str:
        found = (self.data[self.start[k] : self.end[k]].tobytes() for k in range(at, at + words))
        return b" ".join(found).lower().decode(errors="replace")


def _places(batch: pa.RecordBatch) -> Iterator[_Places]:
    """The batch (lang, text) stretch by stretch; equal words of different languages differ in key."""
    _, ends = text_bytes(batch.column(1))
    for i, j in pieces(ends, STRETCH_BYTES):
        names, at = text_bytes(batch.column(0)[i:j])
        lo, hi = int(at[0]), int(at[-1])
        lang = mix(span_hashes(names[lo:hi], at[:-1] - lo, at[1:] - lo, EXACT))  # a word may be its language's name
        parts, of = cut_long(batch.column(1)[i:j], _IS_WORD)
        data, offsets = text_bytes(parts)
        keys, texts, starts, lengths, runs, run = [], [], [], [], [], 0
        for w in hashed_words(parts, _IS_WORD):
            text = of[w.first + np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))]
            stops = np.cumsum(_STOP[w.data])
            keys.append(w.hashes ^ lang[text])
            texts.append(i + text)
            starts.append(w.start + offsets[w.first])
            lengths.append(w.end - w.start)
            if len(stops):
                runs.append(run + stops[w.start] + text)
                run += int(stops[-1])
        if not sum(map(len, keys)):
            continue
        run = np.concatenate(runs)
        place = np.arange(len(run)) + np.cumsum(np.diff(run, prepend=run[0]) != 0)
        spread = []
        for found in (keys, texts, starts, lengths):
            values = np.concatenate(found)
            spread.append(np.zeros(int(place[-1]) + 1, values.dtype))
            spread[-1][place] = values
        yield _Places(*spread[:3], spread[2] + spread[3], data)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for places in _places(batch):
            at = np.flatnonzero(places.keys)
            words, first, n = np.unique(places.keys[at], return_index=True, return_counts=True)
            langs = batch.column(0).take(pa.array(places.text[at[first]]))
            yield pa.record_batch([langs, pa.array(words.view(np.int64)), pa.array(n)], names=["lang", "word", "n"])


def _passed(keys: np.ndarray, bits: list[Broadcast]) -> np.ndarray:
    """Whether the phrase of as many words as ``bits`` has lengths may be frequent, from each place on."""
    alive = keys != 0
    for width, known in enumerate(bits, 1):
        if width > 1:
            alive = alive[:-1] & alive[1:]
        alive = alive & has_bit(known.value, window_hashes(keys, width)) if len(alive) else alive
    return alive


def _phrase_counts(bits: list[Broadcast]):
    """The word keys of phrases of one word more than ``bits`` knows, with their number."""
    width = len(bits) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places in _places(batch):
                alive = _passed(places.keys, bits)
                at = np.flatnonzero(alive[:-1] & alive[1:])
                _, first, n = np.unique(hashes_at(places.keys, at, width), return_index=True, return_counts=True)
                words = [pa.array(places.keys[at[first] + k].view(np.int64)) for k in range(width)]
                yield pa.record_batch([*words, pa.array(n)], names=[*(f"w{k}" for k in range(width)), "n"])

    return run


def _hashes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).flatten().to_numpy().view(np.uint64)
            hashes = hashes_at(keys, np.arange(batch.num_rows) * width, width)
            yield pa.record_batch([pa.array(hashes.view(np.int64))], names=["h"])

    return run


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, word, n) for all words, and (words, n) for all phrases of up to four words that
    occur ``least`` times or more. Words are given by keys, which differ between languages."""
    total = F.sum("n").alias("n")
    known = materialize(docs.mapInArrow(_word_counts, "lang string, word long, n long").groupBy("lang", "word").agg(total), "word-counts")
    last = counts = known.filter(F.col("n") >= least).select(F.array("word").alias("words"), "n")
    bits: list[Broadcast] = []
    for width in range(2, LONGEST + 1):
        bits.append(broadcast_bits(last.select("words").mapInArrow(_hashes(width - 1), "h long"), F.col("h"), LOG2_BITS))
        words = [f"w{k}" for k in range(width)]
        found = docs.mapInArrow(_phrase_counts(bits), ", ".join(f"{w} long" for w in [*words, "n"])).groupBy(*words).agg(total)
        last = materialize(found.filter(F.col("n") >= least).select(F.array(*words).alias("words"), "n"), "phrase-counts")
        counts = counts.union(last)
    for sent in bits:
        sent.unpersist()
    return known, counts


def _counted(sent: Broadcast):
    """Occurrences of each phrase of the trie, of its first parts and of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie: Trie = sent.value
        counts = np.zeros(len(trie.base), np.int64)
        named: dict[int, tuple[str, np.ndarray, str]] = {}
        for batch in batches:
            for places in _places(batch):
                symbols = trie.symbols(places.keys)
                at = np.flatnonzero(symbols)
                states = symbols[at]
                for width in range(1, LONGEST + 1):
                    if width > 1:
                        inside = at + width - 1 < len(symbols)
                        at, states = at[inside], states[inside]
                        on, states = trie.advance(states, symbols[at + width - 1])
                        at = at[on]
                    found = np.bincount(states, minlength=len(counts))
                    new = np.flatnonzero(((found > 0) & (counts == 0))[states])
                    for k in new[np.unique(states[new], return_index=True)[1]].tolist():
                        i = int(at[k])
                        named[int(states[k])] = batch.column(0)[int(places.text[i])].as_py(), places.keys[i : i + width].view(np.int64), places.phrase(i, width)
                    counts += found
        if named:
            langs, words, phrases = zip(*named.values(), strict=True)
            columns = [pa.array(langs), pa.array(words, pa.list_(pa.int64())), pa.array(phrases), pa.array(counts[list(named)])]
            yield pa.record_batch(columns, names=["lang", "words", "phrase", "n"])

    return run


def count_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """(lang, words, phrase, n) for the phrases whose keys ``phrases`` (words) has, for their first
    parts and for their words."""
    tries = max(1, -(-phrases.count() // TRIE_PHRASES))
    columns = [F.coalesce(F.get("words", F.lit(k)), F.lit(0)).alias(f"w{k}") for k in range(LONGEST)]
    counts = None
    for k in range(tries):
        part = phrases.filter(F.pmod(F.xxhash64("words"), F.lit(tries)) == k).select(*columns).toArrow()
        sequences = np.stack([w.to_numpy().view(np.uint64) for w in part.columns], axis=1)
        sent = docs.sparkSession.sparkContext.broadcast(build_trie(sequences))
        found = docs.mapInArrow(_counted(sent), "lang string, words array<long>, phrase string, n long").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
        found = materialize(found, "trie-counts")
        sent.unpersist()
        counts = found if counts is None else counts.union(found)
    # A word or first part may stand in several tries, each time with its whole count.
    return materialize(counts.groupBy("lang", "words", "phrase").agg(F.max("n").alias("n")), "trie-counts") if tries > 1 else counts


_SCORE = "(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)"


def _rest() -> Column:
    return F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))


def _with_parts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the counts l and r of the two parts of ``words`` when cut after word k, and the score."""
    parts = phrases.withColumn("first", F.slice("words", F.lit(1), F.col("k"))).withColumn("rest", _rest())
    left, right = (counts.select(F.col("words").alias(part), F.col("n").alias(n)) for part, n in (("first", "l"), ("rest", "r")))
    return parts.join(left, "first").join(right, "rest").withColumn("score", F.expr(_SCORE))


def _best(phrases: DataFrame, rank: Column, order: list[Column | str], top: int) -> DataFrame:
    """Each language's rows of rank ``top`` or better, first ranked in parts."""
    part = F.pmod(F.xxhash64("words"), F.lit(RANK_PARTS))
    for window in (Window.partitionBy("lang", part), Window.partitionBy("lang")):
        phrases = phrases.withColumn("rank", rank.over(window.orderBy(*order))).filter(F.col("rank") <= top)
    return phrases


def find_collocations(docs: DataFrame, least: int = 30, contained: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    ``docs`` has text and lang (strings); other columns are ignored, a null text counts as empty
    and a null lang as ``und``. A-Z count as a-z. Words end at spaces and tabs, phrases also at
    ``.,;:!?`` and line ends. A phrase has 2 to 4 words and occurs a >= ``least`` times. Cut in two,
    its parts occur l and r times; its score is floor(2000000 a / (l + r)) at the cut where that is
    lowest, the first of equal ones. Phrases inside a longer one that occurs ``contained`` percent
    as often or more are left out. n is the number of all words of the language. Ranks go by score,
    then a, both descending, then by phrase. An empty table gives an empty result.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known, counts = frequent_phrases(docs, least)
    phrases = counts.filter("size(words) > 1").withColumnRenamed("n", "a")
    inner = phrases.filter("size(words) > 2").select(
        "a", F.explode(F.expr("flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))")).alias("words")
    )
    longer = inner.groupBy("words").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, "words", "left").filter(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * contained)
    )
    cuts = kept.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    scored = _with_parts(cuts, counts).groupBy("words", "a").agg(F.min(F.struct("score", "k")).alias("cut"))
    scored = scored.select("words", "a", "cut.*", F.element_at("words", 1).alias("word")).join(known.select("lang", "word"), "word")
    order: list[Column | str] = [F.desc("score"), F.desc("a")]
    # Keys say nothing of the order of phrases, so all that tie with the last one stay for now.
    chosen = materialize(_best(scored, F.rank(), order, top).select("words", "k"), "best-phrases")

    counts = count_phrases(docs, chosen.select(F.explode(F.array("words", _rest())).alias("words")).distinct())
    found = _with_parts(chosen.join(counts.withColumnRenamed("n", "a"), "words"), counts)
    totals = known.groupBy("lang").agg(F.sum("n").alias("n"))
    best = _best(found, F.row_number(), [*order, "phrase"], top).join(totals, "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
