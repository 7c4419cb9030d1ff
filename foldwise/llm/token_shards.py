"""Token ids on disk: one grammar-compressed binary record for each shard of documents.

Each shard is compressed by Re-Pair: the most frequent pairs of neighbouring symbols become new
symbols, again and again, until too few pairs repeat. A shard is one row of a Parquet table:

``part``, ``seq``   its place: shards in this order hold the documents in ascending doc_id
``doc_ids``         int64, one for each document
``without_id``      how many documents have no id; they are the shard's first ones
``doc_starts``      int64, each document's first symbol in ``body``, then the number of symbols
``body``            the symbols, uint32 or uint16 as ``width`` says
``rules``           int64 pairs: rule k replaces symbol ``first_rule + k`` by two earlier ones
``rounds``          int64, rules that existed before each round, then their number
``lengths``         int64, token ids that each rule stands for
``n_tokens``        token ids in the shard

All arrays are little-endian. With ``lengths`` a reader can go to any token of any document and
expand only what it needs.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.words import EXACT, Remembered, hashed_words

#: Token ids gathered before a shard is written; one document may exceed this.
SHARD_TOKENS = 1 << 21
#: A pair becomes a rule if its count in the shard is at least this.
LEAST_PAIRS = 16
#: Rounds of replacement end when one would save less than this share of the symbols.
LEAST_GAIN = 0.03

_TABLE_BITS = 18
SHARD_SCHEMA = (
    "part long, seq long, width long, n_tokens long, first_rule long, without_id long, doc_ids binary, doc_starts binary, body binary, rules binary, rounds binary, lengths binary"
)


def _pair_place(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a * np.uint32(2654435761)) ^ (b * np.uint32(2246822519))) * np.uint32(3266489917) >> np.uint32(32 - _TABLE_BITS)


def compress(ids: np.ndarray, starts: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Replace frequent pairs by rules; a pair never spans two documents.

    ``starts`` has each document's first position and the end. Returns the symbols, the starts
    among them, the rules (pairs) and the number of rules before each round.
    """
    body, rules, rounds, used = ids.astype(np.uint32), [np.zeros((0, 2), np.int64)], [0], 0
    while len(body) > 1:
        left, right = body[:-1], body[1:]
        place = _pair_place(left, right)
        counts = np.bincount(place, minlength=1 << _TABLE_BITS)
        often = np.flatnonzero(counts >= LEAST_PAIRS)
        # One pair for each place of the table: the one seen last there.
        last = np.full(1 << _TABLE_BITS, -1)
        last[place] = np.arange(len(place))
        pairs = np.stack([left[last[often]], right[last[often]]], axis=1)
        rank = np.full(1 << _TABLE_BITS, len(often), np.int32)
        rank[often[np.argsort(-counts[often], kind="stable")]] = np.arange(len(often))
        pair_of = np.empty_like(pairs)
        pair_of[rank[often]] = pairs
        here = rank[place]
        inner = starts[1:-1]
        here[inner[(inner > 0) & (inner < len(body))] - 1] = len(often)
        at = np.flatnonzero(here < len(often))
        at = at[(pair_of[here[at], 0] == left[at]) & (pair_of[here[at], 1] == right[at])]
        wanted = np.full(len(body) + 1, len(often), np.int32)
        wanted[at + 1] = here[at]  # shifted by one, for the neighbour before the first
        # Of overlapping pairs the more frequent goes first, and of equal ones the left.
        at = at[(wanted[at + 1] < wanted[at]) & (wanted[at + 1] <= np.append(wanted[2:], len(often))[at])]
        uses = np.bincount(wanted[at + 1], minlength=len(often))
        worth = uses >= LEAST_PAIRS
        at = at[worth[wanted[at + 1]]]
        if len(at) < LEAST_GAIN * len(body):
            break
        number = np.cumsum(worth) - 1 + used + first_rule
        body[at] = number[wanted[at + 1]]
        keep = np.ones(len(body), bool)
        keep[at + 1] = False
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        body = body[keep]
        rules.append(pair_of[worth].astype(np.int64))
        used += int(worth.sum())
        rounds.append(used)
    return body, starts, np.concatenate(rules), rounds


def rule_lengths(rules: np.ndarray, rounds: list[int], first_rule: int) -> np.ndarray:
    lengths = np.ones(len(rules), np.int64)
    for lo, hi in zip(rounds[:-1], rounds[1:], strict=True):
        part = rules[lo:hi] - first_rule
        lengths[lo:hi] = np.where(part >= 0, lengths[np.maximum(part, 0)], 1).sum(axis=1)
    return lengths


def expand(body: np.ndarray, rules: np.ndarray, rounds: np.ndarray, first_rule: int) -> np.ndarray:
    """The token ids that the symbols stand for."""
    out = body.astype(np.uint32)
    for lo in rounds[-2::-1]:
        rule = out >= first_rule + lo
        at = np.cumsum(rule) + np.arange(len(out))  # where each symbol's last part goes
        wide = np.empty(len(out) + int(rule.sum()), np.uint32)
        wide[at] = out
        pair = rules[out[rule].astype(np.int64) - first_rule]
        wide[at[rule] - 1], wide[at[rule]] = pair[:, 0], pair[:, 1]
        out = wide
    return out


class Shard:
    """One row of the table, with access to any range of a document's tokens."""

    def __init__(self, row: dict):
        self.first_rule, self.n_tokens = row["first_rule"], row["n_tokens"]
        numbers = {k: np.frombuffer(row[k], "<i8") for k in ("doc_ids", "doc_starts", "rules", "rounds", "lengths")}
        self.doc_ids, self.doc_starts, self.rounds, self.lengths = (numbers[k] for k in ("doc_ids", "doc_starts", "rounds", "lengths"))
        self.rules = numbers["rules"].reshape(-1, 2)
        self.body = np.frombuffer(row["body"], f"<u{row['width']}")

    def _symbol_lengths(self, body: np.ndarray) -> np.ndarray:
        rule = body.astype(np.int64) - self.first_rule
        return np.where(rule >= 0, np.append(self.lengths, 1)[np.maximum(rule, -1)], 1)

    def all_tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Every token id, and each document's first one with the end."""
        upto = np.concatenate([[0], np.cumsum(self._symbol_lengths(self.body))])
        return expand(self.body, self.rules, self.rounds, self.first_rule), upto[self.doc_starts]

    def tokens(self, doc: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Tokens ``start:stop`` of the shard's document number ``doc``."""
        body = self.body[self.doc_starts[doc] : self.doc_starts[doc + 1]]
        upto = np.concatenate([[0], np.cumsum(self._symbol_lengths(body))])
        stop = int(upto[-1]) if stop is None else min(stop, int(upto[-1]))
        lo = max(int(np.searchsorted(upto, start, side="right")) - 1, 0)
        hi = int(np.searchsorted(upto, stop))
        return expand(body[lo:hi], self.rules, self.rounds, self.first_rule)[start - upto[lo] : max(stop, start) - upto[lo]]


class Encoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Each distinct run of characters without ASCII white space is encoded once and remembered, in
    bounded memory. Runs are also cut between ASCII letters and the marks and digits that the
    tokenizer always keeps apart from them, so that a word is known again with other marks.
    """

    #: Ids kept for remembered runs.
    MOST_KEPT = 1 << 24

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.side = self._sides()
        self.known = Remembered()
        self.kept, self.used = np.zeros(1 << 20, np.uint32), 0

    def _sides(self) -> np.ndarray:
        """1 for ASCII letters, 2 for ASCII marks and digits never joined with one, 0 for other bytes.

        A mark counts if the tokenizer splits it from every letter on either side and no added
        token has it, since those are found before any splitting.
        """
        side = np.zeros(256, np.uint8)
        split = self.tokenizer.pre_tokenizer
        if split is None:
            return side
        added = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        letters = string.ascii_letters
        for mark in string.punctuation + string.digits:
            cuts = ({a for _, (a, _) in split.pre_tokenize_str(f"{x}{mark}{x}")} for x in letters)
            if mark not in added and all({1, 2} <= at for at in cuts):
                side[ord(mark)] = 2
        side[[ord(x) for x in letters]] = 1
        return side

    def _keep(self, texts: list[str]) -> np.ndarray:
        """Encode; returns each one's place among the kept ids, times 2**24, plus its length."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        length = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((x for ids in found for x in ids), np.uint32, int(length.sum()))
        if self.used + len(flat) > len(self.kept):
            self.kept = np.concatenate([self.kept[: self.used], np.zeros(max(len(flat), self.used), np.uint32)])
        self.kept[self.used : self.used + len(flat)] = flat
        place = self.used + np.cumsum(length) - length
        self.used += len(flat)
        return place << 24 | length

    def encode(self, column: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first text, ids of some texts with ``end_id`` after each, ids of each text)."""
        for w in hashed_words(column, values=EXACT, side=self.side):
            if self.used > self.MOST_KEPT:
                self.known.clear()
                self.kept, self.used = np.zeros(1 << 20, np.uint32), 0
            found = self.known.look_up(w.hashes, lambda at, w=w: self._keep([w.data[w.start[k] : w.end[k]].tobytes().decode() for k in at]))
            place, length = found >> 24, found & 0xFFFFFF
            upto = np.concatenate([[0], np.cumsum(length)])
            ids = self.kept[np.repeat(place - upto[:-1], length) + np.arange(upto[-1])]
            ends = upto[w.bounds[1:]]
            yield w.first, np.insert(ids, ends, end_id), np.diff(upto[w.bounds]) + 1


_encoders: dict[str, Encoder] = {}


def _encoder(tokenizer_file: str) -> Encoder:
    """The worker's own encoder. Tasks call this function instead of reading the dict, since a task
    would get the dict as a copy and begin without the words known so far."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = Encoder(tokenizer_file)
    return _encoders[tokenizer_file]


def _write_shards(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        part, seq = TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def shard() -> pa.RecordBatch:
            doc_ids, ids, counts = zip(*held, strict=True)
            doc_ids, ids, counts = pa.chunked_array(doc_ids), np.concatenate(ids), np.concatenate(counts)
            first_rule = max(encoder.vocabulary, end_id + 1)
            body, starts, rules, rounds = compress(ids, np.concatenate([[0], np.cumsum(counts)]), first_rule)
            width = 2 if first_rule + len(rules) <= 1 << 16 else 4
            arrays = (doc_ids.fill_null(0).to_numpy(), starts, rules, np.array(rounds), rule_lengths(rules, rounds, first_rule))
            doc_ids_, starts_, rules_, rounds_, lengths_ = (x.astype("<i8").tobytes() for x in arrays)
            row = [part, seq, width, len(ids), first_rule, doc_ids.null_count, doc_ids_, starts_, body.astype(f"<u{width}").tobytes(), rules_, rounds_, lengths_]
            names = [x.split()[0] for x in SHARD_SCHEMA.split(", ")]
            return pa.record_batch([pa.array([x]) for x in row], names=names)

        for batch in batches:
            doc_ids = batch.column(0)
            for first, ids, counts in encoder.encode(batch.column(1), end_id):
                held.append((doc_ids[first : first + len(counts)], ids, counts))
                if sum(len(x[1]) for x in held) >= SHARD_TOKENS:
                    yield shard()
                    held, seq = [], seq + 1
        if held:
            yield shard()

    return run


def write_token_shards(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the shards to the new folder ``path``.

    Null text counts as empty, so it yields only ``end_id``. Rows go out in ascending doc_id; rows
    that share one keep all their tokens, in the order of their texts. Rows with a null doc_id come
    first. ``tokenizer_file`` must be readable under the same path on every worker.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_write_shards(tokenizer_file, end_id), SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = Shard(row)
            ids, starts = shard.all_tokens()
            raw, n = memoryview(ids.astype("<u4").tobytes()), len(shard.doc_ids)
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
            columns = [np.full(n, row["part"]), np.full(n, row["seq"]), pa.array(shard.doc_ids, mask=np.arange(n) < row["without_id"]), starts[:-1], np.diff(starts), np.array(crc, np.int64)]
            yield pa.record_batch([pa.array(x) for x in columns], names=["part", "seq", "doc_id", "inside", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode all shards: doc_id, start, n_tokens and ids_crc32 of every document.

    ``start`` counts the token ids of all documents before it, over all shards.
    """
    shards = spark.read.parquet(path)
    sizes = shards.select("part", "seq", "n_tokens")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    inner = F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("seq")), F.lit(0))
    places = sizes.select("part", "seq", inner.alias("seq_start")).join(parts, "part")
    found = shards.mapInArrow(_read_documents, "part long, seq long, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(places, ["part", "seq"]).select(
        "doc_id", (F.col("part_start") + F.col("seq_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )
