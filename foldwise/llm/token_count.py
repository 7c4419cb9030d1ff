"""Token counts under a unigram tokenizer, without building the tokens.

The best segmentation of a text is found by dynamic programming over its characters that carries
only the best score and its number of pieces. An Aho-Corasick automaton lists the vocabulary
pieces that end at each character.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.words import EXACT, Remembered, mix, pieces, span_hashes, text_bytes

#: Stands for a space in the vocabulary.
SPACE = "▁"
#: How far below the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0

_FIRST = np.uint64(0x8CB92BA72F3D8DD7)


class PieceCounter:
    """Counts the pieces of the best segmentation under (piece, score) pairs.

    A text starts with one extra space mark, and every space is such a mark. A character outside
    the vocabulary counts one piece for each of its UTF-8 bytes. Of equal scores, the one whose
    last piece starts first wins. No piece may have a space mark after another character, so texts
    are cut before the marks, and around each tab or line end that no longer piece contains. Each
    distinct cut is worked out once.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"a piece runs over a cut: {piece!r}")
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        joined = {c for piece, _ in vocabulary if len(piece) > 1 for c in piece}
        self.alone = np.array([chr(b) in "\t\n\v\f\r" and chr(b) not in joined for b in range(256)])
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.known = Remembered()

    def count(self, text: str) -> int:
        """Pieces of ``text`` as it stands, with space marks for spaces."""
        size = len(text)
        best, count = [0.0] + [-math.inf] * size, [0] * (size + 1)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, (length, score) in self.automaton.iter(text) if len(self.automaton) else ():
            matches[last + 1].append((length, score))
        for end in range(1, size + 1):
            single = False
            top, pieces_ = -math.inf, 0
            for length, score in sorted(matches[end], reverse=True):  # the earliest start first
                single |= length == 1
                if best[end - length] + score > top:
                    top, pieces_ = best[end - length] + score, count[end - length] + 1
            if not single and best[end - 1] + self.unknown > top:
                top, pieces_ = best[end - 1] + self.unknown, count[end - 1] + len(text[end - 1].encode())
            best[end], count[end] = top, pieces_
        return count[size]

    def count_column(self, column: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(column)
        counts = np.zeros(len(column), np.int64)
        for i, j in pieces(offsets):
            raw, origin = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            before = np.concatenate([np.zeros(1, np.uint8), raw[:-1]])
            # A space after 0x81 may follow a space mark that the text itself holds.
            cut = self.alone[raw] | self.alone[before] | ((raw == 32) & (before != 32) & (before != 0x81))
            filled = np.unique(origin[:-1][np.diff(origin) > 0])
            cut[filled] = True
            start = np.flatnonzero(cut)
            end = np.append(start[1:], len(raw))
            first = np.isin(start, filled, assume_unique=True)
            hashes = span_hashes(raw, start, end, EXACT)
            hashes[first] = mix(hashes[first] ^ _FIRST)

            def work(at: np.ndarray, raw=raw, start=start, end=end, first=first) -> np.ndarray:
                texts = (SPACE * bool(first[k]) + raw[start[k] : end[k]].tobytes().decode().replace(" ", SPACE) for k in at)
                return np.fromiter(map(self.count, texts), np.int64, len(at))

            total = np.concatenate([[0], np.cumsum(self.known.look_up(hashes, work))])
            at = np.searchsorted(start, origin)
            counts[i:j] = total[at[1:]] - total[at[:-1]]
        return counts


_counters: dict[str, PieceCounter] = {}


def _counter(model_file: str) -> PieceCounter:
    """The worker's own counter. Tasks call this function instead of reading the dict, since a task
    would get the dict as a copy and begin without the texts known so far."""
    if model_file not in _counters:
        _counters[model_file] = PieceCounter(read_vocabulary(model_file))
    return _counters[model_file]


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Ordinary pieces and their scores from a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [
        (model.id_to_piece(k), model.get_score(k))
        for k in range(model.get_piece_size())
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))
    ]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens) of every row of ``docs`` (doc_id, text); null text has no token.

    ``model_file`` must be readable under the same path on every worker. Its pieces and scores are
    taken as a unigram vocabulary; ``PieceCounter`` has the exact rules.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(counter.count_column(batch.column(1)))], names=["doc_id", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long")
