"""Language identification of whole texts that may mix languages.

A text is a mixture: each stretch of it comes from one language, drawn with the text's own
proportions. Expectation-maximisation finds the proportions from the likelihood of the stretch's
letter triples in each language. Of the language sets tried, the one with the best penalised
likelihood holds, so a language enters only if it explains enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.words import pieces, text_bytes

#: Letter triples are hashed to so many features; a model holds one number for each and language.
FEATURES = 1 << 16
#: Triples in one stretch, and rounds of expectation-maximisation for each language set.
STRETCH = 64
ROUNDS = 6
UNKNOWN = "und"

_FOLD = np.full(256, 32, dtype=np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _triples(raw: np.ndarray) -> np.ndarray:
    """Feature of the three bytes that begin at each position; digits and marks count as space."""
    b = np.concatenate([_FOLD[raw], np.full(2, 32, np.uint32)])
    return ((b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Triples by language over one partition: at most FEATURES numbers a language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(1).dictionary_encode()
        names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy()
        data, offsets = text_bytes(batch.column(0))
        for i, j in pieces(offsets):
            found = _triples(data[offsets[i] : offsets[j]])
            owner = np.repeat(codes[i:j], np.diff(offsets[i : j + 1]))
            for k in np.unique(codes[i:j]):
                counts.setdefault(names[k], np.zeros(FEATURES, np.int64))[:] += np.bincount(found[owner == k], minlength=FEATURES)
    for name, n in counts.items():
        at = np.flatnonzero(n)
        yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(n[at], pa.int64())], names=["lang", "feature", "n"])


def train_language_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of each triple in them, shape (FEATURES, languages).

    ``labelled`` has text and lang; all its rows with both count. The driver receives at most
    FEATURES numbers a language.
    """
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    counts = rows.mapInArrow(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(counts["lang"].to_pylist()))
    table = np.full((FEATURES, len(langs)), 0.5)
    place = {lang: k for k, lang in enumerate(langs)}
    np.add.at(table, (counts["feature"].to_numpy(), [place[x] for x in counts["lang"].to_pylist()]), counts["n"].to_numpy())
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def _shares(fit: np.ndarray, first: np.ndarray, owner: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages for each text, and the log-likelihood they reach.

    ``fit`` has the likelihood of each stretch by language, relative to its best one; ``first``
    is each text's first stretch and ``owner`` the text of each stretch.
    """
    share = allowed / allowed.sum(axis=1, keepdims=True)
    length = np.diff(np.append(first, len(fit)))[:, None]
    for _ in range(ROUNDS):
        part = fit * share[owner]
        part /= part.sum(axis=1, keepdims=True) + 1e-300
        share = np.add.reduceat(part, first, axis=0) / length
    reached = np.log((fit * share[owner]).sum(axis=1) + 1e-300)
    return share, np.add.reduceat(reached, first)


def mixture(likelihood: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Language proportions of each text from the log-likelihoods of its stretches.

    Begins with all languages and drops the least of each text in turn; the set with the best
    likelihood less half the logarithm of the number of stretches for each language holds.
    """
    texts, langs = len(first), likelihood.shape[1]
    length = np.diff(np.append(first, len(likelihood)))
    owner = np.repeat(np.arange(texts), length)
    fit = np.exp(np.maximum(likelihood - likelihood.max(axis=1, keepdims=True), -300.0))
    allowed = np.ones((texts, langs))
    best, best_score = np.zeros((texts, langs)), np.full(texts, -np.inf)
    for size in range(langs, 0, -1):
        share, reached = _shares(fit, first, owner, allowed)
        score = reached - size * (0.5 * np.log(length + 1.0) + 1.0)
        better = score > best_score
        best[better], best_score[better] = share[better], score[better]
        least = np.where(allowed > 0, share, np.inf).argmin(axis=1)
        allowed[np.arange(texts), least] = 0
    return best


def _predict(model: Broadcast):
    langs, table = model.value
    names = np.array([*langs, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(1)
            letters = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False).to_numpy(zero_copy_only=False)
            code, score = np.full(len(text), len(langs)), np.zeros(len(text))
            data, offsets = text_bytes(text)
            for i, j in pieces(offsets) if langs else ():
                at = np.flatnonzero(letters[i:j])
                if not len(at):
                    continue
                found = _triples(data[offsets[i] : offsets[j]])
                begin, end = offsets[i:j][at] - offsets[i], offsets[i + 1 : j + 1][at] - offsets[i]
                count = -(-(end - begin) // STRETCH)
                first = np.concatenate([[0], np.cumsum(count)[:-1]])
                cuts = np.repeat(begin - first * STRETCH, count) + np.arange(count.sum()) * STRETCH
                sums = np.add.reduceat(table[found], cuts, axis=0)
                share = mixture(sums / 3.0, first)  # each byte is in three triples
                code[i + at], score[i + at] = share.argmax(axis=1), share.max(axis=1)
            yield pa.record_batch([batch.column(0), pa.array(names[code], pa.string()), pa.array(np.clip(score, 0.0, 1.0))], names=["doc_id", "lang_pred", "score"])

    return run


def predict_language(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text).

    ``score`` is the share of the text in the predicted language. A text that is null or has no
    letter, and every text under a model without languages, is ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _predict(sent)(batches), "doc_id long, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text has a predicted language: null texts and texts
    without a letter go."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _predict(sent)([pa.record_batch([batch.column(place)] * 2, names=["doc_id", "text"])]):
                yield batch.filter(pc.not_equal(found.column(1), UNKNOWN))

    return docs.mapInArrow(run, docs.schema)


def held_out(folds: int = 3, fold: int = 1):
    """Whether a document's id puts it in the fold that training leaves out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents outside the held-out third, then predict every document.

    ``docs`` has doc_id, text and lang; other columns are ignored. Returns doc_id, held_out,
    lang_pred and score as ``predict_language`` gives them.
    """
    model = train_language_model(docs.filter(~held_out()))
    return predict_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
