"""Phrases that belong together, against plain counting over made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from foldwise.llm import collocations
from foldwise.llm.collocations import find_collocations
from foldwise.llm.tries import build_trie

SCHEMA = "text string, lang string, score string"


def _expected(rows, least, contained, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, of in counts.items():
        phrases = {p for p, a in of.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + n] for p in phrases for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * of[p] >= contained * of[p[i : i + n]]}
        ranked = []
        for p in phrases - inside:
            score, k = min((2000000 * of[p] // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -of[p], " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        found += [(lang, r, p.decode(), -a, left, right, total[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def _made_up_texts(seed=1):
    rng = random.Random(seed)
    words = ["en", "de", "The", "the", "é", "日本", "to", "of", "a-b", "x" * 40, *"bcdefgh"]
    rows = [(None, "en", "x"), ("", "de", "x"), (" ,\t. ", None, "x"), ("one", None, "x")]
    for k in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\v"]) for _ in range(rng.randint(1, 60)))
        rows += [(text, rng.choice(["en", "de", None, "und"]), "x")] * (1 + (k % 50 == 0))
    rows.append((" ".join(rng.choices(words, k=150_000)), "long", "x"))  # more than one piece, without a stop
    return rows


@pytest.mark.parametrize("per_trie", [collocations.TRIE_PHRASES, 500])
def test_phrases_equal_plain_counting(spark, monkeypatch, per_trie):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", per_trie)
    rows = _made_up_texts()
    found = find_collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=5, top=40)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 5, 80, 40)


def test_texts_after_a_long_one_keep_their_language(spark):
    rows = [("one two, three " * 200_000, "long", "x")] + [("four five six", "en", "x")] * 6 + [("four five. seven", None, "x")] * 7
    found = find_collocations(spark.createDataFrame(rows, SCHEMA).coalesce(1), least=5)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 5, 80, 2000)


def test_texts_are_walked_once_and_only_for_the_best_phrases(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 500)
    monkeypatch.setattr(collocations, "build_trie", lambda rows: sizes.append(len(rows)) or build_trie(rows))
    rows = _made_up_texts()
    found = find_collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=5, top=10)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 5, 80, 10)
    assert len(sizes) == 1 and sizes[0] < 200


def test_no_texts_and_no_phrases(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert find_collocations(spark.createDataFrame([("one two", "en", "x")], SCHEMA)).count() == 0


def test_trie_holds_its_sequences_only():
    rng = np.random.default_rng(2)
    keys = rng.integers(1, 2**64, 3000, dtype=np.uint64)
    rows = np.zeros((20_000, 4), np.uint64)
    for row, n in zip(rows, rng.integers(2, 5, len(rows))):
        row[:n] = keys[np.minimum(rng.geometric(0.002, n), len(keys)) - 1]
    trie, known = build_trie(rows), {tuple(r[:n]) for r in rows.tolist() for n in range(1, 5) if r[n - 1]}

    def holds(row):
        symbols, states = trie.symbols(np.array(row, np.uint64)), None
        for symbol in symbols:
            states = np.array([symbol]) if states is None else trie.advance(states, np.array([symbol]))[1]
            if not len(states) or not symbol:
                return False
        return True

    assert all(holds(r) for r in list(known)[:3000])
    others = [tuple(keys[rng.integers(0, 600, 3)].tolist()) for _ in range(3000)]
    assert [holds(r) for r in others] == [r in known for r in others]
