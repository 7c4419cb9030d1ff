"""Exact and near duplicates and repeated passages against brute force on small made-up rows."""

import hashlib
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from foldwise.llm import ngram_join
from foldwise.llm.components import connected_components
from foldwise.llm.exact_dedup import deduplicate_exact
from foldwise.llm.ngram_join import ngram_jaccard_components
from foldwise.llm.repeated_passages import LEAST_WORDS, find_repeated_passages
from foldwise.storage import materialize

SCHEMA = "doc_id long, text string, node string"


def _made_up_texts(seed: int = 3) -> list[str | None]:
    """Random texts, copies with a few changed words, a shared passage, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    texts: list[str | None] = [None, "", " \t\n", "one two", "One  TWO", "one two three four five", "é 日本 🎉 a b c d"]
    for _ in range(6):
        base = rng.choices(words, k=rng.randint(60, 140))
        for changes in (0, 0, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(words, k=60)) + f" {passage} " + " ".join(rng.choices(words, k=50)) for _ in range(12)]
    texts.append(" ".join(rng.choices(words, k=30_000)))
    return texts


@pytest.fixture(scope="module")
def texts():
    return _made_up_texts()


def _shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_components_equal_brute_force(spark, texts):
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    sets = {k: _shingles(t) for k, t, _ in rows}
    group = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    found = ngram_jaccard_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}


def test_texts_without_copies_keep_no_shingles_however_many_are_repeated(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(100_000)]
    alone = [" ".join(rng.choices(words, k=450)) for _ in range(40)]
    copied = [" ".join(rng.choices(words, k=450)) for _ in range(10)]
    rows = [(k, t, "x") for k, t in enumerate(alone + copied + [t + " more" for t in copied])]
    layers = {}

    def kept(df, name):
        layers[name] = materialize(df, name)
        return layers[name]

    monkeypatch.setattr(ngram_join, "materialize", kept)
    # About 2,000 counted shingles are repeated, against 8,192 bits.
    for name in ("LOG2_BITS", "LOG2_BITS_MOST"):
        monkeypatch.setattr(ngram_join, name, 13, raising=False)
    found = {r.doc_id: r.component_id for r in ngram_jaccard_components(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {k: k if k < 50 else k - 10 for k in range(60)}
    keys = {r.doc_id: len(r["keys"]) for r in layers["shingle-keys"].collect()}
    assert sum(keys[k] for k in range(40)) == 0
    assert min(keys[k] for k in range(40, 60)) > 0


def test_shuffle_files_go_with_each_layer(spark, texts, monkeypatch):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, during = spark.conf.get(name), []
    monkeypatch.setattr(ngram_join, "materialize", lambda *args: during.append(spark.conf.get(name)) or materialize(*args))
    ngram_jaccard_components(spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA))
    assert set(during) == {"true"}
    assert spark.conf.get(name) == before


def test_components_of_an_empty_table(spark):
    assert ngram_jaccard_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_connected_components_of_a_path_and_a_loop(spark):
    links = [(k, k + 1) for k in range(1, 20)] + [(30, 31), (31, 32), (32, 30), (40, 40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 21), 1), **dict.fromkeys((30, 31, 32), 30)}


@pytest.mark.parametrize("digest", [None, lambda text: F.length(text).cast("string")])
def test_exact_groups_also_where_digests_collide(spark, texts, digest):
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    args = {} if digest is None else {"digest": digest}
    found = {r.doc_id: r for r in deduplicate_exact(spark.createDataFrame(rows, SCHEMA), **args).collect()}
    assert len(found) == len(rows)
    for k, text, _ in rows:
        same = [i for i, t, _ in rows if (t or "") == (text or "")]
        r = found[k]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), k == max(same))
        assert r.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def _repeated_words(texts: list[str | None]) -> set[tuple[int, int]]:
    """(document, word) for each word of a passage that another document holds, by brute force."""
    words = {k: (t or "").split() for k, t in enumerate(texts)}
    owners: dict[tuple, set[int]] = {}
    for k, w in words.items():
        for i in range(len(w) - LEAST_WORDS + 1):
            owners.setdefault(tuple(w[i : i + LEAST_WORDS]), set()).add(k)
    return {(k, i + j) for k, w in words.items() for i in range(len(w) - LEAST_WORDS + 1) if len(owners[tuple(w[i : i + LEAST_WORDS])]) > 1 for j in range(LEAST_WORDS)}


def _covered_words(spark, texts: list[str | None]) -> set[tuple[int, int]]:
    found = find_repeated_passages(spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA)).collect()
    return {(r.doc_id, i) for r in found for i in range(r.start_word, r.end_word)}


def test_repeated_passages_are_found_whole(spark, texts):
    assert _covered_words(spark, texts) == _repeated_words(texts)


def test_passages_that_end_in_a_common_line(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(400)]
    line = rng.choices(words, k=45)
    shared = [rng.choices(words, k=10) for _ in range(30)]
    texts = [" ".join([*rng.choices(words, k=40), *own, *line, *rng.choices(words, k=40)]) for own in shared for _ in range(2)]
    texts += [" ".join([*rng.choices(words, k=50), *line, *rng.choices(words, k=40)]) for _ in range(600)]
    texts.append(" ".join(" ".join([*line, *rng.choices(words, k=9)]) for _ in range(40)))
    covered, wanted = _covered_words(spark, texts), _repeated_words(texts)
    assert len(wanted) >= 60 * 55
    assert (len(covered - wanted), len(wanted - covered)) == (0, 0)


def test_overlapping_passages_of_different_documents(spark):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(4000)]
    texts = []
    for _ in range(40):
        whole = rng.choices(words, k=84)
        texts += [" ".join([*rng.choices(words, k=40), *part, *rng.choices(words, k=40)]) for part in (whole, whole[:50], whole[15:])]
    covered, wanted = _covered_words(spark, texts), _repeated_words(texts)
    assert len(wanted) >= 40 * (84 + 50 + 69)
    assert (len(covered - wanted), len(wanted - covered)) == (0, 0)


@pytest.mark.parametrize("n_words", [47, 48, 49, 50])
def test_many_copies_of_a_text_about_as_long_as_a_passage(spark, n_words):
    texts = [" ".join(f"w{k}" for k in range(n_words))] * 12
    assert _covered_words(spark, texts) == _repeated_words(texts)
