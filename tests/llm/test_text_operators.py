"""Language, benchmark passages, tokens, secrets, mixing and URL rules on small made-up rows."""

import os
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from foldwise.llm import decontaminate
from foldwise.llm.decontaminate import edit_distance_within, find_benchmark_passages
from foldwise.llm.language import UNKNOWN, identify_languages, keep_known_languages, predict_language, train_language_model
from foldwise.llm.mixing import mix_sources, mixed_documents
from foldwise.llm.secrets import PATTERNS, labelled_runs, scan_secrets, train_models
from foldwise.llm.token_count import SPACE, PieceCounter, count_tokens, read_vocabulary
from foldwise.llm.token_shards import Shard, compress, expand, read_token_index, rule_lengths, write_token_shards
from foldwise.llm.url_filter import DAMPING, Rule, filter_urls, spread_rank

ODD = [None, "", " ", "\n\n", "a  b \n c  ", "日本語 テスト\té 🎉🎉 x", "▁ ▁a", "12 34 !!", "x" * 5000]


def test_language_on_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(k, t, "en" if k % 2 else None) for k, t in enumerate(ODD)], "doc_id long, text string, lang string")
    model = train_language_model(docs)
    found = {r.doc_id: r.lang_pred for r in predict_language(docs, model).collect()}
    lettered = {k: bool(t and re.search(r"[^\W\d_]", t)) for k, t in enumerate(ODD)}
    assert {k: v != UNKNOWN for k, v in found.items()} == lettered
    assert keep_known_languages(docs, model).count() == sum(lettered.values())
    assert {r.lang_pred for r in predict_language(docs, ([], np.zeros((1 << 16, 0), np.float32))).collect()} == {UNKNOWN}


def test_benchmark_passages_with_edits(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(500)]
    items = [" ".join(rng.choices(words, k=rng.choice((5, 20, 40)))) for _ in range(30)]
    docs = []
    for item in items:
        changed = item.upper().split()
        for _ in range(len(changed) // 12):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        docs.append(" ".join([*rng.choices(words, k=50), *changed, *rng.choices(words, k=50)]))
    clean = [" ".join(rng.choices(words, k=300)) for _ in range(30)]
    rows = list(enumerate([*docs, *clean, None, ""]))
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert all(k == item for k, item in found)
    assert len(found) >= 0.95 * len(items)


def test_every_passage_with_the_most_edits_allowed(spark):
    rng = random.Random(6)
    words = [f"w{k}" for k in range(5000)]
    items = [rng.choices(words, k=n) for n in range(1, 41) for _ in range(10)]
    docs = []
    for item in items:
        changed = list(item)
        for at in sorted(rng.sample(range(len(item)), len(item) // 5), reverse=True):
            changed[at : at + rng.choice((0, 1, 1, 1))] = rng.choices(words, k=rng.choice((1, 1, 1, 0)))
        docs.append(" ".join([*rng.choices(words, k=30), *changed, *rng.choices(words, k=30)]))
    docs, benchmark = (spark.createDataFrame(list(enumerate(x)), f"{name} long, text string") for name, x in (("doc_id", docs), ("item_id", map(" ".join, items))))
    found = {r.doc_id for r in find_benchmark_passages(docs, benchmark).collect() if r.doc_id == r.item_id}
    assert len(items) - len(found) == 0


def test_a_passage_whose_first_words_are_missing_at_the_start(spark):
    item = [f"w{k}" for k in range(20)]
    docs = spark.createDataFrame([(1, " ".join([*item[2:], "and", "more"]))], "doc_id long, text string")
    found = find_benchmark_passages(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.edits, r.end_word) for r in found] == [(1, 7, 2, 18)]


def test_one_block_of_a_large_benchmark_is_sent_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 4)
    sent, send = [], SparkContext.broadcast

    def broadcast(self, value):
        assert not any(os.path.exists(x) for x in sent)
        made = send(self, value)
        sent.append(made._path)
        return made

    monkeypatch.setattr(SparkContext, "broadcast", broadcast)
    items = spark.createDataFrame([(k, f"a{k} b{k} c{k} d{k}") for k in range(3)], "item_id long, text string")
    docs = spark.createDataFrame([(9, "x a0 b0 c0 d0 y a2 b2 c2 d2")], "doc_id long, text string")
    assert {r.item_id for r in find_benchmark_passages(docs, items).collect()} == {0, 2}
    assert len(sent) >= 3


def test_edit_distance_within():
    item, text = np.array([1, 2, 3, 4], np.uint64), np.array([9, 1, 3, 4, 9], np.uint64)
    assert edit_distance_within(item, text) == (1, 4)


def test_piece_counts_equal_the_library(spark):
    from tokenizers import Tokenizer, models

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = read_vocabulary(path)
    least = min(score for _, score in vocabulary)
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *((f"<0x{b:02X}>", least) for b in range(256)), *vocabulary], 0, True))
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(" \n\tabthe▁é日🎉", k=60)) for _ in range(200)]
    found = {r.doc_id: r.n_tokens for r in count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()}
    assert found == {k: len(library.encode((SPACE + t.replace(" ", SPACE)) if t else "", add_special_tokens=False).ids) for k, t in enumerate(texts)}


def test_equal_scores_prefer_the_earlier_start():
    assert PieceCounter([("a", -1.0), ("b", -1.0), ("ab", -2.0), (SPACE, -1.0)]).count_column(pa.array(["ab"])).tolist() == [2]


def test_token_shards_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "the same words again and again " * 400, "<|endoftext|> It's", "x<|endoftext|>y.", "a.b IT'S we'll. a.'s b'.s 3's 1a2 á.b ….x J\u030c. a\u226eb a.\u0301b"]
    docs = spark.createDataFrame([(10 * k or None, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, start long")
    write_token_shards(docs, path, str(tmp_path / "ids"), end_id=2)
    tokenizer, start = Tokenizer.from_file(path), 0
    index = read_token_index(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    shards = [Shard(r.asDict()) for r in spark.read.parquet(str(tmp_path / "ids")).orderBy("part", "seq").collect()]
    stored = {int(i): s.tokens(k) for s in shards for k, i in enumerate(s.doc_ids)}
    for r, text in zip(index, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, stored[r.doc_id or 0].tolist()) == (start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert [r.doc_id for r in index] == [None, *range(10, 10 * len(texts), 10)]


def test_grammar_gives_any_range_back():
    rng = np.random.default_rng(2)
    ids = np.tile(rng.integers(0, 30, 50), 60).astype(np.uint32)
    starts = np.array([0, 0, 700, 3000])
    body, places, rules, rounds = compress(ids, starts, 100)
    assert len(body) < len(ids) / 4
    assert (expand(body, rules, np.array(rounds), 100) == ids).all()
    row = {"doc_ids": np.arange(3), "doc_starts": places, "rules": rules, "rounds": np.array(rounds), "lengths": rule_lengths(rules, rounds, 100)}
    shard = Shard({k: v.astype("<i8").tobytes() for k, v in row.items()} | {"first_rule": 100, "n_tokens": len(ids), "width": 4, "body": body.astype("<u4").tobytes()})
    assert shard.tokens(0).tolist() == []
    for lo, hi in ((0, 5), (13, 14), (100, 400), (690, 900)):
        assert shard.tokens(1, lo, hi).tolist() == ids[:700][lo:hi].tolist()


def test_secrets_by_pattern_and_by_model(spark):
    # These credentials are made up for the test.
    key = "q7RkZ2xVbN9tLw4sXyPd8Hf3"
    text = f'🎉 Password = "abcdef-123456" token=short AKIAABCDEFGHIJKLMN {"0123456789abcdef" * 2} {key} anordinarylongidentifier'
    rng = random.Random(4)
    chars = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    samples = [("".join(rng.choices(chars, k=40)), True) for _ in range(300)] + [("".join(rng.choices(("an", "ordinary", "long", "identifier", "name"), k=5)), False) for _ in range(300)]
    model = train_models(spark.createDataFrame(samples, "run string, random boolean"))
    found = {r.doc_id: r for r in scan_secrets(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string"), model).collect()}
    assert [(s["start"], s["end"], list(PATTERNS)[s["rank"]]) for s in found[1].base] == [
        (text.index("Password"), text.index('" token'), "assign"), (text.index("AKIA"), text.index("AKIA") + 18, "access"), (text.index("0123"), text.index("0123") + 32, "hex"),
    ]
    assert [s["found"] for s in found[1].added] == [key]
    assert (found[2].n_assign, found[2].base, found[3].added) == (0, [], [])


def test_random_keys_are_found_after_training_on_documents(spark, mid_dir):
    # These credentials are made up for the test.
    rng = random.Random(12)
    base62 = string.digits + string.ascii_letters
    keys = ["".join(rng.choices(chars, k=32)) for chars in ("0123456789abcdef", base62, f"{base62}+/") for _ in range(100)]
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    model = train_models(labelled_runs(docs))
    rows = scan_secrets(spark.createDataFrame([(k, f"see {key} there") for k, key in enumerate(keys)], "doc_id long, text string"), model).collect()
    found = {s["found"] for r in rows for s in (*r.base, *r.added)}
    assert len(set(keys) - found) <= 0.02 * len(keys)


def test_assigned_values_are_not_ordinary_runs(spark):
    # The password is made up for the test.
    docs = spark.createDataFrame([("password=q7RkZ2xVbN9tLw4sXyPd8Hf3 anordinarylongidentifier",)], "text string")
    assert [r.run for r in labelled_runs(docs).filter("not random").collect()] == ["anordinarylongidentifier"]


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    rows = [(k, " w" * rng.randint(0, 9), rng.choice("aaaaaabcd") if k % 50 else None, 1) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix_sources(docs).toPandas()
    assert len(found) == len(rows)
    assert (found.taken <= 2 * found["size"]).all()
    per = found.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(per.target.sum() - 1.5 * per["size"].sum()) < 1
    assert (per.target <= 2 * per["size"]).all()
    assert (abs(per.target - per.taken) <= 9).all()
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == found.copies.sum()
    assert mix_sources(docs.limit(0)).count() == 0


def test_url_rules_and_links(spark):
    rules = [Rule("com", "/", True), Rule("bad.com", "/x/", False), Rule("evil.org", "/", False)]
    link = '<a href="https://{}/p">x</a>'.format
    rows = [
        (1, "http://A.com/q?x", link("friend.net")), (2, "https://www.bad.com/x/1#t", ""), (3, "http://evil.org/", ""), (4, "http://farm.net/a", link("evil.org") * 9),
        (5, "http://friend.net", link("evil.org") + link("a.com") * 9), (6, None, None), (7, "no url", ""), (8, "http://notbad.com/x/", ""),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert found == {
        1: ("a.com", "/q", "com/", "allow"), 2: ("www.bad.com", "/x/1", "bad.com/x/", "block"), 3: ("evil.org", "/", "evil.org/", "block"), 4: ("farm.net", "/a", None, "block"),
        5: ("friend.net", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("notbad.com", "/x/", "com/", "allow"),
    }


def test_rank_settles_in_a_loop_of_links(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 4), ("c", "a", 2)], "source string, target string, links long")
    found = {r.host: r["rank"] for r in spread_rank(spark.createDataFrame([("a", 1.0)], "host string, seed double"), edges).collect()}
    whole = 1 / (1 - DAMPING**3)
    assert found == pytest.approx({"a": whole, "b": whole * DAMPING, "c": whole * DAMPING**2}, abs=5e-4)


@pytest.mark.parametrize("empty", [True, False])
def test_operators_take_tables_without_rows_or_matches(spark, empty):
    docs = spark.createDataFrame([] if empty else [(1, "a b")], "doc_id long, text string")
    assert find_benchmark_passages(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert scan_secrets(docs, [0.0] * 128 * 128).count() == docs.count()
