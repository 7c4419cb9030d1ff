"""Fingerprints of made-up texts: equal texts, paragraphs put in and taken out, and likeness."""

import random

import pytest
from pyspark.sql import functions as F

from foldwise.llm.fingerprints import fingerprint, fingerprint_text, likeness, sum_of, with_paragraphs, without_paragraphs


def _lines(rng, n):
    return [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(8)) + "." for _ in range(n)]


def _rows(spark, rows, *columns):
    return spark.createDataFrame(rows, "a string, b string, c string").select(*columns).collect()


def test_order_does_not_matter_but_every_paragraph_does(spark):
    rng = random.Random(4)
    lines = _lines(rng, 30)
    rows = [("\n".join(lines), "\n".join(rng.sample(lines, 30)), "\n".join([*lines[:-1], lines[0]]))]
    rows += [("x", "x", "x\n"), ("", "", " "), (None, "", "\n"), ("é 日本 🎉", "é 日本 🎉", "é 日本 🎈"), ("a\na", "a\na", "a")]
    texts = [fingerprint_text(fingerprint(F.col(c))) for c in "abc"]
    for a, b, c in _rows(spark, rows, *texts):
        assert a == b != c


def test_paragraphs_put_in_and_taken_out(spark):
    rng = random.Random(5)
    old, new = _lines(rng, 40), _lines(rng, 7)
    rows = [("\n".join(old), "\n".join(new), "\n".join([*old[:9], *new, *old[9:]])), ("a, b", "", "\na, b"), ("x", "x", "x\nx")]
    a, b, c = (fingerprint(F.col(x)) for x in "abc")
    found = _rows(spark, rows, with_paragraphs(a, b) == c, without_paragraphs(c, b) == a, sum_of([a, b]) == c)
    assert all(all(r) for r in found)


@pytest.mark.parametrize("length", [40, 1000])
def test_likeness_is_near_the_share_in_common(spark, length):
    rng = random.Random(6)
    shares = [0, 0.25, 0.5, 0.75, 0.95]
    rows = []
    for share in shares * 8:
        kept = int(share * length)
        text = _lines(rng, length)
        rows.append(("\n".join(text), "\n".join(text[:kept] + _lines(rng, length - kept)), None))
    found = [r[0] for r in _rows(spark, rows, likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))))]
    errors = [abs(f - s) for f, s in zip(found, shares * 8)]
    assert max(errors) < 0.4 and sum(errors) / len(errors) < 0.09


def test_likeness_of_odd_texts(spark):
    rows = [("", None, None), ("...", "!", None), ("x", "x", None), ("x", "", None)]
    assert [r[0] for r in _rows(spark, rows, likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))))] == [1.0, 0.0, 1.0, 0.0]
