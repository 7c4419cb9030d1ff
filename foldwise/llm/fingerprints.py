"""Fingerprints of texts that add up: the fingerprint of some paragraphs is the sum of theirs.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the sum of these, each number
modulo 2**60. So the order of paragraphs does not matter, and a paragraph that is put in or taken out
changes the fingerprint by its own vector, without the rest of the text being read. All functions
are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Numbers of the vector that come from whole paragraphs. They tell whether texts are equal.
WHOLE = 4
#: Each further number holds four counters, one in every 15 bits. They tell how alike texts are.
COUNTER_BITS = 15
COUNTERS_EACH = 4
HASHES = 2
NUMBERS = 1 + WHOLE + HASHES * COUNTER_BITS

_MODULUS_BITS = (1 << COUNTER_BITS * COUNTERS_EACH) - 1
_ONE_EACH = sum(1 << COUNTER_BITS * k for k in range(COUNTERS_EACH))
#: Up to eight words in a row without a mark or line end between them; long words count in parts.
_SNIPPET = r"[^\s.,;:!?]{1,32}+(?:[ \t]++[^\s.,;:!?]{1,32}+){0,7}+"


def _sums(values: Column, numbers: list) -> Column:
    """Sums of what each function of ``numbers`` makes of a value, modulo 2**60, as an array."""
    names = [f"s{k}" for k in range(len(numbers))]
    zeros = F.struct(*(F.lit(0).cast("long").alias(n) for n in names))
    return F.aggregate(
        values, zeros,
        lambda total, value: F.struct(*((total[n] + of(value)).bitwiseAND(_MODULUS_BITS).alias(n) for n, of in zip(names, numbers, strict=True))),
        lambda total: F.array(*(total[n] for n in names)),
    )


def _hashes(values: Column, seed: int) -> Column:
    return F.transform(values, lambda value: F.xxhash64(F.lit(seed), value))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of ``NUMBERS`` longs; null counts as empty.

    Paragraphs end at line feeds. Texts of the same paragraphs, each as often, have equal
    fingerprints, and others differ but for a chance of about 2**-60.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    snippets = F.regexp_extract_all(text, F.lit(_SNIPPET), F.lit(0))
    whole = [lambda p, k=k: F.xxhash64(F.lit(k), p).bitwiseAND(_MODULUS_BITS) for k in range(WHOLE)]
    counters = [lambda h, k=k: F.shiftright(h, k).bitwiseAND(_ONE_EACH) for k in range(COUNTER_BITS)]
    return F.concat(
        F.array(F.size(snippets).cast("long")), _sums(F.split(text, "\n"), whole),
        *(_sums(_hashes(snippets, k), counters) for k in range(HASHES)),
    )


def with_paragraphs(of_text: Column, of_added: Column) -> Column:
    """The fingerprint after paragraphs with the fingerprint ``of_added`` were put in anywhere."""
    return F.zip_with(of_text, of_added, lambda a, b: (a + b).bitwiseAND(_MODULUS_BITS))


def without_paragraphs(of_text: Column, of_removed: Column) -> Column:
    """The fingerprint after paragraphs with the fingerprint ``of_removed`` were taken out."""
    return F.zip_with(of_text, of_removed, lambda a, b: (a - b).bitwiseAND(_MODULUS_BITS))


def fingerprint_text(of_text: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.lower(F.array_join(F.transform(of_text, lambda n: F.lpad(F.hex(n), 15, "0")), ""))


def _once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is worked out once, however often the function names it."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _leanings(of_text: Column) -> Column:
    """For each counter, snippets that raised it less those that did not."""
    wide = 1 << COUNTER_BITS
    numbers = F.slice(of_text, 2 + WHOLE, HASHES * COUNTER_BITS)
    counters = F.flatten(F.transform(numbers, lambda n: F.array(*(F.shiftright(n, COUNTER_BITS * k).bitwiseAND(wide - 1) for k in range(COUNTERS_EACH)))))
    return F.transform(counters, lambda c: F.pmod(2 * c - of_text[0] % (2 * wide) + wide, F.lit(2 * wide)) - wide)


def _square(leanings: Column) -> Column:
    return F.aggregate(leanings, F.lit(0).cast("double"), lambda total, x: total + x.cast("double") * x)


def likeness(one: Column, other: Column) -> Column:
    """How much of two texts is the same, from 0 to 1, by their fingerprints alone.

    It estimates twice the snippets in common over the snippets of both; a snippet is up to eight
    words in a row. The standard error is about 0.09. Equal fingerprints give 1.
    """

    def compared(pair: Column) -> Column:
        apart = _square(F.zip_with(pair["a"], pair["b"], lambda x, y: x - y))
        both = _square(pair["a"]) + _square(pair["b"])
        return F.when(pair["same"], 1.0).when(both == 0, 0.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / both))

    leanings = _once(F.struct(one.alias("a"), other.alias("b")), lambda p: F.struct(_leanings(p["a"]).alias("a"), _leanings(p["b"]).alias("b"), (p["a"] == p["b"]).alias("same")))
    return _once(leanings, compared)


def sum_of(fingerprints: list[Column]) -> Column:
    """The fingerprint of all paragraphs of several texts together."""
    return reduce(with_paragraphs, fingerprints)
