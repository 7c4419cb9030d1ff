"""Finding credentials in texts: by patterns, and by how random a run of characters looks.

Two Markov models give the probability of each character after the one before it: one of random
strings, one of ordinary identifiers. A run that the first explains better, by log-likelihood, is
a secret. Everything runs as Spark expressions; the models are one array of numbers.
"""

from __future__ import annotations

import math
import string
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of pattern in the order in which spans at one place are listed. A shorter run of the
#: last two fails as a whole, so their least lengths are part of the patterns.
PATTERNS = {"assign": _ASSIGN, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
LEAST_VALUE = 12
_BASE62 = string.digits + string.ascii_letters
#: The kind of spans that the models find, and the runs that they judge.
RANDOM = "random"
RUN = r"[A-Za-z0-9+/_=-]{16,}"

#: Characters of random keys: hexadecimal, base 62 and base 64. Keys of each that the models learn from.
ALPHABETS = ("0123456789abcdef", _BASE62, f"{_BASE62}+/")
KEYS = 2000
KEY_LENGTH = 40

_CODES = 128
#: Pairs that a character's own statistics must outweigh.
_PRIOR = 8.0
_SPAN = "struct<start:int,rank:int,end:int,found:string>"


def _spans(text: Column, pattern: str, rank: int) -> Column:
    """All leftmost matches with their places in code points.

    Splitting at the matches gives the lengths of what lies between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.lit(None).cast(f"array<{_SPAN}>")
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["match"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), pair["match"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).cast(f"array<{_SPAN}>").alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    placed = F.aggregate(pairs, start, add, lambda done: done["spans"])
    return F.coalesce(F.when(text.rlike(pattern), placed).otherwise(empty), F.array().cast(f"array<{_SPAN}>"))


def _pattern_spans(text: Column) -> dict[str, Column]:
    spans = {kind: _spans(text, pattern, k) for k, (kind, pattern) in enumerate(PATTERNS.items())}
    spans["assign"] = F.filter(spans["assign"], lambda s: F.char_length(F.regexp_extract(s["found"], _ASSIGN, 2)) >= LEAST_VALUE)
    return spans


def _steps(run: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    codes = F.transform(F.split(run, ""), lambda c: F.ascii(c))
    size = F.greatest(F.size(codes) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, 1, size), F.slice(codes, 2, size), lambda a, b: a * _CODES + b)


def random_runs(spark: SparkSession) -> DataFrame:
    """(run): as many keys of each alphabet, the same ones every time."""
    chars = F.element_at(F.array(*map(F.lit, ALPHABETS)), (F.col("id") % len(ALPHABETS) + 1).cast("int"))
    keys = F.transform(F.sequence(F.lit(1), F.lit(KEY_LENGTH)), lambda k: F.substr(chars, (F.pmod(F.xxhash64("id", k), F.char_length(chars)) + 1).cast("int"), F.lit(1)))
    return spark.range(KEYS * len(ALPHABETS)).select(F.array_join(keys, "").alias("run"))


def labelled_runs(docs: DataFrame) -> DataFrame:
    """(run, random): random keys, and the runs in ``docs`` (text) outside all that a pattern finds.

    What the patterns find is nearly all of one alphabet, so it does not stand for random keys.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    for pattern in PATTERNS.values():
        text = F.regexp_replace(text, pattern, " ")
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("run"))
    return runs.select("run", F.lit(False).alias("random")).union(random_runs(docs.sparkSession).select("run", F.lit(True)))


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, from ``samples`` (run, random).

    Every sample counts. The driver receives one count for each label and pair of ASCII characters.
    """
    steps = samples.filter(~F.col("run").rlike(r"[^\x00-\x7F]")).select("random", F.explode(_steps(F.col("run"))).alias("step"))
    counts = {(r["random"], r["step"]): r["n"] for r in steps.groupBy("random", "step").agg(F.count(F.lit(1)).alias("n")).collect()}
    before: Counter[tuple[bool, int]] = Counter()
    after: Counter[tuple[bool, int]] = Counter()
    for (random, step), n in counts.items():
        before[random, step // _CODES] += n
        after[random, step % _CODES] += n
    totals = {random: sum(n for (r, _), n in after.items() if r == random) for random in (True, False)}

    def log_share(random: bool, step: int) -> float:
        """Of the pairs that begin as this one, seen or not, the part that ends so; a character that
        seldom or never comes first is judged by how often the second one comes at all."""
        alone = (after[random, step % _CODES] + 0.5) / (totals[random] + 0.5 * _CODES)
        return math.log((counts.get((random, step), 0) + _PRIOR * alone) / (before[random, step // _CODES] + _PRIOR))

    return [log_share(True, step) - log_share(False, step) for step in range(_CODES * _CODES)]


def scan_secrets(docs: DataFrame, model: list[float], least_ratio: float = 0.5) -> DataFrame:
    """All secrets of every row of ``docs`` (doc_id, text); null text counts as empty.

    Returns doc_id, n_assign, n_access, n_hex, and two arrays of (start, rank, end, found) in code
    points, sorted: ``base`` by patterns and ``added`` by the models. ``rank`` is the kind's place
    in PATTERNS, or their number for ``random``. A run is added if its log-likelihood ratio exceeds
    ``least_ratio`` for each character and it overlaps no base span.
    """
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kinds = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(s.alias(k) for k, s in _pattern_spans(text).items()), _spans(text, RUN, len(PATTERNS)).alias("runs"))
    found = kinds.withColumn("base", F.array_sort(F.concat(*PATTERNS)))

    def random(run: Column) -> Column:
        score = F.aggregate(_steps(run["found"]), F.lit(0.0), lambda total, step: total + F.element_at(ratios, step + 1))
        apart = ~F.exists("base", lambda s: (s["start"] < run["end"]) & (run["start"] < s["end"]))
        return apart & (score > least_ratio * F.char_length(run["found"]))

    sizes = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *sizes, "base", F.filter("runs", random).alias("added"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, joined by commas."""
    names = F.array(*map(F.lit, [*PATTERNS, RANDOM]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")
