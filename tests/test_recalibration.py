"""Isotonic regression of scores against pooling all of them at once, and by hand."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from foldwise.plans.study import recalibrated, recalibrate_scores
from tests.test_golden import EIGHT

SCHEMA = "run_id long, fold int, label int, score double"


def _fitted(pairs):
    """Distinct scores and the best non-decreasing rates, by the min-max formula."""
    counts = defaultdict(lambda: [0, 0])
    for label, score in pairs:
        counts[score][0] += label
        counts[score][1] += 1
    scores = sorted(counts)
    sums = [(0, 0)]
    for s in scores:
        sums.append((sums[-1][0] + counts[s][0], sums[-1][1] + counts[s][1]))

    def rate(a, b):
        return Fraction(sums[b][0] - sums[a][0], sums[b][1] - sums[a][1])

    n = len(scores)
    return scores, [float(max(min(rate(a, b) for b in range(k + 1, n + 1)) for a in range(k + 1))) for k in range(n)]


def _value(scores, rates, x):
    if x <= scores[0] or x >= scores[-1]:
        return rates[0] if x <= scores[0] else rates[-1]
    k = max(i for i, s in enumerate(scores) if s <= x)
    return rates[k] + (rates[k + 1] - rates[k]) * (x - scores[k]) / (scores[k + 1] - scores[k])


def test_eight_by_hand(spark):
    rows = [(7, 0, y, s) for y, s in EIGHT] + [(7, 1, 0, s) for s in (0.05, 0.35, 0.7, 0.85, 0.95)] + [(8, 0, 1, 0.4)]
    found = {(r.run_id, r.score): r.calibrated for r in recalibrated(spark.createDataFrame(rows, SCHEMA)).filter("fold = 1 or run_id = 8").collect()}
    assert found[8, 0.4] is None
    assert [found[7, s] for s in (0.05, 0.35, 0.7, 0.85, 0.95)] == pytest.approx([0, 0.3, 0.6, 0.8, 1])


def test_equals_pooling_all_at_once(spark):
    rng = random.Random(3)
    rows = []
    for run in range(4):
        for _ in range(250):
            score = round(rng.random() ** 3, rng.choice([1, 3, 9]))
            rows.append((run, rng.randrange(3), int(rng.random() < score**0.5), score))
    found = recalibrated(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(rows)
    fits = {(run, fold): _fitted([(y, s) for r, f, y, s in rows if r == run and f != fold]) for run in range(4) for fold in range(3)}
    for r in found:
        assert r.calibrated == pytest.approx(_value(*fits[r.run_id, r.fold], r.score), abs=1e-9)


def test_higher_scores_never_get_less(spark, small_dir):
    by_fold = defaultdict(list)
    for r in recalibrate_scores(spark, small_dir).collect():
        if r.calibrated is not None:
            by_fold[r.run_id, r.fold].append((r.score, r.calibrated))
    assert by_fold
    for pairs in by_fold.values():
        values = [c for _, c in sorted(pairs)]
        assert values == sorted(values) and 0 <= values[0] and values[-1] <= 1
