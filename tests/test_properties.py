"""Properties: the distributed two-pass operators equal plain windows and NumPy."""

from collections import Counter

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from foldwise.operators.quantiles import exact_quantiles
from foldwise.operators.ranking import running_totals, two_pass_rank, unit_interval_bucket

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.integers(-50, 50), st.integers(0, 10**6)), min_size=1, max_size=60
)


@SETTINGS
@given(rows=rows_strategy, bits=st.integers(0, 5))
def test_two_pass_rank_equals_window(spark, rows, bits):
    df = spark.createDataFrame(rows, "g int, k int, id long").repartition(3)
    bucket = F.floor(F.col("k") / (2 ** bits)).cast("long")
    got = Counter((r.g, r.k, r.id, r.rank) for r in two_pass_rank(df, ["g"], ["k", "id"], bucket).collect())
    w = Window.partitionBy("g").orderBy("k", "id")
    want = Counter((r.g, r.k, r.id, r.rank) for r in df.withColumn("rank", F.row_number().over(w)).collect())
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 100), st.integers(0, 5), st.integers(0, 5)), min_size=1, max_size=60))
def test_running_totals_equal_window(spark, rows):
    df = spark.createDataFrame(rows, "g int, s int, a int, b int").groupBy("g", (F.col("s") / 100.0).alias("score")).agg(
        F.sum("a").alias("a"), F.sum("b").alias("b")
    )
    got = running_totals(df, ["g"], "score", {"ca": "a", "cb": "b"}, unit_interval_bucket("score", 16), descending=True)
    w = Window.partitionBy("g").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("ca", F.sum("a").over(w)).withColumn("cb", F.sum("b").over(w))
    assert {tuple(r) for r in got.select("g", "score", "ca", "cb").collect()} == {tuple(r) for r in want.select("g", "score", "ca", "cb").collect()}


@SETTINGS
@given(values=st.lists(st.one_of(st.floats(-1e6, 1e6, allow_nan=False), st.sampled_from([0.0, 1.5, -2.25])), min_size=1, max_size=80))
def test_exact_quantiles_equal_numpy(spark, values):
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    df = spark.createDataFrame([(1, v) for v in values] + [(1, None)], "g int, v double")
    got = {r.q: r.value for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    want = np.quantile(np.array(values), probs, method="linear")
    for q, w in zip(probs, want):
        assert abs(got[q] - w) <= 1e-9 * max(1.0, abs(w))
