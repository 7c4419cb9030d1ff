"""Sampling laws: exact quotas, reproducible Bernoulli draws that ignore partitioning."""

import math

from pyspark.sql import functions as F

from foldwise.operators import sampling as sa
from foldwise.plans import trips


def test_each_stratum_yields_its_quota(spark, small_dir):
    clean = trips.clean_trips(spark, small_dir)
    plan = trips.sampling_plan(clean, n=300, floor=10)
    sample = sa.systematic_sample(clean, plan, ["stratum"], trips.SAMPLE_ORDER)
    got = {r.stratum: r.n for r in sa.stratum_sizes(sample, ["stratum"], "n").collect()}
    want = {r.stratum: r.quota for r in plan.collect()}
    assert got == want


def test_hashed_start_draws_quota_too(spark, small_dir):
    clean = trips.clean_trips(spark, small_dir)
    sample = trips.stratified_sample(clean, n=300, floor=10, start_seed=7)
    plan = trips.sampling_plan(clean, n=300, floor=10)
    assert sample.count() == plan.agg(F.sum("quota")).first()[0]


def test_bernoulli_ignores_partitioning_and_stays_in_bounds(spark, small_dir):
    clean = trips.clean_trips(spark, small_dir)
    a = sorted(tuple(r) for r in sa.bernoulli_sample(clean, 0.3, 11, ["trip_id"]).select("trip_id").collect())
    b = sorted(tuple(r) for r in sa.bernoulli_sample(clean.repartition(7), 0.3, 11, ["trip_id"]).select("trip_id").collect())
    assert a == b
    n = clean.count()
    assert abs(len(a) - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7)
    assert sa.bernoulli_sample(clean, 1.0, 11, ["trip_id"]).count() == n


def test_finer_buckets_draw_the_same_sample(spark, small_dir):
    clean = trips.clean_trips(spark, small_dir)
    hourly = trips.pickup_counts(clean)
    fine = trips.pickup_counts(clean, max_rows_per_bucket=2)
    assert hourly.seconds == 3600 and fine.seconds < 3600
    a = sorted(r.trip_id for r in trips.stratified_sample(clean, n=300, floor=10, counts=hourly).select("trip_id").collect())
    b = sorted(r.trip_id for r in trips.stratified_sample(clean, n=300, floor=10, counts=fine).select("trip_id").collect())
    assert a == b


def test_approx_tip_quantile_within_rank_error(spark, mid_dir):
    got = trips.approx_tip_quantile(spark, mid_dir).first().value
    tips = [r.tip_amount for r in trips.clean_trips(spark, mid_dir).select("tip_amount").collect() if r.tip_amount is not None]
    n = len(tips)
    assert got in set(tips)
    assert sum(1 for t in tips if t < got) <= (0.99 + 0.001) * n
    assert sum(1 for t in tips if t <= got) >= (0.99 - 0.001) * n


def test_bernoulli_shuffles_few_rows_besides_repeated_ones(spark):
    df = spark.range(20_000).select(F.col("id").alias("trip_id"), F.lit("x").alias("v")).union(spark.range(50).select("id", F.lit("x")))
    keys = df.groupBy("trip_id").count().filter("count > 1").select("trip_id")
    found = {r.trip_id for r in sa.may_match(df, keys, ["trip_id"]).collect()}
    assert set(range(50)) <= found and len(found) < 60
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sa.bernoulli_sample(df, 0.2, 5, ["trip_id"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan


def test_bernoulli_with_a_hot_repeated_key(spark):
    # Made-up rows: one key repeated 5,000 times next to 6,000 unique keys.
    rows = [(0, "hot")] * 5000 + [(i, "cold") for i in range(1, 6001)]
    df = spark.createDataFrame(rows, "trip_id long, kind string")
    a = sa.bernoulli_sample(df, 0.25, 5, ["trip_id"], chunk_rows=200)
    b = sa.bernoulli_sample(df.repartition(5), 0.25, 5, ["trip_id"], chunk_rows=200)
    got = sorted(tuple(r) for r in a.collect())
    assert got == sorted(tuple(r) for r in b.collect())
    hot = sum(1 for r in got if r[1] == "hot")
    copies = spark.range(1, 5001).select(F.lit(0).cast("long").alias("trip_id"), "id")
    assert hot == copies.filter(sa.uniform_from_hash([F.col("trip_id"), F.col("id")], 5) < 0.25).count()
    assert abs(len(got) - 0.25 * 11000) <= 4 * math.sqrt(11000 * 0.25 * 0.75)
    assert set(got) <= set(rows)


def test_busy_second_is_split_and_ranks_stay_exact(spark):
    import datetime as dt

    from pyspark.sql import Window

    # Made-up trips: 60 in one stratum share one pickup second, 20 more spread over a minute.
    t0 = dt.datetime(2024, 6, 1, 8, 0, 0)
    rows = [(i, "s", t0) for i in range(1, 61)] + [(100 + i, "s", t0 + dt.timedelta(seconds=i)) for i in range(1, 21)]
    df = spark.createDataFrame(rows, "trip_id long, stratum string, tpep_pickup_datetime timestamp_ntz")
    counts = trips.pickup_counts(df, max_rows_per_bucket=8)
    assert counts.seconds == 1 and counts.edges is not None
    got = trips.two_pass_rank(counts.attach(df), ["stratum"], trips.SAMPLE_ORDER, F.col(trips.PICKUP_BUCKET), counts=counts.table)
    w = Window.partitionBy("stratum").orderBy("tpep_pickup_datetime", "trip_id")
    want = {r.trip_id: r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert {r.trip_id: r.rank for r in got.collect()} == want
    assert counts.table.agg(F.max("__n")).first()[0] <= 16


def test_fold_feature_balance_matches_brute_force(spark, small_dir):
    rows = trips.folded_layer(spark, small_dir).collect()
    got = {(r.fold, r.feature): r for r in trips.fold_feature_balance(spark, small_dir).collect()}
    for feature in trips.FOLD_BALANCE_FEATURES:
        values = [(r.fold, getattr(r, feature)) for r in rows if getattr(r, feature) is not None]
        overall = sum(v for _, v in values) / len(values)
        for fold in {f for f, _ in values}:
            vs = [v for f, v in values if f == fold]
            g = got[(fold, feature)]
            assert g.n == len(vs)
            assert math.isclose(g.fold_mean, sum(vs) / len(vs), rel_tol=1e-9)
            assert math.isclose(g.overall_mean, overall, rel_tol=1e-9)


def test_large_sample_fallback_draws_the_same_rows(spark, small_dir, monkeypatch):
    clean = trips.clean_trips(spark, small_dir)
    counts = trips.pickup_counts(clean)
    plan = trips.sampling_plan(clean, n=300, floor=10, counts=counts)
    fetched = sorted(tuple(r) for r in trips.draw(clean, plan, counts).collect())
    monkeypatch.setattr(trips, "MAX_BROADCAST_PICKS", 10)
    ranked_whole = sorted(tuple(r) for r in trips.draw(clean, plan, counts).collect())
    assert fetched == ranked_whole and len(fetched) == plan.agg(F.sum("quota")).first()[0]


def test_fetch_rows_collapses_hot_copies(spark):
    # Made-up rows: key 1 repeated 5,000 times, keys 2 and 3 once.
    rows = [(1, "a")] * 5000 + [(2, "b"), (3, "c")]
    df = spark.createDataFrame(rows, "trip_id long, v string").repartition(4)
    picks = spark.createDataFrame([(1, 2), (3, 1)], "trip_id long, times long")
    got = sorted(tuple(r) for r in sa.fetch_rows(df, picks, ["trip_id"], "times").collect())
    assert got == [(1, "a"), (1, "a"), (3, "c")]
