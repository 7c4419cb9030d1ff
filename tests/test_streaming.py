"""Streams stopped midway and restarted from their checkpoint end with exactly the batch result."""

import os
import tempfile

import pyarrow.parquet as pq

from foldwise.operators import classification as cl
from foldwise.operators import prepare as pr
from foldwise.plans import streams
from foldwise.sources import study as st
from foldwise.sources import trips as src
from foldwise.streaming import study as sst
from foldwise.streaming import trips as stt
from tests.oracle import compare


def split_into(src_path: str, folder: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files; returns their paths (not yet visible to the stream)."""
    table = pq.read_table(src_path)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet.pending")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def release(paths):
    for p in paths:
        os.rename(p, p[: -len(".pending")])


def test_prediction_confusion_survives_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-preds-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    files = split_into(os.path.join(small_dir, "oof_predictions.parquet"), inbox, 4)
    # Re-deliver the first part later, as a feed does.
    dup = os.path.join(inbox, "part-900.parquet.pending")
    pq.write_table(pq.read_table(files[0]), dup)
    release(files[:2])
    snaps, ckpt = os.path.join(work, "snaps"), os.path.join(work, "ckpt")
    sst.run_prediction_confusion(spark, inbox, "*.parquet", snaps, ckpt, files_per_batch=1)
    release(files[2:] + [dup])
    got = sst.run_prediction_confusion(spark, inbox, "*.parquet", snaps, ckpt, files_per_batch=1)
    want = cl.confusion_counts(st.predictions(spark, small_dir), ["run_id", "fold"])
    a, b = compare([tuple(r) for r in got.collect()], [tuple(r) for r in want.select("run_id", "fold", "tp", "fp", "fn", "tn").collect()])
    assert not a and not b


def test_clean_trips_stream_survives_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-trips-")
    new_dir, old_dir = os.path.join(work, "current"), os.path.join(work, "older")
    os.makedirs(new_dir)
    os.makedirs(old_dir)
    current = split_into(os.path.join(small_dir, "trip_records.parquet"), new_dir, 3)
    older = split_into(os.path.join(small_dir, "trip_records_v1.parquet"), old_dir, 2)
    release(current[:1] + older[:1])
    sources = {"trip_records": (new_dir, "*.parquet"), "trip_records_v1": (old_dir, "*.parquet")}
    out, ckpt = os.path.join(work, "clean"), os.path.join(work, "ckpt")
    first = stt.run_clean_trips(spark, sources, out, ckpt, files_per_batch=1).count()
    release(current[1:] + older[1:])
    got = stt.run_clean_trips(spark, sources, out, ckpt, files_per_batch=1)
    want = pr.stratify(pr.quality_filter(src.ingest_trips(spark, src.layout_paths(small_dir))))
    assert 0 < first < want.count()
    a, b = compare([tuple(r) for r in got.collect()], [tuple(r) for r in want.select(*got.columns).collect()])
    assert not a and not b


def test_metric_summary_stream_counts_repeats_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-metrics-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    files = split_into(os.path.join(small_dir, "cv_fold_metrics.parquet"), inbox, 2)
    dup = os.path.join(inbox, "part-901.parquet.pending")
    pq.write_table(pq.read_table(files[1]), dup)
    release(files + [dup])
    got = sst.run_fold_metric_summary(spark, inbox, "*.parquet", os.path.join(work, "s"), os.path.join(work, "c"), files_per_batch=1)
    from foldwise.operators import summaries as su

    want = su.metric_summary(su.to_long(st.fold_metrics(spark, small_dir), ["run_id", "fold"], st.TEST_METRICS), ["run_id", "metric"])
    a, b = compare([tuple(r) for r in got.collect()], [tuple(r) for r in want.select(*got.columns).collect()])
    assert not a and not b


def test_stratum_counts_survive_restart(spark, small_dir):
    from foldwise.operators import sampling as sa

    work = tempfile.mkdtemp(prefix="stream-strata-")
    new_dir, old_dir = os.path.join(work, "current"), os.path.join(work, "older")
    os.makedirs(new_dir)
    os.makedirs(old_dir)
    current = split_into(os.path.join(small_dir, "trip_records.parquet"), new_dir, 3)
    older = split_into(os.path.join(small_dir, "trip_records_v1.parquet"), old_dir, 2)
    release(current[:1])
    release(older[:1])
    sources = {"trip_records": (new_dir, "*.parquet"), "trip_records_v1": (old_dir, "*.parquet")}
    snaps, ckpt = os.path.join(work, "snaps"), os.path.join(work, "ckpt")
    stt.run_stratum_counts(spark, sources, snaps, ckpt, files_per_batch=1)
    release(current[1:] + older[1:])
    got = stt.run_stratum_counts(spark, sources, snaps, ckpt, files_per_batch=1)
    clean = pr.stratify(pr.quality_filter(src.ingest_trips(spark, src.layout_paths(small_dir))))
    want = sa.with_shares(sa.stratum_sizes(clean, ["stratum"]), "n_pop", "share")
    a, b = compare([tuple(r) for r in got.collect()], [tuple(r) for r in want.select("stratum", "n_pop", "share").collect()])
    assert not a and not b


def test_registered_streams_read_folders_and_resume(spark, small_dir, tmp_path):
    for name in ("oof_predictions", "trip_records", "trip_records_v1"):
        folder = tmp_path / "tables" / f"{name}.parquet"
        folder.mkdir(parents=True)
        release(split_into(os.path.join(small_dir, f"{name}.parquet"), str(folder), 2))
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for job, keys in ((streams.stream_prediction_confusion, ["run_id", "fold"]), (streams.stream_stratum_counts, ["stratum"])):
        whole = sorted(map(tuple, job(spark, small_dir).select(*keys, "*").collect()), key=str)
        for _ in range(2):  # the second call finds everything done
            assert sorted(map(tuple, job(spark, tables, f"{out}/{job.__name__}").select(*keys, "*").collect()), key=str) == whole
