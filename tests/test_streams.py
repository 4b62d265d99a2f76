"""Streaming jobs: results equal the batch answers, replays count once."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlens import jobs
from churnlens.session import new_job_folder
from churnlens.sources.schemas import SCORE_REQUESTS
from churnlens.streaming.score_requests import first_deliveries, request_stream, start_with_state


def train_once(spark, data_dir):
    if jobs.model_registry(spark, data_dir).latest(jobs.DEFAULT_EXPERIMENT) is None:
        jobs.train_churn_model(spark, data_dir)


def rows_of(df) -> Counter:
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_streamed_mart_equals_batch_mart(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert rows_of(jobs.stream_feature_mart(spark, data_dir)) == rows_of(jobs.build_feature_mart(spark, data_dir))


def test_streams_over_several_files_and_batches(spark, sf_small):
    """Tables of part files, read one file at a time; more files arrive before a restart."""
    data_dir, root = new_job_folder(spark, "test-parts"), new_job_folder(spark, "test-stream-mart")
    copy = lambda name, rows, **how: rows.write.mode("append").parquet(f"{data_dir}/{name}.parquet", **how)
    for name in ("customers", "accounts", "disputes", "score_log"):
        copy(name, spark.read.parquet(f"{sf_small}/{name}.parquet"))
    early, late = {}, {}
    for name, time in (("txns", "txn_time"), ("sessions", "login_time"), ("score_requests", "received_at")):
        rows = spark.read.parquet(f"{sf_small}/{name}.parquet")
        cut = rows.agg(F.percentile_approx(F.col(time).cast("timestamp").cast("long"), 0.7)).first()[0]
        old = F.col(time).cast("timestamp").cast("long") <= cut
        early[name], late[name] = rows.where(old), rows.where(~old)
        copy(name, early[name].repartition(3))
    first = jobs.stream_feature_mart(spark, data_dir, root=root, max_files=1)
    assert rows_of(first) == rows_of(jobs.build_feature_mart(spark, data_dir))
    for name in late:
        copy(name, late[name].repartition(2))
    # Days that no batch brings rows for are not written again: late rows add to their day's totals.
    again = jobs.stream_feature_mart(spark, data_dir, root=root, max_files=1)
    assert rows_of(again) == rows_of(jobs.build_feature_mart(spark, data_dir)) == rows_of(jobs.build_feature_mart(spark, sf_small))
    train_once(spark, data_dir)
    answered = jobs.stream_score_requests(spark, data_dir, max_files=2)
    ids = spark.read.parquet(f"{sf_small}/score_requests.parquet").select("request_id").distinct()
    assert sorted(r.request_id for r in answered.collect()) == sorted(r.request_id for r in ids.collect())


def test_streamed_mart_resumes_without_double_counting(spark, sf_small):
    root = new_job_folder(spark, "test-stream-mart")
    first = jobs.stream_feature_mart(spark, sf_small, root=root).collect()
    again = jobs.stream_feature_mart(spark, sf_small, root=root).collect()  # restart on the same checkpoint
    assert Counter(map(tuple, again)) == Counter(map(tuple, first))


def test_request_stream_restart_answers_each_request_once(spark, sf_small):
    train_once(spark, sf_small)
    root = new_job_folder(spark, "test-stream-requests")
    first = jobs.stream_score_requests(spark, sf_small, root=root).collect()
    again = jobs.stream_score_requests(spark, sf_small, root=root).collect()
    assert len(again) == len(first) == len({r.request_id for r in first})
    writebacks = spark.read.parquet(f"{root}/scores/data/score_log/stream-batch-*")
    assert writebacks.select("created_at").distinct().count() == sum(
        1 for r in first if r.endpoint == "writeback" and r.status == "ok")


def test_repeats_are_recognised_across_batches_and_restarts(spark):
    """Made-up requests, delivered again in the same batch, in a later one and after a restart."""
    folder, out = new_job_folder(spark, "test-repeats"), new_job_folder(spark, "test-repeats")
    at = dt.datetime(2024, 5, 1, 12)
    seen = []

    def deliver(*numbers):
        rows = [(n, at, at, "batch", ["c_1", None, ""] if n % 2 else None, 0.5 if n % 3 else None) for n in numbers]
        spark.createDataFrame(rows, SCORE_REQUESTS).coalesce(1).write.mode("append").parquet(folder)

    def run():
        stream = first_deliveries(request_stream(spark, folder, max_files=1))
        start_with_state(stream, lambda batch, _: seen.extend(batch.collect()), out, availableNow=True).awaitTermination()

    deliver(1, 1, 2)
    deliver(2, 3)
    run()
    deliver(1, 3, 4)
    run()
    assert sorted(r.request_id for r in seen) == [1, 2, 3, 4]
    assert {r.request_id: (r.customer_ids, r.threshold, r.received_at) for r in seen} == {
        1: (["c_1", None, ""], 0.5, at), 2: (None, 0.5, at), 3: (["c_1", None, ""], None, at), 4: (None, 0.5, at)}
