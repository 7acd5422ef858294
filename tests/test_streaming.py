"""Streams end with the batch result, survive a restart from their checkpoint and never double rows."""

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from ledgerline.plans.prices import merged_prices
from ledgerline.sources.landed import Landed
from ledgerline.streaming import jobs


def _split(src: str, dest: str, column: str, parts: int) -> list[str]:
    """Write a landed table as several files ordered by ``column``; returns their paths."""
    table = pq.read_table(src).sort_by(column)
    size = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="ledgerline-stream-")


def test_price_stream_restart_matches_batch_merge(spark, sf001, work):
    staging, landing = os.path.join(work, "staging"), os.path.join(work, "landing")
    paths = _split(os.path.join(sf001, "price_feed.parquet"), staging, "fetched_at", 4)
    os.makedirs(landing)
    landed = Landed(spark, sf001)
    target, ckpt = os.path.join(work, "history"), os.path.join(work, "ckpt")
    # First run sees two files, the second run (from the same checkpoint) the rest.
    for batch in (paths[:2], paths[2:]):
        for p in batch:
            os.link(p, os.path.join(landing, os.path.basename(p)))
        jobs.price_upsert_stream(spark, landing, landed.fetch_log, target, ckpt, files_per_batch=1).awaitTermination()
    history = jobs.price_history(spark, target)
    assert history.versions() == [1, 2, 3, 4]
    got = history.read().select(*jobs.PRICE_HISTORY_COLUMNS)
    want = merged_prices(landed)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_review_stream_adds_each_response_once(spark, sf001, work):
    staging, landing = os.path.join(work, "staging"), os.path.join(work, "landing")
    paths = _split(os.path.join(sf001, "review_responses.parquet"), staging, "requested_at", 2)
    # The first file is delivered again later: its responses must not be added twice.
    import shutil
    os.makedirs(landing)
    target, rejected, ckpt = (os.path.join(work, n) for n in ("records", "rejected", "ckpt"))
    for name, src in (("a.parquet", paths[0]), ("b.parquet", paths[1]), ("c.parquet", paths[0])):
        shutil.copy(src, os.path.join(landing, name))
        jobs.review_records_stream(spark, landing, target, rejected, ckpt, files_per_batch=1).awaitTermination()
    got = jobs.read_batches(spark, target)
    from ledgerline.sources.responses import decode_reviews
    want = decode_reviews(Landed(spark, sf001).review_responses, keep=("response_id",)) \
        .select(*jobs.REVIEW_RECORD_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_review_stream_sets_bad_responses_aside(spark, work):
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # Made-up responses: one good, one error body, one truncated.
    rows = [(1, "AAA", 1, json.dumps({"result": {"reviews": [{"author_info": "a", "rating": "1", "pros": "p",
                                                              "cons": "c"}]}})),
            (2, "AAA", 2, json.dumps({"error": "no credits", "code": 402})),
            (3, "AAA", 3, '{"result": {"reviews": [')]
    df = spark.createDataFrame([(r[0], r[1], r[2], None, 200, r[3]) for r in rows],
                               "response_id long, ticker string, page_no int, requested_at timestamp, "
                               "status_code int, body string")
    df.coalesce(1).write.parquet(os.path.join(landing, "batch1"))
    target, rejected, ckpt = (os.path.join(work, n) for n in ("records", "rejected", "ckpt"))
    jobs.review_records_stream(spark, os.path.join(landing, "batch1"), target, rejected, ckpt).awaitTermination()
    assert [r.response_id for r in jobs.read_batches(spark, target).collect()] == [1]
    assert sorted((r.response_id, r.reason) for r in jobs.read_batches(spark, rejected).collect()) == \
        [(2, "no_result"), (3, "malformed")]
    df.coalesce(1).write.mode("append").parquet(os.path.join(landing, "batch1"))
    jobs.review_records_stream(spark, os.path.join(landing, "batch1"), target, rejected, ckpt).awaitTermination()
    assert jobs.read_batches(spark, target).count() == 1 and jobs.read_batches(spark, rejected).count() == 2


def test_fetch_status_counts_stream_equals_batch(spark, sf001, work):
    staging = os.path.join(work, "staging")
    _split(os.path.join(sf001, "fetch_log.parquet"), staging, "started_at", 3)
    target, ckpt = os.path.join(work, "counts"), os.path.join(work, "ckpt")
    jobs.fetch_status_stream(spark, staging, target, ckpt, files_per_batch=1).awaitTermination()
    got = jobs.VersionedTable(spark, target).read()
    want = jobs.fetch_status_counts(Landed(spark, sf001).fetch_log)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
