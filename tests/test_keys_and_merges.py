"""Gap-free keys and latest-wins merges: checked against brute force on small, odd inputs."""

import datetime as dt
import random


from ledgerline.operators.keys import sequential_key
from ledgerline.operators.upsert import VersionedTable
from ledgerline.plans.prices import merge_prices
from ledgerline.session import scratch_path


def _rows():
    # Made-up rows for the test: a hot key holding most rows, repeated rows and nulls in the sort columns.
    rows = [("HOT", i % 50, float(i)) for i in range(300)]
    rows += [("A", 1, 1.0), ("A", 1, 1.0), ("B", None, 2.0), (None, 3, None), ("C", 2, float("nan"))]
    return rows


def test_sequential_key_is_gap_free_and_ordered(spark):
    df = spark.createDataFrame(_rows(), "k string, n int, v double")
    for parts in (1, 3, 8):
        got = sequential_key(df, "idx", ["k", "n"], partitions=parts).collect()
        keys = sorted(r["idx"] for r in got)
        assert keys == list(range(1, len(_rows()) + 1))
        ordered = [(r["k"], r["n"], r["v"]) for r in sorted(got, key=lambda r: r["idx"])]

        def sort_key(t):
            k, n, v = t
            return (k is not None, k or "", n is not None, n or 0, v is not None, v if v == v else float("inf"))
        expected = sorted(ordered, key=sort_key)
        assert [(a[0], a[1]) for a in ordered] == [(b[0], b[1]) for b in expected]


def _price(ticker, day, close, fetch_id, fetched_at, trade_date=None):
    return (ticker, trade_date or day.isoformat(), close, close, close, close, close, 100, fetch_id, fetched_at,
            day)


PRICE_SCHEMA = ("ticker string, trade_date string, open double, high double, low double, close double, "
                "adj_close double, volume bigint, fetch_id bigint, fetched_at timestamp, date date")


def test_merge_is_order_independent_and_idempotent(spark):
    d1, d2 = dt.date(2021, 1, 4), dt.date(2021, 1, 5)
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    fetches = {
        1: [_price("A", d1, 10.0, 1, t1), _price("A", d2, 11.0, 1, t1)],
        2: [_price("A", d1, 12.0, 2, t2), _price("A", d1, 99.0, 2, t2, "2021-01-04 00:00:00"),
            _price("A", d1, 12.0, 2, t2)],
        3: [_price("A", d2, 13.0, 3, t1)],       # same fetch time as fetch 1, larger id wins
    }
    all_rows = spark.createDataFrame([r for rows in fetches.values() for r in rows], PRICE_SCHEMA)
    once = {(r["ticker"], r["date"]): (r["close"], r["fetch_id"]) for r in merge_prices(all_rows).collect()}
    assert once == {("A", d1): (12.0, 2), ("A", d2): (13.0, 3)}
    for seed in range(3):
        order = list(fetches)
        random.Random(seed).shuffle(order)
        table = VersionedTable(spark, scratch_path(spark, "history_test"))
        for fid in order + [order[0]]:            # the last one is applied twice
            batch = spark.createDataFrame(fetches[fid], PRICE_SCHEMA)
            table.commit(merge_prices(batch, table.read()))
        final = {(r["ticker"], r["date"]): (r["close"], r["fetch_id"]) for r in table.read().collect()}
        assert final == once


def test_date_text_settles_ties_across_merges(spark):
    day, at = dt.date(2021, 1, 4), dt.datetime(2022, 1, 1)
    # One fetch delivers the day twice, and the smaller date text is not the plain one.
    rows = [_price("A", day, 1.0, 1, at, "2021-01-04 00:00:00"), _price("A", day, 2.0, 1, at, "2021-01-04T00:00:00")]
    first, second = (spark.createDataFrame([row], PRICE_SCHEMA) for row in rows)
    for one, other in ((first, second), (second, first)):
        assert [r.close for r in merge_prices(other, merge_prices(one)).collect()] == [1.0]


def test_versioned_table_ignores_uncommitted_versions(spark):
    table = VersionedTable(spark, scratch_path(spark, "versions_test"))
    assert table.read() is None
    table.commit(spark.range(3))
    spark.range(5).write.mode("overwrite").parquet(table.version_path(7) + "/partial")   # no _SUCCESS at v=7
    assert table.versions() == [1]
    assert table.read().count() == 3


def test_bucketed_key_matches_brute_force(spark):
    # A hot ticker spread over many months, repeated rows and several tickers.
    rows = [("HOT", f"2021-{1 + i % 12:02d}", i % 7, float(i % 5)) for i in range(400)]
    rows += [("A", "2021-01", 1, 1.0), ("A", "2021-01", 1, 1.0), ("B", "2020-12", 0, 2.0)]
    df = spark.createDataFrame(rows, "ticker string, month string, day int, v double")
    got = sequential_key(df, "idx", ["ticker", "month", "day"], buckets=["ticker", "month"]).collect()
    assert sorted(r["idx"] for r in got) == list(range(1, len(rows) + 1))
    by_key = sorted(got, key=lambda r: r["idx"])
    assert [(r["ticker"], r["month"], r["day"], r["v"]) for r in by_key] == sorted(rows)


def test_bucketed_history_rewrites_only_touched_buckets(spark):
    import os
    from pyspark.sql import functions as F
    from ledgerline.operators.upsert import BucketedHistory
    root = scratch_path(spark, "bucketed_test")
    history = BucketedHistory(spark, root, F.xxhash64("ticker", F.year("date")), buckets=16)
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 3, 1)
    first = [_price(t, dt.date(2021, 1, 4 + i), 10.0 + i, 1, t1) for t in ("A", "B", "C") for i in range(3)]
    second = [_price("A", dt.date(2021, 1, 4), 99.0, 2, t2)]

    def merge(new, old):
        return merge_prices(new, None if old is None else old.select(*[c for c in old.columns if c != "bucket"]))

    assert history.upsert(1, spark.createDataFrame(first, PRICE_SCHEMA), merge)
    assert history.upsert(2, spark.createDataFrame(second, PRICE_SCHEMA), merge)
    assert not history.upsert(2, spark.createDataFrame(second, PRICE_SCHEMA), merge)    # replayed batch
    second_path = history.versions_table.committed()[-1][2].replace("file:", "")
    written = [n for n in os.listdir(second_path) if n.startswith("bucket=")]
    assert len(written) == 1
    rows = {(r["ticker"], r["date"]): r["close"] for r in history.read().collect()}
    assert len(rows) == 9 and rows[("A", dt.date(2021, 1, 4))] == 99.0 and rows[("B", dt.date(2021, 1, 4))] == 10.0
