"""Histories that grow by what is new: fetched rows, listed companies, published rankings, saved models."""

import datetime as dt

from ledgerline.operators.incremental import CHANGED, EXISTED, FetchedHistory, apply_new_fetches
from ledgerline.plans import panel
from ledgerline.plans.listings import ATTRIBUTES, attribute_history, snapshot_changes
from ledgerline.plans.prices import merge_price_fetches
from ledgerline.plans.replay import monthly_runs
from ledgerline.session import scratch_path
from ledgerline.sources.responses import valid_json
from pyspark.sql import functions as F

import pytest

UTC = dt.timezone.utc


def _day(n):
    return dt.datetime(2024, 1, n, tzinfo=UTC)


def test_only_new_fetches_are_applied(spark):
    # Made-up fetches: the second changes A, repeats B and adds C; the third failed.
    log = [(1, "ok", _day(1)), (2, "ok", _day(2)), (3, "error", _day(3))]
    rows = [("A", 1.0, 1, _day(1)), ("B", None, 1, _day(1)), ("A", 2.0, 2, _day(2)), ("B", None, 2, _day(2)),
            ("C", 3.0, 2, _day(2)), ("D", 4.0, 3, _day(3))]
    feed = spark.createDataFrame(rows, "k string, v double, fetch_id long, fetched_at timestamp")
    fetches = spark.createDataFrame(log, "fetch_id long, status string, started_at timestamp")
    read = []

    def of(feed_rows, ok):
        read.append(sorted(r[0] for r in ok.select("fetch_id").collect()))
        return feed_rows.join(ok, "fetch_id", "left_semi")

    history = FetchedHistory(feed, of, ["k"], [F.desc("fetched_at"), F.desc("fetch_id")], feed.columns, ["v"])
    path = scratch_path(spark, "history_test")

    def run(until=None):
        return {r["k"]: (r["v"], r[EXISTED], r[CHANGED]) for r in apply_new_fetches(spark, path, fetches, history, until).collect()}

    assert run(_day(2)) == {"A": (1.0, False, False), "B": (None, False, False)}
    assert run() == {"A": (2.0, True, True), "B": (None, True, False), "C": (3.0, False, False)}
    assert run() == {"A": (2.0, True, False), "B": (None, True, False), "C": (3.0, True, False)}
    assert read == [[1], [2]]


def test_a_second_merge_of_the_same_fetches_changes_nothing(spark, sf0001):
    path = scratch_path(spark, "prices_test")
    first = merge_price_fetches(spark, sf0001, path)
    again = merge_price_fetches(spark, sf0001, path)
    assert first.count() == again.count() and first.exceptAll(again).isEmpty()
    assert first.inputFiles() == again.inputFiles()


def _listing(spark, snapshots):
    """Made-up pages; each snapshot is a list of (symbol, name), or None for an error page."""
    pages = []
    for n, listed in enumerate(snapshots, 1):
        rows = "".join(f"<tr><td>{s}</td><td>{name}</td></tr>" for s, name in listed or [])
        table = f"<table><tr><th>Symbol</th><th>Security</th></tr>{rows}</table>"
        pages.append((100 - n, f"http://list/a?snapshot={n}", _day(n), "<h1>503</h1>" if listed is None else table))
    return spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, html string")


SNAPSHOTS = [[("A", "x"), ("B", "b")], [("A", "x"), ("A", "twice")], None, [("A", "y"), ("B", "b")], [("A", "x"), ("B", "b")]]


def test_company_history_by_hand(spark):
    rows = attribute_history(_listing(spark, SNAPSHOTS)).orderBy("symbol", "valid_from") \
        .selectExpr("page", "symbol", "security", "day(valid_from)", "day(valid_to)", "snapshots").collect()
    assert [tuple(r) for r in rows] == [
        ("http://list/a", "A", "x", 1, 4, 2), ("http://list/a", "A", "y", 4, 5, 1), ("http://list/a", "A", "x", 5, None, 1),
        ("http://list/a", "B", "b", 1, 2, 1), ("http://list/a", "B", "b", 4, None, 2)]
    changes = snapshot_changes(_listing(spark, SNAPSHOTS)).selectExpr("symbol", "change", "day(to_fetched_at)").collect()
    assert sorted(map(tuple, changes)) == [("B", "added", 4), ("B", "removed", 2)]


def test_a_later_snapshot_changes_only_open_rows(spark):
    key = ["page", "symbol", *ATTRIBUTES, "first_page_id", "valid_from", "valid_to", "snapshots"]
    settled = set()
    for n in range(1, len(SNAPSHOTS) + 1):
        rows = {tuple(r) for r in attribute_history(_listing(spark, SNAPSHOTS[:n])).select(*key).collect()}
        assert settled <= rows
        settled = {r for r in rows if r[-2] is not None}


def test_run_dates():
    assert monthly_runs(dt.date(2022, 11, 1), dt.date(2023, 1, 1)) == [
        dt.date(2022, 11, 1), dt.date(2022, 12, 1), dt.date(2023, 1, 1), dt.date(2023, 2, 1)]
    assert monthly_runs(dt.date(2022, 5, 1), dt.date(2022, 4, 30)) == [dt.date(2022, 5, 1)]
    assert monthly_runs(dt.date(2022, 5, 1), dt.date(2021, 4, 30)) == []


def test_portfolios_by_hand(spark):
    def bar(ticker, month, close):
        return ticker, dt.date(2024, month, 5), close
    # B and C tie on the score; D has no close in January and E no score before February.
    bars = [bar(t, m, c) for t, closes in {"A": (10.0, 11.0, 22.0), "B": (10.0, 12.0, 12.0), "C": (10.0, 5.0, 10.0)}.items()
            for m, c in enumerate(closes, 1)] + [bar("D", 2, 1.0), bar("E", 1, 1.0), bar("E", 2, 9.0)]
    scores = [("A", dt.date(2023, 12, 1), 3.0), ("B", dt.date(2024, 1, 31), 1.0), ("C", dt.date(2023, 1, 1), 1.0),
              ("A", dt.date(2024, 1, 1), None), ("E", dt.date(2024, 2, 1), 1.0), ("D", dt.date(2023, 1, 1), 1.0)]
    got = panel.portfolio_returns(spark.createDataFrame(bars, "ticker string, date date, close double"),
                                  spark.createDataFrame(scores, "ticker string, date date, total_score double"), k=2)
    rows = {(r["month"], r["portfolio"]): (r["companies"], r["mean_score"], round(r["mean_return"], 9), round(r["growth"], 9))
            for r in got.where("month = '2024-02'").collect()}
    assert rows == {("2024-02", 1): (2, 1.0, -0.15, 0.85), ("2024-02", 2): (1, 3.0, 0.1, 1.1)}


@pytest.mark.parametrize("body,valid", [
    ('{"a": 1}', True), ("[1]", True), ('{"a": 1}] junk', False), ('{"a": 1}} junk', False), ("{'a': 1}", False),
    ('{"a": NaN}', False), ("1, 2", False), ('1, "w": 2', False), ("", False)])
def test_only_exact_json_counts(spark, body, valid):
    assert spark.createDataFrame([(body,)], "body string").select(valid_json()).first()[0] is valid
