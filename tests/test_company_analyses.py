"""Analyses of companies on small made-up rows, each against a plain version of its rule."""

import datetime as dt
import math
import random

from ledgerline.plans.events import event_returns, score_changes
from ledgerline.plans.review_history import add_review_sources
from ledgerline.plans.risk import TRAITS, loss_risk, nearest_peers
from ledgerline.session import scratch_path

START = dt.date(2024, 1, 1)


def _plain_event_returns(rets, events, days, max_wait):
    by_date = {}
    for _, date, ret in rets:
        if ret is not None:
            by_date.setdefault(date, []).append(ret)
    found = {}
    for event, ticker, date in set(events):
        own = sorted((d, r - sum(by_date[d]) / len(by_date[d])) for t, d, r in rets if t == ticker and r is not None)
        zero = next((n for n, (d, _) in enumerate(own) if d >= date), None)
        if zero is None or zero < days or zero + days >= len(own) or (own[zero][0] - date).days > max_wait:
            continue
        for day in range(-days, days + 1):
            found.setdefault((event, day), []).append(own[zero + day][1])
    return {key: (len(values), sum(values) / len(values)) for key, values in found.items()}


def test_event_returns(spark):
    draw = random.Random(3)
    rets = [(t, START + dt.timedelta(n), None if draw.random() < 0.1 else draw.uniform(-0.1, 0.1))
            for t in "ABC" for n in range(60) if draw.random() < 0.5]
    events = [(draw.choice(["up", "down"]), draw.choice("ABCD"), START + dt.timedelta(draw.randrange(-5, 65))) for _ in range(60)]
    events += events[:5]
    want = _plain_event_returns(rets, events, 3, 1)
    got = event_returns(spark.createDataFrame(rets, "ticker string, date date, ret double"),
                        spark.createDataFrame(events, "event string, ticker string, date date"), 3, 1).orderBy("event", "day").collect()
    assert {(r["event"], r["day"]) for r in got} == set(want) and want
    total = {}
    for r in got:
        count, mean = want[r["event"], r["day"]]
        total[r["event"]] = total.get(r["event"], 0) + mean
        assert r["events"] == count and math.isclose(r["mean_abnormal"], mean, abs_tol=1e-12)
        assert math.isclose(r["cumulative"], total[r["event"]], abs_tol=1e-12)


def test_score_changes_skip_missing_and_equal_scores(spark):
    scores = [("A", START + dt.timedelta(n), s) for n, s in enumerate([1.0, None, 2.0, 2.0, 0.5])]
    rows = score_changes(spark.createDataFrame(scores, "ticker string, date date, total_score double")).collect()
    assert sorted((r["event"], r["date"].day) for r in rows) == [("esg_down", 5), ("esg_up", 3)]


def test_peers_do_not_depend_on_tiles(spark):
    draw = random.Random(5)
    rows = [(f"T{n}", *[float(draw.randrange(6)) for _ in TRAITS]) for n in range(12)]
    places = {r[0]: [sum(o[i] < r[i] for o in rows) for i in range(1, 6)] for r in rows}
    want = set()
    for ticker, own in places.items():
        near = sorted((sum((a - b) ** 2 for a, b in zip(own, other)), peer) for peer, other in places.items() if peer != ticker)
        want |= {(ticker, n, peer, distance) for n, (distance, peer) in enumerate(near[:3], 1)}
    traits = spark.createDataFrame(rows, ["ticker", *TRAITS])
    for tile in (4, 1000):
        assert {tuple(r) for r in nearest_peers(traits, 3, tile).collect()} == want
    assert nearest_peers(traits.limit(1)).count() == nearest_peers(traits.limit(0)).count() == 0


def test_losses_have_the_asked_chance(spark):
    # One return in five is -10%, so the number of falls in 20 days is binomial.
    rets = [("A", -0.1 if n % 5 == 0 else 0.0) for n in range(250)] + [("B", 0.0)] * 249 + [("A", None)] + [("C", 0.0)] * 250
    table = spark.createDataFrame(rets, "ticker string, ret double")
    rows = {r["ticker"]: r for r in loss_risk(table).collect()}
    assert set(rows) == {"A", "C"} and rows["A"]["returns"] == 250 and rows["C"][2:] == (0.0, 0.0)
    chance = [math.comb(20, n) * 0.2 ** n * 0.8 ** (20 - n) for n in range(21)]
    for loss, least, most in ((rows["A"]["loss_95"], 0.04, 0.06), (rows["A"]["loss_99"], 0.007, 0.013)):
        falls = round(math.log(1 - loss) / math.log(0.9))
        assert sum(chance[falls + 1:]) <= most and sum(chance[falls:]) >= least
    assert [r for r in loss_risk(table.orderBy("ret")).orderBy("ticker").collect()] == [rows["A"], rows["C"]]


def _sources(spark):
    """Made-up reviews: one seen by the service and on two pages, with other ratings and spaces."""
    def at(n):
        return dt.datetime(2024, 1, n)

    def page(author, rating, pros, cons):
        return (f'<div class="gdReview"><span class="authorInfo">{author}</span><span class="ratingNumber">{rating}</span>'
                f'<span data-test="pros">{pros}</span><span data-test="cons">{cons}</span></div>')
    body = '{"result": {"reviews": [{"author_info": "x", "rating": 4.0, "pros": "good\\n pay", "cons": "hours"}]}}'
    responses = spark.createDataFrame([(1, "A", 1, at(3), 200, body), (2, "A", 2, at(9), 200, "{")],
                                      "response_id long, ticker string, page_no int, requested_at timestamp, status_code int, body string")
    schema = "page_id long, ticker string, fetched_at timestamp, html string"
    pages = spark.createDataFrame([(1, "A", at(5), page("x", "n/a", "good pay", "")), (2, "A", at(1), page("y", "2", "", ""))], schema)
    crawls = spark.createDataFrame([(1, "A", at(4), page(" x ", "3", "good&nbsp; pay", "late hours"))], schema)
    return responses, pages, crawls


def test_review_history_does_not_depend_on_the_order_of_runs(spark):
    responses, pages, crawls = _sources(spark)
    none = pages.limit(0)
    at_once, in_steps = scratch_path(spark, "reviews_test"), scratch_path(spark, "reviews_test")
    whole = add_review_sources(spark, at_once, responses, {"page": pages, "recrawl": crawls})
    rows = {r["author_info"]: r for r in whole.selectExpr("*", "day(first_seen) first", "day(last_seen) last").collect()}
    x, y = rows["x"], rows["y"]
    assert (x["pros"], x["cons"], x["rating"], x["sightings"], x["first"], x["last"]) == ("good pay", "late hours", 3.0, 3, 3, 5)
    assert (x["from_service"], x["from_pages"], y["from_service"], y["rating"], y["cons"]) == (True, True, False, 2.0, "")
    add_review_sources(spark, in_steps, responses.limit(0), {"page": none, "recrawl": crawls})
    add_review_sources(spark, in_steps, responses.limit(0), {"page": pages, "recrawl": crawls})
    for _ in range(2):
        steps = add_review_sources(spark, in_steps, responses, {"page": pages, "recrawl": crawls})
        assert sorted(map(tuple, steps.collect())) == sorted(map(tuple, whole.collect()))
