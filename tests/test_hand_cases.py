"""Small hand-worked cases for the dimension, the reports and the statement join."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import prices, reports
from ledgerline.plans.dimensions import company_dimension, month_dimension

# Made-up constituents for the test; two rows are incomplete or outside the sector.
CONSTITUENTS = [
    (0, "AAA", "Alder Bank", "reports", "Financials", "Banks", "Albany, New York", "2001-02-03", "1", "1901"),
    (1, "BBB", "Birch Tools", "reports", "Industrials", "Machinery", "Austin, Texas", "2005-01-04", "2", "1960"),
    (2, "CCC", "Cedar Trust", "reports", "Financials", "Banks", "Salem, Oregon", None, "3", "1950"),
    (3, "DDD", "Dogwood Re", "reports", "Financials", "Insurance", "Albany, New York", "Sep 18, 2017 (2015)", "4",
     "1999 (1888)"),
    (4, "NA", "Northern Anchor", "reports", "Financials ", "Banks", "Town, Region", "2010-01-01", "5", "1900"),
]
CONSTITUENT_SCHEMA = ("row_pos long, symbol string, security string, sec_filings string, gics_sector string, "
                      "gics_sub_industry string, headquarters_location string, date_first_added string, cik string, "
                      "founded string")


def _company(spark, keep_incomplete=False):
    return company_dimension(spark.createDataFrame(CONSTITUENTS, CONSTITUENT_SCHEMA), "Financials", keep_incomplete)


def test_company_numbering_then_drop(spark):
    rows = {r.ticker: r for r in _company(spark).collect()}
    assert {t: r.ticker_id for t, r in rows.items()} == {"AAA": 1, "DDD": 3}
    assert rows["DDD"].dateadded == dt.date(2017, 9, 18)
    kept = {r.ticker: r.ticker_id for r in _company(spark, keep_incomplete=True).collect()}
    assert kept == {"AAA": 1, "CCC": 2, "DDD": 3}


def test_month_calendar(spark):
    months = {r.month_year: r.month_year_id for r in month_dimension(spark).collect()}
    assert len(months) == 400
    assert (months["2012-01"], months["2021-12"], months["2045-04"]) == (1, 120, 400)


# Made-up daily bars for the test, with a repeated bar and a zero open.
PRICES = [("AAA", dt.date(2021, 12, 30), 10.0, 12.0, 8.0, 11.0), ("AAA", dt.date(2021, 12, 31), 11.0, 14.0, 10.0, 13.75),
          ("AAA", dt.date(2022, 1, 3), 14.0, 15.0, 13.0, 14.0), ("DDD", dt.date(2021, 12, 31), 20.0, 21.0, 1.0, 19.0),
          ("DDD", dt.date(2021, 12, 31), 20.0, 21.0, 1.0, 19.0), ("DDD", dt.date(2022, 1, 3), 0.0, 2.0, 0.0, 1.0)]


def _prices(spark):
    return spark.createDataFrame(PRICES, "ticker string, date date, opening double, high double, low double, "
                                         "closing double")


def test_price_ranking(spark):
    company = _company(spark)
    got = [(r.ticker, r.avg_stockprices) for r in reports.price_report(_prices(spark), company).collect()]
    assert got == [("DDD", 21.5), ("AAA", 17.5)]
    mid = [(r.ticker, r.avg_stockprices) for r in reports.price_report(_prices(spark), company, midpoint=True).collect()]
    assert mid == [("AAA", 11.0), ("DDD", 11.0)]


def test_daily_movers(spark):
    company = _company(spark)
    first = [(r.ticker, r.stockprice_change) for r in
             reports.movers_report(_prices(spark), company, "2022-01-03").collect()]
    assert first == [("AAA", 25.0), ("DDD", -5.0)]
    assert reports.movers_report(_prices(spark), company, "2022-01-04").count() == 0
    later = [(r.ticker, r.stockprice_change) for r in
             reports.movers_report(_prices(spark), company, "2022-01-06").collect()]
    assert later == [("AAA", 0.0), ("DDD", None)]


def test_esg_and_rating_and_headquarters(spark):
    company = _company(spark)
    esg = spark.createDataFrame(
        [("AAA", dt.date(2021, 1, 1), 100.0), ("AAA", dt.date(2021, 2, 1), 20.0), ("AAA", dt.date(2021, 12, 31), 30.0),
         ("DDD", dt.date(2021, 6, 1), 28.0), ("DDD", dt.date(2022, 1, 1), 50.0)],
        "ticker string, date date, total_score double")
    assert [(r.ticker, r.avg_esg_score) for r in reports.esg_report(esg, company).collect()] == \
        [("DDD", 28.0), ("AAA", 25.0)]
    assert [(r.ticker, r.avg_esg_score) for r in reports.esg_report(esg, company, include_start=True).collect()] == \
        [("AAA", 50.0), ("DDD", 28.0)]
    ratings = spark.createDataFrame([("AAA", 5.0), ("AAA", 4.0), ("DDD", 2.0), ("DDD", None)],
                                    "ticker string, ratings double")
    assert [(r.ticker, r.avg_rating) for r in reports.rating_report(ratings, company).collect()] == \
        [("DDD", 2.0), ("AAA", 4.5)]
    assert [(r.number, r.headquarters) for r in reports.headquarters_report(company).collect()] == \
        [(2, "Albany, New York")]


def test_statement_join_keeps_only_complete_cash_flow_periods(spark):
    from ledgerline.functions.numbers import to_whole_millions
    from ledgerline.plans.facts import statement_join
    lines = []

    def add(ticker, statement, end, metrics):
        lines.extend((ticker, statement, end, m, v) for m, v in metrics.items())

    bal = {"totalAssets": 2_500_000.0, "totalLiab": -2_500_000.0, "totalStockholderEquity": 1_400_000.0}
    inc = {"totalRevenue": 5e6, "grossProfit": 4e6, "netIncome": 1e6}
    cash = {"totalCashFromOperatingActivities": 2e6}
    add("AAA", "balance_sheet", "2020-12-31", bal)
    add("AAA", "income_statement", "2020-12-31", inc)
    add("AAA", "cash_flow", "2020-12-31", cash)
    add("AAA", "balance_sheet", "2021-12-31", bal)
    add("AAA", "cash_flow", "2021-12-31", cash)
    add("DDD", "income_statement", "2020-12-31", inc)
    add("DDD", "cash_flow", "2020-12-31", cash)
    add("DDD", "balance_sheet", "2021-12-31", bal)
    add("DDD", "income_statement", "2021-12-31", inc)
    df = spark.createDataFrame(lines, "ticker string, statement string, end_date string, metric string, value double")
    joined = {(r.ticker, r.end_date): r for r in statement_join(df).collect()}
    assert set(joined) == {("AAA", "2020-12-31"), ("AAA", "2021-12-31"), ("DDD", "2020-12-31")}
    assert joined[("AAA", "2021-12-31")].total_assets is None and joined[("AAA", "2021-12-31")].total_revenue is None
    assert joined[("DDD", "2020-12-31")].total_assets is None
    complete = [k for k, r in joined.items() if None not in tuple(r)]
    assert complete == [("AAA", "2020-12-31")]
    millions = spark.createDataFrame([(2_500_000.0,), (-2_500_000.0,), (1_400_000.0,)], "v double") \
        .select(to_whole_millions("v").alias("m")).collect()
    assert [r.m for r in millions] == [3, -3, 1]


def test_review_fact_cleans_text_and_splits_author(spark):
    import json
    from ledgerline.plans.dimensions import month_dimension
    from ledgerline.plans.facts import reviews_fact
    # Made-up review-service responses for two listed companies.
    body_a = {"result": {"reviews": [
        {"author_info": "5 Apr 2022 - Analyst", "rating": "5.0", "pros": "work-life=good", "cons": "- long hours"},
        {"author_info": "Apr 6, 2022 09:30 - Director - Risk", "rating": "4", "pros": 'a "calm", kind team'}]}}
    body_d = {"result": {"reviews": [{"author_info": "7 Sept 2022", "rating": "", "pros": "pay", "cons": "=="},
                                     {"author_info": "Software Engineer", "rating": "3.0", "pros": "x", "cons": "y"}]}}
    responses = spark.createDataFrame([(1, "AAA", 1, json.dumps(body_a)), (2, "DDD", 1, json.dumps(body_d))],
                                      "response_id long, ticker string, page_no int, body string")
    fact, rejected, _ = reviews_fact(responses, _company(spark), month_dimension(spark))
    rows = sorted(fact.collect(), key=lambda r: r["index"])
    assert [r["index"] for r in rows] == [1, 2, 3]
    assert [(r.ticker, r.author, r.pros, r.cons, r.ratings, str(r.date)) for r in rows] == [
        ("AAA", "Analyst", "worklifegood", " long hours", 5.0, "2022-04-05"),
        ("AAA", "Director", 'a "calm", kind team', None, 4.0, "2022-04-06"),
        ("DDD", None, "pay", "", None, "2022-09-07")]
    assert {r.month_year_id for r in rows} == {124, 129}
    assert [(r.fact, r.ticker, r.raw_date, r.reason) for r in rejected.collect()] == \
        [("glassdoor_reviews", "DDD", "Software Engineer", "unparseable_date")]


def test_unreadable_score_dates_are_rejected_once(spark):
    from ledgerline.plans.dimensions import month_dimension
    from ledgerline.plans.facts import esg_from_rows
    company = _company(spark)
    listed_twice = company.unionByName(company.where("ticker = 'AAA'").withColumn("ticker_id", F.lit(9)))
    rows = [("AAA", "2021-01-01", 1.0), ("AAA", "soon", 1.0), ("AAA", "later", None), ("ZZZ", "unknown", 1.0)]
    feed = spark.createDataFrame(rows, "ticker string, score_date string, e_score double") \
        .withColumns({c: F.lit(1.0) for c in ("s_score", "g_score", "total_score")})
    fact, rejected, _ = esg_from_rows(feed, listed_twice, month_dimension(spark))
    assert fact.count() == 2
    assert sorted((r.ticker, r.raw_date) for r in rejected.collect()) == [("AAA", "later"), ("AAA", "soon"), ("ZZZ", "unknown")]


@pytest.mark.parametrize("tile", [2, 3, 100])
def test_pair_correlations_do_not_depend_on_tiles(spark, tile):
    random = np.random.default_rng(5)
    rets = random.normal(size=(7, 90))
    days = [dt.date(2022, 12, 1) + dt.timedelta(days=i) for i in range(90)]
    rows = [("S", f"T{t}", day, float(rets[t, i])) for t in range(7) for i, day in enumerate(days)]
    members = spark.createDataFrame([("S", f"T{t}") for t in range(7)], "sector string, ticker string")
    found = prices.pair_correlations(spark.createDataFrame(rows, "sector string, ticker string, date date, ret double"),
                                     members, block_days=50, tile=tile).collect()
    expected = np.corrcoef(rets)
    assert sorted((r.ticker_a, r.ticker_b) for r in found) == [(f"T{a}", f"T{b}") for a in range(7) for b in range(a + 1, 7)]
    assert all(r.n == 90 and abs(r.corr - expected[int(r.ticker_a[1]), int(r.ticker_b[1])]) < 1e-9 for r in found)


def test_pair_correlations_do_not_shuffle_pairs(spark):
    rets = spark.createDataFrame([], "sector string, ticker string, date date, ret double")
    found = prices.pair_correlations(rets.union(rets), spark.range(9).selectExpr("'S' AS sector", "string(id) AS ticker"))
    after_products = found._jdf.queryExecution().analyzed().toString().split("FlatMapGroupsInPandas")[0]
    assert "Project" in after_products and "Aggregate" not in after_products
