"""Plan checks: Python stays out of table jobs, filters and column pruning reach the scans."""

from pyspark.sql import functions as F

from ledgerline import params
from ledgerline.plans import feeds, prices, reports, zones
from ledgerline.plans.facts import Curated
from ledgerline.sources.landed import Landed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_and_report_plans_run_without_python(spark, sf001):
    c = Curated(spark, sf001)
    for df in (c.stockprices, c.esg_scores, c.financials, c.glassdoor_reviews,
               reports.price_report(c.stockprices, c.company)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_status_filter_and_pruning_reach_the_scans(spark, sf001):
    df = prices.merged_prices(Landed(spark, sf001)).select("ticker", "date", "close")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,ok)" in text
    assert "ReadSchema: struct<fetch_id:bigint,status:string>" in text


def test_merge_limits_candidates_before_the_shuffle(spark, sf001):
    plan = _plan(prices.merged_prices(Landed(spark, sf001)))
    assert "WindowGroupLimit" in plan


def test_price_window_reaches_the_scan_and_keeps_every_bar_by_default(spark, sf001):
    c = Curated(spark, sf001)
    assert "GreaterThanOrEqual(trade_date,2021-01-01)" in _plan(c.rows("stockprices"))
    after = c.rows("stockprices").where(F.col("date") >= F.lit(params.DEFAULT_AS_OF)).count()
    assert after == Curated(spark, sf001, start=params.DEFAULT_AS_OF).rows("stockprices").count() > 0


def test_raw_price_reads_scan_only_their_window(spark, sf001):
    start, end = params.to_date("2021-03-01"), params.to_date("2021-04-01")
    landed = Landed(spark, sf001)
    for rows in (feeds.universe_prices(landed, start=start, end=end), zones.raw_datasets(landed, params.SECTOR, start, end)["prices"]):
        assert "GreaterThanOrEqual(trade_date,2021-03-01)" in _plan(rows)
