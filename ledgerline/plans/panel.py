"""One analysis table per company and month, and what ESG scores say about later returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.esg import MERGED_ESG_CTE, merged_esg
from ledgerline.plans.facts import CURATED_CTES, Curated
from ledgerline.plans.prices import MERGED_PRICES_CTE, merged_prices
from ledgerline.sources.landed import Landed

MONTH = ["ticker_id", "month_year"]


def monthly_panel(prices: DataFrame, scores: DataFrame, financials: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each company's months with prices, beside the other facts known by the end of that month.

    Every fact is first cut down to one row per company and month.  These rows then stand in one
    timeline per company, at most one of each kind a month, along which the latest value is carried.
    """
    in_order = Window.partitionBy("ticker_id").orderBy("month_year")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    closes = prices.groupBy(*MONTH).agg(F.max("ticker").alias("ticker"), F.max_by("closing", F.struct("date", "index")).alias("closing"))
    closes = closes.withColumn("month_return", F.try_divide("closing", F.lag("closing").over(in_order)) - 1)
    timeline = closes.unionByName(
        scores.groupBy(*MONTH).agg(F.max_by("total_score", F.struct("date", "index")).alias("score")), True).unionByName(
        financials.groupBy(*MONTH).agg(F.max_by(F.struct("total_revenue", "net_income"), "index").alias("year")), True).unionByName(
        reviews.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("written"), F.count("ratings").alias("rated"), F.sum("ratings").alias("stars")), True)
    known = timeline.select(
        *MONTH, "ticker", "closing", "month_return", F.last("score", True).over(so_far).alias("total_score"),
        F.last("year", True).over(so_far).alias("year"), F.coalesce(F.sum("written").over(so_far), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum("stars").over(so_far), F.sum("rated").over(so_far)).alias("avg_rating"))
    return known.where("closing IS NOT NULL").select(
        *MONTH, "ticker", "closing", "month_return", "total_score", "year.total_revenue", "year.net_income", "reviews", "avg_rating")


def monthly_company_panel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price and return with the ESG score, annual figures and reviews dated up to that month."""
    c = Curated(spark, root)
    return monthly_panel(c.stockprices, c.esg_scores, c.financials, c.glassdoor_reviews)


def portfolio_returns(bars: DataFrame, scores: DataFrame, k: int = 5) -> DataFrame:
    """Monthly mean return and growth of ``k`` portfolios formed by the score known before the month.

    A ticker takes part in a month if it has a close above 0 in it and in the month before, and a
    score dated before it begins.  Tickers are ranked by score, then by name, and cut into ``k``
    equal parts.
    """
    in_order = Window.partitionBy("ticker").orderBy("month")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.trunc("date", "month")
    closes = bars.where("close > 0").groupBy("ticker", start.alias("month")).agg(F.max_by("close", "date").alias("close"))
    follows = F.lag("month").over(in_order) == F.add_months("month", -1)
    moves = closes.withColumn("return", F.when(follows, F.col("close") / F.lag("close").over(in_order) - 1))
    # A score counts from the month after its own.
    known = scores.where("total_score IS NOT NULL").groupBy("ticker", F.add_months(start, 1).alias("month")) \
        .agg(F.max_by("total_score", "date").alias("known"))
    held = moves.unionByName(known, True).withColumn("score", F.last("known", True).over(so_far)) \
        .where("return IS NOT NULL AND score IS NOT NULL")
    of_month = Window.partitionBy("month")
    place = F.row_number().over(of_month.orderBy("score", "ticker")) - 1
    formed = held.withColumns({"_place": place, "_size": F.count(F.lit(1)).over(of_month)}) \
        .withColumn("portfolio", (1 + F.floor(k * F.col("_place") / F.col("_size"))).cast("int")) \
        .groupBy("month", "portfolio").agg(F.count(F.lit(1)).alias("companies"), F.avg("score").alias("mean_score"),
                                           F.avg("return").alias("mean_return"))
    growth = F.product(1 + F.col("mean_return")).over(
        Window.partitionBy("portfolio").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return formed.withColumn("growth", growth).withColumn("month", F.date_format("month", "yyyy-MM"))


def esg_portfolio_returns(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Whether companies with better ESG scores earn better returns: portfolios by score, month by month."""
    landed = Landed(spark, root)
    return portfolio_returns(merged_prices(landed), merged_esg(landed), k)


# Each month looks its facts up anew, by date.
MONTHLY_COMPANY_PANEL_SQL = "WITH " + CURATED_CTES + """,
closes AS (SELECT ticker_id, month_year, first(ticker) AS ticker, arg_max(closing, (date, index)) AS closing
           FROM stockprices GROUP BY ticker_id, month_year),
moves AS (SELECT *, closing / nullif(lag(closing) OVER (PARTITION BY ticker_id ORDER BY month_year), 0) - 1 AS month_return FROM closes)
SELECT ticker_id, month_year, ticker, closing, month_return,
       (SELECT arg_max(total_score, (date, index)) FROM esg_scores e WHERE e.ticker_id = m.ticker_id AND e.month_year <= m.month_year) AS total_score,
       (SELECT arg_max(total_revenue, (month_year, index)) FROM financials f WHERE f.ticker_id = m.ticker_id AND f.month_year <= m.month_year) AS total_revenue,
       (SELECT arg_max(net_income, (month_year, index)) FROM financials f WHERE f.ticker_id = m.ticker_id AND f.month_year <= m.month_year) AS net_income,
       (SELECT count(*) FROM glassdoor_reviews r WHERE r.ticker_id = m.ticker_id AND r.month_year <= m.month_year) AS reviews,
       (SELECT avg(ratings) FROM glassdoor_reviews r WHERE r.ticker_id = m.ticker_id AND r.month_year <= m.month_year) AS avg_rating
FROM moves m"""

ESG_PORTFOLIO_RETURNS_SQL = "WITH " + MERGED_PRICES_CTE + ", " + MERGED_ESG_CTE + """,
ends AS (SELECT ticker, date_trunc('month', date)::DATE AS month, arg_max(close, date) AS close
         FROM merged_prices WHERE close > 0 GROUP BY ALL),
held AS (
  SELECT a.ticker, a.month, a.close / b.close - 1 AS ret,
         (SELECT arg_max(total_score, date) FROM merged_esg e WHERE e.ticker = a.ticker AND e.date < a.month AND total_score IS NOT NULL) AS score
  FROM ends a JOIN ends b ON a.ticker = b.ticker AND a.month = b.month + INTERVAL 1 MONTH),
placed AS (SELECT *, 1 + (5 * (row_number() OVER (PARTITION BY month ORDER BY score, ticker) - 1)) // count(*) OVER (PARTITION BY month) AS portfolio
           FROM held WHERE score IS NOT NULL),
formed AS (SELECT month, portfolio, count(*) AS companies, avg(score) AS mean_score, avg(ret) AS mean_return FROM placed GROUP BY ALL)
SELECT strftime(month, '%Y-%m') AS month, CAST(portfolio AS INTEGER) AS portfolio, companies, mean_score, mean_return,
       product(1 + mean_return) OVER (PARTITION BY portfolio ORDER BY month) AS growth
FROM formed"""
