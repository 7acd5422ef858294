"""The five ranked reports over the warehouse tables.

Each ends in ``orderBy(...).limit(k)``, which Spark runs as a top-k
(``TakeOrderedAndProject``) after a two-phase aggregate: no full sort and no
group larger than one company.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import params
from ledgerline.functions.numbers import pct_change, round_half_up
from ledgerline.plans.facts import CURATED_CTES as _CTES, Curated


def rating_report(reviews: DataFrame, company: DataFrame, k: int = 10, ascending: bool = True) -> DataFrame:
    """Mean review rating per company, lowest first by default (nulls first), top k."""
    joined = reviews.select("ticker", "ratings").join(company.select("ticker", "security"), "ticker", "inner")
    agg = joined.groupBy("ticker", "security").agg(F.avg("ratings").alias("avg_rating"))
    first = F.col("avg_rating").asc_nulls_first() if ascending else F.col("avg_rating").desc_nulls_last()
    return agg.orderBy(first, "ticker", "security").limit(k)


def price_report(prices: DataFrame, company: DataFrame, end="2021-12-31", start=None, k: int = 10,
                 midpoint: bool = False) -> DataFrame:
    """Price level per company up to ``end``: mean(high) + mean(low) / 2, or the midpoint; top k."""
    bars = prices.where(F.col("date") <= F.lit(params.to_date(end)))
    if start is not None:
        bars = bars.where(F.col("date") >= F.lit(params.to_date(start)))
    joined = bars.select("ticker", "high", "low").join(company.select("ticker", "security"), "ticker", "inner")
    agg = joined.groupBy("ticker", "security").agg(F.avg("high").alias("_h"), F.avg("low").alias("_l"))
    level = (F.col("_h") + F.col("_l")) / 2 if midpoint else F.col("_h") + F.col("_l") / 2
    return (agg.select("ticker", "security", round_half_up(level, 2).alias("avg_stockprices"))
            .orderBy(F.col("avg_stockprices").desc_nulls_last(), "ticker", "security").limit(k))


def esg_report(esg: DataFrame, company: DataFrame, year: int = 2021, k: int = 10,
               include_start: bool = False) -> DataFrame:
    """Mean total ESG score per company within one calendar year, top k."""
    first = _dt.date(year, 1, 1)
    lower = F.col("date") >= F.lit(first) if include_start else F.col("date") > F.lit(first)
    scores = esg.where(lower & (F.col("date") <= F.lit(_dt.date(year, 12, 31))))
    joined = scores.select("ticker", "total_score").join(company.select("ticker", "security"), "ticker", "inner")
    agg = joined.groupBy("ticker", "security").agg(F.avg("total_score").alias("avg_esg_score"))
    return agg.orderBy(F.col("avg_esg_score").desc_nulls_last(), "ticker", "security").limit(k)


def headquarters_report(company: DataFrame, k: int = 5) -> DataFrame:
    """Most common headquarters texts (exact text), counting rows with a security, top k."""
    agg = company.groupBy("headquarters").agg(F.count("security").alias("number"))
    return agg.select("number", "headquarters").orderBy(F.col("number").desc(),
                                                        F.col("headquarters").asc_nulls_first()).limit(k)


def movers_report(prices: DataFrame, company: DataFrame, as_of, lag_days: int = 3, k: int = 10) -> DataFrame:
    """Largest signed open-to-close moves on the day ``lag_days`` calendar days before ``as_of``, top k."""
    day = params.to_date(as_of) - _dt.timedelta(days=lag_days)
    bars = prices.where(F.col("date") == F.lit(day)).select("ticker", "date", "opening", "closing")
    joined = bars.join(company.select("ticker", "security"), "ticker", "inner")
    agg = joined.groupBy("ticker", "security", "date", "opening", "closing").agg(
        F.max("closing").alias("_close"), F.min("opening").alias("_open"))
    out = agg.select("ticker", "security", "date",
                     round_half_up(pct_change("_open", "_close"), 2).alias("stockprice_change"),
                     "opening", "closing")
    return out.orderBy(F.col("stockprice_change").desc_nulls_last(), "ticker", "security", "date",
                       "opening", "closing").limit(k)


def rating_ranking(spark: SparkSession, root: str, k: int = 10, ascending: bool = True) -> DataFrame:
    """Companies by mean employee rating, lowest first by default."""
    c = Curated(spark, root)
    return rating_report(c.rows("glassdoor_reviews"), c.company, k, ascending)


def price_ranking(spark: SparkSession, root: str, end="2021-12-31", start=None, k: int = 10,
                  midpoint: bool = False, as_of=params.PRICE_END) -> DataFrame:
    """Companies by price level of their bars up to ``end``, which also bounds the scan."""
    until, last = params.to_date(as_of), params.to_date(end)
    if last < until:
        until = last + _dt.timedelta(days=1)
    c = Curated(spark, root, as_of=until)
    return price_report(c.rows("stockprices"), c.company, end, start, k, midpoint)


def esg_ranking(spark: SparkSession, root: str, year: int = 2021, k: int = 10,
                include_start: bool = False) -> DataFrame:
    """Companies by mean total ESG score within one year."""
    c = Curated(spark, root)
    return esg_report(c.rows("esg_scores"), c.company, year, k, include_start)


def headquarters_ranking(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Most common headquarters among the sector's companies."""
    return headquarters_report(Curated(spark, root).company, k)


def daily_movers(spark: SparkSession, root: str, as_of=params.DEFAULT_AS_OF, lag_days: int = 3,
                 k: int = 10) -> DataFrame:
    """Largest open-to-close moves on the day ``lag_days`` before the run date, the only one scanned."""
    day = params.to_date(as_of) - _dt.timedelta(days=lag_days)
    until = min(params.to_date(as_of), day + _dt.timedelta(days=1))
    c = Curated(spark, root, start=max(params.PRICE_START, day), as_of=until)
    return movers_report(c.rows("stockprices"), c.company, as_of, lag_days, k)


# DuckDB statements of the five reports (default parameters), used to check the plans.


RATING_RANKING_SQL = "WITH " + _CTES + """
SELECT r.ticker, c.security, avg(r.ratings) AS avg_rating
FROM glassdoor_reviews r JOIN company c ON r.ticker = c.ticker
GROUP BY r.ticker, c.security
ORDER BY avg_rating ASC NULLS FIRST, r.ticker, c.security LIMIT 10"""

PRICE_RANKING_SQL = "WITH " + _CTES + """
SELECT ticker, security, round((avg_h + avg_l / 2)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS avg_stockprices
FROM (SELECT p.ticker, c.security, avg(p.high) AS avg_h, avg(p.low) AS avg_l
      FROM stockprices p JOIN company c ON p.ticker = c.ticker
      WHERE p.date <= DATE '2021-12-31' GROUP BY p.ticker, c.security) t
ORDER BY avg_stockprices DESC NULLS LAST, ticker, security LIMIT 10"""

ESG_RANKING_SQL = "WITH " + _CTES + """
SELECT e.ticker, c.security, avg(e.total_score) AS avg_esg_score
FROM esg_scores e JOIN company c ON e.ticker = c.ticker
WHERE e.date > DATE '2021-01-01' AND e.date <= DATE '2021-12-31'
GROUP BY e.ticker, c.security
ORDER BY avg_esg_score DESC NULLS LAST, e.ticker, c.security LIMIT 10"""

HEADQUARTERS_RANKING_SQL = "WITH " + _CTES + """
SELECT count(security) AS number, headquarters FROM company GROUP BY headquarters
ORDER BY number DESC, headquarters ASC NULLS FIRST LIMIT 5"""

DAILY_MOVERS_SQL = "WITH " + _CTES + """
SELECT ticker, security, date,
       round(((max_c - min_o) / nullif(min_o, 0) * 100)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS stockprice_change,
       opening, closing
FROM (SELECT p.ticker, c.security, p.date, p.opening, p.closing, max(p.closing) AS max_c, min(p.opening) AS min_o
      FROM stockprices p JOIN company c ON p.ticker = c.ticker
      WHERE p.date = DATE '2022-06-17' - INTERVAL 3 DAY
      GROUP BY p.ticker, c.security, p.date, p.opening, p.closing) t
ORDER BY stockprice_change DESC NULLS LAST, ticker, security, date, opening, closing LIMIT 10"""
