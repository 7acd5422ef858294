"""What became of every landed price and ESG row: stored in the warehouse, or why not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import params
from ledgerline.functions.dates import feed_date, month_key
from ledgerline.functions.numbers import nan_to_null
from ledgerline.plans.dimensions import COMPANY_CTE, MONTHS_CTE, company_dimension, month_dimension
from ledgerline.sources.fetches import CURRENT_FETCH_CTE, OK_FETCH_CTE, current_fetch_ids, ok_fetches
from ledgerline.sources.landed import Landed


def _any_missing(*columns: str) -> Column:
    missing = F.lit(False)
    for c in columns:
        missing = missing | nan_to_null(F.col(c).cast("double")).isNull()
    return missing


def row_outcomes(rows: DataFrame, date: Column, incomplete: Column, feed: str, fetch_log: DataFrame, company: DataFrame,
                 months: DataFrame, start=None) -> DataFrame:
    """``(ticker, outcome, rows)``: how many rows of a feed met each outcome, the first that applies.

    What a row shows by itself is settled first and counted per fetch and ticker, so only counts
    meet the fetch log and the companies, never the rows of the feed.
    """
    too_early = F.lit(False) if start is None else F.col("_date") < F.lit(params.to_date(start))
    calendar = F.broadcast(months.select(F.col("month_year").alias("_month"), F.lit(True).alias("_known")))
    seen = rows.withColumns({"_date": date, "_incomplete": incomplete}).join(calendar, month_key("_date") == F.col("_month"), "left")
    own = (F.when(F.col("_date").isNull(), "bad_date").when(too_early, "outside_window")
           .when(F.col("_known").isNull(), "outside_calendar").when(F.col("_incomplete"), "incomplete").otherwise("stored"))
    counted = seen.groupBy("fetch_id", "ticker", own.alias("own")).agg(F.count(F.lit(1)).alias("rows"))
    good = ok_fetches(fetch_log).select("fetch_id", F.lit(True).alias("_ok")).distinct()
    current = current_fetch_ids(fetch_log, [feed]).select("fetch_id", F.lit(True).alias("_current"))
    listed = company.select("ticker", F.lit(True).alias("_listed")).distinct()
    outcome = (F.when(F.col("_ok").isNull(), "failed_fetch").when(F.col("_current").isNull(), "superseded")
               .when(F.col("own").isin("bad_date", "outside_window"), F.col("own"))
               .when(F.col("_listed").isNull(), "unknown_company").otherwise(F.col("own")))
    return counted.join(good, "fetch_id", "left").join(current, "fetch_id", "left").join(listed, "ticker", "left") \
        .groupBy("ticker", outcome.alias("outcome")).agg(F.sum("rows").alias("rows"))


def landed_row_accounting(spark: SparkSession, root: str, start=params.PRICE_START) -> DataFrame:
    """Landed price and ESG rows per fact, ticker and outcome; they add up to the landed rows."""
    landed, months = Landed(spark, root), month_dimension(spark)
    company = company_dimension(landed.constituents)
    prices = row_outcomes(landed.price_feed, feed_date("trade_date"), _any_missing("open", "high", "low", "close", "adj_close", "volume"),
                          "prices", landed.fetch_log, company, months, start)
    scores = row_outcomes(landed.esg_feed, feed_date("score_date"), _any_missing("e_score", "s_score", "g_score", "total_score"),
                          "esg", landed.fetch_log, company, months)
    return prices.select(F.lit("stockprices").alias("fact"), "*").unionByName(scores.select(F.lit("esg_scores").alias("fact"), "*"))


# The outcome of each landed row, tested row by row.
LANDED_ROW_ACCOUNTING_SQL = "WITH " + ",".join([CURRENT_FETCH_CTE, OK_FETCH_CTE, COMPANY_CTE, MONTHS_CTE]) + """,
landed AS (
  SELECT 'stockprices' AS fact, 'prices' AS feed, ticker, fetch_id, try_strptime(substr(trade_date, 1, 10), '%Y-%m-%d')::DATE AS date,
         open + high + low + close + adj_close + volume AS total FROM price_feed
  UNION ALL
  SELECT 'esg_scores', 'esg', ticker, fetch_id, try_strptime(substr(score_date, 1, 10), '%Y-%m-%d')::DATE,
         e_score + s_score + g_score + total_score FROM esg_feed)
SELECT fact, ticker, CASE
         WHEN fetch_id NOT IN (SELECT fetch_id FROM ok_fetch) THEN 'failed_fetch'
         WHEN (fetch_id, feed) NOT IN (SELECT (fetch_id, feed) FROM current_fetch) THEN 'superseded'
         WHEN date IS NULL THEN 'bad_date'
         WHEN fact = 'stockprices' AND date < DATE '2021-01-01' THEN 'outside_window'
         WHEN ticker NOT IN (SELECT ticker FROM company) THEN 'unknown_company'
         WHEN strftime(date, '%Y-%m') NOT IN (SELECT month_year FROM months) THEN 'outside_calendar'
         WHEN total IS NULL OR isnan(total) THEN 'incomplete'
         ELSE 'stored' END AS outcome, count(*) AS rows
FROM landed GROUP BY ALL"""
