"""Typed reads of the sector universe's current feed fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import params
from ledgerline.functions.dates import dated_within, feed_date
from ledgerline.functions.numbers import nan_to_null
from ledgerline.plans.prices import universe_tickers
from ledgerline.sources.fetches import CURRENT_FETCH_CTE, rows_of_current_fetch
from ledgerline.sources.landed import Landed


def universe_prices(landed: Landed, sector: str = params.SECTOR, start=params.PRICE_START,
                    end=params.PRICE_END) -> DataFrame:
    """Daily bars of the universe's current price fetches dated in [start, end), NaN as null."""
    start, end = params.to_date(start), params.to_date(end)
    rows = rows_of_current_fetch(landed.price_feed, landed.fetch_log, ["prices"]) \
        .join(universe_tickers(landed.constituents, sector), "ticker", "left_semi") \
        .where(dated_within("trade_date", start, end)).withColumn("date", feed_date("trade_date"))
    return rows.select("ticker", "date", *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close", "adj_close")],
                       "volume")


def read_price_feed(spark: SparkSession, root: str, sector: str = params.SECTOR, start=params.PRICE_START,
                    end=params.PRICE_END) -> DataFrame:
    """Typed daily bars of the sector universe from each ticker's current price fetch, inside the window."""
    return universe_prices(Landed(spark, root), sector, start, end)


def universe_esg(landed: Landed, sector: str = params.SECTOR) -> DataFrame:
    """Monthly ESG scores of the universe's current ESG fetches, whole history, NaN as null."""
    rows = rows_of_current_fetch(landed.esg_feed, landed.fetch_log, ["esg"]) \
        .join(universe_tickers(landed.constituents, sector), "ticker", "left_semi") \
        .withColumn("date", feed_date("score_date")).where(F.col("date").isNotNull())
    return rows.select("ticker", "date", *[nan_to_null(c).alias(c) for c in ("e_score", "s_score", "g_score",
                                                                             "total_score")])


def read_esg_feed(spark: SparkSession, root: str, sector: str = params.SECTOR) -> DataFrame:
    """Typed monthly ESG scores of the sector universe from each ticker's current ESG fetch."""
    return universe_esg(Landed(spark, root), sector)


# ---------------------------------------------------------------------------
# DuckDB statements of the feed reads (default parameters), used to check the plans.
def _nn(c: str) -> str:
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {c} END"


READ_PRICE_FEED_SQL = "WITH " + CURRENT_FETCH_CTE + """
SELECT ticker, date, """ + ", ".join(f"{_nn(c)} AS {c}" for c in ("open", "high", "low", "close", "adj_close")) + """,
       volume FROM (
  SELECT p.*, try_strptime(substr(p.trade_date, 1, 10), '%Y-%m-%d')::DATE AS date
  FROM price_feed p JOIN current_fetch f ON p.fetch_id = f.fetch_id AND f.feed = 'prices'
  WHERE p.ticker IN (SELECT symbol FROM constituents WHERE gics_sector = 'Financials')) t
WHERE date >= DATE '2021-01-01'"""

READ_ESG_FEED_SQL = "WITH " + CURRENT_FETCH_CTE + """
SELECT ticker, date, """ + ", ".join(f"{_nn(c)} AS {c}" for c in ("e_score", "s_score", "g_score", "total_score")) + """
FROM (
  SELECT e.*, try_strptime(substr(e.score_date, 1, 10), '%Y-%m-%d')::DATE AS date
  FROM esg_feed e JOIN current_fetch f ON e.fetch_id = f.fetch_id AND f.feed = 'esg'
  WHERE e.ticker IN (SELECT symbol FROM constituents WHERE gics_sector = 'Financials')) t
WHERE date IS NOT NULL"""
