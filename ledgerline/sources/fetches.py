"""Fetch bookkeeping: which fetches succeeded, which one a daily run reads, and feed rows by fetch.

A feed table holds the rows of every fetch attempt.  Only fetches logged with
status 'ok' may feed a dataset; the *current* fetch of a (ticker, feed) is its
latest 'ok' fetch (latest ``started_at``, then largest ``fetch_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import feed_date
from ledgerline.functions.numbers import nan_to_null
from ledgerline.operators.latest import first_per_group


def ok_fetches(fetch_log: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """fetch_id, feed, ticker, started_at of fetches logged with status 'ok'."""
    df = fetch_log.where(F.col("status") == "ok")
    if feeds is not None:
        df = df.where(F.col("feed").isin(list(feeds)))
    return df.select("fetch_id", "feed", "ticker", "started_at")


def current_fetches(fetch_log: DataFrame) -> DataFrame:
    """One row per (ticker, feed) with an 'ok' fetch: the latest one and how many 'ok' fetches exist."""
    ok = ok_fetches(fetch_log)
    counts = ok.groupBy("ticker", "feed").agg(F.count(F.lit(1)).alias("ok_fetches"))
    latest = first_per_group(ok, ["ticker", "feed"], [F.col("started_at").desc(), F.col("fetch_id").desc()])
    return latest.join(counts, ["ticker", "feed"]).select("ticker", "feed", "fetch_id", "started_at",
                                                          F.col("ok_fetches").cast("bigint"))


def current_fetch_ids(fetch_log: DataFrame, feeds: list[str]) -> DataFrame:
    """fetch_id (and feed) of the current fetch of each ticker for the given feeds."""
    ok = ok_fetches(fetch_log, feeds)
    latest = first_per_group(ok, ["ticker", "feed"], [F.col("started_at").desc(), F.col("fetch_id").desc()])
    return latest.select("fetch_id", "feed")


def rows_of_current_fetch(feed_rows: DataFrame, fetch_log: DataFrame, feeds: list[str]) -> DataFrame:
    """Feed rows that belong to the current fetch of their ticker (semi join on fetch_id).

    The fetch log holds one row per fetch attempt, far fewer than feed rows;
    adaptive execution turns this into a broadcast join when the selected
    fetch ids turn out small at run time, and a shuffle join otherwise.
    """
    ids = current_fetch_ids(fetch_log, feeds).select("fetch_id")
    return feed_rows.join(ids, "fetch_id", "left_semi")


def rows_of_ok_fetches(feed_rows: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Feed rows of any fetch logged as 'ok'."""
    return feed_rows.join(ok_fetches(fetch_log).select("fetch_id"), "fetch_id", "left_semi")


def counting_price_rows(price_feed: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Price rows of 'ok' fetches whose trade date can be read, with ``date`` added and NaN as null."""
    rows = rows_of_ok_fetches(price_feed, fetch_log).withColumn("date", feed_date("trade_date"))
    rows = rows.where(F.col("date").isNotNull())
    return rows.withColumns({c: nan_to_null(c) for c in ("open", "high", "low", "close", "adj_close")})


def counting_esg_rows(esg_feed: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """ESG rows of 'ok' fetches whose score date can be read, with ``date`` added and NaN as null."""
    rows = rows_of_ok_fetches(esg_feed, fetch_log).withColumn("date", feed_date("score_date"))
    rows = rows.where(F.col("date").isNotNull())
    return rows.withColumns({c: nan_to_null(c) for c in ("e_score", "s_score", "g_score", "total_score")})


# DuckDB statement of the current-fetch rule, used to check the Spark plans.
CURRENT_FETCH_CTE = """
current_fetch AS (
  SELECT fetch_id, feed, ticker, started_at, ok_fetches FROM (
    SELECT fetch_id, feed, ticker, started_at,
           count(*) OVER (PARTITION BY ticker, feed) AS ok_fetches,
           row_number() OVER (PARTITION BY ticker, feed ORDER BY started_at DESC, fetch_id DESC) AS rn
    FROM fetch_log WHERE status = 'ok') t
  WHERE rn = 1)"""

OK_FETCH_CTE = """
ok_fetch AS (SELECT fetch_id FROM fetch_log WHERE status = 'ok')"""

CURRENT_FETCHES_SQL = "WITH " + CURRENT_FETCH_CTE + """
SELECT ticker, feed, fetch_id, started_at, CAST(ok_fetches AS BIGINT) AS ok_fetches FROM current_fetch"""


def current_fetches_job(spark, root: str) -> DataFrame:
    """The fetch a daily run reads for each ticker and feed, with its count of 'ok' fetches."""
    from ledgerline.sources.landed import Landed
    return current_fetches(Landed(spark, root).fetch_log)
