"""Merged price history and the market analytics computed from it.

The merged history holds one bar per (ticker, day).  Windows partitioned by
ticker run over this merged table only, where a ticker holds at most one row
per calendar day, so no task ever holds more than one ticker's trading days
however many fetches a hot ticker has.
"""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ledgerline import params
from ledgerline.functions.dates import month_key
from ledgerline.functions.numbers import round_half_up
from ledgerline.operators import pair_stats
from ledgerline.operators.incremental import FetchedHistory, apply_new_fetches
from ledgerline.operators.upsert import upsert_latest
from ledgerline.plans.dimensions import sector_rows
from ledgerline.session import scratch_path
from ledgerline.sources.fetches import counting_price_rows
from ledgerline.sources.landed import Landed

cloudpickle.register_pickle_by_value(pair_stats)

PRICE_HISTORY_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume",
                         "fetch_id", "fetched_at"]
# A stored history also keeps the date as it was received, which settles ties within a fetch.
STORED_PRICE_COLUMNS = [*PRICE_HISTORY_COLUMNS, "trade_date"]


def _latest_bar() -> list:
    return [F.col("fetched_at").desc(), F.col("fetch_id").desc(), F.col("trade_date").asc()]


def price_history(landed: Landed) -> FetchedHistory:
    """How the price history is kept from the landed price fetches."""
    return FetchedHistory(landed.price_feed, counting_price_rows, ["ticker", "date"], _latest_bar(), STORED_PRICE_COLUMNS,
                          ["open", "high", "low", "close", "adj_close", "volume"])


def merge_prices(counting_rows: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One bar per (ticker, date) from the latest fetch; within a fetch the smallest trade_date text."""
    batch = counting_rows.select(*STORED_PRICE_COLUMNS)
    if history is not None:
        history = history.select(*STORED_PRICE_COLUMNS)
    return upsert_latest(history, batch, ["ticker", "date"], _latest_bar())


def merged_prices(landed: Landed) -> DataFrame:
    """The merged price history of every 'ok' fetch of the landing folder."""
    return merge_prices(counting_price_rows(landed.price_feed, landed.fetch_log)).select(*PRICE_HISTORY_COLUMNS)


def merge_price_fetches(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Upsert the 'ok' price fetches that the persistent price history lacks, and return it."""
    landed = Landed(spark, root)
    path = history_path or scratch_path(spark, "price_history")
    return apply_new_fetches(spark, path, landed.fetch_log, price_history(landed)).select(*PRICE_HISTORY_COLUMNS)


def price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars delivered by two or more 'ok' fetches, with how much their values disagree."""
    landed = Landed(spark, root)
    rows = counting_price_rows(landed.price_feed, landed.fetch_log)
    agg = rows.groupBy("ticker", "date").agg(
        F.count_distinct("fetch_id").alias("fetches"),
        F.count_distinct("close").alias("close_values"),
        F.count_distinct("volume").alias("volume_values"),
        F.min("adj_close").alias("adj_close_min"),
        F.max("adj_close").alias("adj_close_max"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return agg.where(F.col("fetches") >= 2)


def returns(bars: DataFrame) -> DataFrame:
    """Close-to-close returns between consecutive kept bars (non-null close above 0) of each ticker."""
    kept = bars.where(F.col("close").isNotNull() & (F.col("close") > 0)).select("ticker", "date", "close")
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("close").over(w)
    return kept.select("ticker", "date", "close", prev.alias("prev_close")).select(
        "ticker", "date", "close", "prev_close",
        (F.col("close") / F.col("prev_close") - 1).alias("ret"),
        F.ln(F.col("close") / F.col("prev_close")).alias("log_ret"),
    )


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close return of every ticker from one merged bar to the next."""
    return returns(merged_prices(Landed(spark, root)))


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Monthly open, high, low, close, volume and bar count per ticker."""
    return bars.groupBy("ticker", month_key("date").alias("month")).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )


def monthly_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Monthly OHLCV bars per ticker from the merged daily bars."""
    return monthly_bars(merged_prices(Landed(spark, root)))


def moving_averages(bars: DataFrame) -> DataFrame:
    """20- and 50-bar moving averages of the close over kept bars (non-null close)."""
    kept = bars.where(F.col("close").isNotNull()).select("ticker", "date", "close")
    w = Window.partitionBy("ticker").orderBy("date")
    w20, w50 = w.rowsBetween(-19, 0), w.rowsBetween(-49, 0)
    return kept.select("ticker", "date", "close", F.avg("close").over(w20).alias("ma20"),
                       F.avg("close").over(w50).alias("ma50"),
                       F.count(F.lit(1)).over(w20).cast("int").alias("bars20"))


def moving_average_close(spark: SparkSession, root: str) -> DataFrame:
    """Twenty- and fifty-bar moving averages of the close for every ticker and day."""
    return moving_averages(merged_prices(Landed(spark, root)))


def volatility(rets: DataFrame, window: int = 20, periods_per_year: int = 252) -> DataFrame:
    """Rolling sample standard deviation of returns over ``window`` rows, and annualised."""
    kept = rets.where(F.col("ret").isNotNull())
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(window - 1), 0)
    vol = F.when(F.count(F.lit(1)).over(w) >= window, F.stddev_samp("ret").over(w))
    return kept.select("ticker", "date", vol.alias("vol20")).withColumn(
        "vol20_annual", F.col("vol20") * F.lit(math.sqrt(periods_per_year)))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Rolling twenty-return volatility of each ticker, daily and annualised."""
    return volatility(returns(merged_prices(Landed(spark, root))))


def drawdowns(bars: DataFrame) -> DataFrame:
    """Worst peak-to-trough fall of each ticker's close, with the peak and trough dates."""
    kept = bars.where(F.col("close").isNotNull() & (F.col("close") > 0)).select("ticker", "date", "close")
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    dd = kept.withColumn("peak", F.max("close").over(w)).withColumn("dd", 1 - F.col("close") / F.col("peak"))
    worst = dd.groupBy("ticker").agg(F.max("dd").alias("max_drawdown"))
    trough = (dd.join(worst, "ticker").where(F.col("dd") == F.col("max_drawdown"))
              .groupBy("ticker").agg(F.min("date").alias("trough_date"),
                                     F.min_by("peak", "date").alias("_peak_value")))
    peak = (kept.join(trough, "ticker")
            .where((F.col("date") <= F.col("trough_date")) & (F.col("close") == F.col("_peak_value")))
            .groupBy("ticker").agg(F.min("date").alias("peak_date")))
    out = worst.join(trough, "ticker", "left").join(peak, "ticker", "left")
    positive = F.col("max_drawdown") > 0
    return out.select("ticker", "max_drawdown", F.when(positive, F.col("peak_date")).alias("peak_date"),
                      F.when(positive, F.col("trough_date")).alias("trough_date"))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Worst peak-to-trough fall of each ticker's close over its merged history."""
    return drawdowns(merged_prices(Landed(spark, root)))


def vwap(bars: DataFrame) -> DataFrame:
    """Volume-weighted average close per ticker and month (bars with a close and volume above 0)."""
    usable = F.col("close").isNotNull() & F.col("volume").isNotNull() & (F.col("volume") > 0)
    agg = bars.groupBy("ticker", month_key("date").alias("month")).agg(
        F.sum(F.when(usable, F.col("close") * F.col("volume"))).alias("_pv"),
        F.sum(F.when(usable, F.col("volume"))).alias("_v"))
    return agg.select("ticker", "month", (F.col("_pv") / F.col("_v")).alias("vwap"),
                      F.coalesce(F.col("_v"), F.lit(0)).cast("bigint").alias("volume"))


def monthly_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted average close per ticker and month."""
    return vwap(merged_prices(Landed(spark, root)))


def universe_tickers(constituents: DataFrame, sector: str = params.SECTOR) -> DataFrame:
    """Distinct symbols of one sector, as ``ticker``."""
    return sector_rows(constituents, sector).select(F.col("symbol").alias("ticker")).distinct()


def sector_members(constituents: DataFrame) -> DataFrame:
    """Distinct (sector, ticker) pairs with a sector; a symbol in two sectors counts in both."""
    return constituents.where(F.col("gics_sector").isNotNull()).select(
        F.col("gics_sector").alias("sector"), F.col("symbol").alias("ticker")).distinct()


def movers_each_day(bars: DataFrame, universe: DataFrame, k: int = 3) -> DataFrame:
    """For every date, the universe's k largest open-to-close changes, ranked."""
    kept = bars.join(universe, "ticker", "left_semi") \
        .where((F.col("open") > 0) & F.col("close").isNotNull())
    change = round_half_up((F.col("close") - F.col("open")) / F.col("open") * 100, 2)
    ranked = kept.select("date", "ticker", change.alias("change")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("date").orderBy(F.col("change").desc(), "ticker")))
    return ranked.where(F.col("rank") <= k).select("date", F.col("rank").cast("int"), "ticker", "change")


def top_movers_each_day(spark: SparkSession, root: str, sector: str = params.SECTOR, k: int = 3) -> DataFrame:
    """For every trading day, the sector companies with the largest open-to-close change."""
    landed = Landed(spark, root)
    return movers_each_day(merged_prices(landed), universe_tickers(landed.constituents, sector), k)


def member_returns(landed: Landed) -> DataFrame:
    """(sector, ticker, date, ret) of member tickers with a return."""
    rets = returns(merged_prices(landed)).where(F.col("ret").isNotNull()).select("ticker", "date", "ret")
    return rets.join(sector_members(landed.constituents), "ticker", "inner")


def sector_means(member_rets: DataFrame) -> DataFrame:
    """(sector, date, members, mean_ret) from member returns."""
    return member_rets.groupBy("sector", "date").agg(F.count(F.lit(1)).cast("int").alias("members"),
                                                     F.avg("ret").alias("mean_ret"))


def sector_index(member_rets: DataFrame) -> DataFrame:
    """Equal-weight daily return per sector and the chained index level (base 100)."""
    means = sector_means(member_rets)
    w = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return means.select("sector", "date", "members", "mean_ret",
                        (F.lit(100.0) * F.product(1 + F.col("mean_ret")).over(w)).alias("level"))


def sector_daily_index(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight daily return and chained index level for each sector."""
    return sector_index(member_returns(Landed(spark, root)))


_PAIR_STATS = StructType([StructField("sector", StringType()), StructField("ticker_a", StringType()),
                          StructField("ticker_b", StringType()), StructField("n", LongType()),
                          StructField("sx", DoubleType()), StructField("sy", DoubleType()),
                          StructField("sxx", DoubleType()), StructField("syy", DoubleType()),
                          StructField("sxy", DoubleType())])


def ticker_tiles(members: DataFrame, size: int) -> DataFrame:
    """(sector, ticker, tile, tiles): each sector's tickers in order, cut into tiles of ``size``."""
    by_sector = Window.partitionBy("sector")
    place = F.row_number().over(by_sector.orderBy("ticker")) - 1
    return members.select("sector", "ticker", F.floor(place / size).cast("int").alias("tile"),
                          F.ceil(F.count(F.lit(1)).over(by_sector) / size).cast("int").alias("tiles"))


def pair_correlations(member_rets: DataFrame, members: DataFrame, min_days: int = 60, block_days: int = 366,
                      tile: int = 500) -> DataFrame:
    """Pearson correlation of returns for every same-sector ticker pair with enough shared dates.

    Pairs are never formed by a self-join per date.  Each sector's ``members`` are
    cut into tiles; a group is one pair of tiles, whose returns become dates x tickers
    matrices of ``block_days`` dates, and the products of these are every pair's sums.
    Returns travel as one row per ticker, once for each tile of the sector, and pairs
    don't travel.  A group holds at most two tiles of ``tile`` tickers, however large
    the sector.
    """
    # Lists of both columns stay in step only without nulls.
    packed = member_rets.where("date IS NOT NULL AND ret IS NOT NULL").groupBy("sector", "ticker").agg(
        F.collect_list(F.datediff("date", F.lit("1970-01-01"))).alias("days"), F.collect_list("ret").alias("rets"))
    tiled = packed.join(ticker_tiles(members, tile), ["sector", "ticker"]) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    sums = tiled.select("sector", F.least("tile", "_other").alias("tile_a"), F.greatest("tile", "_other").alias("tile_b"),
                        "tile", "ticker", "days", "rets") \
        .groupBy("sector", "tile_a", "tile_b").applyInPandas(lambda pdf: pair_stats.tile_pair_sums(pdf, block_days), _PAIR_STATS)
    n = F.col("n").cast("double")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    va = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vb = n * F.col("syy") - F.col("sy") * F.col("sy")
    tiny_a = va <= F.lit(1e-12) * n * F.col("sxx")
    tiny_b = vb <= F.lit(1e-12) * n * F.col("syy")
    corr = F.when(~tiny_a & ~tiny_b, cov / F.sqrt(va * vb))
    return sums.where(F.col("n") >= min_days).select(
        "sector", "ticker_a", "ticker_b", F.col("n").cast("int"), corr.alias("corr"))


def return_correlation_pairs(spark: SparkSession, root: str, min_days: int = 60) -> DataFrame:
    """Correlation of daily returns for every same-sector pair with at least ``min_days`` shared dates."""
    landed = Landed(spark, root)
    return pair_correlations(member_returns(landed), sector_members(landed.constituents), min_days)


def sector_betas(member_rets: DataFrame, min_days: int = 20) -> DataFrame:
    """Beta and correlation of each member's returns against its sector's equal-weight return."""
    means = sector_means(member_rets).select("sector", "date", "mean_ret")
    joined = member_rets.join(means, ["sector", "date"], "inner").where(F.col("mean_ret").isNotNull())
    agg = joined.groupBy("sector", "ticker").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("ret", "mean_ret").alias("_cov"),
        F.var_samp("mean_ret").alias("_vm"), F.var_samp("ret").alias("_vr"))
    beta = F.when(F.col("_vm") > 0, F.col("_cov") / F.col("_vm"))
    corr = F.when((F.col("_vm") > 0) & (F.col("_vr") > 0), F.col("_cov") / F.sqrt(F.col("_vm") * F.col("_vr")))
    return agg.where(F.col("n") >= min_days).select("sector", "ticker", F.col("n").cast("int"),
                                                    beta.alias("beta"), corr.alias("corr"))


def beta_to_sector(spark: SparkSession, root: str, min_days: int = 20) -> DataFrame:
    """Each company's sensitivity of daily returns to its sector's equal-weight return."""
    return sector_betas(member_returns(Landed(spark, root)), min_days)


def close_quantiles(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact bar count and approximate median and 90th percentile of the close per ticker."""
    kept = bars.where(F.col("close").isNotNull())
    agg = kept.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.percentile_approx("close", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("ticker", "bars", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_close_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of each ticker's merged closing prices."""
    return close_quantiles(merged_prices(Landed(spark, root)))


def calendar_gaps(bars: DataFrame, max_days: int = 4) -> DataFrame:
    """Consecutive dates of a ticker more than ``max_days`` apart, with the weekdays missed between."""
    w = Window.partitionBy("ticker").orderBy("date")
    pairs = bars.select("ticker", F.col("date").alias("gap_start"), F.lead("date").over(w).alias("gap_end"))
    gaps = pairs.where(F.col("gap_end").isNotNull() & (F.datediff("gap_end", "gap_start") > max_days))
    inner_days = F.datediff("gap_end", "gap_start") - 1
    full_weeks = F.floor(inner_days / 7)
    rest_start = F.date_add(F.col("gap_start"), (full_weeks * 7 + 1).cast("int"))
    rest = F.filter(F.sequence(rest_start, F.date_sub(F.col("gap_end"), 1)),
                    lambda d: F.dayofweek(d).between(2, 6))
    rest = F.when(rest_start < F.col("gap_end"), F.size(rest)).otherwise(F.lit(0))
    return gaps.select("ticker", "gap_start", "gap_end", (full_weeks * 5 + rest).cast("int").alias("missing_weekdays"))


def price_calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes longer than a long weekend in each ticker's merged price history."""
    return calendar_gaps(merged_prices(Landed(spark, root)))


def stale(bars: DataFrame, universe: DataFrame, as_of, max_days: int = 5) -> DataFrame:
    """Universe tickers whose last bar before ``as_of`` is older than ``max_days``, or missing."""
    as_of = params.to_date(as_of)
    last = bars.where(F.col("date") < F.lit(as_of)).groupBy("ticker").agg(F.max("date").alias("last_date"))
    out = universe.join(last, "ticker", "left").select(
        "ticker", "last_date", F.datediff(F.lit(as_of), F.col("last_date")).cast("int").alias("days_stale"))
    return out.where(F.col("last_date").isNull() | (F.col("days_stale") > max_days))


def stale_tickers(spark: SparkSession, root: str, sector: str = params.SECTOR, as_of=params.DEFAULT_AS_OF,
                  max_days: int = 5) -> DataFrame:
    """Sector companies whose merged price history stops too long before the run date, or never starts."""
    landed = Landed(spark, root)
    return stale(merged_prices(landed), universe_tickers(landed.constituents, sector), as_of, max_days)


# ---------------------------------------------------------------------------
# DuckDB statements of the price rules (default parameters), used to check the plans.
def _nn(c: str) -> str:
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {c} END"


PRICE_COUNTING_CTE = """
price_counting AS (
  SELECT ticker, try_strptime(substr(trade_date, 1, 10), '%Y-%m-%d')::DATE AS date, trade_date,
         """ + ", ".join(f"{_nn(c)} AS {c}" for c in ("open", "high", "low", "close", "adj_close")) + """,
         volume, fetch_id, fetched_at
  FROM price_feed
  WHERE fetch_id IN (SELECT fetch_id FROM fetch_log WHERE status = 'ok')
    AND try_strptime(substr(trade_date, 1, 10), '%Y-%m-%d') IS NOT NULL)"""

MERGED_PRICES_CTE = PRICE_COUNTING_CTE + """,
merged_prices AS (
  SELECT ticker, date, open, high, low, close, adj_close, volume, fetch_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY fetched_at DESC, fetch_id DESC, trade_date ASC) AS rn
    FROM price_counting) t WHERE rn = 1)"""

RETURNS_CTE = MERGED_PRICES_CTE + """,
returns AS (
  SELECT ticker, date, close, prev_close, close / prev_close - 1 AS ret, ln(close / prev_close) AS log_ret
  FROM (SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
        FROM merged_prices WHERE close IS NOT NULL AND close > 0) t),
members AS (SELECT DISTINCT gics_sector AS sector, symbol AS ticker FROM constituents WHERE gics_sector IS NOT NULL),
member_returns AS (
  SELECT m.sector, r.ticker, r.date, r.ret FROM returns r JOIN members m ON r.ticker = m.ticker
  WHERE r.ret IS NOT NULL),
sector_means AS (
  SELECT sector, date, CAST(count(*) AS INTEGER) AS members, avg(ret) AS mean_ret
  FROM member_returns GROUP BY sector, date)"""

MERGE_PRICE_FETCHES_SQL = "WITH " + MERGED_PRICES_CTE + """
SELECT ticker, date, open, high, low, close, adj_close, volume, fetch_id, timezone('UTC', fetched_at) AS fetched_at
FROM merged_prices"""

PRICE_REVISIONS_SQL = "WITH " + PRICE_COUNTING_CTE + """
SELECT ticker, date, count(DISTINCT fetch_id) AS fetches, count(DISTINCT close) AS close_values,
       count(DISTINCT volume) AS volume_values, min(adj_close) AS adj_close_min, max(adj_close) AS adj_close_max,
       timezone('UTC', min(fetched_at)) AS first_fetched_at, timezone('UTC', max(fetched_at)) AS last_fetched_at
FROM price_counting GROUP BY ticker, date HAVING count(DISTINCT fetch_id) >= 2"""

DAILY_RETURNS_SQL = "WITH " + RETURNS_CTE + "\nSELECT * FROM returns"

MONTHLY_PRICE_BARS_SQL = "WITH " + MERGED_PRICES_CTE + """
SELECT ticker, strftime(date, '%Y-%m') AS month, arg_min_null(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, date) AS close, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume,
       CAST(count(*) AS INTEGER) AS days
FROM merged_prices GROUP BY ticker, strftime(date, '%Y-%m')"""

MOVING_AVERAGE_CLOSE_SQL = "WITH " + MERGED_PRICES_CTE + """
SELECT ticker, date, close,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ma50,
       CAST(count(*) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS INTEGER)
         AS bars20
FROM merged_prices WHERE close IS NOT NULL"""

ROLLING_VOLATILITY_SQL = "WITH " + RETURNS_CTE + """
SELECT ticker, date, vol20, vol20 * sqrt(252) AS vol20_annual FROM (
  SELECT ticker, date,
         CASE WHEN count(*) OVER w >= 20 THEN stddev_samp(ret) OVER w END AS vol20
  FROM returns WHERE ret IS NOT NULL
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)) t"""

MAX_DRAWDOWN_SQL = "WITH " + MERGED_PRICES_CTE + """,
kept AS (SELECT ticker, date, close FROM merged_prices WHERE close IS NOT NULL AND close > 0),
dd AS (SELECT ticker, date, close, peak, 1 - close / peak AS dd FROM (
         SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak FROM kept) t),
worst AS (SELECT ticker, max(dd) AS max_drawdown FROM dd GROUP BY ticker),
trough AS (SELECT d.ticker, min(d.date) AS trough_date, arg_min(d.peak, d.date) AS peak_value
           FROM dd d JOIN worst w ON d.ticker = w.ticker AND d.dd = w.max_drawdown GROUP BY d.ticker),
peak AS (SELECT k.ticker, min(k.date) AS peak_date FROM kept k JOIN trough t ON k.ticker = t.ticker
         WHERE k.date <= t.trough_date AND k.close = t.peak_value GROUP BY k.ticker)
SELECT w.ticker, w.max_drawdown, CASE WHEN w.max_drawdown > 0 THEN p.peak_date END AS peak_date,
       CASE WHEN w.max_drawdown > 0 THEN t.trough_date END AS trough_date
FROM worst w LEFT JOIN trough t ON w.ticker = t.ticker LEFT JOIN peak p ON w.ticker = p.ticker"""

MONTHLY_VWAP_SQL = "WITH " + MERGED_PRICES_CTE + """
SELECT ticker, month, pv / v AS vwap, CAST(coalesce(v, 0) AS BIGINT) AS volume FROM (
  SELECT ticker, strftime(date, '%Y-%m') AS month,
         sum(CASE WHEN close IS NOT NULL AND volume > 0 THEN close * volume END) AS pv,
         sum(CASE WHEN close IS NOT NULL AND volume > 0 THEN volume END) AS v
  FROM merged_prices GROUP BY ticker, strftime(date, '%Y-%m')) t"""

TOP_MOVERS_EACH_DAY_SQL = "WITH " + MERGED_PRICES_CTE + """
SELECT date, CAST(rank AS INTEGER) AS rank, ticker, change FROM (
  SELECT date, ticker, change, row_number() OVER (PARTITION BY date ORDER BY change DESC, ticker) AS rank FROM (
    SELECT date, ticker, round(((close - open) / open * 100)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS change
    FROM merged_prices
    WHERE open > 0 AND close IS NOT NULL
      AND ticker IN (SELECT symbol FROM constituents WHERE gics_sector = 'Financials')) a) b
WHERE rank <= 3"""

SECTOR_DAILY_INDEX_SQL = "WITH " + RETURNS_CTE + """
SELECT sector, date, members, mean_ret,
       100 * product(1 + mean_ret) OVER (PARTITION BY sector ORDER BY date ROWS UNBOUNDED PRECEDING) AS level
FROM sector_means"""

RETURN_CORRELATION_PAIRS_SQL = "WITH " + RETURNS_CTE + """
SELECT a.sector, a.ticker AS ticker_a, b.ticker AS ticker_b, CAST(count(*) AS INTEGER) AS n,
       CASE WHEN var_pop(a.ret) > 0 AND var_pop(b.ret) > 0 THEN corr(a.ret, b.ret) END AS corr
FROM member_returns a JOIN member_returns b ON a.sector = b.sector AND a.date = b.date AND a.ticker < b.ticker
GROUP BY a.sector, a.ticker, b.ticker HAVING count(*) >= 60"""

BETA_TO_SECTOR_SQL = "WITH " + RETURNS_CTE + """
SELECT r.sector, r.ticker, CAST(count(*) AS INTEGER) AS n,
       CASE WHEN var_samp(s.mean_ret) > 0 THEN covar_samp(r.ret, s.mean_ret) / var_samp(s.mean_ret) END AS beta,
       CASE WHEN var_samp(s.mean_ret) > 0 AND var_samp(r.ret) > 0
            THEN covar_samp(r.ret, s.mean_ret) / sqrt(var_samp(s.mean_ret) * var_samp(r.ret)) END AS corr
FROM member_returns r JOIN sector_means s ON r.sector = s.sector AND r.date = s.date
GROUP BY r.sector, r.ticker HAVING count(*) >= 20"""

PRICE_CALENDAR_GAPS_SQL = "WITH " + MERGED_PRICES_CTE + """
SELECT ticker, gap_start, gap_end,
       CAST((SELECT count(*) FROM generate_series(gap_start + 1, gap_end - 1, INTERVAL 1 DAY) g(d)
             WHERE isodow(g.d) <= 5) AS INTEGER) AS missing_weekdays
FROM (SELECT ticker, date AS gap_start, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS gap_end
      FROM merged_prices) t
WHERE gap_end IS NOT NULL AND gap_end - gap_start > 4"""

STALE_TICKERS_SQL = "WITH " + MERGED_PRICES_CTE + """,
universe AS (SELECT DISTINCT symbol AS ticker FROM constituents WHERE gics_sector = 'Financials'),
last AS (SELECT ticker, max(date) AS last_date FROM merged_prices WHERE date < DATE '2022-06-17' GROUP BY ticker)
SELECT u.ticker, l.last_date, CAST(DATE '2022-06-17' - l.last_date AS INTEGER) AS days_stale
FROM universe u LEFT JOIN last l ON u.ticker = l.ticker
WHERE l.last_date IS NULL OR DATE '2022-06-17' - l.last_date > 5"""
