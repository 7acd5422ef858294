"""Comparing companies with each other, and how much a share may lose."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import blockwise
from ledgerline.plans.facts import CURATED_CTES, Curated
from ledgerline.plans.prices import MAX_DRAWDOWN_SQL, drawdowns, merged_prices, returns
from ledgerline.session import checkpoint_dir
from ledgerline.sources.landed import Landed

cloudpickle.register_pickle_by_value(blockwise)

TRAITS = ["total_assets", "margin", "return_on_equity", "total_score", "max_drawdown"]


def company_traits(financials: DataFrame, scores: DataFrame, falls: DataFrame) -> DataFrame:
    """``(ticker, *TRAITS)`` of every company that has them all: size, profitability, ESG score and price risk."""
    year = F.max_by(F.struct("total_assets", "total_revenue", "net_income", "total_shareholder_equity"), F.struct("month_year", "index"))
    latest = financials.groupBy("ticker").agg(year.alias("y")).select(
        "ticker", "y.total_assets", F.try_divide("y.net_income", "y.total_revenue").alias("margin"),
        F.try_divide("y.net_income", "y.total_shareholder_equity").alias("return_on_equity"))
    score = scores.groupBy("ticker").agg(F.max_by("total_score", F.struct("date", "index")).alias("total_score"))
    return latest.join(score, "ticker").join(falls.select("ticker", "max_drawdown"), "ticker").select("ticker", *TRAITS).dropna()


def nearest_peers(traits: DataFrame, k: int = 5, tile: int = 1000) -> DataFrame:
    """Each ticker's ``k`` nearest others by their places in every trait.

    A place is the number of smaller values.  Every ticker is held against all others, in blocks:
    a task compares two tiles of about ``tile`` tickers and keeps ``k`` for each, so neither the
    pairs nor all tickers ever stand in one place.
    """
    checkpoint_dir(traits.sparkSession)
    long = traits.select("ticker", F.posexplode(F.array(*[F.col(c).cast("double") for c in TRAITS])).alias("trait", "value"))
    place = F.rank().over(Window.partitionBy("trait").orderBy("value")) - 1
    placed = long.withColumn("place", place).groupBy("ticker").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("trait", "place"))), lambda p: p["place"]).alias("places")).checkpoint()
    tiles = -(-placed.count() // tile)
    if not tiles:
        return placed.select("ticker", F.lit(0).alias("rank"), F.col("ticker").alias("peer"), F.lit(0).cast("long").alias("distance"))
    tiled = placed.withColumn("_tile", F.pmod(F.xxhash64("ticker"), F.lit(tiles))) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    sides = tiled.select(F.col("_tile").alias("a"), F.col("_other").alias("b"), F.lit(True).alias("asks"), "ticker", "places").unionByName(
        tiled.select(F.col("_other").alias("a"), F.col("_tile").alias("b"), F.lit(False).alias("asks"), "ticker", "places"))
    near = sides.groupBy("a", "b").applyInPandas(lambda pdf: blockwise.nearest_in_tile(pdf, k), "ticker string, peer string, distance long")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy("distance", "peer"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("ticker", "rank", "peer", "distance")


def company_peers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The most similar others of each company, to compare it with."""
    curated = Curated(spark, root)
    return nearest_peers(company_traits(curated.financials, curated.esg_scores, drawdowns(merged_prices(curated.landed))), k)


def loss_risk(rets: DataFrame, horizon: int = 20, min_returns: int = 250, trials: int = 200_000) -> DataFrame:
    """``(ticker, returns, loss_95, loss_99)``: losses exceeded with a chance of 5% and 1%.

    Each of ``horizon`` days takes one of the ticker's daily returns at random; a gain is a negative
    loss.  With 200,000 trials the true chances are 5% and 1% within 0.3 and 0.15 points.  A group
    holds one return per trading day of one ticker.
    """
    known = rets.where("ret IS NOT NULL").select("ticker", "ret")
    return known.groupBy("ticker").applyInPandas(
        lambda pdf: blockwise.resampled_losses(pdf, horizon, trials, (0.05, 0.01)) if len(pdf) >= min_returns else pdf.iloc[:0, :0],
        "ticker string, returns long, loss_95 double, loss_99 double")


def monthly_loss_risk(spark: SparkSession, root: str, horizon: int = 20) -> DataFrame:
    """How much each share could lose within a month if past daily returns recur at random."""
    return loss_risk(returns(merged_prices(Landed(spark, root))), horizon)


COMPANY_PEERS_SQL = "WITH " + CURATED_CTES + ", falls AS (" + MAX_DRAWDOWN_SQL + """),
years AS (SELECT * FROM financials QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY month_year DESC, index DESC) = 1),
latest AS (SELECT * FROM esg_scores QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, index DESC) = 1),
traits AS (
  SELECT ticker, total_assets AS a, net_income / nullif(total_revenue, 0) AS b, net_income / nullif(total_shareholder_equity, 0) AS c,
         total_score AS d, max_drawdown AS e
  FROM years JOIN latest USING (ticker) JOIN falls USING (ticker)),
placed AS (
  SELECT ticker, rank() OVER (ORDER BY a) AS a, rank() OVER (ORDER BY b) AS b, rank() OVER (ORDER BY c) AS c,
         rank() OVER (ORDER BY d) AS d, rank() OVER (ORDER BY e) AS e
  FROM traits WHERE a + b + c + d + e IS NOT NULL),
pairs AS (
  SELECT x.ticker, y.ticker AS peer, CAST((x.a-y.a)**2 + (x.b-y.b)**2 + (x.c-y.c)**2 + (x.d-y.d)**2 + (x.e-y.e)**2 AS BIGINT) AS distance
  FROM placed x JOIN placed y ON x.ticker <> y.ticker)
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY distance, peer) AS INTEGER) AS rank, peer, distance
FROM pairs QUALIFY rank <= 5"""
