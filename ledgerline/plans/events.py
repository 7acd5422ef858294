"""How share prices move around events: index changes and changes of ESG scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.esg import merged_esg
from ledgerline.plans.listings import snapshot_changes
from ledgerline.plans.prices import merged_prices, returns
from ledgerline.sources.landed import Landed


def score_changes(scores: DataFrame) -> DataFrame:
    """``(event, ticker, date)`` of every score above (``esg_up``) or below (``esg_down``) the one before."""
    before = F.lag("total_score").over(Window.partitionBy("ticker").orderBy("date"))
    change = F.col("total_score") - F.col("_before")
    return scores.where("total_score IS NOT NULL").withColumn("_before", before).where(change != 0) \
        .select(F.when(change > 0, "esg_up").otherwise("esg_down").alias("event"), "ticker", "date")


def event_returns(rets: DataFrame, events: DataFrame, days: int = 10, max_wait: int = 7) -> DataFrame:
    """Mean abnormal return per kind of event for each day from ``-days`` to ``days``.

    A return is abnormal by what it differs from the mean of all tickers that day.  Day 0 is the
    ticker's first return on or after the event; the event counts if that is at most ``max_wait``
    calendar days later and the ticker has a return for every day.

    Returns and events stand in one timeline per ticker, where each knows how many returns came
    before it.  The returns around an event are then a range of those numbers, so nothing is joined.
    """
    rets = rets.where("ret IS NOT NULL")
    market = rets.groupBy("date").agg(F.avg("ret").alias("_market"))
    abnormal = rets.join(market, "date").select("ticker", "date", F.struct("date", (F.col("ret") - F.col("_market")).alias("value")).alias("moved"))
    timeline = abnormal.unionByName(events.select("event", "ticker", "date").distinct(), True)
    of_ticker = Window.partitionBy("ticker")
    # Events come before the return of their own day, which is their day 0.
    so_far = of_ticker.orderBy("date", F.col("moved").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    around = of_ticker.orderBy("returns").rangeBetween(1 - days, 1 + days)
    told = timeline.withColumn("returns", F.count("moved").over(so_far)).withColumn("around", F.collect_list("moved").over(around)) \
        .where(F.col("event").isNotNull() & (F.size("around") == 2 * days + 1)) \
        .where(F.datediff(F.get("around", F.lit(days))["date"], "date") <= max_wait)
    by_day = told.select("event", F.posexplode("around").alias("_place", "moved")) \
        .groupBy("event", (F.col("_place") - days).cast("int").alias("day")) \
        .agg(F.count(F.lit(1)).alias("events"), F.avg("moved.value").alias("mean_abnormal"))
    since = Window.partitionBy("event").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_day.withColumn("cumulative", F.sum("mean_abnormal").over(since))


def company_event_returns(spark: SparkSession, root: str) -> DataFrame:
    """Mean abnormal returns around index additions, removals and rises and falls of ESG scores."""
    landed = Landed(spark, root)
    listed = snapshot_changes(landed.listing_snapshots).select(
        F.col("change").alias("event"), F.col("symbol").alias("ticker"), F.to_date("to_fetched_at").alias("date"))
    return event_returns(returns(merged_prices(landed)), listed.unionByName(score_changes(merged_esg(landed))))
