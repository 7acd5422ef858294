"""The rankings as past runs would have published them, each from what had landed by then.

Every fetch is summed up once.  A sum then counts for all run dates on which its fetch was the
current one, so many dates cost one pass over the feeds, not one build each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import params
from ledgerline.functions.dates import feed_date, month_key, review_date, review_date_text
from ledgerline.functions.numbers import nan_to_null, round_half_up
from ledgerline.plans.dimensions import COMPANY_CTE, MONTHS_CTE, company_dimension, month_dimension
from ledgerline.plans.facts import DECODED_CTE, REVIEW_DATE_SQL
from ledgerline.sources.fetches import ok_fetches
from ledgerline.sources.landed import Landed
from ledgerline.sources.responses import decode_reviews

FIRST_RUN = dt.date(2022, 5, 1)


def monthly_runs(first: dt.date, latest: dt.date) -> list[dt.date]:
    """The first day of every month from ``first`` up to the first one after ``latest``."""
    months = (latest.year - first.year) * 12 + latest.month - first.month + 2
    return [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(months)]


def _runs_between(runs: list[dt.date], since: Column, until: Column) -> Column:
    """The run dates after ``since`` and, unless it is null, not after ``until``; one row each."""
    def seen(run: Column) -> Column:
        start = run.cast("timestamp")
        return (start > since) & (until.isNull() | (start <= until))
    return F.explode(F.filter(F.array(*[F.lit(r) for r in runs]).cast("array<date>"), seen)).alias("run_date")


def current_at(runs: list[dt.date], fetch_log: DataFrame, feed: str) -> DataFrame:
    """``(run_date, fetch_id)``: the fetches of ``feed`` that each run reads."""
    following = F.lead("started_at").over(Window.partitionBy("ticker").orderBy("started_at", "fetch_id"))
    return ok_fetches(fetch_log, [feed]).withColumn("_next", following) \
        .select("fetch_id", _runs_between(runs, F.col("started_at"), F.col("_next")))


def _mean_per_run(rows: DataFrame, current: DataFrame, values: list[str]) -> DataFrame:
    """Mean of each value over a ticker's rows of the fetches that a run reads."""
    sums = rows.groupBy("fetch_id", "ticker").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(v) for v in values])
    return sums.join(current, "fetch_id").groupBy("run_date", "ticker") \
        .agg(*[(F.sum(v) / F.sum("_n")).alias(v) for v in values])


def _complete(rows: DataFrame, columns: list[str]) -> DataFrame:
    for c in columns:
        rows = rows.where(nan_to_null(F.col(c).cast("double")).isNotNull())
    return rows


def price_levels(landed: Landed, runs: list[dt.date], end: dt.date) -> DataFrame:
    """Price level per run and ticker over the bars from the first extracted day up to ``end``."""
    first = params.PRICE_START
    text_window = (F.col("trade_date") >= first.isoformat()) & (F.col("trade_date") < (end + dt.timedelta(1)).isoformat())
    bars = landed.price_feed.where(text_window & feed_date("trade_date").between(F.lit(first), F.lit(end)))
    bars = _complete(bars, ["open", "high", "low", "close", "adj_close", "volume"])
    return _mean_per_run(bars, current_at(runs, landed.fetch_log, "prices"), ["high", "low"]) \
        .select("run_date", "ticker", round_half_up(F.col("high") + F.col("low") / 2, 2).alias("value"))


def esg_levels(landed: Landed, runs: list[dt.date], year: int) -> DataFrame:
    """Mean total score of one year per run and ticker; its first day does not count."""
    date = feed_date("score_date")
    scores = landed.esg_feed.where((date > F.lit(dt.date(year, 1, 1))) & (date <= F.lit(dt.date(year, 12, 31))))
    scores = _complete(scores, ["e_score", "s_score", "g_score", "total_score"])
    return _mean_per_run(scores, current_at(runs, landed.fetch_log, "esg"), ["total_score"]) \
        .select("run_date", "ticker", F.col("total_score").alias("value"))


def rating_levels(landed: Landed, runs: list[dt.date], months: DataFrame) -> DataFrame:
    """Mean rating per run and ticker over the reviews of all responses requested before the run."""
    reviews = decode_reviews(landed.review_responses, ("requested_at",)).select(
        "ticker", "requested_at", F.col("rating").try_cast("double").alias("rating"),
        month_key(review_date(review_date_text("author_info"))).alias("month_year"))
    first_seen = F.date_trunc("month", F.col("requested_at") - F.expr("INTERVAL 1 MICROSECOND"))
    sums = reviews.join(F.broadcast(months), "month_year", "left_semi").groupBy("ticker", first_seen.alias("seen")) \
        .agg(F.sum("rating").alias("stars"), F.count("rating").alias("rated"))
    of_ticker = Window.partitionBy("ticker").orderBy("seen")
    so_far = of_ticker.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A month's responses count from its end until those of the next month with any do.
    states = sums.select("ticker", F.try_divide(F.sum("stars").over(so_far), F.sum("rated").over(so_far)).alias("value"),
                         "seen", F.lead("seen").over(of_ticker).alias("until"))
    return states.select("ticker", "value", _runs_between(runs, F.col("seen"), F.col("until")))


def rankings_at(landed: Landed, runs: list[dt.date], k: int = 10, end: dt.date = dt.date(2021, 12, 31), year: int = 2021) -> DataFrame:
    """The rating, price and ESG rankings of every run date, ``k`` rows each.

    ``end`` has to lie before the first run: a run's own price window ends on its date.
    """
    months = month_dimension(landed.spark)
    levels = price_levels(landed, runs, end).withColumn("report", F.lit("price_ranking")) \
        .unionByName(esg_levels(landed, runs, year).withColumn("report", F.lit("esg_ranking"))) \
        .unionByName(rating_levels(landed, runs, months).withColumn("report", F.lit("rating_ranking")))
    named = levels.join(company_dimension(landed.constituents).select("ticker", "security").distinct(), "ticker")
    rising = F.when(F.col("report") == "rating_ranking", F.col("value"))
    falling = F.when(F.col("report") != "rating_ranking", F.col("value"))
    place = F.row_number().over(Window.partitionBy("run_date", "report").orderBy(
        rising.asc_nulls_first(), falling.desc_nulls_last(), "ticker", "security"))
    return named.withColumn("_place", place).where(F.col("_place") <= k).select(
        "run_date", "report", (F.col("_place") - 1).alias("row_no"), "ticker", "security", "value")


def replay_published_rankings(spark: SparkSession, root: str, first: dt.date = FIRST_RUN) -> DataFrame:
    """The rankings of a run on the first day of every month, none of which sees later data."""
    landed = Landed(spark, root)
    latest = landed.fetch_log.agg(F.to_date(F.max("started_at")).alias("day")).first()["day"]
    return rankings_at(landed, monthly_runs(first, latest or first))


# Every run selects its fetches and reviews anew.
REPLAY_PUBLISHED_RANKINGS_SQL = "WITH " + ",".join([COMPANY_CTE, MONTHS_CTE, DECODED_CTE]) + """,
runs AS (SELECT unnest(generate_series(DATE '2022-05-01', (SELECT date_trunc('month', max(started_at)) + INTERVAL 1 MONTH FROM fetch_log)::DATE,
                                       INTERVAL 1 MONTH))::DATE AS run_date),
seen AS (SELECT run_date, feed, fetch_id FROM (
  SELECT r.run_date, f.feed, f.fetch_id, row_number() OVER (PARTITION BY r.run_date, f.ticker, f.feed ORDER BY f.started_at DESC, f.fetch_id DESC) AS rn
  FROM runs r JOIN fetch_log f ON f.status = 'ok' AND f.started_at < r.run_date) WHERE rn = 1),
levels AS (
  SELECT run_date, 'price_ranking' AS report, ticker, round((avg(high) + avg(low) / 2)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS value
  FROM price_feed p JOIN seen s ON p.fetch_id = s.fetch_id AND s.feed = 'prices'
  WHERE try_strptime(substr(trade_date, 1, 10), '%Y-%m-%d') BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
    AND NOT isnan(open + high + low + close + adj_close + volume)
  GROUP BY ALL
  UNION ALL
  SELECT run_date, 'esg_ranking', ticker, avg(total_score)
  FROM esg_feed e JOIN seen s ON e.fetch_id = s.fetch_id AND s.feed = 'esg'
  WHERE try_strptime(substr(score_date, 1, 10), '%Y-%m-%d') BETWEEN DATE '2021-01-02' AND DATE '2021-12-31'
    AND NOT isnan(e_score + s_score + g_score + total_score)
  GROUP BY ALL
  UNION ALL
  SELECT run_date, 'rating_ranking', d.ticker, avg(TRY_CAST(d.rating AS DOUBLE))
  FROM runs r JOIN review_responses q ON q.requested_at < r.run_date JOIN decoded d ON d.response_id = q.response_id
  WHERE strftime(""" + REVIEW_DATE_SQL.format(c="split_part(d.author_info, ' - ', 1)") + """, '%Y-%m') IN (SELECT month_year FROM months)
  GROUP BY ALL)
SELECT * FROM (
  SELECT run_date, report, CAST(row_number() OVER (PARTITION BY run_date, report ORDER BY
           CASE WHEN report = 'rating_ranking' THEN value END ASC NULLS FIRST,
           CASE WHEN report <> 'rating_ranking' THEN value END DESC NULLS LAST, ticker, security) - 1 AS INTEGER) AS row_no,
         ticker, security, value
  FROM levels JOIN (SELECT DISTINCT ticker, security FROM company) USING (ticker))
WHERE row_no < 10"""
