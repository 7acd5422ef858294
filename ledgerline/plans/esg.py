"""Merged ESG score history and the ESG analytics computed from it and from the ESG fact."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.incremental import FetchedHistory, apply_new_fetches
from ledgerline.operators.upsert import upsert_latest
from ledgerline.plans.facts import CURATED_CTES as _CURATED, Curated
from ledgerline.session import checkpoint_dir, scratch_path
from ledgerline.sources.fetches import counting_esg_rows
from ledgerline.sources.landed import Landed

ESG_HISTORY_COLUMNS = ["ticker", "date", "e_score", "s_score", "g_score", "total_score", "fetch_id"]
SCORES = ["e_score", "s_score", "g_score", "total_score"]


def _latest_score() -> list:
    return [F.col("fetched_at").desc(), F.col("fetch_id").desc(), F.col("score_date").asc()]


def esg_history(landed: Landed) -> FetchedHistory:
    """How the score history is kept from the landed ESG fetches."""
    return FetchedHistory(landed.esg_feed, counting_esg_rows, ["ticker", "date"], _latest_score(),
                          [*ESG_HISTORY_COLUMNS, "fetched_at", "score_date"], SCORES)


def merge_esg(counting_rows: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One score per (ticker, date) from the latest fetch; within a fetch the smallest score_date text."""
    stored = [*ESG_HISTORY_COLUMNS, "fetched_at", "score_date"]
    batch = counting_rows.select(*stored)
    if history is not None:
        history = history.select(*stored)
    return upsert_latest(history, batch, ["ticker", "date"], _latest_score())


def merged_esg(landed: Landed) -> DataFrame:
    """The merged ESG history of every 'ok' fetch of the landing folder."""
    return merge_esg(counting_esg_rows(landed.esg_feed, landed.fetch_log)).select(*ESG_HISTORY_COLUMNS)


def merge_esg_fetches(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Upsert the 'ok' ESG fetches that the persistent score history lacks, and return it."""
    landed = Landed(spark, root)
    path = history_path or scratch_path(spark, "esg_history")
    return apply_new_fetches(spark, path, landed.fetch_log, esg_history(landed)).select(*ESG_HISTORY_COLUMNS)


def total_mismatches(history: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Scores whose total differs from the sum of its three parts by more than ``tolerance``."""
    complete = history.dropna(subset=SCORES)
    parts = F.col("e_score") + F.col("s_score") + F.col("g_score")
    out = complete.select("ticker", "date", "total_score", parts.alias("component_sum"))
    out = out.withColumn("difference", F.col("total_score") - F.col("component_sum"))
    return out.where(F.abs(F.col("difference")) > tolerance)


def esg_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Merged ESG scores whose total differs from the sum of its three parts."""
    return total_mismatches(merged_esg(Landed(spark, root)))


def subindustry_percentiles(esg: DataFrame, company: DataFrame, year: int = 2021) -> DataFrame:
    """Each company's mean total score for a year, ranked among its sub-industry peers."""
    rows = esg.where(F.col("date").between(F.lit(_dt.date(year, 1, 1)), F.lit(_dt.date(year, 12, 31))))
    per_company = rows.select("ticker_id", "total_score").join(
        company.select("ticker_id", "ticker", "subindustry"), "ticker_id", "inner") \
        .groupBy("ticker_id", "ticker", "subindustry").agg(F.avg("total_score").alias("mean_total"))
    peers = Window.partitionBy("subindustry")
    ranked = per_company.withColumn("peers", F.count(F.lit(1)).over(peers).cast("int")) \
        .withColumn("_rank", F.rank().over(peers.orderBy("mean_total")))
    pct = F.when(F.col("peers") > 1, (F.col("_rank") - 1) / (F.col("peers") - 1)).otherwise(F.lit(0.0))
    return ranked.select("ticker_id", "ticker", "subindustry", "mean_total", "peers", pct.alias("percentile"))


def esg_subindustry_percentile(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Where each company's mean ESG score for a year stands among its sub-industry peers."""
    c = Curated(spark, root)
    return subindustry_percentiles(c.rows("esg_scores"), c.company, year)


def yearly_changes(esg: DataFrame) -> DataFrame:
    """First and last total score of each company and year, and the change between them."""
    rows = esg.withColumn("year", F.year("date"))
    agg = rows.groupBy("ticker_id", "year").agg(
        F.first("ticker").alias("ticker"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min_by("total_score", F.struct(F.col("date"), -F.col("index"))).alias("first_total"),
        F.max_by("total_score", F.struct(F.col("date"), F.col("index"))).alias("last_total"),
        F.count(F.lit(1)).alias("scores"))
    return agg.select("ticker_id", F.col("year").cast("int"), "ticker", "first_date", "last_date",
                      "first_total", "last_total", (F.col("last_total") - F.col("first_total")).alias("change"),
                      "scores")


def esg_yearly_change(spark: SparkSession, root: str) -> DataFrame:
    """Change in each company's total ESG score from its first to its last score of each year."""
    return yearly_changes(Curated(spark, root).esg_scores)


def asof_scores(bars: DataFrame, esg: DataFrame) -> DataFrame:
    """Attach to each bar the latest ESG score of the same company dated on or before the bar.

    Both tables are stacked and ordered per company by date, scores before bars
    of the same date; a running ``last(ignorenulls)`` carries the latest score
    forward.  One sort per company, no range join and no pairs of rows.
    """
    b = bars.select("ticker_id", "date", F.lit(1).alias("_kind"), F.col("index").alias("_order"),
                    "index", "closing", F.lit(None).cast("struct<esg_date:date,total_score:double>").alias("_s"))
    s = esg.select("ticker_id", "date", F.lit(0).alias("_kind"), F.col("index").alias("_order"),
                   F.lit(None).cast("bigint").alias("index"), F.lit(None).cast("double").alias("closing"),
                   F.struct(F.col("date").alias("esg_date"), F.col("total_score")).alias("_s"))
    w = Window.partitionBy("ticker_id").orderBy("date", "_kind", "_order") \
        .rowsBetween(Window.unboundedPreceding, 0)
    carried = b.unionByName(s).withColumn("_last", F.last("_s", ignorenulls=True).over(w))
    return carried.where(F.col("_kind") == 1).select(
        "index", "ticker_id", "date", "closing", F.col("_last.esg_date").alias("esg_date"),
        F.col("_last.total_score").alias("total_score"))


def esg_price_asof(spark: SparkSession, root: str) -> DataFrame:
    """Every daily bar with the company's most recent ESG score known on that day."""
    c = Curated(spark, root)
    return asof_scores(c.stockprices, c.esg_scores)


def esg_points(history: DataFrame, year: int) -> DataFrame:
    """Per ticker, the mean E, S and G scores of its complete scores in one year."""
    rows = history.where(F.year("date") == year).dropna(subset=["e_score", "s_score", "g_score"])
    return rows.groupBy("ticker").agg(F.avg("e_score").alias("e_mean"), F.avg("s_score").alias("s_mean"),
                                      F.avg("g_score").alias("g_mean"))


def _nearest(centres: list[tuple[float, float, float]]):
    cols = [F.col("e_mean"), F.col("s_mean"), F.col("g_mean")]
    dists = [F.sqrt(sum((c - F.lit(float(v))) ** 2 for c, v in zip(cols, centre))) for centre in centres]
    best_i, best_d = F.lit(0), dists[0]
    for i, d in enumerate(dists[1:], start=1):
        closer = d < best_d
        best_i = F.when(closer, F.lit(i)).otherwise(best_i)
        best_d = F.when(closer, d).otherwise(best_d)
    return best_i.cast("int"), best_d


def kmeans_profiles(points: DataFrame, k: int = 4, max_iter: int = 50) -> DataFrame:
    """Lloyd's k-means over (e_mean, s_mean, g_mean), seeded by the k smallest tickers.

    Only the k centres travel to the driver each round; assignment is a column
    expression over the distributed points and the new centres one grouped mean.
    """
    checkpoint_dir(points.sparkSession)
    points = points.checkpoint(eager=True)
    seeds = points.orderBy("ticker").limit(k).collect()
    centres = [(r["e_mean"], r["s_mean"], r["g_mean"]) for r in seeds]
    if not centres:
        return points.select("ticker", F.lit(None).cast("int").alias("cluster"), "e_mean", "s_mean", "g_mean",
                             F.lit(None).cast("double").alias("distance"))
    previous = None
    for _ in range(max_iter):
        cluster, _d = _nearest(centres)
        assigned = points.select("ticker", "e_mean", "s_mean", "g_mean", cluster.alias("cluster")) \
            .checkpoint(eager=True)
        means = {r["cluster"]: (r["e"], r["s"], r["g"]) for r in assigned.groupBy("cluster").agg(
            F.avg("e_mean").alias("e"), F.avg("s_mean").alias("s"), F.avg("g_mean").alias("g")).collect()}
        centres = [means.get(i, centres[i]) for i in range(len(centres))]
        if previous is not None:
            changed = assigned.join(previous.select("ticker", F.col("cluster").alias("_prev")), "ticker") \
                .where(F.col("cluster") != F.col("_prev")).limit(1).count()
            if changed == 0:
                break
        previous = assigned
    final = assigned
    centre_e = F.element_at(F.array(*[F.lit(float(c[0])) for c in centres]), F.col("cluster") + 1)
    centre_s = F.element_at(F.array(*[F.lit(float(c[1])) for c in centres]), F.col("cluster") + 1)
    centre_g = F.element_at(F.array(*[F.lit(float(c[2])) for c in centres]), F.col("cluster") + 1)
    dist = F.sqrt((F.col("e_mean") - centre_e) ** 2 + (F.col("s_mean") - centre_s) ** 2
                  + (F.col("g_mean") - centre_g) ** 2)
    return final.select("ticker", "cluster", "e_mean", "s_mean", "g_mean", dist.alias("distance"))


def esg_profile_clusters(spark: SparkSession, root: str, year: int = 2021, k: int = 4,
                         max_iter: int = 50) -> DataFrame:
    """Group companies into ESG profiles by k-means over their mean E, S and G scores for a year."""
    return kmeans_profiles(esg_points(merged_esg(Landed(spark, root)), year), k, max_iter)



# ---------------------------------------------------------------------------
# DuckDB statements of the ESG rules (default parameters), used to check the plans.
def _nn(c: str) -> str:
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {c} END"


MERGED_ESG_CTE = """
esg_counting AS (
  SELECT ticker, try_strptime(substr(score_date, 1, 10), '%Y-%m-%d')::DATE AS date, score_date,
         """ + ", ".join(f"{_nn(c)} AS {c}" for c in SCORES) + """, fetch_id, fetched_at
  FROM esg_feed
  WHERE fetch_id IN (SELECT fetch_id FROM fetch_log WHERE status = 'ok')
    AND try_strptime(substr(score_date, 1, 10), '%Y-%m-%d') IS NOT NULL),
merged_esg AS (
  SELECT ticker, date, e_score, s_score, g_score, total_score, fetch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY fetched_at DESC, fetch_id DESC, score_date ASC) AS rn
    FROM esg_counting) t WHERE rn = 1)"""

MERGE_ESG_FETCHES_SQL = "WITH " + MERGED_ESG_CTE + "\nSELECT * FROM merged_esg"

ESG_TOTAL_MISMATCH_SQL = "WITH " + MERGED_ESG_CTE + """
SELECT ticker, date, total_score, component_sum, total_score - component_sum AS difference FROM (
  SELECT ticker, date, total_score, e_score + s_score + g_score AS component_sum FROM merged_esg
  WHERE e_score IS NOT NULL AND s_score IS NOT NULL AND g_score IS NOT NULL AND total_score IS NOT NULL) t
WHERE abs(total_score - component_sum) > 0.005"""

ESG_SUBINDUSTRY_PERCENTILE_SQL = "WITH " + _CURATED + """,
per_company AS (
  SELECT e.ticker_id, c.ticker, c.subindustry, avg(e.total_score) AS mean_total
  FROM esg_scores e JOIN company c ON e.ticker_id = c.ticker_id
  WHERE e.date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
  GROUP BY e.ticker_id, c.ticker, c.subindustry)
SELECT ticker_id, ticker, subindustry, mean_total, peers,
       CASE WHEN peers > 1 THEN (rnk - 1) / (peers - 1) ELSE 0.0 END AS percentile
FROM (SELECT *, CAST(count(*) OVER (PARTITION BY subindustry) AS INTEGER) AS peers,
             rank() OVER (PARTITION BY subindustry ORDER BY mean_total) AS rnk FROM per_company) t"""

ESG_YEARLY_CHANGE_SQL = "WITH " + _CURATED + """
SELECT ticker_id, CAST(year AS INTEGER) AS year, ticker, first_date, last_date, first_total, last_total,
       last_total - first_total AS change, scores
FROM (SELECT ticker_id, year(date) AS year, first(ticker) AS ticker, min(date) AS first_date,
             max(date) AS last_date,
             arg_min(total_score, (date, -index)) AS first_total,
             arg_max(total_score, (date, index)) AS last_total, count(*) AS scores
      FROM esg_scores GROUP BY ticker_id, year(date)) t"""

ESG_PRICE_ASOF_SQL = "WITH " + _CURATED + """
SELECT p.index, p.ticker_id, p.date, p.closing, e.date AS esg_date, e.total_score
FROM stockprices p ASOF LEFT JOIN (
  SELECT ticker_id, date, total_score FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker_id, date ORDER BY index DESC) AS rn FROM esg_scores) s
  WHERE rn = 1) e
ON p.ticker_id = e.ticker_id AND p.date >= e.date"""
