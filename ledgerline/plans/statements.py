"""Financial statements: long provider lines pivoted to one row per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import params
from ledgerline.functions.numbers import nan_to_null
from ledgerline.operators.incremental import FetchedHistory, apply_new_fetches
from ledgerline.plans.dimensions import sector_rows
from ledgerline.session import scratch_path
from ledgerline.sources.fetches import CURRENT_FETCH_CTE, rows_of_current_fetch, rows_of_ok_fetches
from ledgerline.sources.landed import STATEMENTS, Landed

BALANCE_METRICS = {"totalAssets": "total_assets", "totalLiab": "total_liability",
                   "totalStockholderEquity": "total_shareholder_equity"}
INCOME_METRICS = {"totalRevenue": "total_revenue", "grossProfit": "gross_profit", "netIncome": "net_income"}
CASH_FLOW_METRICS = {"totalCashFromOperatingActivities": "total_operating_cashflow"}


def statement_periods(lines: DataFrame, statement: str, metrics: dict[str, str]) -> DataFrame:
    """One row per (ticker, end_date) of one statement, chosen metrics as columns (NaN as null).

    The pivot values are given, so Spark needs no extra pass to find them and
    the pivot is a single hash aggregate with partial aggregation.
    """
    rows = lines.where(F.col("statement") == F.lit(statement)) \
        .select("ticker", "end_date", "metric", nan_to_null("value").alias("value"))
    wide = rows.groupBy("ticker", "end_date").pivot("metric", list(metrics)).agg(F.max("value"))
    return wide.select("ticker", "end_date", *[F.col(f"`{m}`").alias(name) for m, name in metrics.items()])


def universe_lines(landed: Landed, statement: str, sector: str) -> DataFrame:
    """Lines of each universe ticker's current fetch of one statement."""
    universe = sector_rows(landed.constituents, sector).select(F.col("symbol").alias("ticker"))
    lines = rows_of_current_fetch(landed.statement_lines, landed.fetch_log, [statement])
    return lines.join(universe, "ticker", "left_semi")


def _pivot_job(spark, root, statement, metrics, sector):
    return statement_periods(universe_lines(Landed(spark, root), statement, sector), statement, metrics)


def pivot_balance_sheet(spark: SparkSession, root: str, sector: str = params.SECTOR) -> DataFrame:
    """Balance sheets of the sector universe, one row per period."""
    return _pivot_job(spark, root, "balance_sheet", BALANCE_METRICS, sector)


def pivot_income_statement(spark: SparkSession, root: str, sector: str = params.SECTOR) -> DataFrame:
    """Income statements of the sector universe, one row per period."""
    return _pivot_job(spark, root, "income_statement", INCOME_METRICS, sector)


def pivot_cash_flow(spark: SparkSession, root: str, sector: str = params.SECTOR) -> DataFrame:
    """Cash-flow statements of the sector universe, one row per period."""
    return _pivot_job(spark, root, "cash_flow", CASH_FLOW_METRICS, sector)


def all_metrics(lines: DataFrame) -> DataFrame:
    """Every reported metric per (ticker, end_date) as a map, and how many statements report the period.

    A metric reported by two statements for one period keeps the larger value.
    The map is built from one aggregated row per (ticker, end_date, metric), so
    its size is bounded by the number of distinct metric names.
    """
    per_metric = (lines.select("ticker", "end_date", "statement", "metric", nan_to_null("value").alias("value"))
                  .groupBy("ticker", "end_date", "metric")
                  .agg(F.max("value").alias("value")))
    metric_map = (per_metric.where(F.col("value").isNotNull())
                  .groupBy("ticker", "end_date")
                  .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("metric", "value"))))
                       .alias("metrics")))
    statements = lines.groupBy("ticker", "end_date").agg(F.count_distinct("statement").cast("int")
                                                          .alias("statements"))
    return statements.join(metric_map, ["ticker", "end_date"], "left").select(
        "ticker", "end_date",
        F.coalesce(F.col("metrics"), F.create_map().cast("map<string,double>")).alias("metrics"),
        "statements")


def all_metric_statements(spark: SparkSession, root: str) -> DataFrame:
    """All metrics of each ticker's current statement fetches, one map per period."""
    landed = Landed(spark, root)
    lines = rows_of_current_fetch(landed.statement_lines, landed.fetch_log, list(STATEMENTS))
    return all_metrics(lines)


def _counting_lines(lines: DataFrame, fetch_log: DataFrame) -> DataFrame:
    return rows_of_ok_fetches(lines, fetch_log).withColumn("value", nan_to_null("value"))


def statement_history(landed: Landed) -> FetchedHistory:
    """How the history of statement lines is kept from the landed statement fetches.

    A line absent from a later fetch keeps its value, and a null from the latest fetch stays null.
    """
    keys = ["ticker", "statement", "end_date", "metric"]
    return FetchedHistory(landed.statement_lines, _counting_lines, keys, [F.col("fetched_at").desc(), F.col("fetch_id").desc()],
                          [*keys, "value", "fetch_id", "fetched_at"], ["value"])


def merge_statement_fetches(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Upsert the 'ok' statement fetches that the persistent statement table lacks, and return it."""
    landed = Landed(spark, root)
    path = history_path or scratch_path(spark, "statement_history")
    return apply_new_fetches(spark, path, landed.fetch_log, statement_history(landed)).select(
        "ticker", "statement", "end_date", "metric", "value", "fetch_id")


# ---------------------------------------------------------------------------
# DuckDB statements of the statement rules (default parameters), used to check the plans.
def _nn(c: str) -> str:
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {c} END"


def _pivot_sql(statement: str, metrics: dict[str, str]) -> str:
    cols = ", ".join(f"max(v) FILTER (WHERE metric = '{m}') AS {n}" for m, n in metrics.items())
    return "WITH " + CURRENT_FETCH_CTE + f"""
SELECT l.ticker, l.end_date, {cols.replace('max(v)', 'max(' + _nn('l.value') + ')')}
FROM statement_lines l JOIN current_fetch f ON l.fetch_id = f.fetch_id AND f.feed = '{statement}'
WHERE l.statement = '{statement}'
  AND l.ticker IN (SELECT symbol FROM constituents WHERE gics_sector = 'Financials')
GROUP BY l.ticker, l.end_date"""


PIVOT_BALANCE_SHEET_SQL = _pivot_sql("balance_sheet", BALANCE_METRICS)
PIVOT_INCOME_STATEMENT_SQL = _pivot_sql("income_statement", INCOME_METRICS)
PIVOT_CASH_FLOW_SQL = _pivot_sql("cash_flow", CASH_FLOW_METRICS)

MERGE_STATEMENT_FETCHES_SQL = """
SELECT ticker, statement, end_date, metric, value, fetch_id FROM (
  SELECT ticker, statement, end_date, metric, """ + _nn("value") + """ AS value, fetch_id,
         row_number() OVER (PARTITION BY ticker, statement, end_date, metric
                            ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM statement_lines WHERE fetch_id IN (SELECT fetch_id FROM fetch_log WHERE status = 'ok')) t
WHERE rn = 1"""

ALL_METRIC_STATEMENTS_SQL = "WITH " + CURRENT_FETCH_CTE + """,
lines AS (SELECT l.ticker, l.end_date, l.statement, l.metric, """ + _nn("l.value") + """ AS value
          FROM statement_lines l JOIN current_fetch f ON l.fetch_id = f.fetch_id AND f.feed = l.statement),
per_metric AS (SELECT ticker, end_date, metric, max(value) AS value FROM lines GROUP BY ticker, end_date, metric),
maps AS (SELECT ticker, end_date, map_from_entries(list((metric, value) ORDER BY metric)) AS metrics
         FROM per_metric WHERE value IS NOT NULL GROUP BY ticker, end_date),
periods AS (SELECT ticker, end_date, CAST(count(DISTINCT statement) AS INTEGER) AS statements
            FROM lines GROUP BY ticker, end_date)
SELECT p.ticker, p.end_date, coalesce(m.metrics, MAP {}::MAP(VARCHAR, DOUBLE)) AS metrics, p.statements
FROM periods p LEFT JOIN maps m ON p.ticker = m.ticker AND p.end_date = m.end_date"""
