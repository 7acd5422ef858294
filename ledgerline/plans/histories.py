"""The daily update of the three fetched histories, with a report of what it changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.incremental import CHANGED, EXISTED, apply_new_fetches as apply_to
from ledgerline.plans.esg import esg_history
from ledgerline.plans.prices import price_history
from ledgerline.plans.statements import statement_history
from ledgerline.session import scratch_path
from ledgerline.sources.landed import Landed

HISTORIES = {"prices": price_history, "esg": esg_history, "statements": statement_history}
LAST_RUN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def update_histories(spark: SparkSession, landed: Landed, path: str, until: dt.datetime | None = None) -> DataFrame:
    """Apply every new fetch to the histories below ``path``; per history and ticker, what that did.

    ``(history, ticker, rows_before, inserted, changed)``.  Nothing is ever deleted.  Without new
    fetches no feed is read, and everything counts as before.
    """
    reports = []
    for name, history in HISTORIES.items():
        rows = apply_to(spark, f"{path}/{name}", landed.fetch_log, history(landed), until)
        reports.append(rows.groupBy("ticker").agg(
            F.count_if(EXISTED).alias("rows_before"), F.count_if(~F.col(EXISTED)).alias("inserted"),
            F.count_if(CHANGED).alias("changed")).select(F.lit(name).alias("history"), "ticker", "rows_before", "inserted", "changed"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def apply_new_fetches(spark: SparkSession, root: str, since: dt.datetime = LAST_RUN, history_path: str | None = None) -> DataFrame:
    """Bring the histories up to date from the fetches that arrived since the last run.

    Histories that do not hold the fetches up to ``since`` yet take them in first, so the report
    covers only what came later.
    """
    landed, path = Landed(spark, root), history_path or scratch_path(spark, "histories")
    update_histories(spark, landed, path, since)
    return update_histories(spark, landed, path)


# What the update of each history changes, over all landed fetches, when the last run was at LAST_RUN.
APPLY_NEW_FETCHES_SQL = """
WITH ok AS (SELECT fetch_id, started_at FROM fetch_log WHERE status = 'ok'),
lines AS (
  SELECT 'prices' AS history, ticker, CAST(try_strptime(substr(trade_date, 1, 10), '%Y-%m-%d')::DATE AS VARCHAR) AS key,
         replace(concat_ws('|', coalesce(open::VARCHAR, '-'), coalesce(high::VARCHAR, '-'), coalesce(low::VARCHAR, '-'),
                   coalesce(close::VARCHAR, '-'), coalesce(adj_close::VARCHAR, '-'), coalesce(volume::VARCHAR, '-')), 'nan', '-') AS said,
         trade_date AS spelt, p.fetch_id, fetched_at, started_at
  FROM price_feed p JOIN ok ON p.fetch_id = ok.fetch_id
  UNION ALL
  SELECT 'esg', ticker, CAST(try_strptime(substr(score_date, 1, 10), '%Y-%m-%d')::DATE AS VARCHAR),
         replace(concat_ws('|', coalesce(e_score::VARCHAR, '-'), coalesce(s_score::VARCHAR, '-'), coalesce(g_score::VARCHAR, '-'),
                   coalesce(total_score::VARCHAR, '-')), 'nan', '-'), score_date, e.fetch_id, fetched_at, started_at
  FROM esg_feed e JOIN ok ON e.fetch_id = ok.fetch_id
  UNION ALL
  SELECT 'statements', ticker, concat_ws('|', statement, end_date, metric),
         replace(coalesce(value::VARCHAR, '-'), 'nan', '-'), '', s.fetch_id, fetched_at, started_at
  FROM statement_lines s JOIN ok ON s.fetch_id = ok.fetch_id),
states AS (
  SELECT history, ticker, key, arg_min(said, (-epoch_us(fetched_at), -fetch_id, spelt)) AS later,
         arg_min(said, (-epoch_us(fetched_at), -fetch_id, spelt)) FILTER (WHERE started_at < TIMESTAMPTZ '2024-01-01 00:00:00+00') AS earlier
  FROM lines WHERE key IS NOT NULL GROUP BY history, ticker, key)
SELECT history, ticker, count(earlier) AS rows_before, count(*) FILTER (WHERE earlier IS NULL) AS inserted,
       count(*) FILTER (WHERE earlier <> later) AS changed
FROM states GROUP BY history, ticker"""
