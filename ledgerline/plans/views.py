"""Questions in SQL over the warehouse tables, offered as named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.facts import CURATED_CTES, Curated

# Facts per calendar month, months without any included, to find gaps in the warehouse.  Facts are
# counted per company and month first, so no month's facts meet in one task.
MONTHLY_FACT_COUNTS = """
WITH facts AS (
  SELECT month_year_id, ticker, 'price' AS kind FROM stockprices
  UNION ALL SELECT month_year_id, ticker, 'esg' FROM esg_scores
  UNION ALL SELECT month_year_id, ticker, 'financials' FROM financials
  UNION ALL SELECT month_year_id, ticker, 'review' FROM glassdoor_reviews),
per_company AS (
  SELECT month_year_id, ticker, count_if(kind = 'price') AS prices, count_if(kind = 'esg') AS scores,
         count_if(kind = 'financials') AS statements, count_if(kind = 'review') AS reviews
  FROM facts GROUP BY month_year_id, ticker)
SELECT y.month_year_id, y.month_year, coalesce(sum(prices), 0) AS price_rows, coalesce(sum(scores), 0) AS esg_rows,
       coalesce(sum(statements), 0) AS financials_rows, coalesce(sum(reviews), 0) AS review_rows,
       count(ticker) AS companies
FROM year y LEFT JOIN per_company f ON f.month_year_id = y.month_year_id
GROUP BY y.month_year_id, y.month_year"""


def ask(spark: SparkSession, tables: dict[str, DataFrame], question: str, **args) -> DataFrame:
    """Answer SQL text over ``tables``, each a view under its name; ``args`` fill ``:name`` places.

    The views stay in the session, so further questions can also go to ``spark.sql``.
    """
    for name, rows in tables.items():
        rows.createOrReplaceTempView(name)
    return spark.sql(question, args=args or None)


def warehouse_sql_views(spark: SparkSession, root: str, question: str = MONTHLY_FACT_COUNTS) -> DataFrame:
    """Answer a question over the six warehouse tables; by default, count each month's facts."""
    return ask(spark, Curated(spark, root).unnumbered(), question)


# Counts per month and fact table, each counted by itself.
MONTHLY_FACT_COUNTS_SQL = "WITH " + CURATED_CTES + """
SELECT month_year_id, month_year,
       (SELECT count(*) FROM stockprices f WHERE f.month_year_id = m.month_year_id) AS price_rows,
       (SELECT count(*) FROM esg_scores f WHERE f.month_year_id = m.month_year_id) AS esg_rows,
       (SELECT count(*) FROM financials f WHERE f.month_year_id = m.month_year_id) AS financials_rows,
       (SELECT count(*) FROM glassdoor_reviews f WHERE f.month_year_id = m.month_year_id) AS review_rows,
       (SELECT count(DISTINCT ticker) FROM company c
        WHERE EXISTS (FROM stockprices f WHERE f.ticker = c.ticker AND f.month_year_id = m.month_year_id)
           OR EXISTS (FROM esg_scores f WHERE f.ticker = c.ticker AND f.month_year_id = m.month_year_id)
           OR EXISTS (FROM financials f WHERE f.ticker = c.ticker AND f.month_year_id = m.month_year_id)
           OR EXISTS (FROM glassdoor_reviews f WHERE f.ticker = c.ticker AND f.month_year_id = m.month_year_id)) AS companies
FROM months m"""
