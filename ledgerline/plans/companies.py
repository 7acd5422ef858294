"""Company-level analytics: listing counts, tenure, profile summaries and financial ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import params
from ledgerline.functions.numbers import ratio
from ledgerline.plans.facts import CURATED_CTES as _CURATED, Curated
from ledgerline.sources.landed import Landed


def listing_counts(constituents: DataFrame) -> DataFrame:
    """Companies and rows by sector and sub-industry, with sector subtotals and a grand total."""
    agg = constituents.rollup(F.col("gics_sector").alias("sector"), F.col("gics_sub_industry").alias("sub_industry")) \
        .agg(F.count_distinct("symbol").alias("companies"), F.count(F.lit(1)).alias("rows"),
             F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "sub_industry").when(F.col("_g") == 1, "sector").otherwise("all")
    return agg.select(level.alias("level"), "sector", "sub_industry", "companies", "rows")


def sub_industry_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listed companies by sector and sub-industry with subtotals."""
    return listing_counts(Landed(spark, root).constituents)


def tenure(company: DataFrame, as_of) -> DataFrame:
    """Whole years listed and company age as of a date."""
    as_of = params.to_date(as_of)
    d = F.col("dateadded")
    before = (F.lit(as_of.month) < F.month(d)) | ((F.lit(as_of.month) == F.month(d)) & (F.lit(as_of.day) < F.dayofmonth(d)))
    years = F.lit(as_of.year) - F.year(d) - F.when(before, 1).otherwise(0)
    listed = F.when(d.isNotNull() & (d <= F.lit(as_of)), years)
    founded = F.regexp_extract(F.col("founded"), r"(\d{4})", 1)
    founded_year = F.when(founded != "", founded.cast("int"))
    return company.select("ticker_id", "ticker", listed.cast("int").alias("years_listed"),
                          founded_year.alias("founded_year"),
                          (F.lit(as_of.year) - founded_year).cast("int").alias("age_years"))


def membership_tenure(spark: SparkSession, root: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """How long each company has been in the index and how old it is, as of a date."""
    return tenure(Curated(spark, root).company, as_of)


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def profile_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per company with its price, ESG, statement and review aggregates."""
    company = tables["company"].select("ticker_id", "ticker", "security")
    prices = tables["stockprices"].groupBy("ticker_id").agg(
        F.count(F.lit(1)).alias("price_days"), F.max("date").alias("last_date"),
        F.max_by("closing", F.struct("date", "index")).alias("last_close"))
    esg = tables["esg_scores"].groupBy("ticker_id").agg(F.avg("total_score").alias("esg_mean"))
    fin = tables["financials"].groupBy("ticker_id").agg(F.count(F.lit(1)).alias("fiscal_years"))
    rev = tables["glassdoor_reviews"].groupBy("ticker_id").agg(F.count(F.lit(1)).alias("reviews"),
                                                               F.avg("ratings").alias("avg_rating"))
    out = company.join(prices, "ticker_id", "left").join(esg, "ticker_id", "left") \
        .join(fin, "ticker_id", "left").join(rev, "ticker_id", "left")
    return out.select("ticker_id", "ticker", "security", _zero("price_days"), "last_date", "last_close",
                      "esg_mean", _zero("fiscal_years"), _zero("reviews"), "avg_rating")


def company_profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per company joining its prices, ESG scores, statements and reviews."""
    return profile_summary(Curated(spark, root).tables())


def ratios(financials: DataFrame) -> DataFrame:
    """Leverage, margin, return and cash-conversion ratios of each financials row (stored millions)."""
    return financials.select(
        "index", "ticker", "month_year",
        ratio("total_liability", "total_shareholder_equity").alias("debt_to_equity"),
        ratio("gross_profit", "total_revenue").alias("gross_margin"),
        ratio("net_income", "total_revenue").alias("net_margin"),
        ratio("net_income", "total_shareholder_equity").alias("return_on_equity"),
        ratio("total_operating_cashflow", "net_income").alias("cash_conversion"))


def financial_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Financial ratios for every company year in the financials table."""
    return ratios(Curated(spark, root).financials)


def growth(financials: DataFrame) -> DataFrame:
    """Revenue growth and net income change against the same company's period 12 months earlier."""
    rows = financials.select("ticker_id", "month_year", "ticker", "total_revenue", "net_income").distinct()
    prev = rows.select("ticker_id",
                       F.date_format(F.add_months(F.to_date(F.concat(F.col("month_year"), F.lit("-01"))), 12),
                                     "yyyy-MM").alias("month_year"),
                       F.col("total_revenue").alias("_prev_rev"), F.col("net_income").alias("_prev_ni"))
    joined = rows.join(prev, ["ticker_id", "month_year"], "left")
    return joined.select("ticker_id", "month_year", "ticker",
                         (ratio("total_revenue", "_prev_rev") - 1).alias("revenue_growth"),
                         (F.col("net_income") - F.col("_prev_ni")).cast("bigint").alias("income_change"))


def revenue_growth_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year growth of revenue and net income for each company's fiscal periods."""
    return growth(Curated(spark, root).rows("financials"))


def financial_rollup(financials: DataFrame, company: DataFrame) -> DataFrame:
    """Revenue and net income by sub-industry, sector and overall per fiscal year."""
    rows = financials.select("ticker_id", "month_year", "total_revenue", "net_income") \
        .join(company.select("ticker_id", "sector", "subindustry"), "ticker_id", "inner") \
        .withColumn("year", F.substring("month_year", 1, 4).cast("int"))
    agg = rows.rollup("year", "sector", "subindustry").agg(
        F.count_distinct("ticker_id").alias("companies"),
        F.sum("total_revenue").cast("bigint").alias("total_revenue"),
        F.sum("net_income").cast("bigint").alias("net_income"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "subindustry").when(F.col("_g") == 1, "sector").otherwise("all")
    return agg.where(F.col("_g") <= 3).select(level.alias("level"), "sector", "subindustry", "year",
                                               "companies", "total_revenue", "net_income")


def sector_financial_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and net income totals by sub-industry, sector and overall for each fiscal year."""
    c = Curated(spark, root)
    return financial_rollup(c.rows("financials"), c.company)


# ---------------------------------------------------------------------------
# DuckDB statements of the company analytics (default parameters), used to check the plans.
SUB_INDUSTRY_COUNTS_SQL = """
SELECT CASE WHEN grouping(gics_sector, gics_sub_industry) = 0 THEN 'sub_industry'
            WHEN grouping(gics_sector, gics_sub_industry) = 1 THEN 'sector' ELSE 'all' END AS level,
       gics_sector AS sector, gics_sub_industry AS sub_industry,
       count(DISTINCT symbol) AS companies, count(*) AS rows
FROM constituents GROUP BY ROLLUP (gics_sector, gics_sub_industry)"""

MEMBERSHIP_TENURE_SQL = "WITH " + _CURATED + """
SELECT ticker_id, ticker,
       CASE WHEN dateadded IS NOT NULL AND dateadded <= DATE '2022-06-17'
            THEN CAST(2022 - year(dateadded)
                      - CASE WHEN 6 < month(dateadded) OR (6 = month(dateadded) AND 17 < day(dateadded))
                             THEN 1 ELSE 0 END AS INTEGER) END AS years_listed,
       CAST(nullif(regexp_extract(founded, '(\\d{4})', 1), '') AS INTEGER) AS founded_year,
       CAST(2022 - CAST(nullif(regexp_extract(founded, '(\\d{4})', 1), '') AS INTEGER) AS INTEGER) AS age_years
FROM company"""

COMPANY_PROFILE_SUMMARY_SQL = "WITH " + _CURATED + """,
p AS (SELECT ticker_id, count(*) AS price_days, max(date) AS last_date, arg_max(closing, (date, index)) AS last_close
      FROM stockprices GROUP BY ticker_id),
e AS (SELECT ticker_id, avg(total_score) AS esg_mean FROM esg_scores GROUP BY ticker_id),
f AS (SELECT ticker_id, count(*) AS fiscal_years FROM financials GROUP BY ticker_id),
r AS (SELECT ticker_id, count(*) AS reviews, avg(ratings) AS avg_rating FROM glassdoor_reviews GROUP BY ticker_id)
SELECT c.ticker_id, c.ticker, c.security, CAST(coalesce(p.price_days, 0) AS BIGINT) AS price_days, p.last_date,
       p.last_close, e.esg_mean, CAST(coalesce(f.fiscal_years, 0) AS BIGINT) AS fiscal_years,
       CAST(coalesce(r.reviews, 0) AS BIGINT) AS reviews, r.avg_rating
FROM company c LEFT JOIN p ON c.ticker_id = p.ticker_id LEFT JOIN e ON c.ticker_id = e.ticker_id
LEFT JOIN f ON c.ticker_id = f.ticker_id LEFT JOIN r ON c.ticker_id = r.ticker_id"""

FINANCIAL_RATIOS_SQL = "WITH " + _CURATED + """
SELECT index, ticker, month_year,
       total_liability::DOUBLE / nullif(total_shareholder_equity, 0) AS debt_to_equity,
       gross_profit::DOUBLE / nullif(total_revenue, 0) AS gross_margin,
       net_income::DOUBLE / nullif(total_revenue, 0) AS net_margin,
       net_income::DOUBLE / nullif(total_shareholder_equity, 0) AS return_on_equity,
       total_operating_cashflow::DOUBLE / nullif(net_income, 0) AS cash_conversion
FROM financials"""

REVENUE_GROWTH_YOY_SQL = "WITH " + _CURATED + """,
rows AS (SELECT DISTINCT ticker_id, month_year, ticker, total_revenue, net_income FROM financials)
SELECT r.ticker_id, r.month_year, r.ticker,
       r.total_revenue::DOUBLE / nullif(p.total_revenue, 0) - 1 AS revenue_growth,
       CAST(r.net_income - p.net_income AS BIGINT) AS income_change
FROM rows r LEFT JOIN rows p ON r.ticker_id = p.ticker_id
  AND p.month_year = strftime(strptime(r.month_year || '-01', '%Y-%m-%d') - INTERVAL 12 MONTH, '%Y-%m')"""

SECTOR_FINANCIAL_ROLLUP_SQL = "WITH " + _CURATED + """
SELECT CASE WHEN grouping(year, sector, subindustry) = 0 THEN 'subindustry'
            WHEN grouping(year, sector, subindustry) = 1 THEN 'sector' ELSE 'all' END AS level,
       sector, subindustry, year, count(DISTINCT ticker_id) AS companies,
       CAST(sum(total_revenue) AS BIGINT) AS total_revenue, CAST(sum(net_income) AS BIGINT) AS net_income
FROM (SELECT f.ticker_id, c.sector, c.subindustry, CAST(substr(f.month_year, 1, 4) AS INTEGER) AS year,
             f.total_revenue, f.net_income
      FROM financials f JOIN company c ON f.ticker_id = c.ticker_id) t
GROUP BY ROLLUP (year, sector, subindustry)
HAVING grouping(year) = 0"""
