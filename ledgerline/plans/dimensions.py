"""The two dimensions of the star schema: companies of one sector and the month calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import params
from ledgerline.functions.dates import listing_date
from ledgerline.functions.text import is_blank
from ledgerline.operators.keys import sequential_key
from ledgerline.sources.landed import Landed

COMPANY_COLUMNS = ["ticker", "security", "sector", "subindustry", "headquarters", "dateadded",
                   "founded", "ticker_id"]
_REQUIRED = ["symbol", "security", "gics_sector", "gics_sub_industry", "headquarters_location",
             "date_first_added", "founded"]


def sector_rows(constituents: DataFrame, sector: str = params.SECTOR) -> DataFrame:
    """Constituent rows of one sector, compared exactly (case and spaces count)."""
    return constituents.where(F.col("gics_sector") == F.lit(sector))


def company_dimension(constituents: DataFrame, sector: str = params.SECTOR,
                      keep_incomplete: bool = False) -> DataFrame:
    """Companies of one sector, numbered 1.. in list order, then incomplete rows dropped.

    Numbering comes before the drop, so ids keep their list position and can
    have gaps.  A symbol listed twice yields two companies with different ids.
    """
    rows = sector_rows(constituents, sector).select(
        "row_pos", "symbol", "security", "gics_sector", "gics_sub_industry",
        "headquarters_location", "date_first_added", "founded")
    blocks = rows.withColumn("_block", F.floor(F.col("row_pos") / 4096))
    numbered = sequential_key(blocks, "_id", ["row_pos"], buckets=["_block"])
    if not keep_incomplete:
        bad = None
        for c in _REQUIRED:
            cond = is_blank(c)
            bad = cond if bad is None else (bad | cond)
        numbered = numbered.where(~bad)
    return numbered.select(
        F.col("symbol").alias("ticker"),
        "security",
        F.col("gics_sector").alias("sector"),
        F.col("gics_sub_industry").alias("subindustry"),
        F.col("headquarters_location").alias("headquarters"),
        listing_date("date_first_added").alias("dateadded"),
        "founded",
        F.col("_id").cast("int").alias("ticker_id"),
    )


def month_dimension(spark: SparkSession, start: str = params.CALENDAR_START,
                    periods: int = params.CALENDAR_MONTHS) -> DataFrame:
    """The month calendar: ``periods`` months from ``start`` (yyyy-MM), ids 1..periods."""
    first = F.to_date(F.lit(start + "-01"))
    return spark.range(periods).select(
        (F.col("id") + 1).cast("int").alias("month_year_id"),
        F.date_format(F.add_months(first, F.col("id").cast("int")), "yyyy-MM").alias("month_year"),
    )


def build_company(spark: SparkSession, root: str, sector: str = params.SECTOR,
                  keep_incomplete: bool = False) -> DataFrame:
    """Company dimension of one sector from the landed constituents list."""
    return company_dimension(Landed(spark, root).constituents, sector, keep_incomplete)


def build_months(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Month dimension (2012-01 onwards, 400 months)."""
    return month_dimension(spark)


# DuckDB statements of the dimension rules, used to check the Spark plans.
LISTING_DATE_SQL = ("coalesce(try_strptime(regexp_replace({c}, ' \\(.*\\)$', ''), '%Y-%m-%d'), "
                    "try_strptime(regexp_replace({c}, ' \\(.*\\)$', ''), '%b %d, %Y'))::DATE")

COMPANY_CTE = """
company AS (
  SELECT symbol AS ticker, security, gics_sector AS sector, gics_sub_industry AS subindustry,
         headquarters_location AS headquarters, """ + LISTING_DATE_SQL.format(c="date_first_added") + """ AS dateadded,
         founded, CAST(ticker_id AS INTEGER) AS ticker_id
  FROM (SELECT *, row_number() OVER (ORDER BY row_pos) AS ticker_id
        FROM constituents WHERE gics_sector = 'Financials') s
  WHERE coalesce(symbol, '') <> '' AND coalesce(security, '') <> '' AND coalesce(gics_sector, '') <> ''
    AND coalesce(gics_sub_industry, '') <> '' AND coalesce(headquarters_location, '') <> ''
    AND coalesce(date_first_added, '') <> '' AND coalesce(founded, '') <> '')"""

MONTHS_CTE = """
months AS (
  SELECT CAST(i + 1 AS INTEGER) AS month_year_id,
         strftime(DATE '2012-01-01' + to_months(CAST(i AS INTEGER)), '%Y-%m') AS month_year
  FROM range(400) t(i))"""

BUILD_COMPANY_SQL = "WITH " + COMPANY_CTE + "\nSELECT * FROM company"
