"""The four fact tables of the star schema and the rows their builders set aside.

Each builder reads only the current fetch of each ticker, keys rows to the
company and month dimensions, drops incomplete rows and numbers the result
with a gap-free ``index`` (see :mod:`ledgerline.operators.keys`).  Rows whose
date cannot be read, or whose month lies outside the calendar, are returned
separately with a reason instead of vanishing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import params
from ledgerline.functions.dates import dated_within, feed_date, month_key, review_date, review_date_text, statement_date
from ledgerline.functions.numbers import nan_to_null, to_whole_millions
from ledgerline.functions.text import author_part, strip_chars
from ledgerline.operators.keys import sequential_key
from ledgerline.operators.reshape import union_ragged
from ledgerline.plans.dimensions import COMPANY_CTE, MONTHS_CTE, company_dimension, month_dimension
from ledgerline.sources.fetches import CURRENT_FETCH_CTE, rows_of_current_fetch
from ledgerline.sources.landed import STATEMENTS, Landed
from ledgerline.session import checkpoint_dir
from ledgerline.sources.responses import decode_reviews

REJECT_COLUMNS = ["fact", "ticker", "raw_date", "reason"]

STOCKPRICE_COLUMNS = ["index", "ticker_id", "ticker", "security", "date", "month_year", "month_year_id",
                      "opening", "high", "low", "closing", "adj_close", "volume"]
ESG_COLUMNS = ["index", "ticker", "ticker_id", "security", "date", "month_year", "month_year_id",
               "e_score", "s_score", "g_score", "total_score"]
FINANCIAL_COLUMNS = ["month_year_id", "month_year", "ticker", "security", "ticker_id", "total_assets",
                     "total_liability", "total_shareholder_equity", "total_revenue", "gross_profit",
                     "net_income", "total_operating_cashflow", "index"]
REVIEW_COLUMNS = ["index", "ticker", "ticker_id", "date", "month_year", "month_year_id", "author",
                  "pros", "cons", "ratings"]

# Provider metric names of the seven warehouse indicators, by statement.
INDICATORS = {
    "balance_sheet": {"totalAssets": "total_assets", "totalLiab": "total_liability",
                      "totalStockholderEquity": "total_shareholder_equity"},
    "income_statement": {"totalRevenue": "total_revenue", "grossProfit": "gross_profit",
                         "netIncome": "net_income"},
    "cash_flow": {"totalCashFromOperatingActivities": "total_operating_cashflow"},
}


def _rejects(df: DataFrame, fact: str, raw_date: str, date_col: str, months: DataFrame) -> DataFrame:
    """Rows whose date is unreadable or whose month is not in the calendar, with the reason."""
    known = F.broadcast(months.select(F.col("month_year").alias("_m"), F.lit(True).alias("_known")))
    tagged = df.join(known, month_key(date_col) == F.col("_m"), "left")
    reason = (F.when(F.col(date_col).isNull(), F.lit("unparseable_date"))
              .when(F.col("_known").isNull(), F.lit("outside_calendar")))
    return tagged.select(F.lit(fact).alias("fact"), "ticker", F.col(raw_date).alias("raw_date"),
                         reason.alias("reason")).where(F.col("reason").isNotNull())


def _attach_company(df: DataFrame, company: DataFrame) -> DataFrame:
    """Add ticker_id and security by exact ticker; one row per matching company row."""
    return df.join(company.select("ticker", "ticker_id", "security"), "ticker", "inner")


def _attach_month(df: DataFrame, months: DataFrame, date_col: str = "date") -> DataFrame:
    """Add month_year and month_year_id; the calendar has a fixed, small size, so it is broadcast."""
    return (df.withColumn("month_year", month_key(date_col))
            .join(F.broadcast(months), "month_year", "inner"))


def stockprices_fact(price_feed: DataFrame, fetch_log: DataFrame, company: DataFrame, months: DataFrame,
                     start=params.PRICE_START, as_of=params.PRICE_END) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Daily bars of each ticker's current price fetch inside [start, as_of), keyed and complete."""
    return stockprices_from_rows(rows_of_current_fetch(price_feed, fetch_log, ["prices"]), company, months,
                                 start, as_of)


def stockprices_from_rows(feed_rows: DataFrame, company: DataFrame, months: DataFrame, start=params.PRICE_START,
                          as_of=params.PRICE_END) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The price fact from already selected feed rows (the current fetch of each ticker)."""
    start, as_of = params.to_date(start), params.to_date(as_of)
    rows = feed_rows.withColumn("date", feed_date("trade_date"))
    in_window = dated_within("trade_date", start, as_of)
    windowed = rows.where(in_window)
    rejected = _rejects(rows.where(F.col("date").isNull() | in_window), "stockprices", "trade_date", "date", months)
    keyed = _attach_month(_attach_company(windowed, company), months)
    bars = keyed.select(
        "ticker_id", "ticker", "security", "date", "month_year", "month_year_id",
        nan_to_null("open").alias("opening"), nan_to_null("high").alias("high"),
        nan_to_null("low").alias("low"), nan_to_null("close").alias("closing"),
        nan_to_null("adj_close").alias("adj_close"), "volume",
    ).dropna(how="any", subset=["ticker_id", "security", "month_year_id", "opening", "high", "low",
                                "closing", "adj_close", "volume"])
    fact = sequential_key(bars, "index", ["ticker", "date"], buckets=["ticker", "month_year"]) \
        .select(*STOCKPRICE_COLUMNS)
    return fact, rejected, bars


def esg_fact(esg_feed: DataFrame, fetch_log: DataFrame, company: DataFrame,
             months: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Monthly ESG scores of each ticker's current ESG fetch, whole history, keyed and complete."""
    return esg_from_rows(rows_of_current_fetch(esg_feed, fetch_log, ["esg"]), company, months)


def esg_from_rows(feed_rows: DataFrame, company: DataFrame,
                  months: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ESG fact from already selected feed rows (the current fetch of each ticker)."""
    rows = feed_rows.withColumn("date", feed_date("score_date"))
    scored = _attach_company(rows, company).select(
        "ticker", "ticker_id", "security", "date", "score_date",
        *[nan_to_null(c).alias(c) for c in ("e_score", "s_score", "g_score", "total_score")],
    ).dropna(how="any", subset=["ticker_id", "security", "e_score", "s_score", "g_score", "total_score"])
    rejected = _rejects(rows, "esg_scores", "score_date", "date", months)
    keyed = _attach_month(scored.where(F.col("date").isNotNull()), months)
    fact = sequential_key(keyed.select(*[c for c in ESG_COLUMNS if c != "index"]), "index",
                          ["ticker", "date"], buckets=["ticker", "month_year"]).select(*ESG_COLUMNS)
    return fact, rejected, keyed


def statement_join(lines: DataFrame) -> DataFrame:
    """One row per cash-flow period with the seven indicators, in one grouped pass over the lines.

    Cash-flow periods decide which rows exist; income indicators attach where
    the period has an income statement; balance indicators attach only where
    it has an income statement too.  Conditional aggregation replaces the
    three pivots and two joins, so the lines are scanned and shuffled once.
    """
    st, metric = F.col("statement"), F.col("metric")
    value = nan_to_null("value")
    aggs = [F.max(F.when(st == "cash_flow", 1)).alias("_cf"),
            F.max(F.when(st == "income_statement", 1)).alias("_inc")]
    for statement, metrics in INDICATORS.items():
        for provider, name in metrics.items():
            aggs.append(F.max(F.when((st == statement) & (metric == provider), value)).alias(name))
    grouped = lines.groupBy("ticker", "end_date").agg(*aggs).where(F.col("_cf").isNotNull())
    balance = list(INDICATORS["balance_sheet"].values())
    return grouped.select("ticker", "end_date",
                          *[F.when(F.col("_inc").isNotNull(), F.col(c)).alias(c) for c in balance],
                          *[F.col(c) for s in ("income_statement", "cash_flow") for c in INDICATORS[s].values()])


def financials_fact(statement_lines: DataFrame, fetch_log: DataFrame, company: DataFrame,
                    months: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Yearly indicators: cash-flow periods, income where present, balance only with income too."""
    lines = rows_of_current_fetch(statement_lines, fetch_log, list(STATEMENTS)) \
        .where(F.col("end_date") != F.lit("TTM"))
    periods = lines.select("ticker", "statement", "end_date").distinct()
    return financials_from_periods(statement_join(lines), periods, company, months)


def join_pivoted(balance: DataFrame, income: DataFrame, cash: DataFrame) -> DataFrame:
    """The statement join over per-period rows: cash flow decides, balance only where income exists."""
    return cash.join(income.join(balance, ["ticker", "end_date"], "left"), ["ticker", "end_date"], "left")


def financials_from_periods(joined: DataFrame, periods: DataFrame, company: DataFrame,
                            months: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The financials fact from joined statement periods (TTM already excluded).

    ``periods`` holds the distinct (ticker, statement, end_date) that are checked
    for readable, in-calendar dates.
    """
    periods = periods.withColumn("date", statement_date("end_date"))
    rejected = _rejects(periods, "financials", "end_date", "date", months)
    indicators = [v for s in STATEMENTS for v in INDICATORS[s].values()]
    keyed = _attach_company(joined, company).dropna(how="any", subset=["ticker_id", "security", *indicators])
    keyed = _attach_month(keyed.withColumn("date", statement_date("end_date")).where(F.col("date").isNotNull()),
                          months)
    shaped = keyed.select("month_year_id", "month_year", "ticker", "security", "ticker_id",
                          *[to_whole_millions(c).alias(c) for c in indicators])
    fact = sequential_key(shaped, "index", ["ticker", "month_year"], buckets=["ticker", "month_year"]) \
        .select(*FINANCIAL_COLUMNS)
    return fact, rejected, shaped


def reviews_fact(responses: DataFrame, company: DataFrame,
                 months: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decoded reviews of listed companies with cleaned text and the date and author split out."""
    return reviews_from_decoded(decode_reviews(responses), company, months)


def reviews_from_decoded(decoded: DataFrame, company: DataFrame,
                         months: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The review fact from decoded review records."""
    cleaned = decoded.select(
        "ticker", "page_no", "record_pos",
        review_date_text("author_info").alias("raw_date"),
        author_part("author_info").alias("author"),
        strip_chars("pros").alias("pros"), strip_chars("cons").alias("cons"),
        F.col("rating").try_cast("double").alias("ratings"),
    ).withColumn("date", review_date("raw_date"))
    # A ticker that is listed twice has its reviews in the fact twice, but a rejected review is one row.
    rejected = _rejects(cleaned.join(company.select("ticker"), "ticker", "left_semi"), "glassdoor_reviews",
                        "raw_date", "date", months)
    shaped = _attach_company(cleaned, company)
    keyed = _attach_month(shaped.where(F.col("date").isNotNull()), months).select(
        "ticker", "page_no", "record_pos", "ticker_id", "date", "month_year", "month_year_id",
        "author", "pros", "cons", "ratings")
    fact = sequential_key(keyed, "index", ["ticker", "page_no", "record_pos", "ticker_id"],
                          buckets=["ticker", "page_no"]).select(*REVIEW_COLUMNS)
    return fact, rejected, keyed


class Curated:
    """The six curated tables and the rejected rows of one run, built once per instance.

    Tables are plans over the landed folder; facts are checkpointed when keyed,
    so consumers of the same instance share one computation.
    """

    def __init__(self, spark: SparkSession, root: str, sector: str = params.SECTOR,
                 start=params.PRICE_START, as_of=params.PRICE_END, keep_incomplete: bool = False):
        self.spark = spark
        self.landed = Landed(spark, root)
        self.sector = sector
        self.start = params.to_date(start)
        self.as_of = params.to_date(as_of)
        self.keep_incomplete = keep_incomplete

    @cached_property
    def company(self) -> DataFrame:
        """The company dimension, materialised once: every fact joins it."""
        checkpoint_dir(self.spark)
        return company_dimension(self.landed.constituents, self.sector, self.keep_incomplete).checkpoint(eager=True)

    @cached_property
    def year(self) -> DataFrame:
        return month_dimension(self.spark)

    @cached_property
    def _stockprices(self):
        return stockprices_fact(self.landed.price_feed, self.landed.fetch_log, self.company, self.year,
                                self.start, self.as_of)

    @cached_property
    def _esg(self):
        return esg_fact(self.landed.esg_feed, self.landed.fetch_log, self.company, self.year)

    @cached_property
    def _financials(self):
        return financials_fact(self.landed.statement_lines, self.landed.fetch_log, self.company, self.year)

    @cached_property
    def _reviews(self):
        return reviews_fact(self.landed.review_responses, self.company, self.year)

    @property
    def stockprices(self) -> DataFrame:
        return self._stockprices[0]

    @property
    def esg_scores(self) -> DataFrame:
        return self._esg[0]

    @property
    def financials(self) -> DataFrame:
        return self._financials[0]

    @property
    def glassdoor_reviews(self) -> DataFrame:
        return self._reviews[0]

    @property
    def rejected(self) -> DataFrame:
        return union_ragged([self._financials[1], self._esg[1], self._reviews[1], self._stockprices[1]])

    def rows(self, name: str) -> DataFrame:
        """A fact's rows before the ``index`` is numbered, for jobs that never read the key.

        Reports and aggregates skip the numbering pass this way; the rows are
        exactly those of the keyed table.
        """
        return {"stockprices": self._stockprices, "esg_scores": self._esg, "financials": self._financials,
                "glassdoor_reviews": self._reviews}[name][2]

    def unnumbered(self) -> dict[str, DataFrame]:
        """The six tables with each fact's columns except ``index``, skipping the numbering pass."""
        columns = {"stockprices": STOCKPRICE_COLUMNS, "esg_scores": ESG_COLUMNS, "financials": FINANCIAL_COLUMNS,
                   "glassdoor_reviews": REVIEW_COLUMNS}
        out = {"company": self.company, "year": self.year}
        for name, cols in columns.items():
            out[name] = self.rows(name).select(*[c for c in cols if c != "index"])
        return out

    def tables(self) -> dict[str, DataFrame]:
        """The six curated tables by warehouse name, dimensions first."""
        return {"company": self.company, "year": self.year, "financials": self.financials,
                "esg_scores": self.esg_scores, "stockprices": self.stockprices,
                "glassdoor_reviews": self.glassdoor_reviews}


def _curated(spark, root, **kw) -> Curated:
    return Curated(spark, root, **kw)


def build_stockprices(spark: SparkSession, root: str, start=params.PRICE_START,
                      as_of=params.PRICE_END) -> DataFrame:
    """Daily price fact of the sector's companies."""
    return _curated(spark, root, start=start, as_of=as_of).stockprices


def build_esg_scores(spark: SparkSession, root: str) -> DataFrame:
    """ESG fact of the sector's companies."""
    return _curated(spark, root).esg_scores


def build_financials(spark: SparkSession, root: str) -> DataFrame:
    """Yearly financials fact of the sector's companies, in whole millions."""
    return _curated(spark, root).financials


def build_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review fact of the sector's companies."""
    return _curated(spark, root).glassdoor_reviews


def rejected_fact_rows(spark: SparkSession, root: str, as_of=params.PRICE_END) -> DataFrame:
    """Rows the fact builders set aside, with the table, raw date text and reason."""
    return _curated(spark, root, as_of=as_of).rejected


# ---------------------------------------------------------------------------
# DuckDB statements of the fact rules (default parameters), used to check the plans.


def _nn(c: str) -> str:
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {c} END"


def _millions(c: str) -> str:
    return f"CAST(round({c}::VARCHAR::DECIMAL(38,6) / 1000000, 0) AS BIGINT)"


REVIEW_DATE_SQL = """coalesce(
  try_strptime(regexp_replace(regexp_replace({c}, '\\s+\\d{{1,2}}:\\d{{2}}(:\\d{{2}})?$', ''), '\\bSept\\b', 'Sep'), '%d %b %Y'),
  try_strptime(regexp_replace(regexp_replace({c}, '\\s+\\d{{1,2}}:\\d{{2}}(:\\d{{2}})?$', ''), '\\bSept\\b', 'Sep'), '%b %d, %Y'),
  try_strptime(regexp_replace(regexp_replace({c}, '\\s+\\d{{1,2}}:\\d{{2}}(:\\d{{2}})?$', ''), '\\bSept\\b', 'Sep'), '%Y-%m-%d'))::DATE"""

DECODED_CTE = """
decoded AS (
  SELECT response_id, ticker, page_no, CAST(pos - 1 AS INTEGER) AS record_pos,
         rv.author_info AS author_info, rv.rating AS rating, rv.pros AS pros, rv.cons AS cons
  FROM (
    SELECT response_id, ticker, page_no,
           unnest(generate_series(1, len(doc.result.reviews))) AS pos, unnest(doc.result.reviews) AS rv
    FROM (SELECT response_id, ticker, page_no,
                 from_json(CASE WHEN json_valid(body) THEN body END,
                   '{"result": {"reviews": [{"author_info": "VARCHAR", "rating": "VARCHAR", "pros": "VARCHAR", "cons": "VARCHAR"}]}}') AS doc
          FROM review_responses) d
    WHERE doc.result.reviews IS NOT NULL AND len(doc.result.reviews) > 0) x)"""

STOCKPRICE_ROWS_CTE = """
price_rows AS (
  SELECT p.*, try_strptime(substr(trade_date, 1, 10), '%Y-%m-%d')::DATE AS date
  FROM price_feed p JOIN current_fetch c ON p.fetch_id = c.fetch_id AND c.feed = 'prices'),
stockprices AS (
  SELECT row_number() OVER (ORDER BY ticker, date, ticker_id, security, month_year, month_year_id,
                                     opening, high, low, closing, adj_close, volume) AS index,
         ticker_id, ticker, security, date, month_year, month_year_id, opening, high, low, closing, adj_close, volume
  FROM (
    SELECT c.ticker_id, r.ticker, c.security, r.date, m.month_year, m.month_year_id,
           """ + _nn("r.open") + """ AS opening, """ + _nn("r.high") + """ AS high, """ + _nn("r.low") + """ AS low,
           """ + _nn("r.close") + """ AS closing, """ + _nn("r.adj_close") + """ AS adj_close, r.volume
    FROM price_rows r JOIN company c ON r.ticker = c.ticker
    JOIN months m ON strftime(r.date, '%Y-%m') = m.month_year
    WHERE r.date >= DATE '2021-01-01') b
  WHERE opening IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND closing IS NOT NULL
    AND adj_close IS NOT NULL AND volume IS NOT NULL AND security IS NOT NULL)"""

ESG_ROWS_CTE = """
esg_rows AS (
  SELECT e.ticker, c.ticker_id, c.security, e.score_date,
         try_strptime(substr(score_date, 1, 10), '%Y-%m-%d')::DATE AS date,
         """ + _nn("e_score") + """ AS e_score, """ + _nn("s_score") + """ AS s_score,
         """ + _nn("g_score") + """ AS g_score, """ + _nn("total_score") + """ AS total_score
  FROM esg_feed e JOIN current_fetch f ON e.fetch_id = f.fetch_id AND f.feed = 'esg'
  JOIN company c ON e.ticker = c.ticker),
esg_scored AS (
  SELECT * FROM esg_rows WHERE security IS NOT NULL AND e_score IS NOT NULL AND s_score IS NOT NULL
    AND g_score IS NOT NULL AND total_score IS NOT NULL),
esg_scores AS (
  SELECT row_number() OVER (ORDER BY ticker, date, ticker_id, security, month_year, month_year_id,
                                     e_score, s_score, g_score, total_score) AS index,
         ticker, ticker_id, security, date, month_year, month_year_id, e_score, s_score, g_score, total_score
  FROM (SELECT s.ticker, s.ticker_id, s.security, s.date, m.month_year, m.month_year_id,
               s.e_score, s.s_score, s.g_score, s.total_score
        FROM esg_scored s JOIN months m ON strftime(s.date, '%Y-%m') = m.month_year) x)"""

FINANCIALS_CTE = """
stmt_lines AS (
  SELECT l.ticker, l.statement, l.end_date, l.metric, """ + _nn("l.value") + """ AS value
  FROM statement_lines l JOIN current_fetch f ON l.fetch_id = f.fetch_id AND f.feed = l.statement
  WHERE l.end_date <> 'TTM'),
bal AS (SELECT ticker, end_date, max(value) FILTER (WHERE metric = 'totalAssets') AS total_assets,
               max(value) FILTER (WHERE metric = 'totalLiab') AS total_liability,
               max(value) FILTER (WHERE metric = 'totalStockholderEquity') AS total_shareholder_equity
        FROM stmt_lines WHERE statement = 'balance_sheet' GROUP BY ticker, end_date),
inc AS (SELECT ticker, end_date, max(value) FILTER (WHERE metric = 'totalRevenue') AS total_revenue,
               max(value) FILTER (WHERE metric = 'grossProfit') AS gross_profit,
               max(value) FILTER (WHERE metric = 'netIncome') AS net_income
        FROM stmt_lines WHERE statement = 'income_statement' GROUP BY ticker, end_date),
cf AS (SELECT ticker, end_date,
              max(value) FILTER (WHERE metric = 'totalCashFromOperatingActivities') AS total_operating_cashflow
       FROM stmt_lines WHERE statement = 'cash_flow' GROUP BY ticker, end_date),
fin_joined AS (
  SELECT cf.ticker, cf.end_date, b.total_assets, b.total_liability, b.total_shareholder_equity,
         i.total_revenue, i.gross_profit, i.net_income, cf.total_operating_cashflow
  FROM cf LEFT JOIN (inc i LEFT JOIN bal b ON i.ticker = b.ticker AND i.end_date = b.end_date)
    ON cf.ticker = i.ticker AND cf.end_date = i.end_date),
fin_shaped AS (
  SELECT m.month_year_id, m.month_year, j.ticker, c.security, c.ticker_id,
         """ + ", ".join(f"{_millions('j.' + c)} AS {c}" for c in
                         ["total_assets", "total_liability", "total_shareholder_equity", "total_revenue",
                          "gross_profit", "net_income", "total_operating_cashflow"]) + """
  FROM fin_joined j JOIN company c ON j.ticker = c.ticker
  JOIN months m ON strftime(try_strptime(j.end_date, '%Y-%m-%d'), '%Y-%m') = m.month_year
  WHERE c.security IS NOT NULL AND j.total_assets IS NOT NULL AND j.total_liability IS NOT NULL
    AND j.total_shareholder_equity IS NOT NULL AND j.total_revenue IS NOT NULL AND j.gross_profit IS NOT NULL
    AND j.net_income IS NOT NULL AND j.total_operating_cashflow IS NOT NULL),
financials AS (
  SELECT month_year_id, month_year, ticker, security, ticker_id, total_assets, total_liability,
         total_shareholder_equity, total_revenue, gross_profit, net_income, total_operating_cashflow,
         row_number() OVER (ORDER BY ticker, month_year, month_year_id, security, ticker_id, total_assets,
                            total_liability, total_shareholder_equity, total_revenue, gross_profit,
                            net_income, total_operating_cashflow) AS index
  FROM fin_shaped)"""

REVIEWS_CTE = """
review_rows AS (
  SELECT d.ticker, d.page_no, d.record_pos, c.ticker_id,
         split_part(d.author_info, ' - ', 1) AS raw_date,
         CASE WHEN len(string_split(d.author_info, ' - ')) >= 2 THEN string_split(d.author_info, ' - ')[2] END AS author,
         translate(d.pros, '-=', '') AS pros, translate(d.cons, '-=', '') AS cons,
         TRY_CAST(d.rating AS DOUBLE) AS ratings
  FROM decoded d JOIN company c ON d.ticker = c.ticker),
review_dated AS (SELECT *, """ + REVIEW_DATE_SQL.format(c="raw_date") + """ AS date FROM review_rows),
glassdoor_reviews AS (
  SELECT row_number() OVER (ORDER BY ticker, page_no, record_pos, ticker_id, date, month_year, month_year_id,
                                     author NULLS FIRST, pros NULLS FIRST, cons NULLS FIRST, ratings NULLS FIRST) AS index,
         ticker, ticker_id, date, month_year, month_year_id, author, pros, cons, ratings
  FROM (SELECT r.*, m.month_year, m.month_year_id FROM review_dated r
        JOIN months m ON strftime(r.date, '%Y-%m') = m.month_year) x)"""

CURATED_CTES = ",".join([CURRENT_FETCH_CTE, COMPANY_CTE, MONTHS_CTE, DECODED_CTE, STOCKPRICE_ROWS_CTE,
                         ESG_ROWS_CTE, FINANCIALS_CTE, REVIEWS_CTE])

BUILD_STOCKPRICES_SQL = "WITH " + CURATED_CTES + "\nSELECT * FROM stockprices"
BUILD_ESG_SCORES_SQL = "WITH " + CURATED_CTES + "\nSELECT * FROM esg_scores"
BUILD_FINANCIALS_SQL = "WITH " + CURATED_CTES + "\nSELECT * FROM financials"
BUILD_REVIEWS_SQL = "WITH " + CURATED_CTES + "\nSELECT * FROM glassdoor_reviews"

REJECTED_FACT_ROWS_SQL = "WITH " + CURATED_CTES + """
SELECT 'stockprices' AS fact, ticker, trade_date AS raw_date,
       CASE WHEN date IS NULL THEN 'unparseable_date' ELSE 'outside_calendar' END AS reason
FROM price_rows
WHERE date IS NULL OR (date >= DATE '2021-01-01'
                       AND strftime(date, '%Y-%m') NOT IN (SELECT month_year FROM months))
UNION ALL
SELECT 'esg_scores', ticker, score_date,
       CASE WHEN date IS NULL THEN 'unparseable_date' ELSE 'outside_calendar' END
FROM (SELECT e.ticker, e.score_date, try_strptime(substr(score_date, 1, 10), '%Y-%m-%d')::DATE AS date
      FROM esg_feed e JOIN current_fetch f ON e.fetch_id = f.fetch_id AND f.feed = 'esg') s
WHERE date IS NULL OR strftime(date, '%Y-%m') NOT IN (SELECT month_year FROM months)
UNION ALL
SELECT 'financials', ticker, end_date,
       CASE WHEN d IS NULL THEN 'unparseable_date' ELSE 'outside_calendar' END
FROM (SELECT DISTINCT ticker, statement, end_date, try_strptime(end_date, '%Y-%m-%d')::DATE AS d FROM stmt_lines) p
WHERE d IS NULL OR strftime(d, '%Y-%m') NOT IN (SELECT month_year FROM months)
UNION ALL
SELECT 'glassdoor_reviews', ticker, raw_date,
       CASE WHEN date IS NULL THEN 'unparseable_date' ELSE 'outside_calendar' END
FROM (SELECT DISTINCT ticker, page_no, record_pos, raw_date, date FROM review_dated) r
WHERE date IS NULL OR strftime(date, '%Y-%m') NOT IN (SELECT month_year FROM months)"""
