"""Data-quality jobs over landed feeds and curated tables: coverage, quarantine, anomalies, checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import params
from ledgerline.functions.dates import feed_date, listing_date, statement_date
from ledgerline.functions.numbers import nan_to_null
from ledgerline.operators import checks
from ledgerline.operators.upsert import VersionedTable
from ledgerline.plans.dimensions import sector_rows
from ledgerline.plans.dimensions import LISTING_DATE_SQL
from ledgerline.plans.facts import CURATED_CTES, DECODED_CTE, Curated
from ledgerline.plans.prices import MERGED_PRICES_CTE, merged_prices
from ledgerline.session import scratch_path
from ledgerline.sources.fetches import counting_price_rows, rows_of_ok_fetches
from ledgerline.sources.landed import Landed
from ledgerline.sources.responses import decode_reviews

PRICES = ["open", "high", "low", "close", "adj_close"]


def fetch_counts(fetch_log: DataFrame) -> DataFrame:
    """Per ticker: 'ok' fetches of prices, ESG and statements."""
    ok = fetch_log.where(F.col("status") == "ok")
    return ok.groupBy("ticker").agg(
        F.count_if(F.col("feed") == "prices").alias("prices_fetches"),
        F.count_if(F.col("feed") == "esg").alias("esg_fetches"),
        F.count_if(F.col("feed").isin("balance_sheet", "income_statement", "cash_flow")).alias("statement_fetches"))


def sector_universe(spark: SparkSession, root: str, sector: str = params.SECTOR) -> DataFrame:
    """The sector's distinct tickers with their listed rows and 'ok' fetches per feed."""
    landed = Landed(spark, root)
    listed = sector_rows(landed.constituents, sector).groupBy(F.col("symbol").alias("ticker")) \
        .agg(F.count(F.lit(1)).alias("listed_rows"))
    out = listed.join(fetch_counts(landed.fetch_log), "ticker", "left")
    return out.select("ticker", "listed_rows",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("prices_fetches", "esg_fetches", "statement_fetches")])


def landed_fetch_rows(landed: Landed) -> DataFrame:
    """(fetch_id, feed, landed_rows, min_ticker) of the rows each fetch landed in the feed tables."""
    prices = landed.price_feed.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("landed_rows"),
                                                       F.min("ticker").alias("min_ticker")) \
        .withColumn("feed", F.lit("prices"))
    esg = landed.esg_feed.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("landed_rows"),
                                                  F.min("ticker").alias("min_ticker")) \
        .withColumn("feed", F.lit("esg"))
    stmts = landed.statement_lines.groupBy("fetch_id", F.col("statement").alias("feed")).agg(
        F.count(F.lit(1)).alias("landed_rows"), F.min("ticker").alias("min_ticker"))
    return prices.unionByName(esg).unionByName(stmts)


def quarantine(landed: Landed) -> DataFrame:
    """Fetches that failed, returned nothing or are missing from the log, with the rows they landed."""
    log = landed.fetch_log
    rows = landed_fetch_rows(landed)
    feed_table = F.when(F.col("feed") == "prices", F.lit("prices")).when(F.col("feed") == "esg", F.lit("esg")) \
        .otherwise(F.lit("statements"))
    by_table = rows.withColumn("_table", feed_table).groupBy("fetch_id", "_table") \
        .agg(F.sum("landed_rows").alias("landed_rows"))
    failed = log.where(F.col("status") != "ok").withColumn("_table", feed_table) \
        .join(by_table, ["fetch_id", "_table"], "left") \
        .select("fetch_id", "feed", "ticker", "status", F.col("message").alias("reason"),
                F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint").alias("landed_rows"))
    unknown = rows.join(log.select("fetch_id"), "fetch_id", "left_anti").select(
        "fetch_id", "feed", F.col("min_ticker").alias("ticker"), F.lit("unknown").alias("status"),
        F.lit(None).cast("string").alias("reason"), F.col("landed_rows").cast("bigint"))
    return failed.unionByName(unknown)


def quarantine_failed_fetches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the list of fetches no run may use, with the feed rows they landed, as a new version of ``out``."""
    table = VersionedTable(spark, out or scratch_path(spark, "quarantine"))
    return spark.read.parquet(table.commit(quarantine(Landed(spark, root))))


def ticker_feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: listed or not, its sector, fetch outcomes and merged price coverage."""
    landed = Landed(spark, root)
    listed = landed.constituents.groupBy(F.col("symbol").alias("ticker")).agg(
        F.min("gics_sector").alias("sector"))
    fetched = landed.fetch_log.groupBy("ticker").agg(
        F.count_if(F.col("status") == "ok").alias("ok_fetches"),
        F.count_if(F.col("status") != "ok").alias("failed_fetches"))
    prices = merged_prices(landed).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("price_days"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    tickers = listed.select("ticker").unionByName(fetched.select("ticker")).distinct()
    out = tickers.join(listed.withColumn("_listed", F.lit(True)), "ticker", "left") \
        .join(fetched, "ticker", "left").join(prices, "ticker", "left")
    return out.select("ticker", F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"), "sector",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("ok_fetches", "failed_fetches", "price_days")],
                      "first_date", "last_date")


def bar_anomalies(rows: DataFrame) -> DataFrame:
    """One row per bar and broken price rule."""
    clean = {c: nan_to_null(c) for c in PRICES}
    any_null = reduce(lambda a, b: a | b, [clean[c].isNull() for c in PRICES])
    non_positive = reduce(lambda a, b: a | b, [F.coalesce(clean[c] <= 0, F.lit(False)) for c in PRICES])
    o, h, lo, c = clean["open"], clean["high"], clean["low"], clean["close"]
    all_four = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    outside = all_four & (h >= lo) & ((o < lo) | (o > h) | (c < lo) | (c > h))
    date = feed_date("trade_date")
    rules = F.array(
        F.when(any_null, F.lit("null_price")),
        F.when(F.col("volume").isNull(), F.lit("null_volume")),
        F.when(non_positive, F.lit("non_positive")),
        F.when(F.coalesce(h < lo, F.lit(False)), F.lit("high_below_low")),
        F.when(outside, F.lit("outside_range")),
        F.when(F.coalesce(F.dayofweek(date).isin(1, 7), F.lit(False)), F.lit("weekend")),
        F.when(date.isNull(), F.lit("bad_date")),
    )
    exploded = rows.select("ticker", "trade_date", "fetch_id", F.explode(rules).alias("rule"))
    return exploded.where(F.col("rule").isNotNull())


def price_bar_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Bars of 'ok' price fetches that break basic price rules, one row per broken rule."""
    landed = Landed(spark, root)
    return bar_anomalies(rows_of_ok_fetches(landed.price_feed, landed.fetch_log))


DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def type_violations(landed: Landed) -> DataFrame:
    """Raw text values that cannot become their warehouse type, counted per distinct value."""
    def failing(df, column, value, ok):
        v = F.col(value)
        bad = df.where(v.isNotNull() & (v != "") & ~F.coalesce(ok, F.lit(False)))
        return bad.groupBy(F.col(value).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(column).alias("column"), "raw_value", "rows")

    parts = [
        failing(landed.constituents, "constituents.date_first_added", "date_first_added",
                listing_date("date_first_added").isNotNull()),
        failing(landed.price_feed, "price_feed.trade_date", "trade_date", feed_date("trade_date").isNotNull()),
        failing(landed.esg_feed, "esg_feed.score_date", "score_date", feed_date("score_date").isNotNull()),
        failing(landed.statement_lines, "statement_lines.end_date", "end_date",
                (F.col("end_date") == "TTM") | statement_date("end_date").isNotNull()),
        failing(decode_reviews(landed.review_responses), "review_responses.rating", "rating",
                F.col("rating").rlike(DECIMAL_TEXT)),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def raw_type_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw text values that cannot become their warehouse type."""
    return type_violations(Landed(spark, root))


NATURAL_KEYS = {"company": ["ticker"], "stockprices": ["ticker", "date"], "esg_scores": ["ticker", "date"],
                "financials": ["ticker", "month_year"],
                "glassdoor_reviews": ["ticker", "date", "author", "pros", "cons", "ratings"]}


def natural_key_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Natural keys occurring on more than one row, and whether those rows are otherwise identical.

    Two grouped aggregates: rows are first counted per distinct content, then
    per key, so no group's rows are ever collected.
    """
    frames = []
    for name, key in NATURAL_KEYS.items():
        df = tables[name]
        content = [c for c in df.columns if c not in ("index", "ticker_id")]
        variants = df.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
        text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key])
        per_key = variants.groupBy(*key).agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("_v"))
        frames.append(per_key.where(F.col("occurrences") > 1).select(
            F.lit(name).alias("table"), text.alias("natural_key"), F.col("occurrences").cast("bigint"),
            (F.col("_v") == 1).alias("identical")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_natural_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys of the built tables that occur more than once."""
    return natural_key_duplicates(Curated(spark, root).unnumbered())


def warehouse_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Primary keys of the six curated tables that are null or repeated."""
    return checks.key_violations(Curated(spark, root).tables(), checks.PRIMARY_KEYS)


def warehouse_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose company or month reference points at no dimension row."""
    return checks.orphan_keys(Curated(spark, root).tables(), checks.REFERENCES)


def warehouse_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Mandatory warehouse columns that hold nulls."""
    return checks.null_violations(Curated(spark, root).tables(), checks.MANDATORY)


# ---------------------------------------------------------------------------
# DuckDB statements of the quality rules (default parameters), used to check the plans.
def _nn(c: str) -> str:
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {c} END"


SECTOR_UNIVERSE_SQL = """
WITH listed AS (SELECT symbol AS ticker, count(*) AS listed_rows FROM constituents
                WHERE gics_sector = 'Financials' GROUP BY symbol),
f AS (SELECT ticker, count(*) FILTER (WHERE feed = 'prices') AS p, count(*) FILTER (WHERE feed = 'esg') AS e,
             count(*) FILTER (WHERE feed IN ('balance_sheet', 'income_statement', 'cash_flow')) AS s
      FROM fetch_log WHERE status = 'ok' GROUP BY ticker)
SELECT l.ticker, l.listed_rows, CAST(coalesce(f.p, 0) AS BIGINT) AS prices_fetches,
       CAST(coalesce(f.e, 0) AS BIGINT) AS esg_fetches, CAST(coalesce(f.s, 0) AS BIGINT) AS statement_fetches
FROM listed l LEFT JOIN f ON l.ticker = f.ticker"""

QUARANTINE_FAILED_FETCHES_SQL = """
WITH landed AS (
  SELECT fetch_id, 'prices' AS feed, 'prices' AS tbl, count(*) AS n, min(ticker) AS t FROM price_feed GROUP BY fetch_id
  UNION ALL SELECT fetch_id, 'esg', 'esg', count(*), min(ticker) FROM esg_feed GROUP BY fetch_id
  UNION ALL SELECT fetch_id, statement, 'statements', count(*), min(ticker) FROM statement_lines
            GROUP BY fetch_id, statement),
by_table AS (SELECT fetch_id, tbl, sum(n) AS n FROM landed GROUP BY fetch_id, tbl)
SELECT l.fetch_id, l.feed, l.ticker, l.status, l.message AS reason, CAST(coalesce(b.n, 0) AS BIGINT) AS landed_rows
FROM fetch_log l LEFT JOIN by_table b ON l.fetch_id = b.fetch_id
  AND b.tbl = CASE WHEN l.feed = 'prices' THEN 'prices' WHEN l.feed = 'esg' THEN 'esg' ELSE 'statements' END
WHERE l.status <> 'ok'
UNION ALL
SELECT fetch_id, feed, t, 'unknown', NULL, CAST(n AS BIGINT) FROM landed
WHERE fetch_id NOT IN (SELECT fetch_id FROM fetch_log)"""

PRICE_BAR_ANOMALIES_SQL = """
WITH r AS (
  SELECT ticker, trade_date, fetch_id, volume, """ + ", ".join(
    f"{_nn(c)} AS {c}" for c in PRICES) + """,
         try_strptime(substr(trade_date, 1, 10), '%Y-%m-%d')::DATE AS d
  FROM price_feed WHERE fetch_id IN (SELECT fetch_id FROM fetch_log WHERE status = 'ok'))
SELECT ticker, trade_date, fetch_id, rule FROM (
  SELECT ticker, trade_date, fetch_id, unnest([
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR adj_close IS NULL THEN 'null_price' END,
    CASE WHEN volume IS NULL THEN 'null_volume' END,
    CASE WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false)
              OR coalesce(close <= 0, false) OR coalesce(adj_close <= 0, false) THEN 'non_positive' END,
    CASE WHEN coalesce(high < low, false) THEN 'high_below_low' END,
    CASE WHEN open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND high >= low
              AND (open < low OR open > high OR close < low OR close > high) THEN 'outside_range' END,
    CASE WHEN coalesce(isodow(d) IN (6, 7), false) THEN 'weekend' END,
    CASE WHEN d IS NULL THEN 'bad_date' END]) AS rule
  FROM r) t
WHERE rule IS NOT NULL"""

RAW_TYPE_VIOLATIONS_SQL = "WITH " + DECODED_CTE + """
SELECT 'constituents.date_first_added' AS column, date_first_added AS raw_value, count(*) AS rows
FROM constituents WHERE coalesce(date_first_added, '') <> '' AND """ + LISTING_DATE_SQL.format(c="date_first_added") + """ IS NULL
GROUP BY date_first_added
UNION ALL
SELECT 'price_feed.trade_date', trade_date, count(*) FROM price_feed
WHERE coalesce(trade_date, '') <> '' AND try_strptime(substr(trade_date, 1, 10), '%Y-%m-%d') IS NULL GROUP BY trade_date
UNION ALL
SELECT 'esg_feed.score_date', score_date, count(*) FROM esg_feed
WHERE coalesce(score_date, '') <> '' AND try_strptime(substr(score_date, 1, 10), '%Y-%m-%d') IS NULL GROUP BY score_date
UNION ALL
SELECT 'statement_lines.end_date', end_date, count(*) FROM statement_lines
WHERE coalesce(end_date, '') <> '' AND end_date <> 'TTM' AND try_strptime(end_date, '%Y-%m-%d') IS NULL GROUP BY end_date
UNION ALL
SELECT 'review_responses.rating', rating, count(*) FROM decoded
WHERE coalesce(rating, '') <> '' AND NOT regexp_matches(rating, '""" + DECIMAL_TEXT + """')
GROUP BY rating"""

TICKER_FEED_COVERAGE_SQL = "WITH " + MERGED_PRICES_CTE + """,
listed AS (SELECT symbol AS ticker, min(gics_sector) AS sector FROM constituents GROUP BY symbol),
fetched AS (SELECT ticker, count(*) FILTER (WHERE status = 'ok') AS ok_fetches,
                   count(*) FILTER (WHERE status <> 'ok') AS failed_fetches FROM fetch_log GROUP BY ticker),
pr AS (SELECT ticker, count(*) AS price_days, min(date) AS first_date, max(date) AS last_date
       FROM merged_prices GROUP BY ticker),
tickers AS (SELECT ticker FROM listed UNION SELECT ticker FROM fetched)
SELECT t.ticker, l.ticker IS NOT NULL AS listed, l.sector, CAST(coalesce(f.ok_fetches, 0) AS BIGINT) AS ok_fetches,
       CAST(coalesce(f.failed_fetches, 0) AS BIGINT) AS failed_fetches,
       CAST(coalesce(p.price_days, 0) AS BIGINT) AS price_days, p.first_date, p.last_date
FROM tickers t LEFT JOIN listed l ON t.ticker = l.ticker LEFT JOIN fetched f ON t.ticker = f.ticker
LEFT JOIN pr p ON t.ticker = p.ticker"""

_DUP_PARTS = []
for _name, _key in NATURAL_KEYS.items():
    _text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in _key)
    _content = {"company": "ticker, security, sector, subindustry, headquarters, dateadded, founded",
                "stockprices": "ticker, security, date, month_year, month_year_id, opening, high, low, closing, "
                               "adj_close, volume",
                "esg_scores": "ticker, security, date, month_year, month_year_id, e_score, s_score, g_score, "
                              "total_score",
                "financials": "month_year_id, month_year, ticker, security, total_assets, total_liability, "
                              "total_shareholder_equity, total_revenue, gross_profit, net_income, "
                              "total_operating_cashflow",
                "glassdoor_reviews": "ticker, date, month_year, month_year_id, author, pros, cons, ratings"}[_name]
    _DUP_PARTS.append(f"""
SELECT '{_name}' AS "table", {_text} AS natural_key, CAST(sum(n) AS BIGINT) AS occurrences, count(*) = 1 AS identical
FROM (SELECT {_content}, count(*) AS n FROM {_name} GROUP BY ALL) v
GROUP BY {", ".join(_key)} HAVING sum(n) > 1""")

DUPLICATE_NATURAL_KEYS_SQL = "WITH " + CURATED_CTES + "\n" + "\nUNION ALL".join(_DUP_PARTS)

_WAREHOUSE_TABLES = ", ".join(["year AS (SELECT * FROM months)"])

WAREHOUSE_KEY_VIOLATIONS_SQL = "WITH " + CURATED_CTES + ", " + _WAREHOUSE_TABLES + "\n" + "\nUNION ALL".join(
    f"""
SELECT '{t}' AS "table", CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences FROM {t}
GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1""" for t, k in checks.PRIMARY_KEYS.items())

WAREHOUSE_ORPHAN_KEYS_SQL = "WITH " + CURATED_CTES + ", " + _WAREHOUSE_TABLES + "\n" + "\nUNION ALL".join(
    f"""
SELECT '{f}' AS "table", '{c}' AS "column", f.{rk} AS row_index, CAST(f.{c} AS INTEGER) AS value FROM {f} f
WHERE f.{c} IS NOT NULL AND f.{c} NOT IN (SELECT {dc} FROM {d} WHERE {dc} IS NOT NULL)"""
    for f, c, rk, d, dc in checks.REFERENCES)

WAREHOUSE_NULL_VIOLATIONS_SQL = "WITH " + CURATED_CTES + ", " + _WAREHOUSE_TABLES + "\n" + "\nUNION ALL".join(
    f"""
SELECT '{t}' AS "table", '{c}' AS "column", count(*) AS null_rows FROM {t} WHERE {c} IS NULL HAVING count(*) > 0"""
    for t, cols in checks.MANDATORY.items() for c in cols)


def fetch_health_by_day(fetch_log: DataFrame) -> DataFrame:
    """Per feed and UTC day of start: attempts by outcome, rows returned and fetch durations."""
    seconds = F.unix_micros("ended_at") - F.unix_micros("started_at")
    return fetch_log.groupBy("feed", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "ok").alias("ok_fetches"),
        F.count_if(F.col("status") == "empty").alias("empty_fetches"),
        F.count_if(~F.col("status").isin("ok", "empty")).alias("failed_fetches"),
        F.coalesce(F.sum("rows_returned"), F.lit(0)).cast("bigint").alias("rows_returned"),
        (F.avg(seconds) / 1e6).alias("avg_seconds"),
        (F.max(seconds) / 1e6).alias("max_seconds"))


def fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily health of each feed's fetches: outcomes, rows returned and how long fetches took."""
    return fetch_health_by_day(Landed(spark, root).fetch_log)


def arrival_delays(price_rows: DataFrame) -> DataFrame:
    """Per ticker and trade year: how many days after the trade date each bar first arrived."""
    first = price_rows.groupBy("ticker", "date").agg(F.min("fetched_at").alias("_first"))
    delay = F.datediff(F.to_date("_first"), F.col("date"))
    return first.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("bars"), F.avg(delay).alias("avg_delay_days"),
        F.max(delay).alias("max_delay_days")).select("ticker", F.col("year").cast("int"), "bars",
                                                      "avg_delay_days", F.col("max_delay_days").cast("int"))


def bar_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """How late daily bars arrive: days from trade date to the first successful fetch delivering them."""
    landed = Landed(spark, root)
    return arrival_delays(counting_price_rows(landed.price_feed, landed.fetch_log))


FETCH_HEALTH_SQL = """
SELECT feed, CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'ok') AS ok_fetches, count(*) FILTER (WHERE status = 'empty') AS empty_fetches,
       count(*) FILTER (WHERE status NOT IN ('ok', 'empty')) AS failed_fetches,
       CAST(coalesce(sum(rows_returned), 0) AS BIGINT) AS rows_returned,
       avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS avg_seconds,
       max(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS max_seconds
FROM fetch_log GROUP BY feed, CAST(timezone('UTC', started_at) AS DATE)"""

BAR_ARRIVAL_DELAY_SQL = "WITH " + MERGED_PRICES_CTE + """
SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS bars, avg(delay) AS avg_delay_days,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT ticker, date, CAST(timezone('UTC', min(fetched_at)) AS DATE) - date AS delay
      FROM price_counting GROUP BY ticker, date) t
GROUP BY ticker, year(date)"""
