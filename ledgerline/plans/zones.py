"""The daily run as four restartable stages: extract, transform, load, publish.

Every stage replaces its outputs rather than appending, so running a stage
again, or the whole day again after a stop, leaves exactly the output of one
uninterrupted run.  Folders live under one run root:

    raw/<dataset>/v=N        CSV, the rows the run read (extract)
    curated/<table>/v=N      Parquet, the six star-schema tables (transform)
    curated/_rejected/v=N    Parquet, rows set aside with a reason
    warehouse/<table>/v=N    Parquet, the checked tables (load)
    snapshots/<table>/v=N    Parquet snapshot of the warehouse (publish)
    exports/<report>/v=N     one numbered CSV per report (publish)

Each dataset is a :class:`VersionedTable`: replacing it commits a new version
folder and the latest committed version is current, so nothing is deleted
and a stopped write is never read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from ledgerline import params
from ledgerline.functions.dates import dated_within, feed_date
from ledgerline.operators import checks
from ledgerline.operators.upsert import VersionedTable
from ledgerline.plans import reports
from ledgerline.plans.dimensions import sector_rows
from ledgerline.operators.reshape import union_ragged
from ledgerline.plans.dimensions import company_dimension, month_dimension
from ledgerline.plans.facts import (CURATED_CTES, Curated, esg_from_rows, financials_from_periods, join_pivoted,
                                   reviews_from_decoded, stockprices_from_rows)
from ledgerline.plans.statements import (BALANCE_METRICS, CASH_FLOW_METRICS, INCOME_METRICS,
                                         PIVOT_BALANCE_SHEET_SQL, PIVOT_CASH_FLOW_SQL, PIVOT_INCOME_STATEMENT_SQL,
                                         statement_periods, universe_lines)
from ledgerline.session import checkpoint_dir, scratch_path
from ledgerline.sources.csv_zone import READ_OPTIONS, read_csv, write_csv
from ledgerline.sources.fetches import rows_of_current_fetch
from ledgerline.sources.landed import SCHEMAS, Landed
from ledgerline.sources.responses import decode_reviews

TABLE_ORDER = ["company", "year", "financials", "esg_scores", "stockprices", "glassdoor_reviews"]
REPORT_ORDER = ["rating_ranking", "price_ranking", "esg_ranking", "headquarters_ranking", "daily_movers"]


def stored_rows(column: str, stored: dict[str, DataFrame]) -> DataFrame:
    """``(column, rows)`` of each stored dataset; the files are counted only when the result is read."""
    return union_ragged([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(column), "rows")
                         for name, df in stored.items()])


def dataset(spark: SparkSession, out: str, zone: str, name: str) -> VersionedTable:
    """The versioned dataset ``zone/name`` of a run folder."""
    return VersionedTable(spark, f"{out}/{zone}/{name}")


# Price rows whose date can't be read lie beside the raw datasets, for the transform to list as rejected.
UNREADABLE_PRICES = "_unreadable_prices"


def sector_price_rows(landed: Landed, sector: str) -> DataFrame:
    """Every row of the current price fetches of one sector's companies."""
    universe = sector_rows(landed.constituents, sector).select(F.col("symbol").alias("ticker")).distinct()
    return rows_of_current_fetch(landed.price_feed, landed.fetch_log, ["prices"]).join(universe, "ticker", "left_semi")


def raw_datasets(landed: Landed, sector: str, start, as_of, price_rows: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seven raw datasets of one sector's companies; ``price_rows`` are its price rows, if selected already."""
    start, as_of = params.to_date(start), params.to_date(as_of)
    universe_rows = sector_rows(landed.constituents, sector)
    universe = universe_rows.select(F.col("symbol").alias("ticker")).distinct()
    price_rows = sector_price_rows(landed, sector) if price_rows is None else price_rows
    prices = price_rows.where(dated_within("trade_date", start, as_of))
    esg = rows_of_current_fetch(landed.esg_feed, landed.fetch_log, ["esg"]).join(universe, "ticker", "left_semi")
    out = {"constituents": universe_rows, "prices": prices, "esg": esg}
    for name, metrics in (("balance_sheet", BALANCE_METRICS), ("income_statement", INCOME_METRICS),
                          ("cash_flow", CASH_FLOW_METRICS)):
        out[name] = statement_periods(universe_lines(landed, name, sector), name, metrics)
    out["reviews"] = decode_reviews(landed.review_responses).join(universe, "ticker", "left_semi")
    return out


def extract(spark: SparkSession, root: str, out: str, sector: str = params.SECTOR, start=params.PRICE_START,
            as_of=params.PRICE_END) -> DataFrame:
    """Write the raw zone and return (dataset, rows) as read back from the written files.

    The price feed, the largest input, is scanned once: the sector's rows stay on local disk until both
    datasets that come from them are written.
    """
    landed, stored = Landed(spark, root), {}
    price_rows = sector_price_rows(landed, sector).persist(StorageLevel.DISK_ONLY)
    try:
        unreadable = price_rows.where(feed_date("trade_date").isNull())
        dataset(spark, out, "raw", UNREADABLE_PRICES).commit(unreadable, write=write_csv)
        for name, df in raw_datasets(landed, sector, start, as_of, price_rows).items():
            path = dataset(spark, out, "raw", name).commit(df, write=write_csv)
            stored[name] = spark.read.schema(df.schema).options(**READ_OPTIONS).csv(path)
    finally:
        price_rows.unpersist()
    return stored_rows("dataset", stored)


def extract_raw_zone(spark: SparkSession, root: str, out: str | None = None, sector: str = params.SECTOR,
                     start=params.PRICE_START, as_of=params.PRICE_END) -> DataFrame:
    """Daily extract: landed inputs become seven raw CSV datasets for one sector's companies."""
    return extract(spark, root, out or scratch_path(spark, "run"), sector, start, as_of)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _D, _I = StringType(), DoubleType(), IntegerType()

# Declared schemas of the seven raw datasets, as read back from their CSV files.
RAW_SCHEMAS = {
    "constituents": SCHEMAS["constituents"],
    "prices": SCHEMAS["price_feed"],
    UNREADABLE_PRICES: SCHEMAS["price_feed"],
    "esg": SCHEMAS["esg_feed"],
    "balance_sheet": _struct(("ticker", _S), ("end_date", _S), ("total_assets", _D), ("total_liability", _D),
                             ("total_shareholder_equity", _D)),
    "income_statement": _struct(("ticker", _S), ("end_date", _S), ("total_revenue", _D), ("gross_profit", _D),
                                ("net_income", _D)),
    "cash_flow": _struct(("ticker", _S), ("end_date", _S), ("total_operating_cashflow", _D)),
    "reviews": _struct(("ticker", _S), ("page_no", _I), ("record_pos", _I), ("author_info", _S), ("rating", _S),
                       ("pros", _S), ("cons", _S)),
}


class RawZoneCurated:
    """The six curated tables built from the raw zone an extract wrote, with the rejected rows.

    The raw datasets already hold only the sector universe and each ticker's
    current fetch, so the builders' selection steps are done; what remains is
    the shaping, keying and numbering that the landed-table builders apply.
    """

    def __init__(self, spark: SparkSession, out: str, sector: str = params.SECTOR, start=params.PRICE_START,
                 as_of=params.PRICE_END):
        def raw(name: str) -> DataFrame:
            path = dataset(spark, out, "raw", name).latest_path()
            if path is None:
                raise FileNotFoundError(f"no committed raw dataset {name} under {out}; run the extract first")
            return read_csv(spark, path, RAW_SCHEMAS[name])

        checkpoint_dir(spark)
        self.company = company_dimension(raw("constituents"), sector).checkpoint(eager=True)
        self.year = month_dimension(spark)
        prices = raw("prices").unionByName(raw(UNREADABLE_PRICES))
        self._stockprices = stockprices_from_rows(prices, self.company, self.year, start, as_of)
        self._esg = esg_from_rows(raw("esg"), self.company, self.year)
        pivots = {name: raw(name).where(F.col("end_date") != F.lit("TTM"))
                  for name in ("balance_sheet", "income_statement", "cash_flow")}
        periods = union_ragged([df.select("ticker", F.lit(name).alias("statement"), "end_date")
                                for name, df in pivots.items()])
        joined = join_pivoted(pivots["balance_sheet"], pivots["income_statement"], pivots["cash_flow"])
        self._financials = financials_from_periods(joined, periods, self.company, self.year)
        self._reviews = reviews_from_decoded(raw("reviews"), self.company, self.year)

    def tables(self) -> dict[str, DataFrame]:
        return {"company": self.company, "year": self.year, "financials": self._financials[0],
                "esg_scores": self._esg[0], "stockprices": self._stockprices[0],
                "glassdoor_reviews": self._reviews[0]}

    @property
    def rejected(self) -> DataFrame:
        return union_ragged([self._financials[1], self._esg[1], self._reviews[1], self._stockprices[1]])


def transform(spark: SparkSession, root: str, out: str, sector: str = params.SECTOR, start=params.PRICE_START,
              as_of=params.PRICE_END) -> DataFrame:
    """Build the curated tables from the raw zone under ``out``; write them and the rejected rows.

    Returns (table, rows) as read back from the written folders.
    """
    curated = RawZoneCurated(spark, out, sector, start, as_of)
    stored = {}
    for name, df in curated.tables().items():
        path = dataset(spark, out, "curated", name).commit(df)
        stored[name] = spark.read.schema(df.schema).parquet(path)
    dataset(spark, out, "curated", "_rejected").commit(curated.rejected)
    return stored_rows("table", stored)


def transform_curated_zone(spark: SparkSession, root: str, out: str | None = None, sector: str = params.SECTOR,
                           start=params.PRICE_START, as_of=params.PRICE_END) -> DataFrame:
    """Daily transform: extract the raw zone, then build the six curated star-schema tables from it."""
    out = out or scratch_path(spark, "run")
    extract(spark, root, out, sector, start, as_of)
    return transform(spark, root, out, sector, start, as_of)


class CheckFailed(RuntimeError):
    """Raised when a warehouse check finds violations; nothing was replaced."""


def load(spark: SparkSession, out: str) -> DataFrame:
    """Check the curated tables, then replace the warehouse tables, dimensions before facts."""
    curated = {t: dataset(spark, out, "curated", t).read() for t in TABLE_ORDER}
    found = {name: df.limit(1).count() for name, df in checks.warehouse_checks(curated).items()}
    if any(found.values()):
        raise CheckFailed(f"warehouse checks failed: {found}")
    rows = []
    for name in TABLE_ORDER:
        path = dataset(spark, out, "warehouse", name).commit(curated[name])
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, rows bigint")


def load_warehouse(spark: SparkSession, root: str, out: str | None = None,
                   as_of=params.PRICE_END) -> DataFrame:
    """Check the six curated tables and replace the warehouse tables only if every check passes."""
    out = out or scratch_path(spark, "run")
    extract(spark, root, out, as_of=as_of)
    transform(spark, root, out, as_of=as_of)
    return load(spark, out)


def warehouse_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The current version of each warehouse table."""
    return {t: dataset(spark, out, "warehouse", t).read() for t in TABLE_ORDER}


def report_frames(tables: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """The five reports with default parameters over warehouse tables."""
    company = tables["company"]
    return {
        "rating_ranking": reports.rating_report(tables["glassdoor_reviews"], company),
        "price_ranking": reports.price_report(tables["stockprices"], company),
        "esg_ranking": reports.esg_report(tables["esg_scores"], company),
        "headquarters_ranking": reports.headquarters_report(company),
        "daily_movers": reports.movers_report(tables["stockprices"], company, as_of),
    }


EXPORT_COLUMNS = ["report", "row_no", "ticker", "security", "headquarters", "date", "value", "opening", "closing"]
_VALUE = {"rating_ranking": "avg_rating", "price_ranking": "avg_stockprices", "esg_ranking": "avg_esg_score",
          "headquarters_ranking": "number", "daily_movers": "stockprice_change"}


def _report_order(name: str) -> list:
    """The order each report is ranked in (the same order its top k is taken in)."""
    return {"rating_ranking": [F.col("avg_rating").asc_nulls_first(), "ticker", "security"],
            "price_ranking": [F.col("avg_stockprices").desc_nulls_last(), "ticker", "security"],
            "esg_ranking": [F.col("avg_esg_score").desc_nulls_last(), "ticker", "security"],
            "headquarters_ranking": [F.col("number").desc(), F.col("headquarters").asc_nulls_first()],
            "daily_movers": [F.col("stockprice_change").desc_nulls_last(), "ticker", "security", "date",
                             "opening", "closing"]}[name]


def numbered(name: str, report: DataFrame) -> DataFrame:
    """A report's rows with its 0-based position in report order (k rows, one partition)."""
    w = Window.orderBy(*_report_order(name))
    return report.coalesce(1).withColumn("row_no", (F.row_number().over(w) - 1).cast("int"))


def unified(name: str, report: DataFrame) -> DataFrame:
    cols = set(report.columns)

    def pick(c, t):
        return (F.col(c) if c in cols else F.lit(None)).cast(t).alias(c)

    return report.select(F.lit(name).alias("report"), "row_no", pick("ticker", "string"), pick("security", "string"),
                         pick("headquarters", "string"), pick("date", "date"),
                         F.col(_VALUE[name]).cast("double").alias("value"),
                         pick("opening", "double"), pick("closing", "double"))


def publish(spark: SparkSession, out: str, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Snapshot the warehouse to Parquet, run the reports on the snapshot and export numbered CSVs.

    The few rows of a report are checkpointed, so the export and the result share one computation.
    """
    checkpoint_dir(spark)
    tables = warehouse_tables(spark, out)
    snap = {name: spark.read.parquet(dataset(spark, out, "snapshots", name).commit(df))
            for name, df in tables.items()}
    frames = []
    for name, report in report_frames(snap, as_of).items():
        rows = numbered(name, report).checkpoint(eager=True)
        ordered = rows.select("row_no", *report.columns).orderBy("row_no")
        dataset(spark, out, "exports", name).commit(ordered.coalesce(1), write=write_csv)
        frames.append(unified(name, rows))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def publish_reports(spark: SparkSession, root: str, out: str | None = None,
                    as_of=None) -> DataFrame:
    """Snapshot the warehouse, run the five reports and export them as numbered CSV files.

    Without a run date every landed bar is loaded, and the movers are those of the example day.
    """
    out, end = out or scratch_path(spark, "run"), as_of or params.PRICE_END
    extract(spark, root, out, as_of=end)
    transform(spark, root, out, as_of=end)
    load(spark, out)
    return publish(spark, out, as_of or params.DEFAULT_AS_OF)


def _stage(name: str, fn, retries: int = 1):
    for attempt in range(retries + 1):
        try:
            return fn()
        except CheckFailed:
            raise
        except Exception:
            if attempt == retries:
                raise
    return None


def daily_run(spark: SparkSession, root: str, out: str, as_of=None,
              sector: str = params.SECTOR, start=params.PRICE_START) -> DataFrame:
    """Extract, transform, check and load, then snapshot and report; each stage retried once.

    A stage writes only by replacing its own folders, so a run stopped at any
    point and started again with the same ``as_of`` converges to the output of
    one uninterrupted run.  A failed check stops the run before loading.
    """
    end, day = params.to_date(as_of or params.PRICE_END), params.to_date(as_of or params.DEFAULT_AS_OF)
    _stage("extract", lambda: extract(spark, root, out, sector, start, end))
    _stage("transform", lambda: transform(spark, root, out, sector, start, end))
    loaded = _stage("load", lambda: load(spark, out).collect())
    published = _stage("publish", lambda: publish(spark, out, day).groupBy("report").count().collect())
    counts = {r["report"]: r["count"] for r in published}
    rows = [(r["table"], r["rows"]) for r in loaded] + [(n, counts.get(n, 0)) for n in REPORT_ORDER]
    return spark.createDataFrame(rows, "name string, rows bigint")


def daily_refresh(spark: SparkSession, root: str, out: str | None = None,
                  as_of=None) -> DataFrame:
    """The scheduled daily run over one landing folder; returns rows per table and report."""
    return daily_run(spark, root, out or scratch_path(spark, "run"), as_of)


def compare_rows(kept: DataFrame, back: DataFrame) -> tuple[int, bool]:
    """How many rows ``back`` has, and whether they equal ``kept`` as a multiset (nulls equal nulls).

    Both sides are counted in one grouping, so each is read and shuffled once.
    """
    if [(f.name, f.dataType) for f in back.schema] != [(f.name, f.dataType) for f in kept.schema]:
        return back.count(), False
    sides = kept.withColumn("_back", F.lit(0)).unionByName(back.withColumn("_back", F.lit(1)))
    counts = sides.groupBy(*kept.columns).agg(F.sum("_back").alias("_found"), F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.coalesce(F.sum("_found"), F.lit(0)).alias("rows"),
                       F.count_if(F.col("_rows") != 2 * F.col("_found")).alias("unequal")).first()
    return total["rows"], total["unequal"] == 0


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each table to its own Parquet folder and check the read-back equals it as a multiset.

    A table is computed once: the rows that were written are kept on local disk until they are compared.
    """
    rows = []
    for name, df in tables.items():
        kept = df.persist(StorageLevel.DISK_ONLY)
        try:
            path = dataset(spark, out, "snapshots", name).commit(kept)
            rows.append((name, *compare_rows(kept, spark.read.parquet(path))))
        finally:
            kept.unpersist()
    return spark.createDataFrame(rows, "table string, rows bigint, same boolean")


def snapshot_warehouse_parquet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each curated table as a Parquet snapshot and confirm it reads back identical."""
    return snapshot_tables(spark, Curated(spark, root).tables(), out or scratch_path(spark, "run"))


def csv_roundtrip(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write rows as a new CSV version of the dataset at ``root`` and read them back by column name."""
    path = VersionedTable(spark, root).commit(df, write=write_csv)
    return read_csv(spark, path, df.schema)


def raw_zone_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decoded review records written to CSV and read back by column name, losing nothing."""
    rows = decode_reviews(Landed(spark, root).review_responses)
    return csv_roundtrip(spark, rows, f"{out or scratch_path(spark, 'run')}/raw/reviews_roundtrip")



# ---------------------------------------------------------------------------
# DuckDB statements of the stage results (default parameters), used to check the jobs.

_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS name, count(*) AS rows FROM {'months' if t == 'year' else t}" for t in TABLE_ORDER)

TRANSFORM_CURATED_ZONE_SQL = "WITH " + CURATED_CTES + "\nSELECT name AS \"table\", rows FROM (" + _COUNTS + ") t"
LOAD_WAREHOUSE_SQL = TRANSFORM_CURATED_ZONE_SQL
SNAPSHOT_WAREHOUSE_PARQUET_SQL = "WITH " + CURATED_CTES + \
    "\nSELECT name AS \"table\", rows, true AS same FROM (" + _COUNTS + ") t"

_REPORT_KEYS = {"rating_ranking": ("avg_rating", "avg_rating ASC NULLS FIRST, ticker, security"),
                "price_ranking": ("avg_stockprices", "avg_stockprices DESC NULLS LAST, ticker, security"),
                "esg_ranking": ("avg_esg_score", "avg_esg_score DESC NULLS LAST, ticker, security"),
                "headquarters_ranking": ("number", "number DESC, headquarters ASC NULLS FIRST"),
                "daily_movers": ("stockprice_change", "stockprice_change DESC NULLS LAST, ticker, security, date, "
                                                      "opening, closing")}
_REPORT_SQL = {"rating_ranking": reports.RATING_RANKING_SQL, "price_ranking": reports.PRICE_RANKING_SQL,
               "esg_ranking": reports.ESG_RANKING_SQL, "headquarters_ranking": reports.HEADQUARTERS_RANKING_SQL,
               "daily_movers": reports.DAILY_MOVERS_SQL}


def _report_rows(name: str) -> str:
    value, order = _REPORT_KEYS[name]
    cols = {"ticker": "NULL::VARCHAR", "security": "NULL::VARCHAR", "headquarters": "NULL::VARCHAR",
            "date": "NULL::DATE", "opening": "NULL::DOUBLE", "closing": "NULL::DOUBLE"}
    present = {"rating_ranking": ["ticker", "security"], "price_ranking": ["ticker", "security"],
               "esg_ranking": ["ticker", "security"], "headquarters_ranking": ["headquarters"],
               "daily_movers": ["ticker", "security", "date", "opening", "closing"]}[name]
    pick = ", ".join(f"{c if c in present else cols[c]} AS {c}" for c in
                     ["ticker", "security", "headquarters", "date"])
    tail = ", ".join(f"{c if c in present else cols[c]} AS {c}" for c in ["opening", "closing"])
    return (f"SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY {order}) - 1 AS INTEGER) AS row_no, "
            f"{pick}, CAST({value} AS DOUBLE) AS value, {tail} FROM ({_REPORT_SQL[name]}) r")


PUBLISH_REPORTS_SQL = "\nUNION ALL\n".join(_report_rows(n) for n in REPORT_ORDER)

DAILY_REFRESH_SQL = "WITH " + CURATED_CTES + "\n" + _COUNTS + "\nUNION ALL\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}', count(*) FROM ({_REPORT_SQL[n]}) r" for n in REPORT_ORDER)

EXTRACT_RAW_ZONE_SQL = "WITH " + CURATED_CTES + """,
universe AS (SELECT DISTINCT symbol AS ticker FROM constituents WHERE gics_sector = 'Financials')
SELECT 'constituents' AS dataset, count(*) AS rows FROM constituents WHERE gics_sector = 'Financials'
UNION ALL SELECT 'prices', count(*) FROM price_rows
  WHERE ticker IN (SELECT ticker FROM universe) AND date >= DATE '2021-01-01'
UNION ALL SELECT 'esg', count(*) FROM esg_feed e JOIN current_fetch f ON e.fetch_id = f.fetch_id AND f.feed = 'esg'
  WHERE e.ticker IN (SELECT ticker FROM universe)
UNION ALL SELECT 'balance_sheet', count(*) FROM (""" + PIVOT_BALANCE_SHEET_SQL + """) b
UNION ALL SELECT 'income_statement', count(*) FROM (""" + PIVOT_INCOME_STATEMENT_SQL + """) i
UNION ALL SELECT 'cash_flow', count(*) FROM (""" + PIVOT_CASH_FLOW_SQL + """) c
UNION ALL SELECT 'reviews', count(*) FROM decoded WHERE ticker IN (SELECT ticker FROM universe)"""
