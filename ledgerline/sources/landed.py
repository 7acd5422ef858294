"""Declared schemas of the landed inputs and a reader bound to one landing folder.

Every table is read with its declared schema, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, I, TS = StringType(), LongType(), DoubleType(), IntegerType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "constituents": _schema(("row_pos", L), ("symbol", S), ("security", S), ("sec_filings", S),
                            ("gics_sector", S), ("gics_sub_industry", S),
                            ("headquarters_location", S), ("date_first_added", S), ("cik", S),
                            ("founded", S)),
    "listing_pages": _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S)),
    "listing_snapshots": _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S)),
    "price_feed": _schema(("ticker", S), ("trade_date", S), ("open", D), ("high", D), ("low", D),
                          ("close", D), ("adj_close", D), ("volume", L), ("fetch_id", L),
                          ("fetched_at", TS)),
    "esg_feed": _schema(("ticker", S), ("score_date", S), ("e_score", D), ("s_score", D),
                        ("g_score", D), ("total_score", D), ("fetch_id", L), ("fetched_at", TS)),
    "statement_lines": _schema(("ticker", S), ("statement", S), ("end_date", S), ("metric", S),
                               ("value", D), ("fetch_id", L), ("fetched_at", TS)),
    "fetch_log": _schema(("fetch_id", L), ("feed", S), ("ticker", S), ("started_at", TS),
                         ("ended_at", TS), ("status", S), ("rows_returned", L), ("message", S)),
    "review_responses": _schema(("response_id", L), ("ticker", S), ("page_no", I),
                                ("requested_at", TS), ("status_code", I), ("body", S)),
    "review_pages": _schema(("page_id", L), ("ticker", S), ("url", S), ("fetched_at", TS),
                            ("html", S)),
    "review_recrawls": _schema(("page_id", L), ("ticker", S), ("url", S), ("fetched_at", TS),
                               ("html", S)),
}

# Feed name in the fetch log -> the table holding its rows.
FEED_TABLES = {
    "prices": "price_feed",
    "esg": "esg_feed",
    "balance_sheet": "statement_lines",
    "income_statement": "statement_lines",
    "cash_flow": "statement_lines",
}
STATEMENTS = ("balance_sheet", "income_statement", "cash_flow")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Landed:
    """The landed tables of one landing folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def constituents(self) -> DataFrame:
        return self.table("constituents")

    @property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    @property
    def listing_snapshots(self) -> DataFrame:
        return self.table("listing_snapshots")

    @property
    def price_feed(self) -> DataFrame:
        return self.table("price_feed")

    @property
    def esg_feed(self) -> DataFrame:
        return self.table("esg_feed")

    @property
    def statement_lines(self) -> DataFrame:
        return self.table("statement_lines")

    @property
    def fetch_log(self) -> DataFrame:
        return self.table("fetch_log")

    @property
    def review_responses(self) -> DataFrame:
        return self.table("review_responses")

    @property
    def review_pages(self) -> DataFrame:
        return self.table("review_pages")

    @property
    def review_recrawls(self) -> DataFrame:
        return self.table("review_recrawls")
