"""Listing pages: the constituents table of each landed page and changes between snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir
from ledgerline.sources.html_pages import listing_table_rows
from ledgerline.sources.landed import Landed


def parse_constituents_page(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the first HTML table of each landed listing page, cells named by the header row."""
    return listing_table_rows(Landed(spark, root).listing_pages)


def _snapshots(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The companies of each snapshot, and the snapshots of each page in order.

    ``(page_id, symbol, security, sector, subindustry, headquarters)`` holds a symbol's first row
    of the snapshot; ``(page, seq, page_id, fetched_at)`` numbers a page's snapshots by fetch time.
    A page is its URL without the snapshot's number.  Fetches that list no company, such as error
    pages, are skipped: they say nothing about who left.  The companies are checkpointed, so each
    page is parsed once.
    """
    checkpoint_dir(pages.sparkSession)
    listed = listing_table_rows(pages).where(F.col("symbol").isNotNull()).groupBy("page_id", "symbol").agg(
        F.min_by(F.struct("security", F.col("gics_sector").alias("sector"), F.col("gics_sub_industry").alias("subindustry"),
                          F.col("headquarters_location").alias("headquarters")), "row_pos").alias("_first")) \
        .select("page_id", "symbol", "_first.*").checkpoint()
    page = F.regexp_replace("url", r"\?snapshot=\d+$|-\d+$", "").alias("page")
    order = Window.partitionBy("page").orderBy("fetched_at", "page_id")
    seq = pages.select("page_id", "fetched_at", page).join(listed.select("page_id").distinct(), "page_id", "left_semi") \
        .withColumn("seq", F.row_number().over(order))
    return listed, seq


def snapshot_changes(pages: DataFrame) -> DataFrame:
    """Symbols added or removed between consecutive snapshots of the same listing page.

    Changes come from anti joins of each snapshot's symbols against the previous snapshot's, so no
    pairs of rows are formed.
    """
    listed, seq = _snapshots(pages)
    members = listed.select("page_id", "symbol").join(seq, "page_id")
    snaps = seq.select("page", "seq", "page_id", "fetched_at")
    prev = members.select("page", (F.col("seq") + 1).alias("seq"), "symbol")
    nxt = members.select("page", (F.col("seq") - 1).alias("seq"), "symbol")
    added = members.where(F.col("seq") > 1).join(prev, ["page", "seq", "symbol"], "left_anti") \
        .select("page", "seq", "symbol", F.lit("added").alias("change"))
    last = snaps.groupBy("page").agg(F.max("seq").alias("_last"))
    removed = members.join(last, "page").where(F.col("seq") < F.col("_last")) \
        .join(nxt, ["page", "seq", "symbol"], "left_anti") \
        .select("page", (F.col("seq") + 1).alias("seq"), "symbol", F.lit("removed").alias("change"))
    changes = added.unionByName(removed)
    frm = snaps.select("page", (F.col("seq") + 1).alias("seq"), F.col("page_id").alias("from_page_id"),
                       F.col("fetched_at").alias("from_fetched_at"))
    to = snaps.select("page", "seq", F.col("page_id").alias("to_page_id"), F.col("fetched_at").alias("to_fetched_at"))
    return changes.join(frm, ["page", "seq"]).join(to, ["page", "seq"]).select(
        "page", "from_page_id", "to_page_id", "from_fetched_at", "to_fetched_at", "symbol", "change")


def listing_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Companies that appear in or vanish from consecutive snapshots of the same listing page."""
    return snapshot_changes(Landed(spark, root).listing_pages)


ATTRIBUTES = ["security", "sector", "subindustry", "headquarters"]


def attribute_history(pages: DataFrame) -> DataFrame:
    """One row per page, symbol and longest run of snapshots that list it with equal attributes.

    ``valid_to`` is the fetch time of the next snapshot after the run, null while the run lasts.  A
    company that leaves and returns, or changes back, gets a new row.  A later snapshot changes
    only rows whose ``valid_to`` is null.
    """
    listed, seq = _snapshots(pages)
    of_symbol = Window.partitionBy("page", "symbol").orderBy("seq")
    now = F.struct("seq", *ATTRIBUTES)
    before = F.lag(F.struct((F.col("seq") + 1).alias("seq"), *ATTRIBUTES)).over(of_symbol)
    runs = listed.join(seq, "page_id").withColumn("_starts", (~now.eqNullSafe(before)).cast("int")) \
        .withColumn("_run", F.sum("_starts").over(of_symbol)) \
        .groupBy("page", "symbol", *ATTRIBUTES, "_run").agg(
            F.min_by("page_id", "seq").alias("first_page_id"), F.min_by("fetched_at", "seq").alias("valid_from"),
            (F.max("seq") + 1).alias("seq"), F.count(F.lit(1)).alias("snapshots"))
    following = seq.select("page", "seq", F.col("fetched_at").alias("valid_to"))
    return runs.join(following, ["page", "seq"], "left").select(
        "page", "symbol", *ATTRIBUTES, "first_page_id", "valid_from", "valid_to", "snapshots")


def company_history(spark: SparkSession, root: str) -> DataFrame:
    """When each listed company had which name, industry and headquarters, from repeated snapshots."""
    return attribute_history(Landed(spark, root).listing_snapshots)
