"""One lasting history of reviews, whichever way they came in: service responses or fetched pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import nan_to_null
from ledgerline.operators.upsert import VersionedTable
from ledgerline.session import scratch_path
from ledgerline.sources.html_pages import review_blocks
from ledgerline.sources.landed import Landed
from ledgerline.sources.responses import decode_reviews

REVIEW = ["ticker", "author_info", "pros"]


def _plain(text: str) -> Column:
    """The text with every run of white space as one space and none at its ends; null becomes empty."""
    return F.coalesce(F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")), F.lit(""))


def sightings(records: DataFrame, from_service: bool) -> DataFrame:
    """Each record (with its time ``seen``) as the history row it would be alone.

    ``rated`` and ``disliked`` hold the latest readable rating and non-empty cons with their times.
    """
    rating, cons = nan_to_null(F.trim("rating").try_cast("double")), _plain("cons")
    return records.select(
        "ticker", _plain("author_info").alias("author_info"), _plain("pros").alias("pros"),
        F.when(rating.isNotNull(), F.struct("seen", rating.alias("value"))).alias("rated"),
        F.when(cons != "", F.struct("seen", cons.alias("value"))).alias("disliked"),
        F.lit(1).cast("long").alias("sightings"), F.lit(from_service).alias("from_service"), F.lit(not from_service).alias("from_pages"),
        F.col("seen").alias("first_seen"), F.col("seen").alias("last_seen"))


def combined(rows: DataFrame) -> DataFrame:
    """One row per review.  The order in which rows are combined does not matter."""
    return rows.groupBy(*REVIEW).agg(
        *[F.max(c).alias(c) for c in ("rated", "disliked")], F.sum("sightings").alias("sightings"),
        *[F.max(c).alias(c) for c in ("from_service", "from_pages")],
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def add_review_sources(spark: SparkSession, path: str, responses: DataFrame, pages: dict[str, DataFrame]) -> DataFrame:
    """Add the responses and pages that the history at ``path`` lacks, and return the history.

    ``pages`` names each kind of page, as their ids may overlap.  A version of the history holds the
    reviews and the ids of everything added, and both count from the same moment: a run that is
    stopped leaves nothing behind, and adding a response or page again changes nothing.
    """
    history = VersionedTable(spark, path)
    latest = history.latest_path()
    added = spark.read.parquet(f"{latest}/added") if latest else None

    def new(rows: DataFrame, source: str, id: str) -> DataFrame:
        return rows if added is None else rows.join(added.where(F.col("source") == source), rows[id] == added["id"], "left_anti")

    responses = new(responses, "response", "response_id")
    pages = {source: new(rows, source, "page_id") for source, rows in pages.items()}
    ids = [responses.select(F.lit("response").alias("source"), F.col("response_id").alias("id"))]
    ids += [rows.select(F.lit(source).alias("source"), F.col("page_id").alias("id")) for source, rows in pages.items()]
    ids = reduce(DataFrame.unionByName, ids)
    if latest is None or not ids.isEmpty():
        rows = [sightings(decode_reviews(responses, ("requested_at",)).withColumnRenamed("requested_at", "seen"), True)]
        rows += [sightings(review_blocks(of, ("fetched_at",)).withColumnRenamed("fetched_at", "seen"), False) for of in pages.values()]
        rows += [spark.read.parquet(f"{latest}/reviews")] if latest else []
        latest = history.next_path()
        combined(reduce(DataFrame.unionByName, rows)).write.parquet(f"{latest}/reviews")
        (ids if added is None else ids.unionByName(added)).write.parquet(f"{latest}/added")
        history.mark_committed(latest)
    return spark.read.parquet(f"{latest}/reviews").select(
        *REVIEW, F.coalesce("disliked.value", F.lit("")).alias("cons"), F.col("rated.value").alias("rating"),
        "sightings", "from_service", "from_pages", "first_seen", "last_seen")


def merge_review_sources(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Bring the review history up to date with all landed responses and pages, and return it."""
    landed = Landed(spark, root)
    return add_review_sources(spark, history_path or scratch_path(spark, "review_history"), landed.review_responses,
                              {"page": landed.review_pages, "recrawl": landed.review_recrawls})
