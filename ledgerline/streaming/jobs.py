"""Streaming versions of the fetch merge, review decoding and fetch-status counts.

Each query reads landed files as a stream, checkpoints its progress and
writes through ``foreachBatch`` in a way that makes a replayed micro-batch
harmless: the output of batch N is written to a place named after N and
replaces whatever a stopped attempt left there, and batch N only looks at
the output of batches before N.  Restarting from the checkpoint therefore
neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.dates import feed_date
from ledgerline.functions.numbers import nan_to_null
from ledgerline.operators.upsert import BucketedHistory, VersionedTable
from ledgerline.plans.facts import DECODED_CTE
from ledgerline.plans.prices import MERGE_PRICE_FETCHES_SQL, PRICE_HISTORY_COLUMNS, STORED_PRICE_COLUMNS, merge_prices
from ledgerline.session import scratch_path
from ledgerline.sources.fetches import ok_fetches
from ledgerline.sources.landed import SCHEMAS, Landed, table_path
from ledgerline.sources.responses import decode_reviews, rejection_reason


def landed_stream_path(root: str, name: str) -> str:
    """A path pattern that matches a landed table whether it is one file or a folder of files."""
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()


def price_history(spark: SparkSession, target: str, buckets: int = 64) -> BucketedHistory:
    """The streamed price history at ``target``, bucketed by ticker and trade year."""
    return BucketedHistory(spark, target, F.xxhash64("ticker", F.year("date")), buckets)


def price_upsert_stream(spark: SparkSession, source: str, fetch_log: DataFrame, target: str, checkpoint: str,
                        files_per_batch: int | None = None, buckets: int = 64):
    """Start a stream that upserts each micro-batch of landed price rows into ``target``.

    Version ``batch_id + 1`` of the target holds the buckets that batch touched;
    a replayed batch whose version is already committed is skipped, and a
    half-written one is rewritten.  Untouched buckets are never rewritten.
    """
    ok_ids = ok_fetches(fetch_log).select("fetch_id")
    history = price_history(spark, target, buckets)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(ok_ids, "fetch_id", "left_semi").withColumn("date", feed_date("trade_date")) \
            .where(F.col("date").isNotNull()) \
            .withColumns({c: nan_to_null(c) for c in ("open", "high", "low", "close", "adj_close")})
        history.upsert(batch_id, rows, lambda new, old: merge_prices(
            new, None if old is None else old.select(*STORED_PRICE_COLUMNS)))

    stream = read_stream(spark, source, SCHEMAS["price_feed"], files_per_batch)
    return (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_price_upsert(spark: SparkSession, root: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Drain the landed price rows as a stream into the merged price history and return it."""
    out = out or scratch_path(spark, "stream")
    landed = Landed(spark, root)
    _run(price_upsert_stream(spark, landed_stream_path(root, "price_feed"), landed.fetch_log,
                             f"{out}/price_history", f"{out}/_checkpoints/price_history", files_per_batch))
    history = price_history(spark, f"{out}/price_history").read()
    if history is None:
        return spark.createDataFrame([], PRICE_HISTORY_SCHEMA)
    return history.select(*PRICE_HISTORY_COLUMNS)


PRICE_HISTORY_SCHEMA = ("ticker string, date date, open double, high double, low double, close double, "
                        "adj_close double, volume bigint, fetch_id bigint, fetched_at timestamp")
REVIEW_RECORD_SCHEMA = ("response_id bigint, ticker string, page_no int, record_pos int, author_info string, "
                        "rating string, pros string, cons string")
REVIEW_RECORD_COLUMNS = ["response_id", "ticker", "page_no", "record_pos", "author_info", "rating", "pros", "cons"]


def _batch_of(tag: str) -> int:
    return int(tag.split("=", 1)[1]) if tag.startswith("batch=") else -1


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Union of the committed per-batch outputs under ``root`` (optionally only batches before one)."""
    paths = [p for _, tag, p in VersionedTable(spark, root).committed()
             if before is None or _batch_of(tag) < before]
    return spark.read.parquet(*paths) if paths else None


def review_records_stream(spark: SparkSession, source: str, target: str, rejected: str, checkpoint: str,
                          files_per_batch: int | None = None):
    """Start a stream that appends each new response's reviews once, and rejected responses aside.

    Batch N writes one committed folder tagged with N to each table, rejected
    responses first; a replayed batch skips what it already committed and
    only looks at batches before N for responses seen earlier.
    """
    records, side = VersionedTable(spark, target), VersionedTable(spark, rejected)

    def append(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id}"
        if records.has_tag(tag):
            return
        responses = batch.dropDuplicates(["response_id"])
        for earlier in (target, rejected):
            seen = read_batches(spark, earlier, before=batch_id)
            if seen is not None:
                responses = responses.join(seen.select("response_id"), "response_id", "left_anti")
        tagged = responses.withColumn("reason", rejection_reason())
        if not side.has_tag(tag):
            side.commit(tagged.where(F.col("reason").isNotNull()).select("response_id", "reason"), tag=tag)
        good = decode_reviews(tagged.where(F.col("reason").isNull()), keep=("response_id",))
        records.commit(good.select(*REVIEW_RECORD_COLUMNS), tag=tag)

    stream = read_stream(spark, source, SCHEMAS["review_responses"], files_per_batch)
    return (stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_review_records(spark: SparkSession, root: str, out: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Decode review responses as they arrive into a reviews table, exactly once per response."""
    out = out or scratch_path(spark, "stream")
    _run(review_records_stream(spark, landed_stream_path(root, "review_responses"), f"{out}/review_records",
                               f"{out}/rejected_responses", f"{out}/_checkpoints/review_records", files_per_batch))
    rows = read_batches(spark, f"{out}/review_records")
    if rows is None:
        return spark.createDataFrame([], REVIEW_RECORD_SCHEMA)
    return rows.select(*REVIEW_RECORD_COLUMNS)


def fetch_status_counts(fetch_log: DataFrame) -> DataFrame:
    """Attempts and rows returned per UTC hour of start, feed and status (works on streams and tables)."""
    return fetch_log.groupBy(F.window("started_at", "1 hour").start.alias("window_start"), "feed", "status").agg(
        F.count(F.lit(1)).alias("attempts"), F.coalesce(F.sum("rows_returned"), F.lit(0)).cast("bigint")
        .alias("rows_returned"))


def fetch_status_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                        files_per_batch: int | None = None):
    """Start a stream keeping hourly fetch counts; every batch commits the full counts as a new version.

    No watermark: attempts arriving late for an old hour still count there.
    The state holds one row per (hour, feed, status), which grows with time,
    not with the number of attempts.
    """
    table = VersionedTable(spark, target)

    def replace(batch: DataFrame, batch_id: int) -> None:
        if not table.has_tag(f"batch={batch_id}"):
            table.commit(batch, tag=f"batch={batch_id}")

    counts = fetch_status_counts(read_stream(spark, source, SCHEMAS["fetch_log"], files_per_batch))
    return (counts.writeStream.outputMode("complete").foreachBatch(replace)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_fetch_status_counts(spark: SparkSession, root: str, out: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Hourly counts of fetch attempts by feed and outcome, kept current from the fetch log as a stream."""
    out = out or scratch_path(spark, "stream")
    _run(fetch_status_stream(spark, landed_stream_path(root, "fetch_log"), f"{out}/fetch_status_counts",
                             f"{out}/_checkpoints/fetch_status_counts", files_per_batch))
    counts = VersionedTable(spark, f"{out}/fetch_status_counts").read()
    if counts is None:
        return spark.createDataFrame([], "window_start timestamp, feed string, status string, attempts bigint, "
                                         "rows_returned bigint")
    return counts


# ---------------------------------------------------------------------------
# DuckDB statements of what each stream holds once drained, used to check the jobs.
STREAM_PRICE_UPSERT_SQL = MERGE_PRICE_FETCHES_SQL

STREAM_REVIEW_RECORDS_SQL = "WITH " + DECODED_CTE + """
SELECT response_id, ticker, page_no, record_pos, author_info, rating, pros, cons FROM decoded"""

STREAM_FETCH_STATUS_COUNTS_SQL = """
SELECT timezone('UTC', time_bucket(INTERVAL 1 HOUR, started_at)) AS window_start, feed, status,
       count(*) AS attempts, CAST(coalesce(sum(rows_returned), 0) AS BIGINT) AS rows_returned
FROM fetch_log GROUP BY ALL"""
