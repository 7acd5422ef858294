"""Latest-wins histories that take in only the fetches they have not seen yet.

Beside its versions a history keeps a record of the fetches applied to it.  A run reads the feed
rows of the other fetches alone, and none at all if there are none.  The history is committed
before the record: a run that stops in between applies the same fetches again, which changes
nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.latest import first_per_group
from ledgerline.operators.upsert import VersionedTable

# How a version came about: whether the key was there before, and whether its values changed.
EXISTED, CHANGED = "_existed", "_changed"


class FetchedHistory(NamedTuple):
    """What a history keeps of a feed: one row per ``keys``, the first by ``order``.

    ``rows`` turns feed rows and a fetch log into the rows that count, with the columns
    ``columns``; a key has changed if any of ``values`` has.
    """

    feed: DataFrame
    rows: Callable[[DataFrame, DataFrame], DataFrame]
    keys: list[str]
    order: list[Column]
    columns: list[str]
    values: list[str]


def merge_with_changes(history: DataFrame | None, batch: DataFrame, of: FetchedHistory) -> DataFrame:
    """The history after ``batch``, each row marked with ``EXISTED`` and ``CHANGED``.

    The batch is cut down to one row per key before it meets the history, so what is compared is
    never larger than the history and one more copy of the keys fetched.
    """
    latest = first_per_group(batch.select(*of.columns), of.keys, of.order).withColumn(EXISTED, F.lit(False))
    if history is not None:
        latest = history.select(*of.columns, F.lit(True).alias(EXISTED)).unionByName(latest)
    of_key = Window.partitionBy(*of.keys)
    values = F.struct(*of.values)
    before = F.max(F.when(F.col(EXISTED), values)).over(of_key)
    ranked = latest.withColumns({"_before": before, "_place": F.row_number().over(of_key.orderBy(*of.order))})
    return ranked.where("_place = 1").select(*of.columns, F.col("_before").isNotNull().alias(EXISTED),
                                             (F.col("_before").isNotNull() & ~values.eqNullSafe(F.col("_before"))).alias(CHANGED))


def apply_new_fetches(spark: SparkSession, path: str, fetch_log: DataFrame, of: FetchedHistory,
                      until: dt.datetime | None = None) -> DataFrame:
    """Bring the history at ``path`` up to date and return it with ``EXISTED`` and ``CHANGED``.

    Applies the successful fetches started before ``until`` (all if not given) that are not in its
    record.  Feed rows carry their fetch's start as ``fetched_at``, so the earliest new fetch
    bounds what is read.
    """
    history, record = VersionedTable(spark, path), VersionedTable(spark, f"{path}/_applied")
    fetches = fetch_log.where(F.col("status") == "ok")
    if until is not None:
        fetches = fetches.where(F.col("started_at") < F.lit(until))
    applied = record.read()
    new = fetches if applied is None else fetches.join(applied, "fetch_id", "left_anti")
    earliest = new.agg(F.min("started_at").alias("at")).first()["at"]
    stored = history.read()
    if earliest is None:
        if stored is None:
            stored = merge_with_changes(None, of.rows(of.feed.limit(0), fetch_log), of)
        return stored.select(*of.columns, F.lit(True).alias(EXISTED), F.lit(False).alias(CHANGED))
    batch = of.rows(of.feed.where(F.col("fetched_at") >= F.lit(earliest)), new)
    path = history.commit(merge_with_changes(stored, batch, of))
    ids = new.select("fetch_id")
    record.commit(ids if applied is None else ids.unionByName(applied))
    return spark.read.parquet(path)
