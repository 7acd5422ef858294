"""Gap-free surrogate keys that follow a sort order, without a single-task window.

A global ``row_number()`` moves the whole table into one task, and a window per
ticker puts a hot ticker into one task.  Two ways avoid both:

* With *buckets* — columns that coarsen the sort order, such as (ticker, month)
  for rows ordered by (ticker, date) — rows are counted per bucket, the counts
  are turned into offsets by running sums (over tickers, then over each
  ticker's buckets), and each row gets its bucket's offset plus its
  ``row_number`` inside the bucket.  The plan is lazy and depends only on the
  values, so a recomputed task yields the same keys.  A bucket holds one
  ticker-month, so a hot ticker is spread over many small groups.
* Without buckets, rows are range-partitioned on the full sort key (the
  sampled boundaries split a hot key across tasks), sorted inside each
  partition and checkpointed so the layout survives lost executors; a row's
  key is the count of earlier partitions' rows plus its position.  Only one
  count per partition is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir


def _sort_columns(df: DataFrame, order_by: list) -> list[Column]:
    named = [c for c in order_by if isinstance(c, str)]
    rest = [F.col(c) for c in df.columns if c not in named]
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by] + \
        [c.asc_nulls_first() for c in rest]


def sequential_key(df: DataFrame, name: str, order_by: list, partitions: int | None = None,
                   start: int = 1, buckets: list[str] | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_by`` then every other column.

    Rows equal in all columns take consecutive numbers in any order, so the
    result as a multiset of rows is deterministic.  ``buckets`` (non-null
    columns, ordered consistently with ``order_by``) select the lazy bucketed
    plan.
    """
    if buckets:
        return _bucketed_key(df, name, order_by, buckets, start)
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _sort_columns(df, order_by)
    staged = df.repartitionByRange(max(1, n), *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    positioned = staged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = staged.groupBy(F.spark_partition_id().alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = positioned.join(F.broadcast(offsets), "_part", "left").select(
        *[F.col(c) for c in df.columns],
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
         + F.lit(start)).cast("bigint").alias(name),
    )
    return numbered


def _bucketed_key(df: DataFrame, name: str, order_by: list, buckets: list[str], start: int) -> DataFrame:
    top, inner = buckets[0], buckets[1:]
    counts = df.groupBy(*buckets).agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy(top).agg(F.sum("_n").alias("_t"))
    before_top = Window.orderBy(F.col(top).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    top_offsets = totals.select(top, F.coalesce(F.sum("_t").over(before_top), F.lit(0)).alias("_top"))
    if inner:
        before_inner = Window.partitionBy(top).orderBy(*[F.col(c).asc_nulls_first() for c in inner]) \
            .rowsBetween(Window.unboundedPreceding, -1)
        inner_offsets = counts.select(*buckets, F.coalesce(F.sum("_n").over(before_inner), F.lit(0)).alias("_in"))
    else:
        inner_offsets = counts.select(*buckets, F.lit(0).cast("bigint").alias("_in"))
    offsets = inner_offsets.join(top_offsets, top).select(*buckets, (F.col("_top") + F.col("_in")).alias("_off"))
    within = Window.partitionBy(*buckets).orderBy(*_sort_columns(df, order_by))
    numbered = df.join(offsets, buckets).withColumn(
        name, (F.col("_off") + F.row_number().over(within) + F.lit(start - 1)).cast("bigint"))
    return numbered.select(*[F.col(c) for c in df.columns], name)
