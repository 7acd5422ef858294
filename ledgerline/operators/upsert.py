"""Latest-wins upserts and a versioned table folder to keep their result.

Feeds deliver the same (ticker, day) in many fetches.  Upserting keeps, per
key, the row of the latest fetch (``fetched_at``, then ``fetch_id``); because
the winner depends only on the rows and not on their arrival order, applying
fetches one at a time in any order, or applying one twice, gives the same table.

Without a table format that supports MERGE, the result is written as a new
version folder of the table; a version counts once Spark's committer has
written its ``_SUCCESS`` marker, so a stopped write never becomes current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.latest import first_per_group


def upsert_latest(history: DataFrame | None, batch: DataFrame, keys: list[str],
                  order: list[Column]) -> DataFrame:
    """Merge ``batch`` into ``history``: one row per key, the first by ``order``."""
    combined = batch if history is None else history.unionByName(batch)
    return first_per_group(combined, keys, order)


class VersionedTable:
    """A dataset kept as numbered version folders under one root folder.

    Replacing the dataset writes a new version next to the old ones; nothing
    is deleted.  A version counts once its writer has committed it (Spark's
    ``_SUCCESS`` marker), so a stopped write never becomes current, and a
    version number is never reused, so a retry never touches earlier output.
    Folder names are ``v=<number>`` or ``v=<number>-<tag>``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _entries(self) -> list[tuple[int, str, str, bool]]:
        """(version, tag, path, committed) of every version folder, oldest first."""
        jvm, path, fs = self._fs()
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if not name.startswith("v="):
                continue
            number, _, tag = name[2:].partition("-")
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(number), tag, status.getPath().toString(), committed))
        return sorted(found)

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return [v for v, _, _, done in self._entries() if done]

    def committed(self) -> list[tuple[int, str, str]]:
        """(version, tag, path) of committed versions, oldest first."""
        return [(v, t, p) for v, t, p, done in self._entries() if done]

    def has_tag(self, tag: str) -> bool:
        return any(t == tag for _, t, _ in self.committed())

    def version_path(self, version: int, tag: str = "") -> str:
        return f"{self.root}/v={version:010d}" + (f"-{tag}" if tag else "")

    def next_path(self, tag: str = "") -> str:
        """A fresh folder for the next version (numbers of stopped writes are skipped too)."""
        entries = self._entries()
        return self.version_path((entries[-1][0] + 1) if entries else 1, tag)

    def latest_path(self) -> str | None:
        done = self.committed()
        return done[-1][2] if done else None

    def read(self, reader=None) -> DataFrame | None:
        """The latest committed version (Parquet unless ``reader(path)`` is given), or None."""
        path = self.latest_path()
        if path is None:
            return None
        return reader(path) if reader else self.spark.read.parquet(path)

    def commit(self, df: DataFrame, write=None, tag: str = "") -> str:
        """Write ``df`` as the next version (Parquet unless ``write(df, path)`` is given); returns its path."""
        path = self.next_path(tag)
        if write is None:
            df.write.mode("errorifexists").parquet(path)
        else:
            write(df, path)
        return path

    def mark_committed(self, path: str) -> None:
        """Commit a version whose writer leaves no marker at its top, such as a saved model."""
        jvm, _, fs = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")).close()


class BucketedHistory:
    """A history table whose rows are split into hash buckets, upserted one micro-batch at a time.

    Each batch writes one new version folder holding only the buckets it
    touched (one partitioned write, committed by its ``_SUCCESS`` marker and
    tagged with the batch id).  A bucket's current rows are those of the latest
    committed version that holds it, so a batch rewrites the buckets it touches
    and nothing else, and no folder is ever deleted.  Buckets hash the key
    columns (for prices: ticker and trade year), so a hot ticker's history is
    spread over many buckets.
    """

    def __init__(self, spark: SparkSession, root: str, bucket_of: Column, buckets: int = 64):
        self.spark = spark
        self.versions_table = VersionedTable(spark, root)
        self.bucket_of = bucket_of
        self.buckets = buckets

    def versions(self) -> list[int]:
        return self.versions_table.versions()

    def version_path(self, version: int, tag: str = "") -> str:
        return self.versions_table.version_path(version, tag)

    def current_paths(self, only: set[int] | None = None) -> list[str]:
        """Folder of each bucket's latest committed version."""
        jvm, _, fs = self.versions_table._fs()
        latest: dict[int, str] = {}
        for _, _, path in self.versions_table.committed():
            for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(path)):
                name = status.getPath().getName()
                if name.startswith("bucket="):
                    bucket = int(name[len("bucket="):])
                    if only is None or bucket in only:
                        latest[bucket] = status.getPath().toString()
        return [latest[b] for b in sorted(latest)]

    def read(self, only: set[int] | None = None) -> DataFrame | None:
        paths = self.current_paths(only)
        return self.spark.read.parquet(*paths) if paths else None

    def upsert(self, batch_id: int, batch: DataFrame, merge) -> bool:
        """Write ``merge(batch, current rows of the touched buckets)`` as the version of ``batch_id``.

        Returns False when that batch is already committed (a replayed batch).
        Only the bucket numbers of the batch reach the driver, at most ``buckets``.
        """
        tag = f"batch={batch_id}"
        if self.versions_table.has_tag(tag):
            return False
        bucket = F.pmod(self.bucket_of, F.lit(self.buckets)).cast("int")
        touched = {r["bucket"] for r in batch.select(bucket.alias("bucket")).distinct().collect()}
        merged = merge(batch, self.read(only=touched))
        path = self.versions_table.next_path(tag)
        # All rows of a bucket go to one task, so a version holds one file per touched bucket.
        merged.withColumn("bucket", bucket).repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(path)
        return True
