"""Warehouse tables over JDBC: ordered writes and parallel range reads.

Dimensions are written before facts because facts reference them; facts are
read back split into ranges of their ``index`` so every task reads a slice.
The database must be reachable from every executor (for example PostgreSQL
with its driver on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Write order: dimensions first, then the facts that reference them.
LOAD_ORDER = ["company", "year", "financials", "esg_scores", "stockprices", "glassdoor_reviews"]
FACT_TABLES = {"financials", "esg_scores", "stockprices", "glassdoor_reviews"}


def write_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str], batch_size: int = 10_000,
                 mode: str = "append") -> None:
    """Write the warehouse tables in load order, in batches, into created or emptied tables."""
    for name in LOAD_ORDER:
        if name in tables:
            tables[name].write.mode(mode).option("batchsize", batch_size).jdbc(url, name, properties=properties)


def read_table(spark: SparkSession, url: str, name: str, properties: dict[str, str], partitions: int = 8,
               key: str = "index") -> DataFrame:
    """Read one table; facts are split into ``partitions`` ranges of ``key`` read in parallel."""
    if name not in FACT_TABLES:
        return spark.read.jdbc(url, name, properties=properties)
    bounds = spark.read.jdbc(url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {name}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, name, properties=properties)
    return spark.read.jdbc(url, name, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=partitions, properties=properties)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two frames hold the same rows as multisets (nulls equal)."""
    cols = a.columns
    b = b.select(*[F.col(c) for c in cols])
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0
