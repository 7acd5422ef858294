"""Integrity checks as Spark jobs that return the violating rows.

A warehouse declares keys, references and mandatory columns; here each rule is
a grouped aggregate or an anti join over the built tables, so a check scales
with the tables and reports every violation instead of failing on the first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """(table, key_value, occurrences) for key values that are null or occur more than once."""
    frames = []
    for name, key in keys.items():
        counted = tables[name].groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("occurrences"))
        bad = counted.where(F.col("_k").isNull() | (F.col("occurrences") > 1))
        frames.append(bad.select(F.lit(name).alias("table"), F.col("_k").cast("string").alias("key_value"),
                                 "occurrences"))
    return _union(frames)


def orphan_keys(tables: dict[str, DataFrame], references: list[tuple[str, str, str, str, str]]) -> DataFrame:
    """(table, column, row_index, value) for non-null references with no matching dimension row.

    ``references`` lists (fact, column, fact_row_key, dimension, dimension_column).
    """
    frames = []
    for fact, column, row_key, dim, dim_col in references:
        refs = tables[fact].select(F.col(row_key).alias("row_index"), F.col(column).alias("value")) \
            .where(F.col("value").isNotNull())
        known = tables[dim].select(F.col(dim_col).alias("value"))
        frames.append(refs.join(known, "value", "left_anti").select(
            F.lit(fact).alias("table"), F.lit(column).alias("column"), "row_index", F.col("value").cast("int")))
    return _union(frames)


def null_violations(tables: dict[str, DataFrame], mandatory: dict[str, list[str]]) -> DataFrame:
    """(table, column, null_rows) for mandatory columns holding at least one null."""
    frames = []
    for name, cols in mandatory.items():
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("null_rows")) for c in cols])).alias("_s"))
        frames.append(stacked.select(F.lit(name).alias("table"), "_s.column", "_s.null_rows")
                      .where(F.col("null_rows") > 0))
    return _union(frames)


# The warehouse's declared keys, references and mandatory columns.
PRIMARY_KEYS = {"company": "ticker_id", "year": "month_year_id", "financials": "index",
                "esg_scores": "index", "stockprices": "index", "glassdoor_reviews": "index"}
FACTS = ["financials", "esg_scores", "stockprices", "glassdoor_reviews"]
REFERENCES = [(f, c, "index", d, c) for f in FACTS for c, d in (("ticker_id", "company"),
                                                                 ("month_year_id", "year"))]
MANDATORY = {"company": ["ticker_id"], "year": ["month_year_id"],
             **{f: ["index", "ticker_id", "month_year_id"] for f in FACTS}}


def warehouse_checks(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three warehouse checks over the six curated tables."""
    return {"keys": key_violations(tables, PRIMARY_KEYS),
            "references": orphan_keys(tables, REFERENCES),
            "nulls": null_violations(tables, MANDATORY)}
