"""How text filters interact: what each removes, in every order in which they could run.

Each document is reduced to the set of filters it fails, and documents with the same set are
counted together.  Taking a failed filter's position in an order and infinity for a passed one,
the least position is the step at which the order removes the document; for all sets and all
orders at once this is a min-plus product of two small matrices.  Weighted counts at those steps
give every figure of the audit, so the texts are read once, however many orders there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import whole_text

# Filters that look at one text alone, and the one for repeated texts, as letters of an order.
TEXT_FILTERS = "ABCD"
REPEATED = "E"
FILTERS = TEXT_FILTERS + REPEATED
FEWEST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_text_filters(text: str) -> int:
    """The filters that the text fails, as bits in the order of ``TEXT_FILTERS``."""
    content = text.encode("utf-8")
    words = content.split()
    return ((len(words) < FEWEST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
            | (100 * (len(content) - len(content.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(text)) << 2
            | (len(content.translate(None, SYMBOLS)) < len(content)) << 3)


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed = pa.array([failed_text_filters(text.as_py()) for text in batch.column("text")], pa.int32())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "part", "content")), failed],
                                         ["id", "part", "content", "failed"])


def removal_steps(failed: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """For each set of failed filters (rows) and order (columns), the step that removes it.

    ``failed`` is a boolean matrix of sets by filters and ``orders`` holds a permutation of the
    filters per row.  A set that is never removed gets the number of filters.
    """
    count = orders.shape[1]
    positions = np.argsort(orders, axis=1)
    steps = np.full((len(failed), len(orders)), count)
    for f in range(count):
        steps = np.minimum(steps, np.where(failed[:, f, None], positions[None, :, f], count))
    return steps


def audit(sets: pd.DataFrame) -> pd.DataFrame:
    """The audit of one part, from ``(part, failed, documents, good, toxic)`` per set of failed filters."""
    n = len(FILTERS)
    orders = np.array([*permutations(range(n))])
    failed = (sets["failed"].to_numpy()[:, None] >> np.arange(n) & 1).astype(bool)
    steps = removal_steps(failed, orders)
    rows = np.broadcast_to(np.arange(len(orders)), steps.shape)

    def lost(weight: np.ndarray) -> np.ndarray:
        counts = np.zeros((len(orders), n + 1), np.int64)
        np.add.at(counts, (rows, steps), weight[:, None])
        return counts[:, :n]

    documents = sets["documents"].to_numpy()
    removed = lost(documents)
    fails = failed.T.astype(np.int64) @ documents
    only = (failed & (failed.sum(1) == 1)[:, None]).T.astype(np.int64) @ documents
    shapley = np.zeros(n, np.int64)
    np.add.at(shapley, orders, removed)
    return pd.DataFrame({
        "part": sets["part"].iloc[0], "filter_order": np.repeat(["".join(FILTERS[f] for f in o) for o in orders], n),
        "step": np.tile(np.arange(1, n + 1), len(orders)), "kept": (documents.sum() - removed.cumsum(1)).ravel(),
        "removed": removed.ravel(), "redundant": (fails[orders] - removed).ravel(), "unique_fails": only[orders].ravel(),
        "good_lost": lost(sets["good"].to_numpy()).ravel(), "toxic_lost": lost(sets["toxic"].to_numpy()).ravel(),
        "shapley": shapley[orders].ravel()})


def failed_sets(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``(part, failed, documents, good, toxic)``: documents counted by the set of filters they fail.

    A text is repeated if a smaller id has the same one.  Rows that repeat an id with its text
    count on their own but don't make it repeated; a null id counts as the largest.
    """
    texts = documents.select(F.col(id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                             F.unhex(F.sha2(whole_text(text), 256)).alias("content"), whole_text(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    judged = texts.mapInArrow(_failures, f"id {kind}, part string, content binary, failed int")
    marks = labels.groupBy(F.col(id).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judged.join(marks, "id", "left").fillna(False, ["good", "toxic"])
    # Equal texts fail the same filters; only part and labels tell their documents apart.
    alike = ["content", "part", "failed", "good", "toxic"]
    copies = marked.groupBy("id", *alike).count().groupBy(*alike).agg(
        F.sum("count").alias("documents"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "count")).alias("first"))
    name = F.struct("first.unnamed", "first.id")
    originals = F.when(name == F.min(name).over(Window.partitionBy("content")), F.col("first.count")).otherwise(0)
    repeated = F.lit(1 << FILTERS.index(REPEATED))
    split = copies.withColumn("originals", originals).select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", F.col("originals").alias("documents")),
        F.struct(F.col("failed").bitwiseOR(repeated).alias("failed"),
                 (F.col("documents") - F.col("originals")).alias("documents")))).alias("set"))
    documents = F.col("set.documents")
    return split.groupBy("part", "set.failed").agg(
        F.sum(documents).alias("documents"), F.sum(F.when(F.col("good"), documents).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), documents).otherwise(0)).alias("toxic"))


def audit_filters(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """One row per part, order of the filters and step, with the counts named in ``COUNTS``.

    ``kept`` documents are left after the step and ``removed`` ones go at it; ``redundant`` ones
    fail its filter but went earlier; ``unique_fails`` fail no other filter; ``good_lost`` and
    ``toxic_lost`` are removed documents with that label; ``shapley`` sums what the filter removes
    over all orders.  Null texts are empty, a null part counts as the empty string, documents
    without a label are neither good nor toxic, and an empty table gives no rows.
    """
    return failed_sets(documents, labels, id, text, part).groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
