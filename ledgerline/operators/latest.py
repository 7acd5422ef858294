"""Pick one row per key by an ordering, the building block of fetch selection and upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group by ``order``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so only one candidate per key and input partition is exchanged.
    The key should be fine-grained (for example ticker and date), never a bare
    ticker over a large feed.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
