"""Reshaping helpers: stacking frames by column name and flattening nested structs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_ragged(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame becomes null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def flatten_struct(df: DataFrame, column: str, sep: str = "__") -> DataFrame:
    """Replace a struct column by one column per leaf, named by its key path joined with ``sep``.

    Nested structs are walked to any depth; arrays and maps stay whole; an
    empty struct contributes nothing.  The result is a single ``select``.
    """
    def leaves(dtype: StructType, path: list[str]):
        for field in dtype.fields:
            here = path + [field.name]
            if isinstance(field.dataType, StructType):
                yield from leaves(field.dataType, here)
            else:
                yield here

    dtype = df.schema[column].dataType
    keep = [F.col(f"`{c}`") for c in df.columns if c != column]
    flat = [F.col(".".join([f"`{column}`"] + [f"`{p}`" for p in path])).alias(sep.join(path))
            for path in leaves(dtype, [])]
    return df.select(*keep, *flat)
