"""Tokens per document, by merging the byte pairs of many words at the same time."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import bpe
from ledgerline.llm.common import whole_text


def token_count(text: Column, tokenizer: str) -> Column:
    """How many tokens the tokenizer file gives for a text, without added special tokens.

    The file must be readable at ``tokenizer`` on every worker.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = bpe.shared(tokenizer)
        for texts in batches:
            yield pd.Series([*chain.from_iterable(map(encoder.count, bpe.groups_of(texts)))], dtype="int64")

    return count(text)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for every row; a null text counts as empty."""
    content = whole_text(text)
    return documents.select(F.col(id), F.octet_length(content).cast("long").alias("n_bytes"),
                            token_count(content, tokenizer).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
