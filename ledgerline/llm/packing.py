"""Packing documents into training sequences of a fixed number of tokens.

How to pack depends only on how many pieces there are of each length, and there are no more
lengths than tokens in a sequence.  So Spark counts the lengths, a plan for that small table
says which lengths go together and how often, and every piece then finds its place from its
length and its number among the pieces of that length.

The plan opens a sequence with the longest piece left.  If one, two or three available lengths
add up to exactly the gap, they fill it; otherwise the longest piece that fits goes in.  The
same combination is then repeated for as long as the counts allow.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import bpe
from ledgerline.llm.common import stored, whole_text


class _Lengths:
    """Available pieces by length, with the lengths that two of them reach together."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self._pairs, self._seen = None, None

    def pairs(self) -> np.ndarray:
        """Whether two available lengths add up to each length (at least: may be outdated upwards)."""
        has = self.left > 0
        if self._seen is None or (has != self._seen).any():
            size = 2 * len(has)
            self._pairs = np.fft.irfft(np.fft.rfft(has, size) ** 2, size)[: len(has)] > 0.5
            self._seen = has
        return self._pairs

    def two(self, gap: int) -> list[int] | None:
        has = self.left[1:gap] > 0
        longer = np.flatnonzero(has & has[::-1]) + 1
        if gap % 2 == 0 and self.left[gap // 2] < 2:
            longer = longer[longer != gap // 2]
        return [int(longer[-1]), gap - int(longer[-1])] if len(longer) else None

    def exactly(self, gap: int) -> list[int] | None:
        """One, two or three available lengths that add up to the gap, the longest first."""
        if self.left[gap]:
            return [gap]
        pairs = self.pairs()
        if pairs[gap] and (found := self.two(gap)):
            return found
        for first in np.flatnonzero((self.left[1:gap] > 0) & pairs[gap - 1:0:-1])[::-1] + 1:
            self.left[first] -= 1
            found = self.two(gap - int(first))
            self.left[first] += 1
            if found:
                return [int(first), *found]
        return None


def plan_sequences(counts: np.ndarray, size: int) -> list[tuple[int, list[int]]]:
    """``(times, lengths)``: combinations of piece lengths up to ``size``, using every piece once.

    ``counts[n]`` is the number of pieces of length n, from 0 to ``size``.
    """
    lengths, plan = _Lengths(counts), []
    left = lengths.left
    left[0] = 0
    while len(open_lengths := np.flatnonzero(left)):
        parts, gap, fill = [], size, [int(open_lengths[-1])]
        while fill:
            parts += fill
            for length in fill:
                left[length] -= 1
            gap -= sum(fill)
            fill = None
            if gap:
                fill = lengths.exactly(gap)
                if not fill and len(fitting := np.flatnonzero(left[: gap + 1])):
                    fill = [int(fitting[-1])]
        uses = Counter(parts)
        more = min(int(left[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            left[length] -= more * n
        plan.append((more + 1, parts))
    return plan


def _places(plan: list[tuple[int, list[int]]], size: int) -> pd.DataFrame:
    """For runs of equally long pieces, by number: the first sequence they go to and their offset there."""
    used, rows, sequence = np.zeros(size + 1, np.int64), [], 0
    for times, parts in plan:
        offset = 0
        for length in parts:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    places = pd.DataFrame(rows, columns=["length", "number", "sequence", "offset"], dtype="int64")
    return places.sort_values(["length", "number"], ignore_index=True)


def pack(pieces: DataFrame, size: int, order_by: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``size``.

    ``pieces`` is read several times and should be a stored table.  ``order_by`` tells pieces of
    the same length apart; pieces equal in these columns are interchangeable.
    """
    counted = pieces.groupBy("length").count().toPandas()
    counts = np.zeros(size + 1, np.int64)
    counts[counted["length"]] = counted["count"]
    places = _places(plan_sequences(counts, size), size)
    keys, numbers = places["length"].to_numpy() << 48 | places["number"].to_numpy(), places["number"].to_numpy()
    sequences, offsets = places["sequence"].to_numpy(), places["offset"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() << 48 | number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + number.to_numpy() - numbers[at], "offset": offsets[at]})

    # Pieces are numbered within hashed parts of each length, so a common length is spread out.
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*order_by), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_part").agg(F.count("*").alias("_n")) \
        .select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("length", "_part").orderBy(*order_by)
    numbered = dealt.withColumn("_within", F.row_number().over(within) - 1).join(starts, ["length", "_part"])
    return numbered.withColumn("_place", placed("length", F.col("_start") + F.col("_within"))) \
        .select(*pieces.columns, "_place.*")


def token_pieces(documents: DataFrame, tokenizer: str, end_token: int, size: int, id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Tokenize whole texts, each followed by ``end_token``, and cut those longer than ``size``.

    One row per piece: ``(id, piece, start, length, ids_crc32)``, the checksum being that of the
    token ids as unsigned little-endian 32-bit numbers.
    """
    kind = documents.schema[id].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = bpe.shared(tokenizer)
        for batch in batches:
            ids = (x for group in bpe.groups_of(batch["text"]) for x in encoder.encode(group))
            rows = []
            for name, tokens in zip(batch["id"].astype(object).where(batch["id"].notna(), None), ids):
                raw = np.append(tokens, end_token).astype("<u4")
                rows += [(name, i, at, len(part := raw[at:at + size]), zlib.crc32(part.tobytes()))
                         for i, at in enumerate(range(0, len(raw), size))]
            yield pd.DataFrame(rows, columns=[id, "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col(id).alias("id"), whole_text(text).alias("text")) \
        .mapInPandas(cut, f"`{id}` {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer: str, end_token: int, size: int, id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` in a sequence.

    Null and empty texts are packed as their end token alone.  Repeated rows are each packed.
    """
    pieces = stored(token_pieces(documents, tokenizer, end_token, size, id, text), "pieces")
    return pack(pieces, size, [id, "piece", "start", "length", "ids_crc32"])
