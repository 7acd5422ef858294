"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the shortest piece not seen before.
Texts that compress well together share many phrases, so the smallest hashes of the phrase sets
estimate how alike two texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import whole_text

# Smallest phrase hashes kept per text.
HASHES = 128


def parse(text: str, phrases: set[str], at: int, end: int) -> tuple[list[str], int]:
    """Parse ``text[at:end]`` and add its phrases to those known.

    Returns the new phrases and where the last, unfinished one starts.
    """
    new, upto = [], at + 1
    while upto <= end:
        phrase = text[at:upto]
        if phrase not in phrases:
            phrases.add(phrase)
            new.append(phrase)
            at = upto
        upto += 1
    return new, at


def signature(phrases: list[str], earlier: np.ndarray | None = None) -> np.ndarray:
    """The smallest distinct 32-bit hashes of the phrases and of an earlier signature, in order."""
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, phrases), np.uint32, len(phrases))
    return np.unique(hashes if earlier is None else np.concatenate([earlier, hashes]))[:HASHES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases; 1 for two empty texts."""
    both = np.union1d(a, b)[:HASHES]
    return float((np.isin(both, a) & np.isin(both, b)).mean()) if len(both) else 1.0


def hexadecimal(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


class _Parsed:
    """A text's signature, and its parse up to the last third for texts that differ from there."""

    def __init__(self, id: object, text: str):
        self.id, self.text, self.kept = id, text, len(text) - len(text) // 3
        self.phrases: set[str] = set()
        new, self.open = parse(text, self.phrases, 0, self.kept)
        self.start = signature(new)
        self.signature = self._finish(text)

    def _finish(self, text: str) -> np.ndarray:
        """Signature of a text that starts like this one; its own phrases are forgotten again."""
        new, rest = parse(text, self.phrases, self.open, len(text))
        self.phrases.difference_update(new)
        return signature([*new, text[rest:]] if rest < len(text) else new, self.start)

    def compared(self, following: _Parsed) -> tuple:
        edited = self.text[:self.kept] + following.text[:len(self.text) - self.kept]
        changed = self._finish(edited)
        return (self.id, len(self.text), hashlib.sha256(edited.encode("utf-8")).hexdigest(), hexadecimal(self.signature),
                hexadecimal(changed), likeness(self.signature, changed), likeness(self.signature, following.signature))


def compare_with_next(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, its neighbour by falling id, and a text made of both.

    The made text has its last third replaced by the start of the next document; after the last
    document comes the first.  Null texts count as empty, null ids come last, and repeated ids
    follow each other by text hash.

    Documents are dealt out by id ranges, so each text moves once; only the first document of
    every range is also sent to the range before it.
    """
    place = F.coalesce(F.col("id"), F.lit(-(1 << 63)))
    named = documents.select(F.col(id).cast("long").alias("id"), whole_text(text).alias("text"))
    ranges = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    quantiles = named.select(place.cast("double").alias("place")).approxQuantile("place", shares, 0.1 / ranges)
    limits = np.unique(np.clip(quantiles, -(2.0 ** 63), 2.0 ** 63 - 1024).astype(np.int64)) if quantiles else np.zeros(0, np.int64)

    @F.pandas_udf("int")
    def range_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, places), dtype="int32")

    # One row per range: its first document, by falling id.  It also follows the last one of the
    # next higher range; the very first document follows the very last one.
    firsts = named.groupBy(range_of(place).alias("range")).agg(F.max(place).alias("first")).orderBy("range").collect()
    also = {r["first"]: firsts[(i + 1) % len(firsts)]["range"] for i, r in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def ranges_of(places: pd.Series) -> pd.Series:
        """The document's range and, as -1 - range, the one whose last document it follows."""
        own = np.searchsorted(limits, places)
        return pd.Series([[r] if p not in also else [r, -1 - also[p]] for p, r in zip(places, own)])

    dealt = named.select("id", "text", F.explode(ranges_of(place)).alias("to")) \
        .select("id", "text", F.when(F.col("to") < 0, -1 - F.col("to")).otherwise(F.col("to")).alias("range"),
                (F.col("to") < 0).alias("extra")).repartition("range") \
        .sortWithinPartitions("range", "extra", F.desc_nulls_last("id"), F.xxhash64("text"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, last_range = None, None
        for batch in batches:
            rows = []
            for name, content, part, extra in zip(batch["id"].astype("Int64"), batch["text"], batch["range"], batch["extra"]):
                if extra and (last is None or last_range != part):
                    continue
                current = _Parsed(None if name is pd.NA else name, content)
                if last is not None and last_range == part:
                    rows.append(last.compared(current))
                last, last_range = (None if extra else current), part
            yield pd.DataFrame(rows, columns=[id, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                              "near_edited", "near_next"])

    return dealt.mapInPandas(compare, f"`{id}` long, n_chars long, edited_sha256 string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double")
