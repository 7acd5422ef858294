"""Near-duplicate groups by SimHash fingerprints and a self-join of their binary tries.

A fingerprint summarises the word shingles of a whole text in 64 bits; texts whose fingerprints
differ in few bits are linked, and linked texts form a group.

Fingerprints up to ``max_bits`` apart agree on at least two of ``max_bits + 2`` bit blocks, so
they are dealt out by every pair of blocks.  Inside one such bucket the sorted fingerprints are
a binary trie: pairs of trie nodes are followed down together, the differing bits add up, and a
pair is dropped as soon as they exceed the budget.  Buckets too large for one task are cut into
tiles and every pair of tiles is searched, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, whole_text
from ledgerline.llm.components import connected_components

BITS = 64
HASH_SEED = 42
# Fingerprints of one bucket that one task searches at once.
TILE = 50_000
# Shingles hashed, and pairs of trie nodes followed, at one time; bounds a task's memory.
BLOCK = 1 << 18


def fingerprint(text: str, shingle: int = 4) -> int:
    """The text's SimHash: a bit is set where over half the shingles' hashes have it set.

    Texts with fewer words than a shingle count as one shingle; texts without words give zero.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    joined = b" ".join(words)
    ends = [*accumulate(map(len, words), lambda end, size: end + 1 + size)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = [*zip(starts, ends[width - 1:])]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(spans), BLOCK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans[at:at + BLOCK]]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, text: str = "text", shingle: int = 4):
    """Column with the signed 64-bit SimHash of ``text``."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(whole_text(text))


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the label trees of linked places; every place then carries its tree's lowest place."""
    while True:
        ra, rb = labels[a], labels[b]
        apart = ra != rb
        if not apart.any():
            return labels
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(labels, np.maximum(ra, rb), np.minimum(ra, rb))
        while (labels != labels[labels]).any():
            labels = labels[labels]


def trie_components(values: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """For each value, the first place of its linked cluster within its group.

    ``values`` are unsigned fingerprints, sorted within runs of equal ``groups``.  A pair of
    trie nodes whose values already belong to one cluster needs no further search; a first
    pass for the closest values makes most such clusters known early.
    """
    n = len(values)
    labels = np.arange(n)
    first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    ends = np.append(first[1:], n)
    ones = np.zeros((BITS, n + 1), np.int32)
    for bit in range(BITS):
        np.cumsum((values >> np.uint64(BITS - 1 - bit)) & np.uint64(1), out=ones[bit, 1:])
    for budget in sorted({1, max_bits} if max_bits else {0}):
        root = np.stack([first, ends, first, ends, np.zeros_like(first)])
        pending = [(0, root[:, ends - first > 1])]
        while pending:
            depth, pairs = pending.pop()
            if pairs.shape[1] > BLOCK:
                pending += [(depth, pairs[:, :BLOCK]), (depth, pairs[:, BLOCK:])]
                continue
            a0, a1, b0, b1, bits = pairs
            breaks = np.append(0, np.cumsum(labels[1:] != labels[:-1])) if n > 1 else np.zeros(1, np.int64)
            joined = (labels[a0] == labels[b0]) & (breaks[a0] == breaks[a1 - 1]) & (breaks[b0] == breaks[b1 - 1])
            pairs = pairs[:, ~joined]
            a0, a1, b0, b1, bits = pairs
            leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
            if leaves.any():
                a, b = a0[leaves], b0[leaves]
                near = np.bitwise_count(values[a] ^ values[b]) <= budget
                labels = _merge(labels, a[near], b[near])
                a0, a1, b0, b1, bits = pairs[:, ~leaves]
            if not len(a0):
                continue
            am, bm = a1 - (ones[depth, a1] - ones[depth, a0]), b1 - (ones[depth, b1] - ones[depth, b0])
            other = a0 != b0
            below = np.concatenate([
                np.stack([a0, am, b0, bm, bits]), np.stack([am, a1, bm, b1, bits]),
                np.stack([a0, am, bm, b1, bits + 1]), np.stack([am, a1, b0, bm, bits + 1])[:, other]], axis=1)
            alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
            alive &= (below[0] != below[2]) | (below[1] - below[0] > 1)
            if alive.any():
                pending.append((depth + 1, below[:, alive]))
    return labels


def _search(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket of a stream sorted by bucket and fingerprint."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = np.stack([np.asarray(batch.column(c)) for c in range(3)])
            held = rows if held is None else np.concatenate([held, rows], axis=1)
            if held.shape[1] < BLOCK:
                continue
        if held is None:
            return
        last = held[0] == held[0, -1]
        cut = held.shape[1] if batch is None else int(np.argmax(last))
        ready, held = held[:, :cut], held[:, cut:]
        if not ready.shape[1]:
            continue
        labels = trie_components(ready[1].view(np.uint64), ready[0], max_bits)
        linked = labels != np.arange(len(labels))
        yield pa.RecordBatch.from_arrays([pa.array(ready[2][linked]), pa.array(ready[2][labels[linked]])], ["a", "b"])


def fingerprint_links(prints: DataFrame, max_bits: int, tile: int = TILE) -> DataFrame:
    """``(a, b)``: links that connect all ids whose fingerprints differ in ``max_bits`` or fewer.

    ``prints`` holds ``(id, fingerprint)``, each fingerprint once.
    """
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(blocks, 2)]
    dealt = prints.select("id", "fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)
    ])).alias("bucket"))
    large = stored(dealt.groupBy("bucket").count().where(F.col("count") > tile), "buckets")
    tiles = F.coalesce(F.ceil(F.col("count") / tile), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    tiled = dealt.join(large, "bucket", "left").withColumn("tiles", tiles).withColumn("own", own) \
        .select("id", "fingerprint", "bucket", "own", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    group = F.when(F.col("own") + F.col("other") == 0, F.col("bucket")) \
        .otherwise(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
    unsigned_order = F.col("fingerprint").bitwiseXOR(F.lit(-(1 << 63)))
    return tiled.select(group.alias("bucket"), "fingerprint", "id").repartition("bucket") \
        .sortWithinPartitions("bucket", unsigned_order) \
        .mapInArrow(lambda batches: _search(batches, max_bits), "a long, b long")


def _grouped(documents: DataFrame, id: str, text: str, shingle: int, max_bits: int) -> DataFrame:
    """``(id, text_hash, fingerprint, root)`` per row; ``root`` is one fingerprint of the group.

    Fingerprints are what is linked, so an id that stands on different texts joins no groups.
    """
    printed = stored(documents.select(F.col(id).alias("id"), F.xxhash64(whole_text(text)).alias("text_hash"),
                                      fingerprints(documents, text, shingle).alias("fingerprint")), "fingerprints")
    distinct = printed.where("id is not null").select(F.col("fingerprint").alias("id"), "fingerprint").distinct()
    roots = connected_components(fingerprint_links(stored(distinct, "distinct-fingerprints"), max_bits), "a", "b")
    return printed.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .select("id", "text_hash", "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4,
                          max_bits: int = 4) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``documents``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest id reachable over
    links between fingerprints that differ in at most ``max_bits`` bits.  A null text counts as
    empty, and texts without words share fingerprint zero.  Repeated rows each get their row.
    Rows with a null id are fingerprinted but link nothing; their ``component_id`` is that of
    documents with the same fingerprint, or null.  Two groups carry the same ``component_id``
    only if their smallest id stands on a text of each.
    """
    rows = stored(_grouped(documents, id, text, shingle, max_bits), "groups")
    # Stored first, so that a group of very many documents can be split over the tasks of the join.
    names = stored(rows.groupBy("root").agg(F.min("id").alias("component_id")), "group-names")
    return rows.join(names, "root").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(documents: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4,
                           max_bits: int = 4) -> DataFrame:
    """The documents that represent their near-duplicate group, with all their columns.

    The smallest id of a group stays, with one text if it has several there, and once if its row
    is repeated.  Rows with a null id stay.
    """
    rows = _grouped(documents, id, text, shingle, max_bits).where("id is not null")
    first = rows.groupBy("root", "id", "text_hash").count().groupBy("root") \
        .agg(F.min(F.struct("id", "text_hash", "count")).alias("first"))
    kept = stored(first.select(F.col("first.id").alias("_id"), F.col("first.text_hash").alias("_text_hash"),
                               (F.col("first.count") > 1).alias("_repeated")), "kept-documents")
    repeated = stored(kept.where("_repeated"), "repeated-documents")
    same = (F.col(id) == F.col("_id")) & (F.xxhash64(whole_text(text)) == F.col("_text_hash"))
    # The texts are shuffled once, at any size: the kept ids grow with the corpus.
    once = documents.join(kept.where(~F.col("_repeated")).hint("merge"), same, "left_semi")
    one_each = documents.join(repeated, same, "left_semi").withColumn("_text_hash", F.xxhash64(whole_text(text))) \
        .dropDuplicates([id, "_text_hash"]).drop("_text_hash")
    return once.unionByName(one_each).unionByName(documents.where(F.col(id).isNull()))
