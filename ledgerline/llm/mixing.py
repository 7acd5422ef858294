"""Mixing sources to target weights by weighted random order without replacement.

Each document draws a number u from a hash of its id and text and gets the key u^(1/w), w being
its quality weight: taking documents by falling key samples them in proportion to w
(Efraimidis and Spirakis).  A source that has to supply more words than it holds first gives
complete epochs; the rest of its target is taken from the front of the order.

The running sums are formed within key ranges of each source, so the largest source is spread
over many tasks.  They lead to one cut per source, which every document can then be held against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD, stored, whole_text

# Symbols that are rare in prose; a document weighs less the more of them it has per character.
SYMBOLS = "[#*$%&|<>]"
LEAST_WEIGHT = 0.05
# Ranges of the sampling key, within which the documents of a source are put in order.
KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def quality_weight(text: Column) -> Column:
    """Between ``LEAST_WEIGHT`` and 1, falling with the share of symbols in the text."""
    share = F.regexp_count(text, F.lit(SYMBOLS)) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(LEAST_WEIGHT), 1 - 5 * share)


def source_targets(sizes: DataFrame, source: str, weights: list[float], share: float, most_epochs: float) -> DataFrame:
    """Add each source's ``target`` words to ``(source, source_size)``, one row per source.

    Sources in code point order (null last) have the given weights in turn and divide ``share``
    times all words.  No target exceeds ``most_epochs`` times its source's size; what a source
    can't take goes to the others by weight.  With the sources ordered by how soon they are full,
    the common level per weight is the highest that any of them would see if it were the first
    one not full.
    """
    turn = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    fullness = Window.orderBy(F.col("_most") / F.col("_weight"), F.col(source).asc_nulls_last())
    full_before = F.coalesce(F.sum("_most").over(fullness.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(fullness.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return sizes.withColumn("_weight", weight).withColumn("_most", most_epochs * F.col("source_size")) \
        .withColumn("_level", (share * F.sum("source_size").over(everything) - full_before) / weight_left) \
        .withColumn("target", F.least("_most", F.max("_level").over(everything) * F.col("_weight")).cast("double")) \
        .select(source, "source_size", "target")


def sampling_key(id: Column, text: Column) -> Column:
    """The document's place in the random order of its source: higher keys come first."""
    draw = (F.shiftrightunsigned(F.xxhash64(id, text, F.lit("mix")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.pow(draw, 1 / quality_weight(text))


def source_cuts(sized: DataFrame, weights: list[float], share: float, most_epochs: float) -> DataFrame:
    """How much of each source the mix takes, from ``(source, size, key)`` for every document.

    One row per source: ``(source, source_size, target, epochs, cut, closing)``.  The mix takes
    ``epochs`` complete copies, and once more the documents with a key of at least ``cut`` and
    the one with the key ``closing``.  ``cut`` is the last key before the target is passed;
    ``closing`` belongs to the document whose size comes closest to the words then missing, and
    is null if no document brings the source nearer to its target.
    """
    ranged = sized.select("source", "size", "key", F.floor((1 - F.col("key")) * KEY_RANGES).alias("range"))
    ranges = stored(ranged.groupBy("source", "range").agg(F.sum("size").alias("words")), "ranges")
    sources = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")),
                             "source", weights, share, most_epochs)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = stored(sources.withColumn("epochs", epochs), "sources") \
        .withColumn("part", F.col("target") - F.col("epochs") * F.col("source_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    # Documents with equal keys are repeated rows: they count, and are taken, together.
    order = Window.partitionBy("source", "range").orderBy(F.desc("key")) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    places = _by_source(_by_source(ranged.withColumn("upto", F.sum("size").over(order)), starts, "range"), sources) \
        .withColumn("upto", F.col("upto") + F.col("start"))
    fits = (F.col("upto") <= F.col("part")) & (F.col("part") > 0)
    cuts = stored(places.where(fits).groupBy("source").agg(F.min("key").alias("cut"), F.max("upto").alias("taken")), "cuts")
    missing = F.col("part") - F.coalesce("taken", F.lit(0))
    off_by = F.abs(F.col("size") - missing)
    closing = _by_source(places.where(~fits), cuts, how="left").where(off_by < missing) \
        .groupBy("source").agg(F.min_by("key", F.struct(off_by, F.col("key"))).alias("closing"))
    return stored(_by_source(_by_source(sources, cuts, how="left"), closing, how="left").drop("part", "taken"), "mix")


def _by_source(left: DataFrame, right: DataFrame, *also: str, how: str = "inner") -> DataFrame:
    """Join on the source, a null one included, and other columns that are never null."""
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in ("source", *also)})
    same = F.col("source").eqNullSafe(F.col("_source"))
    for column in also:
        same &= F.col(column) == F.col(f"_{column}")
    return left.join(renamed, same, how).drop("_source", *(f"_{c}" for c in also))


def _copies() -> Column:
    again = (F.col("key") >= F.col("cut")) | (F.col("key") == F.col("closing"))
    return F.col("epochs") + F.coalesce(again, F.col("key") >= F.col("cut"), F.lit(False)).cast("long")


def _sized(documents: DataFrame, id: str, text: str, source: str) -> DataFrame:
    content = whole_text(text)
    return stored(documents.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(content).alias("size"),
                                   sampling_key(F.col(id), content).alias("key")), "sizes")


def mix_sources(documents: DataFrame, weights: list[float], share: float = 1.5, most_epochs: int = 2,
                id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``(id, source, size, source_size, target, copies)`` for every document.

    ``size`` counts words (a null text has none) and ``copies`` how often the mix takes the
    document.  Null sources form a source of their own.  A source without any words has target 0
    and is not taken.  Rows with equal id and text are taken
    equally often.
    """
    sized = _sized(documents, id, text, source)
    return _by_source(sized, source_cuts(sized, weights, share, most_epochs)).select(
        F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target", _copies().alias("copies"))


def mixed_documents(documents: DataFrame, weights: list[float], share: float = 1.5, most_epochs: int = 2,
                    id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents the mix takes, with all their columns, each as often as it is taken.

    Only the table of sources is joined to the texts, so they are not shuffled.
    """
    cuts = source_cuts(_sized(documents, id, text, source), weights, share, most_epochs)
    whole = documents.select(F.struct(*documents.columns).alias("document"), F.col(source).alias("source"),
                             sampling_key(F.col(id), whole_text(text)).alias("key"))
    return _by_source(whole, cuts).select("document", F.explode(F.array_repeat(F.lit(0), _copies().cast("int")))) \
        .select("document.*")
