"""Document quality from weak rules that vote, without labels.

Each rule looks at one property of the whole text and votes "good", "bad" or not at all.  Rules
err, so a document is not dropped because one of them objects: expectation-maximisation
estimates how often each vote is cast on good and on bad documents, and those rates turn a
document's votes into the probability that it is good.

Only the number of documents for each combination of votes enters the estimate, at most
3 to the number of rules, whatever the size of the corpus.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD, stored, whole_text

SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS = 50
# Lower bits of a window's key hold its place in the text, the upper bits its hash.
_PLACE_BITS = 28
_PLACE = (1 << _PLACE_BITS) - 1

# An ordinary word: letters, apostrophes and hyphens, and one punctuation mark at most.
ORDINARY_WORD = r"(?<![^\x20\x09-\x0D])[\p{L}\p{M}'’-]++[.,;:!?]?(?![^\x20\x09-\x0D])"
# Each rule votes "bad" or "good" where the condition holds, and otherwise abstains.
RULES: dict[str, dict[str, str]] = {
    "symbols": {"bad": "n_symbols > 0.05 * word_chars"},
    "repetition": {"bad": "n_repeat_words > 0.4 * n_words"},
    "repeated_lines": {"bad": "n_dup_lines > 0.5 * n_lines"},
    "capitals": {"bad": "n_capitals > 0.4 * word_chars"},
    "few_different_words": {"bad": "n_different < 0.1 * n_words"},
    "ordinary_words": {"bad": "n_ordinary < 0.4 * n_words", "good": "n_ordinary > 0.8 * n_words"},
}
VOTES = [(rule, vote) for rule, conditions in RULES.items() for vote in conditions]
# The estimate ends once no rate moves by more than this in a round.
SETTLED = 1e-3
# Rates of a vote on good and on bad documents: (rate, rate).
Rates = dict[tuple[str, str], tuple[float, float]]


def _repeated_words(words: Column, keys: Column) -> Column:
    """Words inside 3-word windows that occur more than once, given the sorted window keys."""
    def same(a: Column, b: Column) -> Column:
        i, j = a.bitwiseAND(_PLACE).cast("int"), b.bitwiseAND(_PLACE).cast("int")
        equal = [F.get(words, i + k) == F.get(words, j + k) for k in range(3)]
        return (F.shiftright(a, _PLACE_BITS) == F.shiftright(b, _PLACE_BITS)) & equal[0] & equal[1] & equal[2]

    repeated = F.filter(keys, lambda key, i: F.coalesce(same(key, F.get(keys, i - 1)), F.lit(False))
                        | F.coalesce(same(key, F.get(keys, i + 1)), F.lit(False)))
    places = F.sort_array(F.transform(repeated, lambda key: key.bitwiseAND(_PLACE)))
    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("covered"))
    return F.aggregate(places, start, lambda so_far, place: F.struct(
        place.alias("last"), (so_far["covered"] + F.least(F.lit(3), place - so_far["last"])).alias("covered")),
        lambda end: end["covered"])


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Put the documents' columns into ``document`` and add the measures of their whole text.

    A null or empty text has zero of everything.
    """
    content = whole_text(text)
    split = documents.select(
        F.struct(*documents.columns).alias("document"), content.alias("_text"),
        F.array_remove(F.split(content, r"[\x20\x09-\x0D]+"), "").alias("_words"),
        F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD)).alias("_lines"))
    window = F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))), lambda word, i: F.shiftleft(
        F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)), _PLACE_BITS).bitwiseOR(i.cast("long")))
    keyed = split.withColumn("_keys", F.sort_array(window))
    return keyed.select(
        "document",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words"), F.col("_keys")).alias("n_repeat_words"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_different"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("_text", F.lit(ORDINARY_WORD)).cast("long").alias("n_ordinary"),
    )


def base_failed() -> Column:
    """Too short, or more than half of the words lie in repeated 3-word windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def votes() -> list[Column]:
    """One column per rule: "good", "bad" or null."""
    return [F.coalesce(*[F.when(F.expr(condition), vote) for vote, condition in conditions.items()]).alias(rule)
            for rule, conditions in RULES.items()]


def posterior(good_share: float, rates: Rates) -> Column:
    """Probability that a document is good, from its votes; abstentions say nothing."""
    odds = F.lit(math.log(good_share / (1 - good_share)))
    for (rule, vote), (on_good, on_bad) in rates.items():
        odds += F.when(F.col(rule) == vote, math.log(on_good / on_bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def estimate(combinations: list[Row]) -> tuple[float, Rates]:
    """Fit the share of good documents and the votes' rates to ``(a vote per rule, count)`` rows.

    Starts from votes that are mostly right.  Each rate counts one vote and one abstention in
    advance, and no vote may speak against its own meaning, so a document that no rule objects
    to is never worse off for its votes.
    """
    good_share = 0.9
    rates = {(rule, vote): (0.01, 0.3) if vote == "bad" else (0.9, 0.3) for rule, vote in VOTES}
    counts = np.array([row["count"] for row in combinations], float)
    cast = np.array([[row[rule] == vote for rule, vote in VOTES] for row in combinations], float).reshape(-1, len(VOTES))
    moved = math.inf
    while moved >= SETTLED:
        odds = math.log(good_share / (1 - good_share)) + cast @ [math.log(rates[v][0] / rates[v][1]) for v in VOTES]
        good = counts / (1 + np.exp(-odds))
        n_good, n = float(good.sum()), float(counts.sum())
        new_share, new = (n_good + 1) / (n + 2), {}
        for (rule, vote), on_good, on_bad in zip(VOTES, (good @ cast).tolist(), ((counts - good) @ cast).tolist()):
            on_good, on_bad = (on_good + 1) / (n_good + 2), (on_bad + 1) / (n - n_good + 2)
            limit = min if vote == "bad" else max
            new[rule, vote] = (limit(on_good, on_bad), on_bad)
        moved = max(abs(new_share - good_share), *(abs(a - b) for v in VOTES for a, b in zip(new[v], rates[v])))
        good_share, rates = new_share, new
    return good_share, rates


def _verdict(measured: DataFrame) -> Column:
    """Passes the plain limits and is probably good, by rules fitted to those that pass the limits."""
    judged = measured.where(~base_failed()).select(*votes())
    combinations = judged.groupBy(*RULES).count().collect()
    return ~base_failed() & (posterior(*estimate(combinations)) >= 0.5)


def judge(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)`` per row."""
    measured = stored(measure(documents.select(id, text), text).withColumn("document", F.col(f"document.{id}")), "measures")
    return measured.select("*", *votes()).select(
        F.col("document").alias(id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), _verdict(measured).alias("kept"))


def good_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with all their columns.

    The texts are measured twice, for the estimate and for the verdict, and never shuffled.
    """
    keep = _verdict(stored(measure(documents.select(text), text).drop("document"), "measures"))
    # A filter on the row number can't move below the step that adds it, so the condition sees
    # finished measures instead of computing them again for every rule.
    measured = measure(documents, text).withColumn("_row", F.monotonically_increasing_id())
    return measured.select("*", *votes()).where(keep & (F.col("_row") >= 0)).select("document.*")
