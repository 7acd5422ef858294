"""Toxicity scores that see through disguised spelling.

Abusive words are often written with digits or symbols for letters, with letters apart, or with
letters repeated.  Such words are read as a noisy message: every character could stand for
several letters or for none, a gap between single characters for the end of a word or for
nothing, and the Viterbi path under a character model of the whole corpus is the restored
text.  A logistic regression then scores the restored text by the words and word
beginnings that labelled toxic documents have in excess.
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bpe import groups_of
from ledgerline.llm.common import whole_text

# Letters that a character may stand for besides itself.
STAND_INS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
             "|": "il", "+": "t"}
SUBSTITUTED, REPEATED, INSERTED = 0.7, 3.0, 4.0
# Letters a to z are 1 to 26, any other letter is 27 and everything else 0.
LETTERS = 28
# The letter model looks at this many letters at a time.
ORDER = 4
# How many sightings of a letter the shorter contexts count for in a longer one.
SMOOTHING = 2.0
_APART = re.compile(r"(?<![^\W_])(?:[a-z0-9@$!][ ._*-]{1,3}){3,}[a-z0-9@$!](?![^\W_])")
_GAP = re.compile("[ ._*-]+")
_EDGES = ".,;:!?\"'()[]{}<>|*#&%-_"
_DOUBLED = re.compile(r"(.)\1")
# Labelled documents to learn from, at most; the sample is spread evenly over the ids.
TRAINING_ROWS = 5_000
FEATURES = 1 << 20
PREFIXES = (4, 5, 6)
LEAST_EXCESS = 5.0
CACHED_WORDS = 300_000


def _letter_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    codes = np.where((points >= 97) & (points <= 122), points - 96, 0)
    return np.where(points >= 0xC0, 27, codes).astype(np.int64)


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log-probability of a letter after others, from counts of letter sequences.

    Both are flat, with the sequence as a number in base ``LETTERS``.  Rare contexts lean on
    shorter ones.
    """
    share = np.full(LETTERS, 1 / LETTERS)
    for order in range(1, ORDER + 1):
        seen = counts.reshape(-1, LETTERS ** order).sum(axis=0).reshape(-1, LETTERS)
        shorter = np.tile(share.reshape(-1, LETTERS), (len(seen) * LETTERS // share.size, 1))
        share = (seen + SMOOTHING * shorter) / (seen.sum(axis=1, keepdims=True) + SMOOTHING)
    return -np.log(share).ravel().astype(np.float32)


def count_letters(texts: list[str]) -> np.ndarray:
    """How often each sequence of ``ORDER`` letters occurs."""
    between = " " * (ORDER - 1)
    codes = _letter_codes(between.join(["", *texts, ""]))
    sequences = codes[:len(codes) - ORDER + 1]
    for shift in range(1, ORDER):
        sequences = sequences * LETTERS + codes[shift:len(codes) - ORDER + 1 + shift]
    return np.bincount(sequences, minlength=LETTERS ** ORDER)


def letter_model(documents: DataFrame, text: str = "text") -> np.ndarray:
    """``letter_costs`` of all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LETTERS ** ORDER, np.int64)
        for batch in batches:
            for texts in groups_of(batch["text"], 500_000):
                total += count_letters(texts)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"letters": seen, "n": total[seen]})

    counted = documents.select(whole_text(text).alias("text")).mapInPandas(count, "letters long, n long") \
        .groupBy("letters").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(LETTERS ** ORDER)
    counts[counted["letters"]] = counted["n"]
    return letter_costs(counts)


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter >= "À" else 0


def restore(written: str, costs: memoryview, left: str = "") -> str:
    """The most likely plain spelling of a lower-case word, or of characters with spaces between.

    ``costs`` are those of ``letter_costs``; ``left`` is the text in front, if known.
    """
    written = written.strip(_EDGES)
    if not written or written.isalpha() and not _DOUBLED.search(written) or not re.search("[a-z]", written):
        return written
    # A path is the number of its last letters, with its cost and its letters as linked pairs.
    start = functools.reduce(lambda state, char: state * LETTERS + _code(char), left[1 - ORDER:], 0)
    paths: dict[int, tuple[float, tuple | None]] = {start: (0.0, None)}
    before = ""
    for char in written:
        if char == " ":
            readings = [("", 0.0), (" ", 0.0)]
        else:
            readings = [(char, 0.0)] if char.isalpha() else [("", INSERTED)]
            readings += [(letter, SUBSTITUTED) for letter in STAND_INS.get(char, "")]
            if char == before:
                readings.append(("", REPEATED))
            before = char
        coded = [(letter, extra, _code(letter) if letter else None) for letter, extra in readings]
        after: dict[int, tuple[float, tuple | None]] = {}
        for last, (cost, so_far) in paths.items():
            for letter, extra, code in coded:
                state, total = last, cost + extra
                if code is not None:
                    sequence = last * LETTERS + code
                    state, total = sequence % LETTERS ** (ORDER - 1), total + costs[sequence]
                if state not in after or total < after[state][0]:
                    after[state] = (total, (so_far, letter) if letter else so_far)
        paths = after
    so_far = min(((cost + costs[last * LETTERS], path) for last, (cost, path) in paths.items()), key=lambda p: p[0])[1]
    letters = []
    while so_far:
        so_far, letter = so_far
        letters.append(letter)
    return "".join(reversed(letters))


def restored_text(text: str, costs: memoryview) -> str:
    """A lower-case text whose runs of single characters are read as words."""
    return _APART.sub(lambda m: restore(_GAP.sub(" ", m[0]), costs, text[max(m.start() + 1 - ORDER, 0):m.start()]), text)


class _Words:
    """Features of words: the restored word and its beginnings, hashed, if they are in use."""

    def __init__(self, model: np.ndarray, used: dict[int, float] | None):
        self.costs, self.used = memoryview(model), used
        self._cached = functools.lru_cache(CACHED_WORDS)(self._features)

    def _features(self, word: str) -> tuple[int, ...]:
        plain = restore(word, self.costs)
        names = {f"{plain}$", *(f"{size}{plain[:size]}" for size in PREFIXES if len(plain) >= size)} if plain else ()
        hashed = (zlib.crc32(name.encode("utf-8")) % FEATURES for name in names)
        return tuple(h for h in hashed if self.used is None or h in self.used)

    def of(self, text: str) -> set[int]:
        return set().union(*map(self._cached, set(restored_text(text.lower(), self.costs).split())))


def fit(documents: pd.DataFrame, features: int = FEATURES) -> tuple[dict[int, float], float]:
    """Logistic regression on the features that toxic documents have in excess: weights and bias.

    ``documents`` has ``toxic`` and ``found``, the features of each document.
    """
    toxic = documents["toxic"].to_numpy(float)
    if not 0 < toxic.sum() < len(toxic):
        return {}, math.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 1.5))
    row = np.repeat(np.arange(len(documents)), documents["found"].map(len))
    column = np.concatenate(documents["found"].to_numpy()).astype(np.int64)
    with_it, in_toxic = np.bincount(column, minlength=features), np.bincount(column, toxic[row], minlength=features)
    share, expected = with_it / len(toxic), with_it * toxic.mean()
    excess = (in_toxic - expected) / np.sqrt(np.maximum(expected * (1 - toxic.mean()) * (1 - share), 1e-9) + 0.25)
    used = np.flatnonzero((excess >= LEAST_EXCESS) & (in_toxic >= 3))
    keep = np.isin(column, used)
    row, column = row[keep], np.searchsorted(used, column[keep])
    weights, bias = np.zeros(len(used)), math.log(toxic.mean() / (1 - toxic.mean()))
    scale, bias_scale = np.full(len(used), 1e-6), 1e-6
    for _ in range(300):
        error = 1 / (1 + np.exp(-(np.bincount(row, weights[column], minlength=len(toxic)) + bias))) - toxic
        slope = np.bincount(column, error[row], minlength=len(used)) + 0.5 * weights
        scale, bias_scale = scale + slope ** 2, bias_scale + error.sum() ** 2
        weights, bias = weights - 0.5 * slope / np.sqrt(scale), bias - 0.5 * error.sum() / math.sqrt(bias_scale)
    return dict(zip(used.tolist(), weights.tolist())), float(bias)


def held_out(id: Column, parts: int) -> Column:
    """One part of the documents, by a checksum of the id, that is never learnt from."""
    return F.crc32(id.cast("string")) % parts == 0


def score_toxicity(documents: DataFrame, labels: DataFrame, parts: int = 5, id: str = "doc_id", text: str = "text",
                   label: str = "toxic", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``(id, held_out, score, predicted)`` for every row of ``documents``.

    ``score`` is the probability of label 1.  Learns from at most ``training_rows`` labelled
    documents outside the held-out part.  A null text counts as empty; a null id is not held out.
    Without a usable label every document scores below 0.5.  Repeated rows each get their score.
    """
    model = letter_model(documents, text)
    sample = labels.where(F.col(id).isNotNull() & F.col(label).isNotNull() & ~held_out(F.col(id), parts)) \
        .groupBy(F.col(id).alias("_id")).agg(F.max(label).cast("double").alias("toxic")) \
        .orderBy(F.xxhash64("_id"), "_id").limit(training_rows)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _Words(model, None)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "found": [sorted(words.of(t)) for t in batch["text"]]})

    known = documents.select(F.col(id).alias("_labelled"), whole_text(text).alias("text")) \
        .join(F.broadcast(sample), F.col("_labelled") == F.col("_id")).select("toxic", "text")
    weights, bias = fit(known.mapInPandas(features, "toxic double, found array<int>").toPandas())

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _Words(model, weights)
        for texts in batches:
            sums = [bias + sum(weights[f] for f in words.of(t)) for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -700, 700))), dtype="float64")

    return documents.select(F.col(id), F.coalesce(held_out(F.col(id), parts), F.lit(False)).alias("held_out"),
                            score(whole_text(text)).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
