"""Byte-pair encoding of many pre-tokens at once, held as one ragged numpy array.

Texts repeat their words, so each distinct word is encoded once per worker and then only
looked up.  The pre-tokens of new words are merged together, rank-synchronously: in every pass each
sequence finds its own lowest-rank pair and merges all its occurrences at the same time; a
sequence without a mergeable pair is finished.
"""

from __future__ import annotations

import functools
import json
import re
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

# Texts made only of these characters need no Unicode normalisation beyond lower-casing.
_PLAIN = re.compile(r"[\x20-\x7e\t\n\r\f\vÀ-ÖØ-öø-ÿ]*")
_PRETOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
_ASCII_SPACE = re.compile(r"[ \t\n\r\f\v]+")
# Words a worker remembers before it starts afresh; bounds its memory, not the result.
CACHED_WORDS = 700_000


class _Numbers(dict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in a byte-level vocabulary."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    shifted = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(shifted)) for b in range(256)]


class WordEndBpe:
    """The vocabulary and merge ranks of one tokenizer file, with the pre-tokens encoded so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        end = spec["model"]["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self._inner = np.array([vocab[s] for s in _byte_symbols()], dtype=np.int64)
        self._last = np.array([vocab[s + end] for s in _byte_symbols()], dtype=np.int64)
        self._library = Tokenizer.from_file(path)
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._byte_of = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        self._forget()

    def _forget(self) -> None:
        self._words, self._encoded = _Numbers(), 0
        self._ids, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def pretokens(self, word: str) -> list[str]:
        """Pre-tokens of a word without white space; a special token's string is that token."""
        if "<|" in word and self._special_split.search(word):
            parts = self._special_split.split(word)
            return [*chain.from_iterable([p] if p in self._special else self.pretokens(p) for p in parts if p)]
        if _PLAIN.fullmatch(word):
            return _PRETOKEN.findall(word.lower())
        pieces = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(word))
        return [bytes(map(self._byte_of.__getitem__, piece)).decode("utf-8") for piece, _ in pieces]

    def merge(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pre-tokens end to end, and how many tokens each one has."""
        raw = [p.encode("utf-8") for p in pretokens]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        flat = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols, owner = self._inner[flat], np.repeat(np.arange(len(raw)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self._last[flat[ends]]
        place = np.arange(len(symbols))
        rank = self._ranks(symbols, owner, place)
        done = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            finished = lowest == len(self._keys)
            done.append((place[finished], symbols[finished], owner[finished]))
            merging = np.flatnonzero((rank == lowest) & ~finished)
            # Of pairs that overlap (as in "aaa"), every other one merges, from the left.
            run = np.flatnonzero(np.append(True, np.diff(merging) != 1))[: len(merging)]
            within = np.arange(len(merging)) - np.repeat(run, np.diff(np.append(run, len(merging))))
            merging = merging[within % 2 == 0]
            symbols[merging] = self._merged[rank[merging]]
            keep = ~finished
            keep[merging + 1] = False
            changed = np.zeros(len(symbols), dtype=bool)
            changed[merging] = True
            symbols, owner, place, rank, changed = (x[keep] for x in (symbols, owner, place, rank, changed))
            at = np.flatnonzero(changed | np.append(changed[1:], False))
            rank[at] = self._ranks(symbols, owner, at)
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(raw), np.int64)
        place, symbols, owner = (np.concatenate(part) for part in zip(*done))
        return symbols[np.argsort(place)], np.bincount(owner, minlength=len(raw))

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of the pairs that start at the given places; the number of merges if none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self._keys, pair), len(self._keys) - 1)
        joins = (self._keys[found] == pair) & (owner[at] == owner[after]) & (after > at)
        return np.where(joins, self._order[found], len(self._keys))

    def _numbers(self, texts: list[str]) -> list[np.ndarray]:
        """Word numbers of each text; afterwards every number's tokens are known."""
        if len(self._words) > CACHED_WORDS:
            self._forget()
        number = self._words.__getitem__
        out = []
        for text in texts:
            # Special tokens only count as they are spelt, so texts that may hold one keep their case.
            plain = "<|" not in text and _PLAIN.fullmatch(text)
            words = text.lower().split() if plain else _ASCII_SPACE.split(text)
            out.append(np.fromiter(map(number, words), np.int64, len(words)))
        fresh = [*islice(reversed(self._words), len(self._words) - self._encoded)][::-1]
        if fresh:
            pretokens = [*map(self.pretokens, fresh)]
            ids, lengths = self.merge_or_special([*chain.from_iterable(pretokens)])
            ends = np.append(0, np.cumsum(lengths))[np.cumsum([*map(len, pretokens)])]
            self._ids = np.concatenate([self._ids, ids])
            self._lengths = np.concatenate([self._lengths, np.diff(ends, prepend=0)])
            self._encoded = len(self._words)
        return out

    def merge_or_special(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``merge``, with special tokens' strings standing for their single id."""
        special = np.fromiter((self._special.get(p, -1) for p in pretokens), np.int64, len(pretokens))
        ids, lengths = self.merge([p for p, s in zip(pretokens, special) if s < 0])
        if (special < 0).all():
            return ids, lengths
        all_lengths = np.ones(len(pretokens), np.int64)
        all_lengths[special < 0] = lengths
        plain = np.repeat(special, all_lengths)
        plain[plain < 0] = ids
        return plain, all_lengths

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        return [int(self._lengths[n].sum()) for n in self._numbers(texts)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        out, numbers = [], self._numbers(texts)
        starts = np.cumsum(self._lengths) - self._lengths
        for n in numbers:
            sizes = self._lengths[n]
            shift = starts[n] - (np.cumsum(sizes) - sizes)
            out.append(self._ids[np.repeat(shift, sizes) + np.arange(sizes.sum())])
        return out


@functools.lru_cache(maxsize=2)
def shared(path: str) -> WordEndBpe:
    """The encoder of a tokenizer file, kept for as long as the worker lives."""
    return WordEndBpe(path)


def groups_of(texts, most_chars: int = 2_000_000):
    """Split texts into runs of about ``most_chars`` characters, to bound what is held at once."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= most_chars:
            yield group
            group, size = [], 0
    if group:
        yield group
