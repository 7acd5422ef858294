"""Removing passages that stand in an earlier document, with a suffix array over phrases.

A rolling hash picks the triggers that cut texts into phrases: of all places in a passage-long
string, the one with the least hash is its trigger.  A phrase holds all neighbouring strings with
the same trigger, so equal strings always lie in phrases with equal trigger text, whatever
surrounds them, and texts that repeat each other repeat whole phrases.

Triggers are followed up only where several documents share them.  If all their phrases are equal,
a hash of the phrase settles it: every document but the first repeats it whole.  Otherwise one copy
of each phrase goes into a dictionary.  Its suffixes, put in order down to the length of a passage,
bring equal strings together; the parse, which says where each phrase stands, then tells which
document has a string first.  As a phrase holds its strings whole, their order never depends on the
phrase after it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import whole_text

PASSAGE = 50
# Bytes of a trigger.
TRIGGER = 16
# Bytes of text that are cut into phrases at once, and rows of phrases that are compared at once.
BLOCK = 1 << 16
ROWS = 1 << 14
# Triggers that are sent at once, and the bits of their hashes that are sent.  The first ones say in which part they meet.
TRIGGERS = 1 << 20
PART_BITS = 12
SENT_BITS = PART_BITS + 32
_POSITION = np.uint64((1 << 21) - 1)
_BASE = 0x9E3779B97F4A7C15
_LAST_ID = (1 << 63) - 1


def rolling_hashes(content: np.ndarray, length: int = TRIGGER) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from every place, built from those of half the length."""
    def joined(left: np.ndarray, right: np.ndarray, at: int, size: int) -> np.ndarray:
        return left[:len(right) - at] * np.uint64(pow(_BASE, size, 1 << 64)) + right[at:]

    power, size, whole, done = content.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:
        if length & size:
            whole = power if whole is None else joined(whole, power, done, size)
            done += size
        if done == length:
            break
        power, size = joined(power, power, size, size), 2 * size
    whole = (whole ^ whole >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return whole ^ whole >> np.uint64(32)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def cut_phrases(content: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, stop, trigger hash)`` of the phrases of texts that lie one after the other.

    ``ends`` says where the text of each byte ends; no phrase runs across.
    """
    if len(content) < PASSAGE:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.int64),)
    hashes = rolling_hashes(content)
    places = np.arange(len(hashes), dtype=np.uint64)
    triggers = (_least(hashes & ~_POSITION | places, PASSAGE - TRIGGER + 1) & _POSITION).astype(np.int64)
    starts = np.flatnonzero(np.arange(PASSAGE, len(triggers) + PASSAGE) <= ends[:len(triggers)])
    triggers = triggers[starts]
    first = np.flatnonzero(np.append(True, triggers[1:] != triggers[:-1])[:len(triggers)])
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], starts[last] + PASSAGE, hashes[triggers[first]].view(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Phrases of many texts at once: ``(batch, content, row, place, start, stop, trigger)``.

    ``row`` is the text's row in the batch and ``place`` where the phrase starts in it.  Long
    texts are cut into pieces that share all but one byte of a passage.
    """
    def cut(batch: pa.RecordBatch, pieces: list) -> tuple:
        sizes = np.array([len(piece) for _, _, piece in pieces])
        content, ends = np.concatenate([piece for _, _, piece in pieces]), np.cumsum(sizes)
        start, stop, trigger = cut_phrases(content, np.repeat(ends, sizes))
        piece = np.searchsorted(ends, start, "right")
        rows, offsets = (np.array(values) for values in list(zip(*pieces))[:2])
        return batch, content, rows[piece], offsets[piece] + start - (ends - sizes)[piece], start, stop, trigger

    for batch in batches:
        pieces, size = [], 0
        for row, text in enumerate(batch.column("text")):
            content = np.frombuffer(text.as_py().encode("utf-8"), np.uint8)
            for at in range(0, max(len(content) - PASSAGE + 1, 0), BLOCK):
                piece = content[at:at + BLOCK + PASSAGE - 1]
                if pieces and size + len(piece) > BLOCK:
                    yield cut(batch, pieces)
                    pieces, size = [], 0
                pieces.append((row, at, piece))
                size += len(piece)
        if pieces:
            yield cut(batch, pieces)


def _mixed(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Numbers that stand for pairs of a value and an id."""
    return (values ^ ids * np.int64(0x5851F42D4C957F2D)) * np.int64(0x2545F4914F6CDD1D)


def phrase_hashes(content: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every phrase.  It is even, which leaves room for a mark."""
    # A phrase is its first and last passage: it is shorter than two of them.
    hashes = rolling_hashes(content, PASSAGE)
    first, last = hashes[start], hashes[stop - PASSAGE]
    mixed = (first ^ first >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + last * np.uint64(0x94D049BB133111EB)
    mixed = (mixed ^ mixed >> np.uint64(31)) + (stop - start).astype(np.uint64) * np.uint64(_BASE)
    return (mixed & ~np.uint64(1)).view(np.int64)


def _sent(trigger: np.ndarray) -> np.ndarray:
    """What is known of triggers where they meet: their first bits, and a last one that tells them from phrases."""
    return trigger & np.int64(-1 << 64 - SENT_BITS) | 1


def _bytes_apart(values: np.ndarray) -> bytes:
    """First all lowest bytes, last all highest ones; what is alike then stands together and compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _bytes_joined(data: bytes, type: str) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(type).itemsize, -1).T.copy().view(type).ravel()


def _triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(part, triggers, ids, phrases)`` of many documents, with the phrases as their hashes.

    Where a task holds a phrase for several documents, only the smallest id asks for others under
    its trigger.  The rest are known to repeat it: their phrase is marked by its last bit, and they
    have triggers of their own, so a phrase in very many documents doesn't gather them in one place.
    """
    def packed(trigger: np.ndarray, ids: np.ndarray, phrase: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((ids, phrase))
        trigger, ids, phrase = trigger[order], ids[order], phrase[order]
        other = np.append(True, phrase[1:] != phrase[:-1])
        fresh = other | np.append(True, ids[1:] != ids[:-1])
        lowest = ids[np.maximum.accumulate(np.where(other, np.arange(len(ids)), 0))]
        trigger, ids, phrase, repeated = trigger[fresh], ids[fresh], phrase[fresh], (ids > lowest)[fresh]
        sent = np.where(repeated, _mixed(phrase, ids), trigger).view(np.uint64) >> np.uint64(64 - SENT_BITS)
        order = np.argsort(sent)
        sent, ids, phrase = sent[order], ids[order], (phrase | repeated)[order]
        part, first = np.unique(sent >> np.uint64(32), return_index=True)
        # Steps between triggers in order are smaller than the triggers.
        steps = np.diff(sent.astype(np.uint32), prepend=np.uint32(0))
        steps[first] = sent[first].astype(np.uint32)
        ends = [*first[1:], len(sent)]
        return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *(
            pa.array([_bytes_apart(values[a:b]) for a, b in zip(first, ends)], pa.binary()) for values in (steps, ids, phrase))],
            ["part", "triggers", "ids", "phrases"])

    held, size = [], 0
    for batch, content, row, _, start, stop, trigger in _blocks(batches):
        if not len(row):
            continue
        held.append((trigger, np.asarray(batch.column("id"))[row], phrase_hashes(content, start, stop)))
        size += len(row)
        if size >= TRIGGERS:
            yield packed(*map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield packed(*map(np.concatenate, zip(*held)))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, told)`` from triggers whose parts come one after the other.

    A document is told the even hashes of phrases that it repeats and, made odd, the triggers to compare.
    """
    rows = (row for batch in batches for row in zip(*(batch.column(name) for name in ("part", "triggers", "ids", "phrases"))))
    for part, of_part in groupby(rows, lambda row: row[0].as_py()):
        trigger, ids, phrase = map(np.concatenate, zip(*(
            (np.cumsum(_bytes_joined(steps.as_py(), "<u4"), dtype=np.uint32), _bytes_joined(ids.as_py(), "<i8"), _bytes_joined(phrases.as_py(), "<i8"))
            for _, steps, ids, phrases in of_part)))
        order = np.lexsort((ids, phrase, trigger))
        trigger, ids, phrase = trigger[order], ids[order], phrase[order]
        first = np.flatnonzero(np.append(True, trigger[1:] != trigger[:-1]))
        sizes = np.diff(np.append(first, len(trigger)))
        varied = np.repeat(phrase[first] != phrase[first + sizes - 1], sizes)
        follows = np.append(False, (trigger[1:] == trigger[:-1]) & (phrase[1:] == phrase[:-1]) & (ids[1:] > ids[:-1]))
        repeats = follows | (phrase & 1 == 1)
        whole = ((np.uint64(part << 32) | trigger) << np.uint64(64 - SENT_BITS)).view(np.int64)
        told = np.where(repeats, phrase & -2, _sent(whole))
        yield pa.RecordBatch.from_arrays([pa.array(values[repeats | varied]) for values in (ids, told)], ["id", "told"])


def _joined_spans(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the same row that touch or overlap, as one; they come in order of row and start."""
    if not len(row):
        return row, start, stop
    begin = np.append(True, (row[1:] != row[:-1]) | (start[1:] > stop[:-1]))
    return row[begin], start[begin], stop[np.append(begin[1:], True)]


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(trigger, id, copy, place, size, phrase)`` of phrases that must be compared.

    Spans that are repeated whole have no ``phrase``, and triggers that spread them evenly.
    """
    for batch, content, row, place, start, stop, trigger in _blocks(batches):
        rows = np.unique(row)
        if not len(rows):
            continue
        every, ids = np.asarray(batch.column("id")), np.asarray(batch.column("id"))[row]
        told = [np.asarray(batch.column("told")[int(r)].values) for r in rows]
        told = _mixed(np.concatenate(told), np.repeat(every[rows], [len(values) for values in told]))
        whole = np.isin(_mixed(phrase_hashes(content, start, stop), ids), told)
        varied = np.isin(_mixed(_sent(trigger), ids), told) & ~whole
        data = content.tobytes()
        phrases = pa.array([data[a:b] for a, b in zip(start[varied].tolist(), stop[varied].tolist())], pa.binary())
        done, begin, end = _joined_spans(row[whole], place[whole], (place + stop - start)[whole])
        rows, places = np.concatenate([row[varied], done]), np.concatenate([place[varied], begin])
        sizes = np.concatenate([(stop - start)[varied], end - begin])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([trigger[varied], _mixed(begin, every[done])])), pa.array(every[rows]),
            batch.column("copy").take(pa.array(rows)), pa.array(places), pa.array(sizes.astype(np.int32)),
            pa.concat_arrays([phrases, pa.nulls(len(done), pa.binary())])], ["trigger", "id", "copy", "place", "size", "phrase"])


def suffix_ranks(content: np.ndarray, starts: np.ndarray, depth: int = PASSAGE) -> np.ndarray:
    """The rank of the suffixes from ``starts`` by their first ``depth`` bytes; equal ones share it.

    Every suffix has as many bytes.
    """
    suffixes = np.lib.stride_tricks.sliding_window_view(content, depth)[starts].view(f"S{depth}").ravel()
    order = np.argsort(suffixes)
    suffixes, ranks = suffixes[order], np.empty(len(starts), np.int64)
    ranks[order] = np.cumsum(np.append(False, suffixes[1:] != suffixes[:-1]))
    return ranks


def repeated_spans(triggers: np.ndarray, ids: np.ndarray, phrases: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, start, stop)`` within phrases of what also stands in a phrase of a smaller id.

    Rows of one trigger must be given together.
    """
    encoded = phrases.dictionary_encode()
    code, dictionary = np.asarray(encoded.indices), encoded.dictionary
    sizes = np.diff(np.frombuffer(dictionary.buffers()[1], np.int32)[dictionary.offset:][:len(dictionary) + 1])
    lowest = np.full(len(dictionary), _LAST_ID)
    np.minimum.at(lowest, code, ids)
    # A trigger with one phrase needs no order: all its strings stand first where the phrase does.
    order = np.lexsort((code, triggers))
    varied = np.zeros(len(dictionary), bool)
    differ = (triggers[order][1:] == triggers[order][:-1]) & (code[order][1:] != code[order][:-1])
    varied[code[order][1:][differ]] = varied[code[order][:-1][differ]] = True
    whole = np.flatnonzero(~varied[code] & (ids > lowest[code]))
    found = [(whole, np.zeros(len(whole), np.int64), sizes[code[whole]])]
    chosen = np.flatnonzero(varied)
    if len(chosen):
        content = np.frombuffer(b"".join(dictionary.take(pa.array(chosen)).to_pylist()), np.uint8)
        strings = sizes[chosen] - PASSAGE + 1
        begins, firsts = np.cumsum(sizes[chosen]) - sizes[chosen], np.cumsum(strings) - strings
        within = np.arange(strings.sum()) - np.repeat(firsts, strings)
        rank = suffix_ranks(content, np.repeat(begins, strings) + within)
        earliest = np.full(rank.max() + 1, _LAST_ID)
        np.minimum.at(earliest, rank, np.repeat(lowest[chosen], strings))
        earliest = earliest[rank]
        number = np.zeros(len(dictionary), np.int64)
        number[chosen] = np.arange(len(chosen))
        rows = np.flatnonzero(varied[code])
        counts = strings[number[code[rows]]]
        row = np.repeat(rows, counts)
        start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        known = earliest[np.repeat(firsts[number[code[rows]]], counts) + start] < ids[row]
        row, start = row[known], start[known]
        begin = np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))[:len(row)]
        end = np.append(begin[1:], True)[:len(row)]
        found.append((row[begin], start[begin], start[end] + PASSAGE))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, copy, span)`` from phrases that come ordered by trigger; a span is 2^31 * start + length."""
    def resolve(rows: pa.Table) -> pa.RecordBatch:
        done, open = rows.filter(rows["phrase"].is_null()), rows.filter(rows["phrase"].is_valid())
        place, size = np.asarray(done["place"]), np.asarray(done["size"])
        spans = [(done["id"], done["copy"], place, place + size)]
        if len(open):
            phrases = open["phrase"].combine_chunks()
            row, start, stop = repeated_spans(np.asarray(open["trigger"]), np.asarray(open["id"]), phrases)
            place = np.asarray(open["place"])[row]
            spans.append((open["id"].take(pa.array(row)), open["copy"].take(pa.array(row)), place + start, place + stop))
        ids, copies, start, stop = (np.concatenate([np.asarray(c) for c in column]) for column in zip(*spans))
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(copies), pa.array(start << 31 | stop - start)], ["id", "copy", "span"])

    held, size = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            size += len(batch)
            if size < ROWS:
                continue
        if not held:
            return
        rows = pa.Table.from_batches(held)
        triggers = np.asarray(rows["trigger"])
        cut = len(rows) if batch is None else int(np.searchsorted(triggers, triggers[-1]))
        if cut:
            yield resolve(rows.slice(0, cut))
        held = rows.slice(cut).to_batches()
        size = len(rows) - cut


def without_spans(content: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """What is left of ``content`` without the spans, and how many runs were cut out."""
    spans = np.sort(spans)
    start, stop = spans >> 31, np.maximum.accumulate((spans >> 31) + (spans & (1 << 31) - 1))
    apart = np.flatnonzero(start[1:] > stop[:-1]) + 1
    ends = [0, *stop[apart - 1].tolist(), int(stop[-1])]
    starts = [int(start[0]), *start[apart].tolist(), len(content)]
    return b"".join(content[a:b] for a, b in zip(ends, starts)), len(apart) + 1


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's size and what is left of it without its repeated spans."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            content = text.as_py().encode("utf-8")
            kept, runs = without_spans(content, np.asarray(spans.values)) if spans.is_valid else (content, 0)
            rows.append((len(content), len(content) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()]))],
                                         ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def drop_repeated_passages(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept_sha256)`` for every document.

    Each byte is removed that lies in a string of ``PASSAGE`` bytes which a document with a smaller
    id holds as well; ``n_spans`` counts the runs of removed bytes, and ``kept_sha256`` is the hash
    of the rest.  Strings are judged on the texts as given, in UTF-8, and never run across
    documents.  A null text is empty and a null id counts as the largest.  Rows with equal ids
    don't remove each other's passages.
    """
    named = F.coalesce(F.col(id).cast("long"), F.lit(_LAST_ID))
    texts = documents.select(named.alias("id"), whole_text(text).alias("text"), F.hash(whole_text(text)).alias("copy"))
    triggers = texts.select("id", "text").mapInArrow(_triggers, "part int, triggers binary, ids binary, phrases binary")
    shared = triggers.repartition("part").sortWithinPartitions("part").mapInArrow(_shared, "id long, told long") \
        .repartition("id").groupBy("id").agg(F.collect_list("told").alias("told"))
    # Texts are shuffled by id at any size, and once for both joins.
    phrases = texts.hint("merge").join(shared, "id") \
        .mapInArrow(_phrases, "trigger long, id long, copy int, place long, size int, phrase binary")
    spans = phrases.repartition("trigger").sortWithinPartitions("trigger").mapInArrow(_spans, "id long, copy int, span long") \
        .repartition("id").groupBy("id", F.col("copy").alias("of")).agg(F.collect_list("span").alias("spans"))
    # Ids alone decide where a text goes; the copy tells texts apart that share an id.
    same_text = F.col("copy").bitwiseXOR(F.col("of")) == 0
    return texts.hint("merge").join(spans.withColumnRenamed("id", "spans_id"), (F.col("id") == F.col("spans_id")) & same_text, "left") \
        .mapInArrow(_kept, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string") \
        .select(F.when(F.col("id") != _LAST_ID, F.col("id")).alias(id), "n_bytes", "n_removed", "n_spans", "kept_sha256")
