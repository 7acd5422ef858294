"""Cases that once failed: sources without words, missing labels, clashing columns, long words before an identifier."""

import hashlib

import pytest

from ledgerline.llm import mixing, phrases, pii, toxicity


def test_mix_leaves_out_a_source_without_words(spark):
    rows = [(1, None, "a"), (2, " ", "a"), (3, "one two three", "b"), (4, "four five", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = {r.doc_id: r for r in mixing.mix_sources(documents, [3, 1, 2]).collect()}
    assert [(mixed[i].source_size, mixed[i].target, mixed[i].copies) for i in (1, 2)] == [(0, 0.0, 0)] * 2
    assert mixed[3].target + mixed[4].target == pytest.approx(7.5)
    assert {r.doc_id for r in mixing.mixed_documents(documents, [3, 1, 2]).collect()} <= {3, 4}


def test_targets_match_plain_sharing_out(spark):
    sizes = {"a": 10, "b": 400, "c": 25, "d": 0, "e": 90, None: 60}
    rows = [(i, " ".join(["w"] * n), source) for i, (source, n) in enumerate(sizes.items())]
    got = {r.source: r.target for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                                         [3, 1, 2]).collect()}
    weights, left, open_sources, targets = dict(zip(sizes, [3, 1, 2, 3, 1, 2])), 1.5 * sum(sizes.values()), set(sizes), {}
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] >= 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] for s in full} if full else {s: level * weights[s] for s in open_sources}
        left -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    assert got == pytest.approx(targets)


def test_toxicity_without_labels_and_with_a_column_of_that_name(spark):
    documents = spark.createDataFrame([(1, "some text", 5), (1, "some text", 5), (2, None, 6)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scored = toxicity.score_toxicity(documents, labels).collect()
    assert len(scored) == 3 and all(0 <= r.score < 0.5 and r.predicted == 0 for r in scored)


def test_identifier_behind_long_words_and_a_column_named_found(spark):
    # Made-up member numbers; the words before them are longer than the characters looked at first.
    long = "m" * 60
    rows = [(i, f"x {long} number a{i}@mail.com") for i in range(6)] + [(9, f"y {long} number QX77-1204 end")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS found", "2 AS context")
    spans = {r.doc_id: r.spans for r in pii.find_personal_data(documents).collect()}
    at = rows[-1][1].index("QX77")
    assert spans[9] == f"context:{at}:{at + 9}"
    clean = {r.doc_id: r for r in pii.redacted_documents(documents).collect()}
    assert clean[9].text == f"y {long} number <context> end" and clean[9].found == 1


@pytest.mark.parametrize("partitions", ["2", "4000"])
def test_next_document_at_any_number_of_partitions(spark, partitions):
    texts = {i * 3: "".join(chr(97 + (i * k) % 26) for k in range(i % 40)) for i in range(90)}
    documents = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.doc_id: r.edited_sha256 for r in phrases.compare_with_next(documents).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ids = sorted(texts, reverse=True)
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        cut = len(texts[i]) // 3
        edited = texts[i][:len(texts[i]) - cut] + texts[following][:cut]
        assert got[i] == hashlib.sha256(edited.encode()).hexdigest()
