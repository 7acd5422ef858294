"""The text operators against plain versions of what they promise.

All texts, identifiers and abusive words in here are made up for the tests.
"""

import base64
import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from ledgerline.llm import (bpe, mixing, packing, phrases, pii, quality_rules, simhash, toxicity, url_filter, warc)
from ledgerline.llm.url_filter import UrlRule

PROSE = "The quiet river runs past old mills and open fields towards the sea. Boats rest there until spring comes again. " \
        "Nobody minds how long they stay, for every season brings some other work to do, and the evenings are short. " \
        "A baker opens early, two children carry bread home, while their neighbour sweeps leaves from a narrow path."
DOCUMENTS = "doc_id long, text string, source string, word string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def documents(spark):
    """Ordinary, null, empty, repeated, symbol-ridden and very long texts, with columns of clashing names."""
    rows = [(1, PROSE, "a", "x"), (2, PROSE, "a", "x"), (3, PROSE.replace("quiet", "wide"), "b", None), (4, None, None, "x"),
            (5, "", "b", "x"), (6, "buy### now$$$ " * 60, "a", "x"), (7, "so so " * 200, "b", "x"), (7, "so so " * 200, "b", "x"),
            (8, " ".join(f"w{i * 7919 % 10007}" for i in range(20000)), "c", "x"), (None, "write to jo@example.com", "c", "x")]
    return spark.createDataFrame(rows, DOCUMENTS)


def by_id(df, id="doc_id"):
    return {row[id]: row for row in df.collect()}


@given(st.text(max_size=60))
@settings(max_examples=300, deadline=None)
def test_tokens_equal_the_library(text):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    text = f"{text} aaaaa it's <|endoftext|>{text}"
    assert bpe.shared(path).encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a <|ENDOFTEXT|> b", "a <|endoftext|> b", "A<|StartOfText|><|endoftext|>B", "é <|EndOfText|> 漢"])
def test_special_tokens_count_only_as_spelt(text, tokenizer):
    from tokenizers import Tokenizer
    expected = Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
    assert bpe.shared(tokenizer).encode([text])[0].tolist() == expected


def test_trie_search_equals_comparing_all_pairs():
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 62, 6).tolist()
    values = {c ^ sum(1 << int(b) for b in set(random.integers(0, 62, random.integers(0, 7)))) for c in centres for _ in range(25)}
    values = np.sort(np.array([*values], np.uint64))
    labels = np.arange(len(values))
    changed = True
    while changed:
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
        smallest = np.where(near, labels[None, :], len(values)).min(axis=1)
        changed, labels = bool((smallest != labels).any()), smallest
    assert (simhash.trie_components(values, np.zeros(len(values), int), 4) == labels).all()


def test_near_duplicates_form_groups(spark, documents):
    found = by_id(simhash.near_duplicate_groups(documents))
    assert found[1].component_id == found[2].component_id == 1
    assert found[4].fingerprint == found[5].fingerprint == "0" * 16 and found[5].component_id == 4
    kept = sorted(r.doc_id or 0 for r in simhash.keep_one_of_each_group(documents).collect())
    assert kept.count(7) == 1 and 2 not in kept and 0 in kept
    assert simhash.near_duplicate_groups(documents.limit(0)).count() == 0


def test_repeated_ids_keep_their_different_texts(spark):
    other = " ".join(f"w{i}" for i in range(60))
    table = spark.createDataFrame([(1, PROSE), (1, other), (1, other), (2, other), (3, PROSE)], "doc_id long, text string")
    kept = simhash.keep_one_of_each_group(table).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, PROSE), (1, other)])


def test_tiles_lose_no_link(spark):
    prints = [(i, 1 << i) for i in range(40)]
    table = spark.createDataFrame(prints, "id long, fingerprint long")
    from ledgerline.llm.components import connected_components
    roots = connected_components(simhash.fingerprint_links(table, 4, tile=5), "a", "b").collect()
    assert len(roots) == 39 and {r.root for r in roots} == {0}


@pytest.mark.parametrize("mean", [40, 700, 3000])
def test_packing_plan_places_every_piece_once(mean):
    lengths = np.clip(np.random.default_rng(mean).exponential(mean, 5000).astype(int), 1, 4096)
    plan = packing.plan_sequences(np.bincount(lengths, minlength=4097), 4096)
    placed = np.sort(np.concatenate([parts * times for times, parts in plan]))
    assert (placed == np.sort(lengths)).all() and max(sum(parts) for _, parts in plan) <= 4096
    assert sum(times for times, _ in plan) <= 1.02 * lengths.sum() / 4096 + 1


def test_packed_sequences_have_no_gaps(documents, tokenizer):
    rows = packing.pack_documents(documents, tokenizer, end_token=1, size=4096).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 4096
    assert {r.doc_id for r in rows} == {1, 2, 3, 4, 5, 6, 7, 8, None}


def test_mix_meets_its_targets(spark):
    rows = [(i, "word " * (5 + i % 11), f"s{i % 4}" if i % 4 else None) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table, [3, 1, 2]).collect()
    for source in ("s1", "s2", "s3", None):
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 6
        assert own[0].target <= 2 * own[0].source_size and max(r.copies for r in own) <= 2
    assert abs(sum({r.source: r.target for r in mixed}.values()) - 1.5 * sum(r.size for r in mixed)) < 1
    assert mixing.mixed_documents(table, [3, 1, 2]).count() == sum(r.copies for r in mixed)


def test_quality_rules_keep_prose(documents):
    found = by_id(quality_rules.judge(documents))
    assert found[1].kept and found[3].kept and found[8].n_words == 20000
    assert not any(found[i].kept for i in (4, 5, 6, 7)) and found[7].n_repeat_words == 400
    assert sorted(r.doc_id for r in quality_rules.good_documents(documents).collect())[:3] == [1, 2, 3]


def test_vote_rates_settle():
    rules = [*quality_rules.RULES]
    counts = [(("bad", *[None] * 5), 300), ((None, "bad", None, None, None, "bad"), 200), ((*[None] * 5, "good"), 6000),
              (("bad", *[None] * 4, "good"), 250), ((*[None] * 5, "bad"), 900), ((*[None] * 6,), 2500)]
    share, rates = quality_rules.estimate([Row(**dict(zip(rules, votes)), count=n) for votes, n in counts])
    odds = {votes: np.log(share / (1 - share)) + sum(np.log(np.divide(*rates[v])) for v in zip(rules, votes) if v[1]) for votes, _ in counts}
    again = sum(n / (1 + np.exp(-odds[votes])) for votes, n in counts) / sum(n for _, n in counts)
    assert abs(again - share) < 1e-3


def test_long_chains_of_contexts_are_followed(spark):
    # Made-up identifiers; each context passes only once the values it shares with the one before are trusted.
    rows = [(f"c{k}", f"known{k}-{i}", True) for k in range(7) for i in range(10)]
    rows += [(f"c{k}", f"v{j}-{i}", False) for k in range(7) for j in (k - 1, k) if j >= 0 for i in range(4)]
    found = pii.trusted_contexts(spark.createDataFrame(rows, "context string, value string, known boolean")).collect()
    assert sorted(r.context for r in found) == [f"c{k}" for k in range(7)]


def test_personal_data_is_found_and_masked(spark):
    text = "é write to a.b@mail.example or 10.0.0.255, card 4111 1111 1111 1111, call +1 (702) 555-0742."
    seeds = [(i, f"my login {i}user@example.com") for i in range(20)] + [(50, "my login zz81-x99"), (51, None), (52, "9" * 5000)]
    table = spark.createDataFrame([(99, text), *seeds], "doc_id long, text string")
    found = by_id(pii.find_personal_data(table))
    assert [found[99][f"n_{kind}"] for kind in pii.FORMATS] == [1, 1, 1, 1]
    assert found[99].spans.startswith(f"email:{text.index('a.b')}:") and found[50].spans == "context:9:17"
    assert found[51].spans == "" and found[51].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = by_id(pii.redacted_documents(table))
    assert masked[99].text == "é write to <email> or <ip>, card <card>, call <phone>." and masked[51].text is None
    assert masked[50].text == "my login <context>"


def test_overlapping_personal_data_is_masked_whole(spark):
    # Made-up numbers and addresses.
    texts = ["call +33.1.42.68.53.00 now", "jo.10.0.0.1.smith@mail.com", "a@b.example, 10.0.0.1 and 10.0.0.2"]
    masked = by_id(pii.redacted_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")))
    assert [masked[i].text for i in range(3)] == ["call <phone> now", "<email>", "<email>, <ip> and <ip>"]


def test_archives_round_trip(spark):
    rows = [(1, "http://a/1", "<p>x</p>"), (2, "http://a/2", "<p>x</p>"), (3, None, None), (4, "u", "é\r\n\r\nWARC/1.1\r\n\r\n")]
    found = by_id(warc.archived_pages(spark.createDataFrame(rows, "page_id long, url string, html string"),
                                      "2024-01-01T00:00:00Z"), "page_id")
    for id, _, html in rows:
        raw = (html or "").encode()
        assert (found[id].payload_bytes, found[id].payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
    assert (found[1].record_type, found[1].refers_to, found[2].record_type) == ("revisit", 2, "response")


def test_repeated_page_ids_keep_their_own_payloads(spark):
    rows = [(1, "u", "a"), (1, "u", "a"), (5, "u", "a"), (5, "u", "b"), (2, "u", "b"), (None, "u", "b")]
    found = warc.archived_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), "2024-01-01T00:00:00Z").collect()
    digest = {text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode() for text in "ab"}
    assert sorted((r.page_id or 0, r.payload_digest, r.record_type, r.refers_to) for r in found) == sorted([
        (1, digest["a"], "revisit", 5), (1, digest["a"], "revisit", 5), (5, digest["a"], "response", None),
        (5, digest["b"], "response", None), (2, digest["b"], "revisit", 5), (0, digest["b"], "revisit", 5)])


def test_phrase_fingerprints_tell_edits_from_other_texts(documents):
    rows = phrases.compare_with_next(documents.where("doc_id < 7")).orderBy("doc_id").collect()
    assert rows[0].fingerprint == rows[1].fingerprint and rows[1].near_next == 1.0 and rows[4].n_chars == 0
    made = PROSE[: len(PROSE) - len(PROSE) // 3] + ("buy### now$$$ " * 60)[: len(PROSE) // 3]
    assert rows[0].edited_sha256 == hashlib.sha256(made.encode()).hexdigest()


def test_disguised_words_are_restored_and_scored(spark):
    plain = [(i, f"{PROSE} {i}", 0) for i in range(300)] + [(i, f"{PROSE} you idiot {i}", 1) for i in range(300, 400)]
    table = spark.createDataFrame([*plain, (999, f"{PROSE} you 1d!ot", 1), (1000, None, 0)], "doc_id long, text string, toxic int")
    found = by_id(toxicity.score_toxicity(table.select("doc_id", "text"), table.where("doc_id < 900").select("doc_id", "toxic")))
    assert found[999].predicted == 1 and found[1000].predicted == 0
    assert all(found[i].predicted == toxic for i, _, toxic in plain)


def test_gaps_and_doubled_letters_are_read_by_the_letter_model(spark):
    plain = [(i, f"{PROSE} {i}", 0) for i in range(300)] + [(i, f"{PROSE} you are a loser, you idiot {i}", 1) for i in range(300, 400)]
    disguised = ["you are a l o s e r", "y o u i d i o t", "you idiiot"]
    table = spark.createDataFrame([*plain, *((900 + i, f"{PROSE} {t}", 1) for i, t in enumerate(disguised))],
                                  "doc_id long, text string, toxic int")
    costs = memoryview(toxicity.letter_model(table))
    assert [toxicity.restored_text(t, costs) for t in disguised[:2]] == ["you are a loser", "you idiot"]
    assert [toxicity.restore(w, costs) for w in ("idiiot", "carry", "narrow")] == ["idiot", "carry", "narrow"]
    found = by_id(toxicity.score_toxicity(table.select("doc_id", "text"), table.where("doc_id < 900").select("doc_id", "toxic")))
    assert all(found[900 + i].predicted == 1 for i in range(3)) and found[0].predicted == 0


def test_url_rules_come_before_the_model(spark):
    rules = [UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/")]
    urls = ["http://www.Example.org/es/1?x", "https://a.org/b#c", "http://online-casino.example.com/en/1", "http://city-library.example.com/",
            None, "no address"]
    table = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    found = by_id(url_filter.judge_urls(table, rules, url_filter.example_urls(spark)), "page_id")
    assert [found[i].verdict for i in range(6)] == ["block", "allow", "block", "allow", "allow", "allow"]
    assert (found[0].host, found[0].path, found[0].rule) == ("www.example.org", "/es/1", "example.org/es/")
