"""Fingerprints and components against a plain reading of their definition."""

import random
import re

import pytest
import xxhash

from strata.llm import components, simhash
from strata.llm.texts import read_table


def plain_fingerprint(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over pairs at most four bits apart; prints: {id: fingerprint}."""
    label = {i: i for i in prints}
    ids = sorted(prints)
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_fingerprints_of_odd_texts(odd_texts):
    for text in [*odd_texts, "one two three", "one two three four", "A b C d E"]:
        assert simhash.fingerprint(text or "", 4) == plain_fingerprint(text)


def test_long_texts_are_counted_in_blocks(monkeypatch):
    text = " ".join(str(i * i) for i in range(300))
    monkeypatch.setattr(simhash, "COUNTED_AT_ONCE", 7)
    assert simhash.fingerprint(text, 4) == plain_fingerprint(text)


def test_components_of_a_whole_table(spark, sf001):
    docs = {r.doc_id: plain_fingerprint(r.text) for r in read_table(spark, sf001, "documents").collect()}
    want = plain_components(docs)
    got = {r[0]: (int(r[1], 16), r[2]) for r in simhash.document_components(spark, sf001).collect()}
    assert got == {i: (docs[i], want[i]) for i in docs}
    assert len(set(want.values())) < len(want)


@pytest.mark.parametrize("max_bits", [0, 1, 4, 7])
def test_links_reach_all_that_is_near(spark, max_bits):
    """Chains, dense groups and far fingerprints, made up from a seeded generator."""
    made = random.Random(7)
    found = set()
    for _ in range(12):
        at = made.getrandbits(64)
        for _ in range(25):
            found.add(at)
            for _ in range(made.choice([1, 1, 3, 4, 5])):
                at ^= 1 << made.randrange(64)
    signed = [x - (1 << 64) if x >> 63 else x for x in found]
    prints = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    got = components.smallest_reachable(simhash.near_links(prints, max_bits))
    label = {x: x for x in signed} | {r.node: r.component for r in got.collect()}
    changed, want = True, {x: x for x in signed}
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]
    while changed:
        changed = False
        for a, b in near:
            if want[a] != want[b]:
                want[a] = want[b] = min(want[a], want[b])
                changed = True
    assert label == want


def test_nulls_repeats_and_clashing_columns(spark, documents):
    docs = documents([(5, None), (2, ""), (9, "a b c"), (9, "a b c"), (None, "A B c"), (None, "alone here")])
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in simhash.near_duplicates(docs.selectExpr("*", "1 as fingerprint")).collect())
    assert got == [(-1, -1), (-1, 9), (2, 2), (5, 2), (9, 9), (9, 9)]


def test_empty_table(spark, documents):
    assert simhash.near_duplicates(documents([])).count() == 0


def test_components_of_chains_and_nulls(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (50, 50), (None, 3)]
    got = {r.node: r.component for r in components.smallest_reachable(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {99: 99, 100: 99}
