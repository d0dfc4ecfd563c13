"""Lines dropped against a plain reading of the rule, and the index as documents come and go."""

import hashlib
import re
from collections import defaultdict

import numpy as np

from strata.llm import linededup
from strata.llm.cuckoo import CuckooFilter
from strata.llm.texts import read_table


def plain(texts):
    """(n_lines, n_dropped, kept text) of (doc_id, text) rows."""

    def key(line):
        line = re.sub("^[\x20\x09-\x0d]+|[\x20\x09-\x0d]+$", "", line)
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line)

    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                holders[key(line)].add(i)
    result = []
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        result.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=repr)


def rows(df):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in df.collect()), key=repr)


LONG, OTHER = "A line that Many documents hold", "é" * 20  # made up for these tests


def test_odd_texts(spark, documents, odd_texts):
    texts = [*enumerate(odd_texts), (50, LONG), (51, f"x\n \t{LONG.upper()}\r\n{LONG}\n"), (52, LONG), (52, LONG), (53, OTHER), (54, OTHER),
             (54, f"{OTHER}\n{OTHER}"), (None, LONG), (None, OTHER)]
    docs = documents(texts).withColumn("n_lines", linededup.F.lit("clash"))
    assert rows(linededup.without_repeated_lines(docs)) == plain(texts)


def test_whole_table(spark, sf01):
    texts = [(r.doc_id, r.text) for r in read_table(spark, sf01, "documents").collect()]
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in plain(texts)]
    assert sum(w[2] for w in want)
    assert sorted(map(tuple, linededup.deduplicated_lines(spark, sf01).collect()), key=repr) == sorted(want, key=repr)


def test_deletions_reverse_insertions(spark, documents):
    first, more = [(1, LONG), (2, LONG), (7, OTHER)], [(3, f"{LONG}\n{OTHER}"), (4, OTHER)]
    index = linededup.LineIndex.empty(spark, shards=2).add(documents(first))
    assert rows(index.deduplicate(documents(first))) == plain(first)
    both = index.add(documents(more))
    assert rows(both.deduplicate(documents(first + more))) == plain(first + more)
    back = both.remove(documents([(3, None), (99, None)]))
    assert rows(back.deduplicate(documents(first))) == plain(first)
    assert sorted(back.counts.select("n_docs", "keeper").collect()) == [(2, 2), (2, 7)]
    assert back.maybe_repeated(back.references).count() == 0


def test_index_gets_more_shards_as_it_grows(spark, documents, monkeypatch):
    monkeypatch.setattr(linededup, "SHARD_KEYS", 10)
    monkeypatch.setattr(linededup, "PROBED_LINES", 7)
    # Made-up lines, each in three documents.
    texts = [(d, "\n".join(f"line number {n} of a long list" for n in range(d % 3, 90, 1 + d // 3))) for d in range(6)]
    index = linededup.LineIndex.empty(spark, shards=2).add(documents(texts[:3]))
    grown = index.add(documents(texts[3:]))
    assert index.shards > 2 and grown.shards >= grown.filters.count() > 2
    assert rows(grown.deduplicate(documents(texts))) == plain(texts)
    back = grown.remove(documents([(d, None) for d in (3, 4, 5)]))
    assert rows(back.deduplicate(documents(texts[:3]))) == plain(texts[:3])


def test_empty_table(spark, documents):
    assert linededup.without_repeated_lines(documents([])).count() == 0


def test_filter_holds_and_forgets():
    made = np.random.default_rng(3)
    held, others = made.integers(0, 1 << 64, (2, 3000), np.uint64)
    found = CuckooFilter(len(held))
    found.add(held)
    assert found.contains(held).all() and found.contains(others).mean() < 0.01 and not found.full
    found = CuckooFilter.from_bytes(found.to_bytes())
    found.remove(held[:2000])
    assert found.contains(held[2000:]).all() and found.contains(held[:2000]).mean() < 0.01
    small = CuckooFilter(1)
    small.add(held)
    assert small.full and small.contains(others).all()
