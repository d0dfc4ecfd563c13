"""Phrases by the graph against counting every phrase."""

import re
from collections import Counter

import pytest

from strata.llm import phrases
from strata.llm.texts import read_table


def plain(rows, least, longest=5, percent=100, top=2000):
    """rows: (text, lang)"""
    counts, all_words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            all_words[lang] += len(words)
            counts.update((lang, tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    inner = {
        (lang, words[i:j])
        for (lang, words), a in frequent.items()
        for i in range(len(words))
        for j in range(i + 2, len(words) + 1)
        if words[i:j] != words and 100 * a >= percent * frequent[lang, words[i:j]]
    }
    found = {}
    for lang, words in frequent.keys() - inner:
        a, n = counts[lang, words], all_words[lang]
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, k = min((1000 * a * n // (x * y), k) for k, (x, y) in enumerate(parts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *parts[k], n))
    return sorted(
        (lang, rank, phrase.decode(), -a, x, y, n, -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, x, y, n) in enumerate(sorted(rows)[:top], 1)
    )


def rows_of(df):
    return [(r.text, r.lang) for r in df.select("text", "lang").collect()]


def test_whole_table(spark, sf01):
    documents = read_table(spark, sf01, "documents")
    got = sorted(map(tuple, phrases.document_collocations(spark, sf01).collect()))
    assert got and got == plain(rows_of(documents), 100)


@pytest.mark.parametrize(("least", "longest", "percent", "top"), [(1, 5, 100, 2000), (2, 3, 60, 3), (3, 2, 100, 5)])
def test_odd_texts_ties_and_clashing_columns(spark, documents, odd_texts, least, longest, percent, top):
    made = [*odd_texts, *odd_texts[3:9], "a b a b a b. A b, a b", "b a\tb a  b;c é É é É", "x y z. x y z. x y w"]
    df = documents(made).selectExpr("*", "1 as phrase", "2 as weight", "3 as words", "4 as rank")
    mixed = df.selectExpr("* except (lang)", "case doc_id % 3 when 0 then null when 1 then 'und' else 'fr' end as lang")
    got = phrases.collocations(mixed, least, longest, percent, top).collect()
    assert sorted(map(tuple, got)) == plain(rows_of(mixed), least, longest, percent, top)


def test_hashes_that_meet_change_nothing(spark, documents, monkeypatch):
    df = documents(["one two three four five six. two three four", "one two three", "six five four. two three"] * 2)
    want = sorted(map(tuple, phrases.collocations(df, 3).collect()))
    monkeypatch.setattr(phrases, "_BITS", 15)
    monkeypatch.setattr(phrases, "_mixed", lambda keys: keys * 0)  # all words and pairs share one place
    assert want and sorted(map(tuple, phrases.collocations(df, 3).collect())) == want == plain(rows_of(df), 3)


def test_no_documents(spark, documents):
    assert phrases.collocations(documents([])).count() == 0
    assert phrases.collocations(documents([None, "", " . "]), least=1).count() == 0
