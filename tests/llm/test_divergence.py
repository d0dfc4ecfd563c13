"""Measures against a plain reading of their definition, verdicts against labelled rows."""

import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import divergence
from strata.llm.texts import read_table


def plain_measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search("[^\x20\x09-\x0d]", line):
            lines += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), lines, len(repeated), failed


def test_measures_of_odd_texts(spark, documents, odd_texts):
    texts = [*odd_texts, "a b c d e f g h x a b c d e f g h", "same\nsame\n \n \nsame \nother", "k " * 9, "w1 " * 7]
    got = {r.doc_id: tuple(r)[1:7] for r in divergence.judge_documents(documents(texts)).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_measures_and_verdicts_of_a_whole_table(spark, sf01):
    rows = {r.doc_id: r for r in divergence.document_quality(spark, sf01).collect()}
    texts = {r.doc_id: r.text for r in read_table(spark, sf01, "documents").collect()}
    assert {i: tuple(r)[1:7] for i, r in rows.items()} == {i: plain_measures(t) for i, t in texts.items()}
    assert not any(r.kept for r in rows.values() if r.base_failed)
    labels = [(rows[r.doc_id], r.quality) for r in read_table(spark, sf01, "labels").collect() if r.doc_id in rows]
    judged = [(r.kept, quality) for r, quality in labels if not r.base_failed]
    assert sum(not kept for kept, quality in judged if quality == 1) <= 0.01 * len(judged)
    assert sum(kept for kept, quality in judged if quality == 0) <= 0.1 * sum(quality == 0 for _, quality in judged)


def test_distance():
    assert divergence.js_distance(np.array([1, 0]), np.array([0, 3])) == 1
    assert divergence.js_distance(np.array([1, 2]), np.array([2, 4])) == 0
    assert divergence.js_distance(np.array([1.0, 1]), np.array([1, 0])) == pytest.approx(0.5579230452841438)


def test_nulls_and_small_languages_are_not_compared(spark, documents):
    docs = documents([" ".join(f"w{i}" for i in range(300)), None, (None, "x")])
    rows = divergence.judge_documents(docs.withColumn("n_words", docs.doc_id)).collect()
    assert sorted((r.n_words, r.kept, r.class_distance) for r in rows) == [(0, False, None), (1, False, None), (300, True, None)]
    assert divergence.judge_documents(documents([])).count() == 0


@pytest.mark.parametrize("lang", ["cast(null as string)", "if(doc_id % 2 = 0, lang, null)", "if(lang = 'en', lang, concat(lang, doc_id % 10))"])
def test_documents_of_no_or_a_small_language_are_judged_by_the_nearest(spark, sf01, lang):
    docs = read_table(spark, sf01, "documents").withColumn("lang", divergence.F.expr(lang))
    judged = divergence.judge_documents(docs).where("not base_failed").join(read_table(spark, sf01, "labels"), "doc_id")
    rows = judged.select("quality", "kept").collect()
    assert sum(not r.kept for r in rows if r.quality == 1) <= 0.01 * len(rows)
    assert sum(r.kept for r in rows if r.quality == 0) <= 0.15 * sum(r.quality == 0 for r in rows)
