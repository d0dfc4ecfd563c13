"""What each stage decides takes effect in the next."""

import re

import corpus_pipeline
from strata.llm.texts import read_table


def test_stages_on_a_whole_table(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    seen = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        seen.append(stage(spark, seen[-1], sf001).cache())
        assert seen[-1].schema.names == docs.schema.names
    counts = [df.count() for df in seen]
    assert counts[0] > counts[1] == counts[2] > counts[3] == counts[4] > 0
    assert not [r for r in seen[4].collect() if re.search(r"[a-z]@[a-z0-9]+[.]|password=[0-9a-f]{8}", r.text)]
    pieces = corpus_pipeline.STAGES[-1][1](spark, seen[4], sf001)
    assert pieces.select("doc_id").distinct().count() == counts[4]
    assert corpus_pipeline.run(spark, sf001).selectExpr("sum(octet_length(ids))").first() == pieces.selectExpr("sum(octet_length(ids))").first()


def test_odd_and_empty_tables(spark, documents, odd_texts):
    for texts in ([], [*odd_texts, (None, "no id"), (None, "no id"), (4, "a"), (4, "a")]):
        docs = documents(texts).selectExpr("*", "1 as fingerprint", "2 as n_words", "3 as kept")
        for _, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, "")
            rows = result.collect()
            assert bool(rows) <= bool(texts)
        assert corpus_pipeline.near_dedup(spark, docs, "").select("doc_id").distinct().count() == corpus_pipeline.near_dedup(spark, docs, "").count()


def test_further_columns_are_never_touched(spark, documents):
    names = ["_row", "_print", "_of", "personal", "_email", "_secret", "n_lines", "n_dropped", "lost", "of", "column1", "ids"]
    line = "a line of text that three documents hold"
    texts = [f"{line}\n{word} alone here, write to a@b.de now" for word in ("one or two", "three and four", "five with six", "seven")]
    docs = documents(texts).selectExpr("*", *(f"concat('{name}', doc_id) as {name}" for name in names))
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        rows = stage(spark, docs, "").collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
