"""Scores against a plain reading of the models, and how they rank labelled documents."""

import math
import os
from collections import Counter

import pytest

from strata.llm import domainscore
from strata.llm.bytepairs import byte_pair_encoding
from strata.llm.texts import read_table


def plain(docs, targets):
    encoding = byte_pair_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = [(i, [domainscore.START, *encoding.encode_ordinary(t or "")]) for i, t in docs]
    models = []
    for chosen in ([x for i, x in ids if i in targets], [x for _, x in ids]):
        pairs = Counter(p for x in chosen for p in zip(x, x[1:]))
        models.append((pairs, Counter(), Counter()))
        for (a, b), n in pairs.items():
            models[-1][1][a] += n
            models[-1][2][b] += n
    result = []
    for i, x in ids:
        losses = []
        for (pairs, after, alone), seen in zip(models, (i in targets, True)):
            own = list(zip(x, x[1:])) if seen else []
            pairs, after, alone = pairs - Counter(own), after - Counter(a for a, _ in own), alone - Counter(b for _, b in own)
            chance = {b: (alone[b] + 1) / (alone.total() + 65536) for b in x}
            loss = [-math.log((pairs[a, b] + 20 * chance[b]) / (after[a] + 20)) for a, b in zip(x, x[1:])]
            losses.append(sum(loss) / len(loss) if loss else None)
        result.append((i, len(x) - 1, *losses))
    return result


def test_odd_texts(spark, documents, odd_texts, monkeypatch):
    monkeypatch.setattr(domainscore, "BLOCK_IDS", 50)
    docs = [*enumerate(odd_texts), (3, "word again"), (None, "no id"), (None, None)]
    targets = {3, 4, 12}
    ids = spark.createDataFrame([(3,), (3,), (4,), (12,), (None,), (999,)], "doc_id long")
    got = domainscore.score_documents(documents(docs).selectExpr("*", "1 as block", "2 as ids"), ids).collect()
    for g, w in zip(sorted(got, key=lambda r: repr(tuple(r)[:2])), sorted(plain(docs, targets), key=lambda r: repr(r[:2])), strict=True):
        assert tuple(g)[:2] == w[:2]
        assert tuple(g)[2:4] == (pytest.approx(w[2]), pytest.approx(w[3])) if w[1] else tuple(g)[2:] == (None, None, None)
    assert domainscore.score_documents(documents([]), ids).count() == 0
    assert all(r.score is None or r.score >= 0 or r.n_tokens for r in domainscore.score_documents(documents(["a"]), ids.where("false")).collect())


def test_labelled_documents_rank_apart(spark, sf01):
    """Scores from half of the labels tell good from bad in the other half."""
    labels = read_table(spark, sf01, "labels")
    good = labels.where("quality = 1 and toxic = 0 and doc_id % 2 = 0")
    scores = {r.doc_id: r.score for r in domainscore.score_documents(read_table(spark, sf01, "documents"), good).collect()}
    held = [(scores[r.doc_id], r.quality) for r in labels.where("doc_id % 2 = 1").collect() if scores.get(r.doc_id) is not None]
    pairs = [a < b for a, good in held if good for b, other in held if not other]
    assert sum(pairs) / len(pairs) > 0.9


def test_documents_of_the_target_do_not_rank_before_equally_good_ones(spark, sf01):
    good = read_table(spark, sf01, "labels").where("quality = 1 and toxic = 0")
    scores = domainscore.score_documents(read_table(spark, sf01, "documents"), good.where("doc_id % 2 = 0"))
    rows = scores.where("score is not null").join(good.select("doc_id"), "doc_id").collect()
    pairs = [a.score < b.score for a in rows if a.doc_id % 2 == 0 for b in rows if b.doc_id % 2]
    assert 0.4 < sum(pairs) / len(pairs) < 0.6
