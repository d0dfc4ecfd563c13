"""Round trips through the coder and the files, and ids against the tokenizer on whole texts."""

import glob
import os
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import idfiles, rans
from strata.llm.texts import read_table
from strata.sources.scratch import fresh_folder


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoder(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 20_000])
@pytest.mark.parametrize("spread", [1, 3, 5000])
def test_coder_round_trip(n, spread):
    symbols = np.minimum(np.random.default_rng(n + spread).geometric(1 / spread, n), 9000)
    table = rans.FrequencyTable(np.bincount(symbols, minlength=9001))
    states, words = table.encode(symbols)
    assert (table.decode(n, states, words) == symbols).all()


def test_unknown_symbols_are_refused():
    with pytest.raises(ValueError):
        rans.FrequencyTable(np.array([1, 0])).encode(np.array([1]))


def test_odd_texts_and_equal_ids(spark, documents, odd_texts, tokenizer_file):
    encode = encoder(tokenizer_file)
    docs = documents([*((100 - i, t) for i, t in enumerate(odd_texts)), (None, "no id"), (50, "b"), (50, "b"), (50, None)])
    tokens = idfiles.tokenize(docs.withColumn("ids", docs.doc_id), tokenizer_file, 2)
    folder = fresh_folder(spark, "ids")
    idfiles.write_ids(tokens, folder)
    got = sorted((r.start, r.doc_id, bytes(r.ids)) for r in idfiles.read_ids(spark, folder).collect())
    want = [(r.doc_id, struct.pack(f"<{len(x)}I", *x)) for r in docs.collect() for x in [encode(r.text)]]
    assert sorted(map(repr, want)) == sorted(repr(r[1:]) for r in got)
    assert [r[1] for r in got] == sorted((w[0] for w in want), key=lambda i: (i is not None, i))
    assert [r[0] for r in got] == [sum(len(r[2]) // 4 for r in got[:i]) for i in range(len(got))]


def test_whole_table(spark, sf001, tokenizer_file, monkeypatch):
    monkeypatch.setattr(idfiles, "BLOCK_IDS", 5000)
    encode, start, want = encoder(tokenizer_file), 0, {}
    for row in read_table(spark, sf001, "documents").orderBy("doc_id").collect():
        ids = encode(row.text)
        want[row.doc_id] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in idfiles.stored_ids(spark, sf001).collect()} == want


def test_damage_is_noticed(spark, documents, tokenizer_file):
    folder = fresh_folder(spark, "ids")
    idfiles.write_ids(idfiles.tokenize(documents(["some words here"]), tokenizer_file, 2), folder)
    for path in glob.glob(folder.removeprefix("file:") + "/*.ids"):
        if os.path.getsize(path):
            with open(path, "r+b") as file:
                file.seek(40)
                file.write(b"\xff\xff")
    with pytest.raises(Exception, match="damaged"):
        idfiles.read_ids(spark, folder).collect()


def test_empty_table(spark, documents, tokenizer_file):
    folder = fresh_folder(spark, "ids")
    idfiles.write_ids(idfiles.tokenize(documents([]), tokenizer_file, 2), folder)
    assert idfiles.read_ids(spark, folder).count() == 0
