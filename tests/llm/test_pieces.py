"""Encoding by distinct marked words against the processor on whole texts."""

import hashlib
import os
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from strata.llm import pieces
from strata.llm.texts import read_table
from strata.llm.words import WordTable


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_text_equal_the_processors(spark, documents, odd_texts, model):
    processor = SentencePieceProcessor(model_file=model)
    docs = documents([*odd_texts, (None, "no id"), (3, "again"), (3, "again")])
    got = sorted(map(tuple, pieces.encode_documents(docs, model).collect()), key=repr)
    want = []
    for row in docs.collect():
        ids = processor.encode(row.text or "", add_bos=True, add_eos=True)
        want.append((row.doc_id, bytearray(struct.pack(f"<{len(ids)}I", *ids)), processor.decode(ids)))
    assert got == sorted(want, key=repr)


def test_codec_decodes_any_ids_as_the_processor(model):
    codec = pieces.PieceCodec(model)
    assert codec.by_word
    for ids in ([1, 259, 264, 2], [3 + 0xE2, 3 + 0x82], [264, 1, 264], [0, 264], [], [1, 2]):
        assert codec.decode(struct.pack(f"<{len(ids)}I", *ids)) == codec.processor.decode(ids)


def test_table_is_bounded_and_forgets_without_changing_results():
    calls = []

    def encode(words):
        calls.append(len(words))
        return [w.encode() for w in words]

    table = WordTable(encode, max_words=3)
    assert table.ids([["a", "b", "a"], []]) == [b"aba", b""]
    assert table.ids([["b", "c"], ["d", "y" * 100]]) == [b"bc", b"d" + b"y" * 100]
    assert len(table) <= 3 and calls == [2, 3]


def test_digests_of_a_whole_table(spark, sf001, model):
    processor = SentencePieceProcessor(model_file=model)
    want = {}
    for row in read_table(spark, sf001, "documents").collect():
        ids = processor.encode(row.text or "", add_bos=True, add_eos=True)
        want[row.doc_id] = (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                            hashlib.sha256(processor.decode(ids).encode()).hexdigest())
    got = {r[0]: tuple(r[1:]) for r in pieces.piece_digests(spark, sf001).collect()}
    assert got == want


def test_empty_table_and_clashing_columns(spark, documents, model):
    assert pieces.encode_documents(documents([]), model).count() == 0
    clash = documents(["a b"]).selectExpr("*", "1 as packed_ids", "2 as decoded")
    assert pieces.encode_documents(clash, model).first().decoded == "a b"
