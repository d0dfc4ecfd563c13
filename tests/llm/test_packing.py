"""Pieces cover every document once, sequences have no holes, and patterns are near the best."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import cuttingstock, packing
from strata.llm.texts import read_table


#: Made up: white space that overflows the splitting pattern, before a word, a mark and the end.
LONG_SPACES = ["a" + " " * 120_000 + "b", "a\n" + "\n \u3000" * 50_000 + "<|endoftext|>" + " " * 100_000, "\t" * 100_001 + "\x1cx", "a <|endoftext|> b"]


def encoder():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check_sequences(rows, size=1024):
    """Rows of (sequence_id, offset, length); returns the share of padding."""
    held = defaultdict(list)
    for sequence, offset, length in rows:
        held[sequence].append((offset, length))
    padding = total = 0
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length > 0
            end += length
        assert end <= size
        total += end
        padding += 0 if end & (end - 1) == 0 else size - end
    return padding / max(1, total)


def test_odd_texts(spark, documents, odd_texts):
    encode = encoder()
    docs = documents([*odd_texts, (None, "no id"), " " * 3000 + "x", "\n\n\t " * 500, *LONG_SPACES])
    rows = packing.packed_sequences(docs.withColumn("ids", docs.doc_id)).collect()
    assert check_sequences([(r.sequence_id, r.offset, len(r.ids) // 4) for r in rows]) == 0
    for doc in docs.collect():
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc.doc_id)
        assert np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist() == encode(doc.text)


def test_whole_table(spark, sf01):
    encode, pieces = encoder(), defaultdict(list)
    rows = packing.packed_pieces(spark, sf01).collect()
    assert check_sequences([(r.sequence_id, r.offset, r.length) for r in rows]) == 0
    for r in rows:
        pieces[r.doc_id].append(r)
    for doc in read_table(spark, sf01, "documents").collect():
        ids, end = np.array(encode(doc.text), "<u4"), 0
        for r in sorted(pieces.pop(doc.doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (end, len(ids))
            end += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : end].tobytes())
        assert end == len(ids)
    assert not pieces


@pytest.mark.parametrize("counts", [{5: 10}, {3: 7, 7: 7}, {1: 100, 6: 9, 9: 4, 4: 4}, {10: 3}, {}])
def test_patterns_place_all_pieces_in_few_sequences(counts):
    histogram = np.zeros(11)
    for length, n in counts.items():
        histogram[length] = n
    found = cuttingstock.patterns(histogram, 10)
    for length, n in counts.items():
        assert sum(p.get(length, 0) * used for p, used in found) == pytest.approx(n)
    assert all(sum(length * n for length, n in p.items()) <= 10 for p, _ in found)
    least = sum(length * n for length, n in counts.items()) / 10
    assert sum(used for _, used in found) >= least - 1e-9
    if counts in ({3: 7, 7: 7}, {10: 3}, {1: 100, 6: 9, 9: 4, 4: 4}):
        assert sum(used for _, used in found) <= least * 1.002 + 1e-9


def test_empty_table(spark, documents):
    assert packing.packed_sequences(documents([])).count() == 0


def test_a_million_spaces(spark, documents):
    rows = packing.packed_sequences(documents([" " * 1_000_000 + "x", "\n" * 1_000_000])).collect()
    assert check_sequences([(r.sequence_id, r.offset, len(r.ids) // 4) for r in rows]) == 0 and {r.doc_id for r in rows} == {0, 1}
