"""Training sequences of a fixed length, filled by cutting-stock patterns.

Documents of a sequence's length or more fill whole sequences first; what is left
of each document is a piece shorter than a sequence. A linear program over the
histogram of these pieces' lengths (all documents', in steps of ``STEP`` ids)
gives the patterns that place them in the fewest sequences. Each task ranks its
pieces by length, a bounded number of ids at a time, and deals them to the
patterns. Pieces that rounding leaves over are cut where sequences end, and fill
the room that length steps leave in the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bytepairs import byte_pair_encoding
from strata.llm.bytepairs import encode as encode_text
from strata.llm.cuttingstock import patterns
from strata.llm.texts import groups, read_table, stored, vocabulary

STEP = 8
#: Ids that a task ranks and deals at once.
DEALT_IDS = 4_000_000
#: Sequence ids of a task start at its number times this.
SEQUENCES_A_TASK = 1 << 33

_PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


def tokenize(docs: DataFrame, ranks_file: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (packed unsigned 16-bit integers) of every text, the end id last."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_pair_encoding(ranks_file)
        for rows, texts in groups(batches):
            ids = [np.array([*encode_text(encoding, text), end_id], "<u2").tobytes() for text in texts]
            yield pa.record_batch([rows.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


class _Dealer:
    """Places pieces of documents in sequences; a piece is (document, start, length)."""

    def __init__(self, found: list[tuple[dict[int, int], float]], size: int, first_sequence: int):
        self.patterns = found
        self.size = size
        self.sequence = first_sequence
        self.placed: list[tuple] = []

    def _put(self, pieces: list[tuple], offset: int = 0) -> int:
        for piece in pieces:
            self.placed.append((*piece, self.sequence, offset))
            offset += piece[2]
        return offset

    def deal(self, lengths: list[int]) -> list[tuple]:
        """Place all ids of documents of these lengths: (document, start, length, sequence, offset)."""
        by_step: dict[int, list[tuple]] = {}
        self.placed = []
        for document in sorted(range(len(lengths)), key=lambda i: -(lengths[i] % self.size)):
            for start in range(0, lengths[document] - self.size + 1, self.size):
                self._put([(document, start, self.size)])
                self.sequence += 1
            if rest := lengths[document] % self.size:
                by_step.setdefault(-(-rest // STEP), []).append((document, lengths[document] - rest, rest))
        share = sum(map(len, by_step.values())) / max(1, sum(n * used for p, used in self.patterns for n in p.values()))
        full = []
        for pattern, used in self.patterns:
            if sum(length * n for length, n in pattern.items()) * STEP < self.size:
                continue  # its pieces are better cut than padded
            fits = min(len(by_step.get(length, ())) // n for length, n in pattern.items())
            for _ in range(min(fits, round(used * share))):
                full.append([by_step[length].pop() for length, n in pattern.items() for _ in range(n)])
        self._fill(full, [piece for step in sorted(by_step) for piece in by_step[step]])
        return self.placed

    def _fill(self, full: list[list[tuple]], loose: list[tuple]) -> None:
        """Close the patterns' sequences with cuts of the loose pieces, then put the rest in a row."""

        def cut(room: int) -> list[tuple]:
            taken = []
            while room and loose:
                document, start, length = loose.pop()
                taken.append((document, start, min(length, room)))
                if length > room:
                    loose.append((document, start + room, length - room))
                room -= taken[-1][2]
            return taken

        for pieces in full:
            offset = self._put(pieces)
            self._put(cut(self.size - offset), offset)
            self.sequence += 1
        left = sum(length for _, _, length in loose)
        while left:
            # A sequence whose length is a power of two needs no padding.
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            self._put(cut(room))
            self.sequence += 1
            left -= room


def pack(tokens: DataFrame, size: int = 1024) -> DataFrame:
    """Pieces of all rows of ``tokens`` (``doc_id``, packed 16-bit ``ids``) in sequences of ``size`` ids.

    ``size`` is a power of two. A row for each piece: ``doc_id``, ``start`` in its
    document, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` packed as 32-bit integers. Every sequence has ``size`` ids or, at the
    end of what a task deals at once, a smaller power of two. Rows without ids
    have no pieces; repeated and null document ids are packed like others.
    """
    steps = F.ceil((F.octet_length("ids") / 2 % size) / STEP).cast("int")
    counts = np.zeros(size // STEP + 1)
    for row in tokens.groupBy(steps.alias("step")).count().where("step > 0").collect():  # a row for each step at most
        counts[row.step] = row["count"]
    found = patterns(counts, size // STEP)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = _Dealer(found, size, TaskContext.get().partitionId() * SEQUENCES_A_TASK)

        def pieces(doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
            placed = dealer.deal([len(x) for x in ids])
            rows = [
                (doc_ids[i], start, len(ids[i]), sequence, offset, ids[i][start : start + n].astype("<u4").tobytes())
                for i, start, n, sequence, offset in placed
            ]
            types = [*[pa.int64()] * 5, pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            names = [c.split()[0] for c in _PIECES.split(", ")]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                doc_ids.append(doc_id)
                ids.append(np.frombuffer(packed or b"", "<u2"))
                held += len(ids[-1])
                if held >= DEALT_IDS:
                    yield pieces(doc_ids, ids)
                    doc_ids, ids, held = [], [], 0
        yield pieces(doc_ids, ids)

    return tokens.select("doc_id", "ids").mapInArrow(place, _PIECES)


def packed_sequences(docs: DataFrame, ranks_file: str | None = None, end_id: int = 0, size: int = 1024) -> DataFrame:
    """Tokenize ``docs`` (null texts as empty) and pack them: see ``pack``."""
    return pack(stored(tokenize(docs, ranks_file or vocabulary("byte_bpe_50k.tiktoken"), end_id), "tokens"), size)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 ids.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset``.
    """
    return packed_sequences(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "cast(octet_length(ids) div 4 as long) as length",
        "crc32(ids) as ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
