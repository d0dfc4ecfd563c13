"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes a space as the marker U+2581. If no piece of a model has a
marker after another character, no piece crosses the start of a word, and a
word segments alike wherever it stands. Each distinct marked word is then
segmented once per worker, and a text's ids are its words' ids in their order.
Models without that property are still right: they encode whole texts.

Word occurrences are not shuffled to one table for the whole corpus: that moves
many times the text, whereas a worker's own table sees nearly all repeats.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from strata.llm.texts import groups, read_table, vocabulary
from strata.llm.words import WordTable

MARKER = "▁"
_SPACED = re.compile(" *[^ ]+| +")


def _packed(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class PieceCodec:
    """Encodes and decodes exactly as the model's own processor does."""

    def __init__(self, model_file: str):
        self.processor = SentencePieceProcessor(model_file=model_file)
        size = self.processor.get_piece_size()
        pieces = [self.processor.id_to_piece(i) for i in range(size)]
        self.by_word = not any(MARKER in p.lstrip(MARKER) for p in pieces) and self._keeps_text()
        self._marker = _packed([self.processor.piece_to_id(MARKER)])
        self._words = WordTable(self._segment)
        self._begin = _packed([self.processor.bos_id()])
        self._end = _packed([self.processor.eos_id()])
        self._bytes = [self._piece_bytes(i, p) for i, p in enumerate(pieces)]

    def _keeps_text(self) -> bool:
        """Whether the model only marks spaces, and changes no other character."""
        probe = " Aﬁ  ①\té "
        return self.processor.normalize(probe) == MARKER + probe.replace(" ", MARKER)

    def _piece_bytes(self, i: int, piece: str) -> bytes:
        if self.processor.is_control(i):
            return b""
        if self.processor.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        if self.processor.is_unknown(i):
            return b"\xff"  # never valid: leaves the text to the processor
        return piece.replace(MARKER, " ").encode()

    def _segment(self, words: list[str]) -> list[bytes]:
        # The processor puts one marker before what it gets, unless that is empty.
        found = self.processor.encode(words, num_threads=1)
        return [_packed(ids) if word else self._marker for word, ids in zip(words, found, strict=True)]

    @staticmethod
    def _split(text: str) -> list[str]:
        """The marked words, each without its first marker."""
        text = text.replace(MARKER, " ")
        if not text:
            return []
        if text[0] == " " or "  " in text:
            return [word[1:] for word in _SPACED.findall(" " + text)]
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text between the begin and end ids, packed as 32-bit integers."""
        if self.by_word:
            found = self._words.ids([self._split(text) for text in texts])
        else:
            found = map(_packed, self.processor.encode(texts, num_threads=1))
        return [self._begin + ids + self._end for ids in found]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids."""
        ids = array("I", packed)
        if self.by_word:
            try:
                text = b"".join(map(self._bytes.__getitem__, ids)).decode()
                return text[1:] if text[:1] == " " else text
            except UnicodeDecodeError:  # unknown pieces, or bytes that are no text: the processor has its own rules
                pass
        return self.processor.decode(ids.tolist())


@functools.lru_cache(maxsize=1)
def codec(model_file: str) -> PieceCodec:
    """The worker's codec of a model, kept from task to task."""
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (begin and end ids included) and the text decoded from them.

    A null text counts as empty and gets the begin and end ids alone; repeated
    rows and null ids stay as they are; other columns are left out.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for rows, texts in groups(batches):
            ids = pieces.encode(texts)
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(pieces.decode, ids), pa.string())],
                names=["doc_id", "packed_ids", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, packed_ids binary, decoded string")


def piece_digests(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's number of piece ids, and digests of the ids and of the decoded text.

    Columns: ``doc_id``, ``n_tokens`` (all ids), ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers), ``decoded_sha256`` (of the UTF-8 text).
    """
    docs = read_table(spark, source_dir, "documents")
    return encode_documents(docs, model_file or vocabulary("piece_bpe_32k.model")).selectExpr(
        "doc_id",
        "cast(octet_length(packed_ids) div 4 as long) as n_tokens",
        "sha2(packed_ids, 256) as ids_sha256",
        "sha2(cast(decoded as binary), 256) as decoded_sha256",
    )
