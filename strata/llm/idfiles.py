"""Token ids in entropy-coded files, in the order of the documents' ids.

``write_ids`` makes a folder with

* ``frequencies`` - the table that all blocks share, counted over the whole corpus
* binary files of blocks, each coded by itself, with a checksum
* ``checkpoints`` - a Parquet table that says where each block starts, in its
  file and among all ids, so that any number of tasks can decode at once

``read_ids`` decodes them again. A task that is run twice leaves a file that no
checkpoint names. The folder may lie in any store that pyarrow can write.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.rans import LANES, FrequencyTable
from strata.llm.texts import groups, read_table, stored, vocabulary
from strata.llm.words import WordTable
from strata.sources.scratch import fresh_folder

#: A block ends with the document that takes it to this many ids.
BLOCK_IDS = 1 << 18
_HEAD = struct.Struct("<4sIQQ")
_MAGIC = b"IDS1"


#: Words, and parts of words, that a worker's tables keep.
KEPT_WORDS = 800_000


class _TextEncoder:
    """Encodes texts with a lower-case byte-pair tokenizer that drops white space.

    The tokenizer's normalizer and splitter take most of its time. Texts of plain
    Latin characters are lowered and split here, and only parts that are new go to its
    byte-pair model. Other texts are split at spaces, and each new word goes to the
    tokenizer unless it is plain.
    """

    plain = re.compile("[\t\n\r -~À-ÿ]*")
    parts = re.compile("[a-zß-öø-ÿ]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^a-zß-öø-ÿ0-9\\s]+")

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        #: Special tokens in a text get their own ids, which the tokenizer finds before it lowers or splits anything.
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        # Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = [b for b in range(256) if b not in printable]
        self.written = {b: 0x100 + i for i, b in enumerate(others)}
        self.known_parts = WordTable(self._part_ids, KEPT_WORDS)
        self.known_words = WordTable(self._word_ids, KEPT_WORDS)

    def _part_ids(self, parts: list[str]) -> list[bytes]:
        written = (p if p.isascii() else p.encode().decode("latin-1").translate(self.written) for p in parts)
        return [array("I", [token.id for token in self.model.tokenize(p)]).tobytes() for p in written]

    def _is_plain(self, text: str) -> bool:
        return self.plain.fullmatch(text) is not None and not self.special.search(text)

    def _word_ids(self, words: list[str]) -> list[bytes]:
        plain = list(map(self._is_plain, words))
        split = [self.parts.findall(word.lower()) for word in compress(words, plain)]
        others = list(compress(words, map(not_, plain)))
        found = self.tokenizer.encode_batch(others, add_special_tokens=False)
        return _merged(plain, self.known_parts.ids_of_few(split), [array("I", encoding.ids).tobytes() for encoding in found])

    def __call__(self, texts: list[str]) -> list[bytes]:
        plain = list(map(self._is_plain, texts))
        split = [self.parts.findall(text.lower()) for text in compress(texts, plain)]
        others = [text.replace("\n", " ").split(" ") for text in compress(texts, map(not_, plain))]
        return _merged(plain, self.known_parts.ids(split), self.known_words.ids(others))


def _merged(first: list[bool], ones: list[bytes], others: list[bytes]) -> list[bytes]:
    """The items of two lists in their common order; ``first`` says which list is next."""
    lists = iter(others), iter(ones)
    return [next(lists[i]) for i in first]


@functools.lru_cache(maxsize=1)
def _text_encoder(tokenizer_file: str) -> _TextEncoder:
    """The worker's encoder with its tables, kept from task to task."""
    return _TextEncoder(tokenizer_file)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (packed unsigned 16-bit integers) of every text, the end id last."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _text_encoder(tokenizer_file)
        end = np.array([end_id], "<u2").tobytes()
        for rows, texts in groups(batches):
            packed = [np.frombuffer(ids, "<u4").astype("<u2").tobytes() + end for ids in encoder(texts)]
            yield pa.record_batch([rows.column("doc_id"), pa.array(packed, pa.binary())], names=["doc_id", "ids"])

    if Tokenizer.from_file(tokenizer_file).get_vocab_size() > 1 << 16:
        raise ValueError("ids of this vocabulary don't fit in 16 bits")
    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def _open(path: str, mode: str):
    store, inside = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return store.open_output_stream(inside) if mode == "w" else store.open_input_file(inside)


def _frequencies(tokens: DataFrame) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2"), minlength=1 << 16)
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], names=["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _table(folder: str, spark: SparkSession) -> FrequencyTable:
    """The shared table; it has a row for each id of the vocabulary at most."""
    counts = np.zeros(1 << 16, np.int64)
    for row in spark.read.schema("id long, n long").parquet(f"{folder}/frequencies").collect():
        counts[row.id] = row.n
    return FrequencyTable(counts)


def _block(doc_ids: list[int | None], ids: list[np.ndarray], table: FrequencyTable) -> bytes:
    symbols = np.concatenate(ids)
    states, words = table.encode(symbols)
    body = b"".join(
        x.tobytes()
        for x in (
            np.array([i or 0 for i in doc_ids], "<i8"),
            np.array([i is not None for i in doc_ids], np.uint8),
            np.array([len(x) for x in ids], "<u8"),
            states,
            words,
        )
    )
    head = _HEAD.pack(_MAGIC, len(doc_ids), len(symbols), len(words))
    return head + body + struct.pack("<I", zlib.crc32(body, zlib.crc32(head)))


def _unblock(block: bytes, table: FrequencyTable) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Ids of the documents, their numbers of token ids, and the token ids of all."""
    if len(block) < _HEAD.size + 4 or zlib.crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
        raise ValueError("a block of token ids is damaged")
    _, docs, n, n_words = _HEAD.unpack_from(block)
    at, parts = _HEAD.size, []
    for kind, size in (("<i8", docs), ("u1", docs), ("<u8", docs), ("<u8", LANES), ("<u4", n_words)):
        parts.append(np.frombuffer(block, kind, size, at))
        at += parts[-1].nbytes
    doc_ids, known, lengths, states, words = parts
    return [i if k else None for i, k in zip(doc_ids.tolist(), known, strict=True)], lengths, table.decode(n, states, words)


_CHECKPOINTS = "part int, file string, file_start long, bytes long, n_before long, n_ids long"


def write_ids(tokens: DataFrame, folder: str) -> None:
    """Write ``doc_id`` and ``ids`` (packed 16-bit integers) to a new folder, in the order of ``doc_id``.

    Rows without an id come first; rows with equal ids follow their contents.
    """
    spark = tokens.sparkSession
    _frequencies(tokens).write.parquet(f"{folder}/frequencies")
    table = _table(folder, spark)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, path = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.ids"
        rows, doc_ids, ids, held, before, written = [], [], [], 0, 0, 0
        with _open(path, "w") as out:

            def flush() -> None:
                nonlocal held, before, written
                block = _block(doc_ids, ids, table)
                out.write(block)
                rows.append((part, path, written, len(block), before, held))
                written, before, held = written + len(block), before + held, 0
                doc_ids.clear()
                ids.clear()

            for batch in batches:
                for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    doc_ids.append(doc_id)
                    ids.append(np.frombuffer(packed or b"", "<u2"))
                    held += len(ids[-1])
                    if held >= BLOCK_IDS:
                        flush()
            if doc_ids:
                flush()
        names = [c.split()[0] for c in _CHECKPOINTS.split(", ")]
        if rows:
            types = [pa.int32(), pa.string(), *[pa.int64()] * 4]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    ordered = tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(write, _CHECKPOINTS).write.parquet(f"{folder}/checkpoints")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (token ids of all documents before it) and packed 32-bit ``ids``."""
    table = _table(folder, spark)
    blocks = spark.read.schema(_CHECKPOINTS).parquet(f"{folder}/checkpoints")
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row a file
    files = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("base"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open(row["file"], "r") as file:
                    file.seek(row["file_start"])
                    doc_ids, lengths, ids = _unblock(file.read(row["bytes"]), table)
                ends = np.cumsum(lengths).astype(np.int64)
                packed = [ids[b - n : b].astype("<u4").tobytes() for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                starts = row["start"] + ends - lengths.astype(np.int64)
                yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(packed, pa.binary())], names=["doc_id", "start", "ids"])

    placed = blocks.join(files, "part").select("file", "file_start", "bytes", F.expr("base + n_before").alias("start"))
    # With a number given, adaptive execution does not merge the few bytes of checkpoints into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "file", "file_start").mapInArrow(read, "doc_id long, start long, ids binary")


def stored_ids(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write every document's ids to files and report what the files hold.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (the end id included) and ``ids_crc32`` of the ids as little-endian unsigned
    32-bit integers. A null text counts as empty.
    """
    docs = read_table(spark, source_dir, "documents")
    folder = fresh_folder(spark, "ids")
    write_ids(stored(tokenize(docs, tokenizer_file or vocabulary("word_bpe_49k.json"), end_id), "tokens"), folder)
    return read_ids(spark, folder).selectExpr(
        "doc_id", "start", "cast(octet_length(ids) div 4 as long) as n_tokens", "crc32(ids) as ids_crc32"
    )
