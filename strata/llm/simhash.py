"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has one bit for each bit of the shingles' 64-bit hashes: the value
that more than half of them hold. Documents link when few bits differ. If two
fingerprints differ in at most ``r`` bits, one of their two halves differs in at
most ``r // 2``. So every fingerprint is entered in a table under each value
close to each of its halves, and those that meet under a value are compared
whole. Both sides enumerate half of the distance, which needs some dozens of
entries a fingerprint where one side alone would need hundreds.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import smallest_reachable
from strata.llm.texts import groups, on_own_columns, read_table, stored

SEED = 42
HALF_BITS = 32
#: Shingle hashes whose bits are counted at once.
COUNTED_AT_ONCE = 200_000


def fingerprint(text: str, shingle_words: int) -> int:
    """The fingerprint of one text, as an unsigned integer; zero without words."""
    words = text.encode().lower().split()  # of bytes: A-Z and ASCII white space alone
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    hashes = (xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*parts, strict=False))
    ones, total = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(itertools.islice(hashes, COUNTED_AT_ONCE), "<u8")):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, columns: tuple[str, ...] = ("doc_id",), name: str = "fingerprint") -> DataFrame:
    """These columns and the fingerprint as column ``name`` (a long with the same bits) of every document."""
    kept = docs.select(*columns, F.col("text").alias("_of"))

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in groups(batches, "_of"):
            found = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
            yield pa.record_batch([*rows.columns[:-1], pa.array(found.view(np.int64))], names=[*columns, name])

    return kept.mapInArrow(compute, kept.drop("_of").withColumn(name, F.lit(0).cast("long")).schema)


def _near(half: str, radius: int) -> F.Column:
    """All values within ``radius`` bits of a half."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in itertools.combinations(range(HALF_BITS), n)]
    return F.transform(F.array(*map(F.lit, masks)), lambda m: F.col(half).bitwiseXOR(m.cast("long")))


def _spanning_links(found: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join what is linked among distinct fingerprints, without listing all pairs."""
    rest = found
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                yield from ((at, other) for other in rest[near])
                reached.extend(rest[near])
                rest = rest[~near]


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted (key, fingerprint) rows in blocks that hold all rows of each of their keys."""
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        found = batch.column(1).to_numpy().view(np.uint64)  # signed numbers have the bits of their absolute value counted
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        if cut or (kept and kept[0][0][-1] != keys[0]):
            kept.append((keys[:cut], found[:cut]))
            yield tuple(map(np.concatenate, zip(*kept, strict=True)))
            kept = []
        kept.append((keys[cut:], found[cut:]))
    if kept:
        yield tuple(map(np.concatenate, zip(*kept, strict=True)))


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``max_bits`` bits apart.

    Two linked fingerprints are connected by links of the result, if not directly.
    """
    halves = prints.select("fingerprint").distinct().select(
        "fingerprint",
        F.col("fingerprint").bitwiseAND(F.lit((1 << HALF_BITS) - 1)).alias("low"),
        F.shiftrightunsigned("fingerprint", HALF_BITS).alias("high"),
    )
    radius = -(-(max_bits // 2) // 2)
    upper = F.transform(_near("high", radius), lambda v: v.bitwiseOR(F.lit(1 << HALF_BITS)))
    entries = halves.select(F.explode(F.concat(_near("low", radius), upper)).alias("key"), "fingerprint")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, found in _runs(batches):
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            first = starts[sizes == 2]
            first = first[np.bitwise_count(found[first] ^ found[first + 1]) <= max_bits]
            pairs = [np.stack([found[first], found[first + 1]], axis=1)]
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                pairs.append(np.array(list(_spanning_links(found[start : start + size], max_bits)), np.uint64).reshape(-1, 2))
            links = np.unique(np.concatenate(pairs), axis=0).view(np.int64)
            yield pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return entries.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def _with_component(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of distinct fingerprints with ``component``, the smallest fingerprint that theirs reaches."""
    labels = smallest_reachable(links).withColumnRenamed("node", "fingerprint")
    return distinct.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach. Null texts and
    texts without words have fingerprint zero, linked like any other. Repeated
    rows stay. A null ``doc_id`` never names a component unless it has no other.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    grouped = _with_component(distinct, near_links(prints, max_bits))
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group that ``near_duplicates`` finds: the one with the smallest ``doc_id``.

    Of repeated ids one row stays; a row without an id stays only if its group has no other.
    Null texts count as texts without words, which are all alike. Rows that stay are
    unchanged, with any further columns.
    """
    return on_own_columns(docs, ("doc_id", "text"), lambda docs: _first_of_each(docs, shingle_words, max_bits))


def _first_of_each(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    rows = docs.withColumns({"_row": F.monotonically_increasing_id()})
    rows = stored(fingerprints(rows, shingle_words, tuple(rows.columns), "_print"), "documents")
    prints = rows.select(F.col("_print").alias("fingerprint"), F.struct(F.isnull("doc_id"), "doc_id", "_row").alias("first"))
    distinct = prints.groupBy("fingerprint").agg(F.min("first").alias("first"))
    kept = _with_component(distinct, near_links(prints, max_bits)).groupBy("component").agg(F.min("first").alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(docs.columns)


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hexadecimal digits) and near-duplicate component.

    Four-word shingles; up to four differing bits link two documents.
    """
    found = near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
