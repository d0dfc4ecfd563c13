"""Removal of lines that many documents repeat, reversible as documents come and go.

A line's key is the line without white space at its ends, A-Z in lower case. A
``LineIndex`` holds

* ``references`` - which document holds which key
* ``counts`` - the exact number of documents of each key and the largest of them
* ``filters`` - cuckoo filters, one a shard of the key space, of the repeated keys

so that new documents are mostly decided by filters a fraction of the tables'
size, and only lines that a filter lets pass are looked up in the exact counts.
Keys are told apart by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.cuckoo import CuckooFilter
from strata.llm.texts import groups, read_table, stored

SPACE = " \t\n\r\v\f"
KEY = ["high", "low"]
#: Lines checked against one filter in one call; a shard with more of them is checked by several tasks.
PROBED_LINES = 1_500_000
#: Repeated keys that one filter holds before the index gets more shards.
SHARD_KEYS = 250_000


def line_digest(line: str, least_chars: int) -> bytes | None:
    """The digest of a line's key, or None if the key is short."""
    key = line.strip(SPACE)
    return blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= least_chars else None


def line_references(docs: DataFrame, least_chars: int) -> DataFrame:
    """``high``, ``low`` (halves of the digest) and ``doc_id``: each key once a document.

    Documents without an id hold no references, so their lines are never counted or dropped.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in groups(batches):
            found = [{d for line in t.split("\n") if (d := line_digest(line, least_chars))} for t in texts]
            halves = np.frombuffer(b"".join(b"".join(x) for x in found), np.int64).reshape(-1, 2)
            ids = np.repeat(rows.column("doc_id").to_numpy(), [len(x) for x in found])
            yield pa.record_batch([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids)], names=[*KEY, "doc_id"])

    known = docs.where("doc_id is not null").select("doc_id", "text")
    return known.mapInArrow(find, "high long, low long, doc_id long").distinct()


@dataclass(frozen=True)
class LineIndex:
    """References of a set of documents; ``add`` and ``remove`` return the index of another set."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    least_docs: int
    least_chars: int
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, least_docs: int = 3, least_chars: int = 20, shards: int = 16) -> LineIndex:
        """An index of no documents; keys of ``least_chars`` in ``least_docs`` documents are repeated.

        It starts with so many shards and gets more as the number of repeated keys grows.
        """
        return cls(
            spark.createDataFrame([], "high long, low long, doc_id long"),
            spark.createDataFrame([], "high long, low long, n_docs long, keeper long"),
            spark.createDataFrame([], "shard int, filter binary"),
            least_docs,
            least_chars,
            shards,
        )

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with the lines of more documents; those of a known id are added to it."""
        new = stored(line_references(docs, self.least_chars), "references")
        return self._with(stored(self.references.union(new).distinct(), "references"), new)

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents of these ids (column ``doc_id``)."""
        gone = stored(self.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi"), "references")
        return self._with(stored(self.references.join(gone, [*KEY, "doc_id"], "left_anti").select(*KEY, "doc_id"), "references"), gone)

    def _with(self, references: DataFrame, changed: DataFrame) -> LineIndex:
        touched = changed.select(*KEY).distinct()
        fresh = (
            references.join(touched, KEY, "left_semi")
            .groupBy(*KEY)
            .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        )
        counts = stored(self.counts.join(touched, KEY, "left_anti").unionByName(fresh), "counts")
        needed = 1 + counts.where(F.col("n_docs") >= self.least_docs).count() // SHARD_KEYS
        if needed <= self.shards:
            return replace(self, references=references, counts=counts, filters=self._filters(counts))
        # Twice as many as needed, so that a growing index is seldom filled anew.
        fresh = replace(LineIndex.empty(counts.sparkSession, self.least_docs, self.least_chars, 2 * needed), references=references)
        return replace(fresh, counts=counts, filters=fresh._filters(counts))

    def _shard(self) -> F.Column:
        return F.pmod("high", F.lit(self.shards)).cast("int").alias("shard")

    def _filters(self, counts: DataFrame) -> DataFrame:
        """The filters after keys became repeated or ceased to be, ``counts`` being the new counts."""
        repeated = F.col("n_docs") >= self.least_docs
        now = counts.where(repeated).select(*KEY, F.lit(1).alias("change"))
        before = self.counts.where(repeated).select(*KEY, F.lit(-1).alias("change"))
        changes = now.union(before).groupBy(*KEY).agg(F.sum("change").alias("change")).where("change <> 0")

        def update(held: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
            found = CuckooFilter.from_bytes(held["filter"][0]) if len(held) else CuckooFilter(4 * len(changes))
            hashes, change = changes["low"].to_numpy().view(np.uint64), changes["change"].to_numpy()
            found.remove(hashes[change < 0])
            found.add(hashes[change > 0])
            shard = held["shard"][0] if len(held) else changes["shard"][0]
            return pd.DataFrame({"shard": [shard], "filter": [found.to_bytes()]})

        sharded = changes.select(self._shard(), "low", "change").groupBy("shard")
        return stored(self.filters.groupBy("shard").cogroup(sharded).applyInPandas(update, "shard int, filter binary"), "filters")

    def maybe_repeated(self, references: DataFrame) -> DataFrame:
        """The references that the filters let pass: all to repeated keys, and a few others."""
        lines = references.select(*KEY, "doc_id", self._shard())
        # One row per shard: how many tasks share its lines, each with a copy of the filter.
        tasks = F.broadcast(lines.groupBy("shard").agg((1 + F.floor(F.count("*") / PROBED_LINES)).alias("tasks")))
        lines = lines.join(tasks, "shard").withColumn("salt", F.pmod(F.xxhash64("doc_id"), "tasks")).drop("tasks")
        filters = self.filters.join(tasks, "shard").withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))).drop("tasks")

        def probe(lines: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            if not len(filters):
                return lines[:0][[*KEY, "doc_id"]]
            passed = CuckooFilter.from_bytes(filters["filter"][0]).contains(lines["low"].to_numpy().view(np.uint64))
            return lines.loc[passed, [*KEY, "doc_id"]]

        by = ["shard", "salt"]
        return lines.groupBy(*by).cogroup(filters.groupBy(*by)).applyInPandas(probe, "high long, low long, doc_id long")

    def deduplicate(self, docs: DataFrame, references: DataFrame | None = None) -> DataFrame:
        """``docs`` without repeated lines, which stay only in the largest ``doc_id`` that holds them.

        The result has the columns of ``docs``, ``n_lines`` (before) and ``n_dropped``, which
        replace columns of these names. Null texts become empty, one line. Repeated
        rows lose the same lines. ``references`` are those of ``docs``, if at hand.
        """
        if references is None:
            references = stored(line_references(docs, self.least_chars), "references")
        repeated = self.counts.where(F.col("n_docs") >= self.least_docs)
        lost = self.maybe_repeated(references).join(repeated, KEY).where("doc_id <> keeper")
        lost = lost.groupBy("doc_id").agg(F.collect_list(F.struct(*KEY)).alias("lost")).withColumnRenamed("doc_id", "of")
        docs = docs.drop("n_lines", "n_dropped")
        text, least_chars = docs.columns.index("text"), self.least_chars

        def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, texts in groups([batch]):
                    kept, before, dropped = [], [], []
                    for own, gone in zip(texts, rows.column(rows.num_columns - 1).to_pylist(), strict=True):
                        lines = own.split("\n")
                        before.append(len(lines))
                        if gone:
                            keys = {np.array([k["high"], k["low"]], np.int64).tobytes() for k in gone}
                            lines = [line for line in lines if line_digest(line, least_chars) not in keys]
                        kept.append("\n".join(lines) if gone else own)
                        dropped.append(before[-1] - len(lines))
                    columns = rows.columns[:-1]
                    columns[text] = pa.array(kept, pa.string())
                    yield pa.record_batch([*columns, pa.array(before), pa.array(dropped)], names=names)

        schema = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
        names = schema.names
        joined = docs.join(lost, docs["doc_id"] == lost["of"], "left").select(*(docs[c] for c in docs.columns), lost["lost"])
        return joined.mapInArrow(drop, schema)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines of 20 characters or more that three of its documents hold; see ``deduplicate``."""
    index = LineIndex.empty(docs.sparkSession).add(docs)
    return index.deduplicate(docs, index.references)


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of lines, of lines dropped, and a digest of the text that is left."""
    kept = without_repeated_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
