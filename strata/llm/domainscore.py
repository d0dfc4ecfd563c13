"""Scores of documents by cross-entropy difference between two language models.

A target model counts token pairs in chosen documents, a background model in all
of them. Both use one tokenizer's vocabulary and the same smoothing, so the
difference of their losses says how much more a text resembles the target than
the corpus at large: the lower, the closer. A document's own counts are taken out
of both models before it is scored, or the score would mostly tell whether the
document is in the target.

The table of pairs grows with the corpus, so it is never sent to every task.
Documents are scored in blocks of bounded size, and each block gets the counts of
the pairs that occur in it. A pair that occurs once in all texts is not sent: without
the document's own count nothing is left of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bytepairs import byte_pair_encoding
from strata.llm.bytepairs import encode as encode_text
from strata.llm.texts import groups, read_table, stored, vocabulary
from strata.operators.joins import broadcast_if_small

#: Token ids that a block of documents holds, about.
BLOCK_IDS = 8_000_000
#: Stands before the first token of a text; no vocabulary used here has this id.
START = (1 << 16) - 1
#: How many observations the chance of a token by itself counts for, beside those after its predecessor.
PRIOR = 20.0


def _blocks(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``block``, ``doc_id`` and ``ids`` (packed unsigned 16-bit integers)."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, held = byte_pair_encoding(ranks_file), 0
        first = TaskContext.get().partitionId() << 32
        for rows, texts in groups(batches):
            ids = [np.array(encode_text(encoding, text, special=False), "<u2") for text in texts]
            block = first + held // BLOCK_IDS
            held += sum(map(len, ids))
            columns = [pa.array([block] * len(ids), pa.int64()), rows.column("doc_id"), pa.array([x.tobytes() for x in ids], pa.binary())]
            yield pa.record_batch(columns, names=["block", "doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "block long, doc_id long, ids binary")


def _pairs(ids: np.ndarray) -> np.ndarray:
    """Each token with the one before it, as one number."""
    before = np.r_[START, ids[:-1]].astype(np.int64) if len(ids) else np.zeros(0, np.int64)
    return before << 16 | ids


def _pair_counts(tokens: DataFrame) -> DataFrame:
    """``block``, ``pair`` and ``n``, once or more for each pair of a block."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for block, pairs in held.items():
                found, n = np.unique(np.concatenate(pairs), return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(found), block)), pa.array(found), pa.array(n)], names=["block", "pair", "n"])
            held.clear()

        size = 0
        for batch in batches:
            for block, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.setdefault(block, []).append(_pairs(np.frombuffer(ids, "<u2")))
                size += len(ids) // 2
                if size > BLOCK_IDS:
                    yield from rows()
                    size = 0
        yield from rows()

    return tokens.select("block", "ids").mapInArrow(count, "block long, pair long, n long")


def _sums(model: DataFrame, token: str) -> np.ndarray:
    """Counts of each token in the target and in the background; at most one row a token comes to the driver."""
    sums = np.zeros((2, 1 << 16))
    for row in model.groupBy(F.expr(token).alias("token")).agg(F.sum("target").alias("t"), F.sum("background").alias("b")).collect():
        sums[:, row.token] = row.t, row.b
    return sums


def _times(values: np.ndarray) -> np.ndarray:
    """How often each value occurs among all."""
    _, which, times = np.unique(values, return_inverse=True, return_counts=True)
    return times[which]


def score_documents(docs: DataFrame, target_ids: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``, their difference.

    Losses are means over a text's tokens, in nats. The target is the documents
    whose ``doc_id`` is in ``target_ids``; without any, its model knows nothing and
    all tokens are as likely. Models that score a row have not seen it. Texts without
    tokens have null losses and score. Repeated rows count and are scored as often as
    they occur.
    """
    tokens = stored(_blocks(docs, ranks_file or vocabulary("byte_bpe_50k.tiktoken")), "tokens")
    in_blocks = stored(_pair_counts(tokens), "pairs")
    # Without a broadcast, choosing the target's documents would shuffle all tokens.
    target_ids = broadcast_if_small(stored(target_ids.select("doc_id").distinct(), "target"))
    chosen = _pair_counts(tokens.join(target_ids, "doc_id", "left_semi"))
    either = in_blocks.select("pair", F.col("n").alias("background"), F.lit(0).cast("long").alias("target"))
    either = either.union(chosen.select("pair", F.lit(0).cast("long"), "n"))
    model = stored(either.groupBy("pair").agg(F.sum("target").alias("target"), F.sum("background").alias("background")), "model")
    after, alone = _sums(model, "int(pair >> 16)"), _sums(model, "int(pair & 65535)")
    total = (alone + 1).sum(axis=1, keepdims=True)
    columns = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"

    def score(docs: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        in_target = set(model.loc[model["target"] < 0, "pair"])
        model = model[model["target"] >= 0].sort_values("pair")
        known = np.r_[model["pair"].to_numpy(np.int64), np.iinfo(np.int64).max]
        counts = np.c_[model[["target", "background"]].to_numpy(np.float64).T, [0, 0]]
        rows = []
        for doc_id, ids in zip(docs["doc_id"], docs["ids"], strict=True):
            ids = np.frombuffer(ids, "<u2")
            if not len(ids):
                rows.append((doc_id, 0, None, None, None))
                continue
            pairs, own = _pairs(ids), np.array([[doc_id in in_target], [True]])
            before = pairs >> 16
            chance = (alone[:, ids] + 1 - own * _times(ids)) / (total - own * len(ids))
            at = np.searchsorted(known, pairs)
            seen = np.where(known[at] == pairs, counts[:, at] - own * _times(pairs), 0)
            losses = -np.log((seen + PRIOR * chance) / (after[:, before] - own * _times(before) + PRIOR))
            target, background = losses.mean(axis=1)
            rows.append((doc_id, len(ids), target, background, target - background))
        found = pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])
        return found.astype({"doc_id": "Int64"})

    # A pair may come twice for a block, with the same counts.
    needed = in_blocks.select("block", "pair").join(model.where("background > 1"), "pair").select("block", "pair", "target", "background")
    # A negative count marks the id of a document in the target.
    members = tokens.select("block", "doc_id").join(target_ids, "doc_id", "left_semi")
    needed = needed.union(members.select("block", "doc_id", F.lit(-1).cast("long"), F.lit(0).cast("long")))
    return tokens.groupBy("block").cogroup(needed.groupBy("block")).applyInPandas(score, columns)


def domain_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much closer each document is to the well-written, harmless labelled ones than to the corpus."""
    good = read_table(spark, source_dir, "labels").where("quality = 1 and toxic = 0")
    return score_documents(read_table(spark, source_dir, "documents"), good)
