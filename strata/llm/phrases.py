"""Phrases whose words belong together, from a weighted de Bruijn graph of the text.

Every place in the text adds one edge: the longest phrase that starts there. An edge
of full length joins two overlapping nodes, the phrase without its last word and the
one without its first; where a piece of text ends sooner, the edge is shorter. The
count of any shorter phrase is then the flow out of its node, which is the weight of
all edges that start with it, the short ones at ends of pieces included. So each
place is shuffled once, not once for every length.

Only phrases of frequent word pairs can be frequent. Pairs are counted first, by
hash, and text is cut where a pair is rare. Hashes that meet only keep more text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.texts import groups, read_table, stored
from strata.operators.joins import broadcast_if_small

#: Capitals to lower case, tabs to spaces, and every character that ends a piece to a full stop.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")
_END = b"."
#: Places in the table of pairs and words that may be frequent: 2^26 bits or 8 MB at any size of the input.
_BITS = 26
#: Bits of a hash that are shuffled.
_KEY_BITS = 40
_IN_BITMAP = 8 * 4096
#: Words whose hashes a worker keeps before it starts anew.
_KEPT_WORDS = 1_000_000
_FIRST_OF_PAIR, _MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_HASHES = _Hashes()


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * _MIXER
    return keys ^ (keys >> np.uint64(32))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts of one language: its words and ends of pieces, which of them are words, and keys of words and pairs."""
    for batch, texts in groups(batches):
        by_language: dict[str, list[str]] = {}
        for language, text in zip(batch.column("lang").to_pylist(), texts, strict=True):
            by_language.setdefault(language, []).append(text)
        for language, own in by_language.items():
            tokens = "\n".join([*own, ""]).encode().translate(_PLAIN).replace(_END, b" . ").split()
            hashes = np.fromiter(map(_HASHES.__getitem__, tokens), np.uint64, len(tokens))
            word = hashes != np.uint64(_HASHES[_END])
            keys = _mixed(hashes + np.uint64(xxhash.xxh64_intdigest(language, seed=1)))
            yield language, tokens, word, keys, _mixed(keys[:-1] * _FIRST_OF_PAIR + hashes[1:])


def _hashed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, word, keys, pairs in _tokens(batches):
        every = np.r_[keys[word], pairs[word[:-1] & word[1:]]] & np.uint64((1 << _KEY_BITS) - 1)
        found, counts = np.unique(every, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["key", "count"])


def _frequent_places(documents: DataFrame, least: int) -> np.ndarray:
    """Packed bits, set where the hash of a word or pair with ``least`` occurrences or more falls."""
    counts = documents.mapInArrow(_hashed_counts, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
    place = F.col("key").bitwiseAND((1 << _BITS) - 1)
    bitmaps = counts.where(F.col("count") >= least).groupBy(F.floor(place / _IN_BITMAP).alias("at")).agg(F.bitmap_construct_agg(place % _IN_BITMAP).alias("bits"))
    packed = np.zeros((1 << _BITS) // 8, np.uint8).reshape(-1, _IN_BITMAP // 8)
    for at, bits in bitmaps.collect():  # 2,048 bitmaps of 4 KB at most
        packed[at] = np.frombuffer(bits, np.uint8)
    return packed.ravel()


def _edges(documents: DataFrame, least: int, longest: int) -> DataFrame:
    """Per language, the longest phrase from each place with its weight; the empty phrase counts all words."""
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent_places(documents, least))

    def may_be_frequent(keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64((1 << _BITS) - 1)
        return (frequent.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, tokens, word, keys, pairs in _tokens(batches):
            joined = np.zeros(len(tokens) + longest, bool)
            joined[: len(pairs)] = word[:-1] & word[1:] & may_be_frequent(pairs)
            size, still = np.ones(len(tokens), int), np.ones(len(tokens), bool)
            for further in range(longest - 1):
                still &= joined[further : further + len(tokens)]
                size += still
            starts = np.flatnonzero(word & ((size > 1) | may_be_frequent(keys)))
            found = Counter(b" ".join(tokens[i : i + n]) for i, n in zip(starts.tolist(), size[starts].tolist(), strict=True))
            found[b""] = int(word.sum())
            phrases = pa.array(found.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found)), phrases, pa.array(found.values(), pa.int64())], ["lang", "phrase", "weight"])

    weights = documents.mapInArrow(edges, "lang string, phrase string, weight long")
    return weights.groupBy("lang", "phrase").agg(F.sum("weight").alias("weight"))


def phrase_counts(documents: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and exact ``count`` of all phrases with ``least`` occurrences or more.

    Phrases have up to ``longest`` words, joined by spaces. The empty phrase, of no
    words, stands for all words of the language and is there however few they are.
    """
    edges = stored(_edges(documents, least, longest), "edges")
    words = F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " "))
    starts = F.when(F.size(words) == 0, F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), F.size(words)))
    flow = edges.select("lang", "weight", words.alias("edge"), F.explode(starts).alias("words"))
    counts = flow.groupBy("lang", F.array_join(F.slice("edge", 1, F.col("words")), " ").alias("phrase"), "words").agg(F.sum("weight").alias("count"))
    return counts.where((F.col("count") >= least) | (F.col("words") == 0))


def _cuts(counts: DataFrame) -> DataFrame:
    """Candidates with their weakest cut: ``l`` and ``r`` occurrences of its parts, ``n`` words in all and the ``score``."""
    known = counts.where("words > 0").select("lang", "phrase", "count")
    languages = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    words = F.split("phrase", " ")
    cuts = counts.where("words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "words", F.col("count").alias("a"), "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest"),
    )
    # The parts of a frequent phrase are frequent, so they are all known.
    cuts = cuts.join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(known.toDF("lang", "rest", "r"), ["lang", "rest"]).join(broadcast_if_small(languages), "lang")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    score = F.call_function("div", (wide["a"] * wide["n"]).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)"), wide["l"] * wide["r"])
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "a", "n").agg(weakest).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "n", "cut.score")


def _compacted(candidates: DataFrame, percent: int) -> DataFrame:
    """Candidates without those on an unary path: nodes that nearly always go on, forwards or backwards, in one way.

    A phrase inside a longer one of its own count also lies inside one that is a single
    word longer, so comparing neighbours is enough.
    """
    words = F.split("phrase", " ")
    inner = F.explode(F.array_distinct(F.array(F.slice(words, F.lit(1), F.col("words") - 1), F.slice(words, F.lit(2), F.col("words") - 1))))
    longer = candidates.where("words > 2").select("lang", inner.alias("inner"), "a").groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    passes = F.coalesce(100 * F.col("longer") >= percent * F.col("a"), F.lit(False))
    return candidates.join(longer, ["lang", "phrase"], "left").where(~passes).drop("longer")


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, percent: int = 100, top: int | None = 2000) -> DataFrame:
    """Phrases of each language whose parts occur together more often than apart.

    ``documents`` has ``text`` and ``lang``; other columns are left out. Words are runs
    without spaces and tabs, in lower case; phrases don't cross ``.,;:!?`` or line ends.
    A phrase with ``a`` of the ``n`` words' places is cut into two parts with ``l`` and
    ``r`` occurrences, where ``1000 * a * n / (l * r)`` is lowest: its ``score``. Phrases
    inside a longer one with ``percent`` of their occurrences or more are left out. The
    ``top`` best of each language are returned, all if it is None.

    Null texts count as empty, a null language as ``und``. Repeated rows count again.
    Ties go to more occurrences, then to the phrase first in byte order. An empty table
    gives no rows.
    """
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    candidates = stored(_cuts(stored(phrase_counts(documents, least, longest), "phrases")), "candidates")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _compacted(candidates, percent).withColumn("rank", F.row_number().over(order).cast("long"))
    return (ranked if top is None else ranked.where(F.col("rank") <= top)).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 best phrases of two to five words in each language of the documents."""
    return collocations(read_table(spark, source_dir, "documents"))
