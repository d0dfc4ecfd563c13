"""From raw documents to packed training sequences.

Each stage gets what the one before it kept, written and read again, so that a
lost executor never costs more than the stage at work:

1. quality rules: documents that don't read like their language go
2. line dedup: lines that three or more documents hold stay in one of them
3. near duplicates: one document of each group stays
4. personal data: replaced by its kind
5. packing: token ids in sequences of 1,024

All but the last return the columns they get, further ones unchanged whatever their
names. Null texts count as empty; repeated rows count as often as they occur, until
the third stage keeps one row of each group. An empty table gives an empty result.

``run(spark, source_dir)`` applies them to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import divergence, linededup, packing, personal, simhash
from strata.llm.texts import on_own_columns, read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and stand close enough to their language."""
    return divergence.good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the lines that others repeat."""
    return on_own_columns(docs, ("doc_id", "text"), linededup.without_repeated_lines)


def near_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: four-word shingles, four bits."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kinds."""
    return personal.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' token ids as pieces of training sequences."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_dedup),
    ("personal data", personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packed sequences of the documents in a folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
