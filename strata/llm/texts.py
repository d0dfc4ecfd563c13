"""Small helpers that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.sources.scratch import fresh_folder

#: Characters that one group of texts holds at most, unless a single text is longer.
GROUP_CHARS = 2_000_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary(file: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, in ``TOKENIZER_DIR`` if no folder is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the session's shared folder and return it as read back.

    Cuts the lineage: a lost executor costs its running tasks, not the steps before.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def on_own_columns(docs: DataFrame, own: Sequence[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` with the columns of ``docs``, whatever names ``change`` uses inside.

    Columns other than ``own`` have neutral names meanwhile, so none is replaced or in the way.
    """
    meanwhile = [c if c in own else f"column{i}" for i, c in enumerate(docs.columns)]
    return change(docs.toDF(*meanwhile)).select(*meanwhile).toDF(*docs.columns)


def groups(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with their texts (null as empty), each of a bounded size."""
    for batch in batches:
        texts = [t or "" for t in batch.column(column).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > GROUP_CHARS:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text)
        if start < len(texts):
            yield batch.slice(start), texts[start:]
