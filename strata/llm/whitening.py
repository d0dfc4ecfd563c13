"""Vectors centred and turned to uncorrelated components of variance one.

The centred rows form a distributed matrix of blocks. Its transpose times itself
is the scatter matrix, whose size depends on the vectors' length alone: the
driver finds its eigenvectors. The centred matrix times the scaled eigenvectors
gives the whitened rows.
"""

from __future__ import annotations

from itertools import accumulate, combinations_with_replacement

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import read_table, stored
from strata.llm.vectors import finite_vectors, for_each_length

#: Rows of one block, and groups of blocks whose products are added up apart.
BLOCK_ROWS = 1024
BLOCKS_ADDED = 64
#: An eigenvalue under this share of the largest counts as no variance.
NO_VARIANCE = 1e-12

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _numbered(vectors: DataFrame) -> DataFrame:
    """The rows, written with a gapless ``row`` from 0, which a matrix needs."""
    written = stored(vectors.withColumn("written", F.monotonically_increasing_id()), "vectors")
    task, place = F.shiftright("written", 33), F.col("written").bitwiseAND((1 << 33) - 1)
    sizes = sorted(map(tuple, written.groupBy(task.alias("task")).count().collect()))  # one for each task of the write
    starts = [0, *accumulate(n for _, n in sizes)]
    offsets = vectors.sparkSession.createDataFrame([(t, s) for (t, _), s in zip(sizes, starts)], "task long, start long")
    return written.withColumn("task", task).join(F.broadcast(offsets), "task").withColumn("row", F.col("start") + place)


def _block_matrix(rows: DataFrame, n: int, length: int) -> BlockMatrix:
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector("centred").alias("centred")), "centred")
    return IndexedRowMatrix(vectors, n, length).toBlockMatrix(BLOCK_ROWS, length)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transpose times matrix. Blocks are multiplied in many groups, where the plain product would use one task."""
    splits = 1 + matrix.numRowBlocks // BLOCKS_ADDED
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _identity_error(rows: DataFrame, kept: list[int]) -> float:
    """Largest absolute entry of the whitened columns' covariance minus the identity."""
    column = {c: F.col("whitened")[c] for c in kept}
    pairs = list(combinations_with_replacement(kept, 2))
    if not pairs:
        return 0.0
    found = rows.agg(*(F.covar_pop(column[a], column[b]).alias(f"c{a}_{b}") for a, b in pairs)).first()
    return max(abs(v - (a == b)) for v, (a, b) in zip(found, pairs, strict=True))


def _whiten(vectors: DataFrame, length: int, components: int) -> DataFrame:
    rows = _numbered(vectors)
    totals = rows.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(F.count("x").alias("n"), F.sum("x").alias("total"))
    found = totals.orderBy("place").collect()  # one row for each place of a vector
    n, sums = found[0].n, F.array(*(F.lit(r.total).cast("long") for r in found))
    # n times the distance from the mean: a whole number, exact where the mean is not.
    apart = F.zip_with("vector", sums, lambda x, total: x * n - total)
    square = lambda d: d.cast("decimal(19,0)") * d.cast("decimal(19,0)")
    deviation = F.aggregate("apart", F.lit(0).cast("decimal(38,0)"), lambda sum_, d: (sum_ + square(d)).cast("decimal(38,0)"))
    rows = rows.withColumn("apart", apart).select(
        "row", "vec_id", deviation.try_cast("long").alias("deviation"), F.transform("apart", lambda d: d / F.lit(float(n))).alias("centred")
    )
    matrix = _block_matrix(rows, n, length).persist(StorageLevel.MEMORY_AND_DISK)
    values, eigenvectors = np.linalg.eigh(_scatter(matrix) / n)
    largest = np.argsort(-values)[:components]
    has_variance = values[largest] > max(values.max() * NO_VARIANCE, 0)
    scale = np.where(has_variance, 1 / np.sqrt(np.where(has_variance, values[largest], 1)), np.nan)
    projection = DenseMatrix(length, len(largest), (eigenvectors[:, largest] * np.nan_to_num(scale)).ravel("F"))
    blocks = vectors.sparkSession.sparkContext.parallelize([((0, 0), projection)], 1)
    product = matrix.multiply(BlockMatrix(blocks, length, len(largest))).toIndexedRowMatrix()
    whitened = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    whitened = stored(whitened.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened")), "whitened")
    matrix.blocks.unpersist()
    error = _identity_error(whitened, np.flatnonzero(has_variance).tolist())
    trace = values.sum()
    about = F.array(*(
        F.struct(F.lit(i + 1).alias("component"), F.lit(bool(ok)).alias("has_variance"), F.lit(float(v / trace) if ok else 0.0).alias("explained"))
        for i, (v, ok) in enumerate(zip(values[largest], has_variance, strict=True))
    ))
    each = rows.select("row", "vec_id", "deviation").join(whitened, "row").select("vec_id", "deviation", F.explode(F.arrays_zip("whitened", about.alias("about"))).alias("c"))
    return each.select(
        "vec_id", "c.about.component", F.lit(n).cast("long").alias("n"), "deviation",
        F.when(F.col("c.about.has_variance"), F.col("c.whitened")).alias("whitened"), "c.about.explained", F.lit(error).alias("identity_error"),
    )


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's first components after whitening, largest variance first, one row each.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; other columns
    are left out. Besides ``component`` (from 1) and ``whitened`` a row has ``n`` (the
    vectors fitted), ``deviation`` (the squared distance from the mean times n squared,
    exact; null beyond 64 bits), ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the whitened covariance is from the identity).

    Null vectors take no part, rows may repeat, and ids may be null. Vectors of
    different lengths are fitted apart. A component without variance (as when all
    vectors are equal) explains 0 and has null ``whitened``. An empty table gives none.
    """
    chosen = vectors.where("vector is not null").select("vec_id", "vector")
    return for_each_length(chosen, "vector", lambda rows, length: _whiten(rows, length, components), WHITENED)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight whitened components of every embedding, measured in steps of 1/1024.

    Vectors that are null or hold nulls, infinities or NaN take no part.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    vectors = finite_vectors(read_table(spark, source_dir, "embeddings"), "embedding")
    return whitened_components(vectors.select("vec_id", steps.alias("vector")), components=8)
