"""Whitening of embeddings with distributed block matrices.

Vectors become whole numbers, so their sums are exact. The rows, centred by the mean,
are indexed and laid out in blocks of a distributed matrix. Its transpose times itself
is the scatter, a small square matrix whose eigenvectors the driver takes. One more
multiplication projects all rows on the leading eigenvectors, each divided by the
deviation along it, so that the new columns are uncorrelated and of variance 1.

The driver holds matrices of width x width only, however many vectors there are.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topictally.llm.tables import keep

#: Values of a block (2 MB), and blocks that one task of the scatter multiplies.
BLOCK_VALUES, BLOCKS_PER_TASK = 1 << 18, 8
#: Bits that ``monotonically_increasing_id`` leaves for the row within its partition.
_ROW_BITS = 33

SCHEMA = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whole_vectors(vectors: DataFrame, scale: int, shift: int) -> DataFrame:
    """(vec_id, vector array<bigint>): components x as floor(scale * x) + shift.

    Vectors that are null or empty, or hold a null or a non-finite component, are left
    out, and so are those of another width than most; of equally common widths the
    greatest counts.
    """
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale) + shift)
    fit = vectors.where((F.size("embedding") > 0) & ~unfit).select("vec_id", whole.alias("vector"))
    width = fit.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return fit.where(F.size("vector") == F.lit(width["width"] if width else 0))


def _indexed(rows: DataFrame) -> DataFrame:
    """The rows, written, with an ``index`` from 0 without gaps."""
    written = keep(rows.withColumn("number", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("number", _ROW_BITS).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written.groupBy(part).count()  # one row for each task that wrote vectors
    firsts = sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.col("number").bitwiseAND((1 << _ROW_BITS) - 1)
    joined = written.withColumn("part", part).join(F.broadcast(firsts), "part")
    return joined.withColumn("index", F.col("first") + within).drop("part", "first", "number")


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The blocks' transpose times the blocks.

    The Python method has no argument for the number of parts that the long inner
    dimension is cut into, without which a single task would take all blocks.
    """
    parts = max(1, -(-blocks.numRows() // (blocks.rowsPerBlock * BLOCKS_PER_TASK)))
    turned = blocks.transpose()._java_matrix_wrapper
    product = turned.call("multiply", blocks._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def leading_directions(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues, falling, and their unit eigenvectors as columns; directions without variance are left out."""
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > max(values.max(), 0) * len(values) * np.finfo(float).eps]
    return values[order], vectors[:, order]


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``vectors`` has (vec_id, embedding), read as :func:`whole_vectors` says; other columns
    are ignored and repeated rows count as often as they occur. ``component`` counts from 1
    by falling variance, of which ``explained`` is the share. ``deviation`` is the exact
    squared distance of the vector from the mean, times the square of the number of vectors
    ``n``. ``identity_error`` is the largest difference between the covariance of the
    whitened vectors and the identity. Components without variance have no rows, so equal
    vectors, a single one or an empty table give an empty result.
    """
    spark = vectors.sparkSession
    rows = _indexed(whole_vectors(vectors, scale, shift))
    sums = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("x").alias("n"))
    sums = sums.orderBy("at").collect()  # one row per dimension
    if not sums:
        return spark.createDataFrame([], SCHEMA)
    n, width = sums[0]["n"], len(sums)
    totals = F.array(*[F.lit(r["sum"]).cast("bigint") for r in sums])
    off = F.zip_with("vector", totals, lambda x, s: x * n - s)  # n times the distance from the mean, exact
    squares = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda a, x: (a + x.cast("decimal(19,0)") * x).cast("decimal(38,0)"))
    centred = rows.select("index", array_to_vector(F.transform(off, lambda x: x / n)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, width)
    blocks = matrix.toBlockMatrix(max(1, BLOCK_VALUES // width), width).persist(StorageLevel.MEMORY_AND_DISK)
    covariance = _scatter(blocks) / n
    variances, directions = leading_directions(covariance, components)
    k = len(variances)
    if not k:
        blocks._java_matrix_wrapper.call("blocks").unpersist(False)
        return spark.createDataFrame([], SCHEMA)
    whitening = directions / np.sqrt(variances)
    one_block = spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, k, whitening.ravel("F")))], 1)
    product = blocks.multiply(BlockMatrix(one_block, width, k))
    projected = BlockMatrix(product._java_matrix_wrapper._java_model, blocks.rowsPerBlock, k).persist(StorageLevel.MEMORY_AND_DISK)
    # The whitened rows are centred, as the rows that they come from are.
    error = float(np.abs(_scatter(projected) / n - np.eye(k)).max())

    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    found = keep(found.select("index", vector_to_array("vector").alias("values")), "whitened")
    for matrix in (blocks, projected):
        matrix._java_matrix_wrapper.call("blocks").unpersist(False)
    explained = F.array(*[F.lit(float(v)) for v in variances / np.trace(covariance)])
    return rows.select("index", "vec_id", squares.alias("deviation")).join(found, "index").select(
        "*", F.posexplode("values").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
