"""Whitening of embeddings with distributed block matrices.

Vectors are put on a fixed grid of whole numbers first, so that their sums are exact and
do not depend on the order of the rows.  The centred vectors then form the rows of an
MLlib ``BlockMatrix``: its transpose times itself gives the scatter matrix, which is as
small as the vectors are long and is decomposed on the driver, and its product with the
whitening matrix gives the result.  Only blocks, never single vectors, are multiplied.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.llm.texts import read
from feedframe.session import stored

COMPONENTS = 8
#: Steps of the grid in one unit, and the number that stands for zero.
GRID = 1024
ZERO = 100_000
#: Numbers in a block (4 MB); blocks grow once there would be more than ``MOST_BLOCKS``,
#: since the driver keeps a list of them while it multiplies.
BLOCK = 1 << 19
MOST_BLOCKS = 1_000_000
#: Components with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-10

_RESULT = "id {}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


def _on_grid(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Usable vectors as whole numbers."""
    vector = F.col("vector")
    usable = F.forall(vector, lambda v: F.coalesce(F.abs(v) <= 1.7e308, F.lit(False)) & ~F.isnan(v))
    plain = df.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return plain.where(usable & (F.size("vector") > 0)).select(
        "id", F.transform("vector", lambda v: F.floor(v * GRID) + ZERO).alias("x")
    )


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``row``, numbered from 0 without gaps."""
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "whitening")
    part = F.shiftright("at", 33).alias("part")
    parts = rows.groupBy(part).count()  # one row for each task that wrote rows
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    row = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.withColumn("part", part).join(starts, "part").select("id", "x", row.alias("row"))


def _scatter(blocks: BlockMatrix, tasks: int) -> np.ndarray:
    """The transpose of ``blocks`` times itself, summed up in ``tasks`` tasks.

    MLlib can share the summed dimension out over tasks, but only its JVM interface has
    the argument for it; without it one task would read all blocks.
    """
    across = blocks.transpose()
    product = across._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, across.rowsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def _components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and their unit vectors (the largest entry of each is positive)."""
    values, vectors = np.linalg.eigh(covariance)
    kept = np.argsort(-values, kind="stable")[:most]
    kept = kept[values[kept] > LEAST_SHARE * np.trace(covariance)]
    vectors = vectors[:, kept]
    largest = np.abs(vectors).argmax(axis=0)
    return values[kept], vectors * np.sign(vectors[largest, np.arange(len(kept))])


def _identity_error(whitened: DataFrame, k: int) -> float:
    """Largest distance between the covariance of the result and the identity."""
    y = [F.col("whitened")[i] for i in range(k)]
    errors = [F.abs(F.covar_pop(y[i], y[j]) - float(i == j)) for i in range(k) for j in range(i, k)]
    return whitened.agg(F.greatest(*errors, F.lit(0.0))).first()[0]


def _deviation(x: Column, n: int, sums: Column) -> Column:
    """Squared distance to the mean times the square of ``n``, exact."""
    total = F.lit(0).cast("decimal(38,0)")
    apart = F.zip_with(x, sums, lambda v, s: (v * n - s).cast("decimal(19,0)"))
    return F.aggregate(apart, total, lambda a, v: (a + v * v).cast("decimal(38,0)"))


def whiten(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", most: int = COMPONENTS
) -> DataFrame:
    """Principal components of the vectors of ``df``, scaled to unit variance.

    Returns one row per usable vector: ``id``; ``n``, the number of usable vectors;
    ``deviation``, the squared distance to the mean on the grid, times ``n`` squared;
    ``whitened``, up to ``most`` components by falling variance; ``explained``, the share
    of the variance of each; and ``identity_error``, the largest difference between the
    covariance of ``whitened`` and the identity.

    Vectors that are null, empty or hold a null or non-finite number are left out, and
    so are those that differ in length from most others (the shorter length wins a tie).
    Components without variance are left out, so equal vectors have none at all.  Repeated
    rows and ids count each time.  An empty table gives an empty one.
    """
    spark = df.sparkSession
    grid = _on_grid(df, id_column, vector_column)
    lengths = grid.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], _RESULT.format(grid.schema["id"].dataType.simpleString()))
    length, n = lengths
    rows = stored(_numbered(grid.where(F.size("x") == length)), "whitening")
    by_place = rows.select(F.posexplode("x").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("total"))
    sums = F.lit([r["total"] for r in by_place.orderBy("place").collect()])

    centred = F.zip_with("x", sums, lambda v, s: (v * n - s).cast("double") / n)
    vectors = rows.select(F.col("row").alias("index"), array_to_vector(centred).alias("vector"))
    per_block = max(BLOCK // length, -(-n // MOST_BLOCKS), 1)
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), n, length)
    blocks = matrix.toBlockMatrix(per_block, length)
    covariance = _scatter(blocks, min(-(-n // per_block), 1024)) / n
    values, directions = _components(covariance, most)
    k = len(values)
    deviation = _deviation(F.col("x"), n, sums)
    if not k:
        none = F.array().cast("array<double>")
        return rows.select(
            "id", F.lit(n).cast("long").alias("n"), deviation.alias("deviation"), none.alias("whitened"),
            none.alias("explained"), F.lit(0.0).alias("identity_error"),
        )

    whitening = DenseMatrix(length, k, (directions / np.sqrt(values)).ravel(order="F"))
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitening)], 1), length, k)
    projected = blocks.multiply(right).toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    whitened = stored(spark.createDataFrame(projected, "row long, whitened array<double>"), "whitening")
    shares = F.lit((values / np.trace(covariance)).tolist())
    return rows.join(whitened, "row").select(
        "id",
        F.lit(n).cast("long").alias("n"),
        deviation.alias("deviation"),
        "whitened",
        shares.alias("explained"),
        F.lit(_identity_error(whitened, k)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each embedding and component, numbered from 1.

    ``deviation`` is null where it does not fit a long (beyond some millions of vectors).
    """
    found = whiten(read(spark, tables_dir, "embeddings"))
    both = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "both")
    return found.select(
        F.col("id").alias("vec_id"), "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", both
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("both.whitened").alias("whitened"),
        F.col("both.explained").alias("explained"),
        "identity_error",
    )
