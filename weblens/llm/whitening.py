"""Whitening of embeddings: turned and scaled so that their leading directions are uncorrelated and equally strong.

Vectors are first put on a grid of whole numbers, so the sums and products
behind the covariance are exact and do not depend on how Spark divides the rows.
Tasks add up products of centred vectors; only the covariance matrix, whose size
depends on the number of dimensions alone, reaches the driver.  There it is made
tridiagonal by Householder reflections.  The leading eigenvalues are found by
bisection, counting by Sturm's rule how many lie below a value, and their
vectors by inverse iteration, in which vectors of close eigenvalues are kept
at right angles.  The components are sent to all tasks, which project the vectors.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.llm.common import stored

#: A component c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Vectors with a component of this size or more have no exact place on the grid.
LARGEST = float(1 << 40)
#: Components with less than this share of the variance are noise of the computation.
LEAST_SHARE = 1e-11
#: Eigenvalues of a matrix with entries up to 1 that lie so near each other need their vectors set at right angles.
CLOSE = 1e-3
#: Stands for a zero that has to be divided by.
TINY = 1e-17


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the reflections that lead to it."""
    a, reflections = matrix.astype(float), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        v = v / size if size else v
        reflections.append(v)
        p = a[k + 1 :, k + 1 :] @ v
        p -= (v @ p) * v
        a[k + 1 :, k + 1 :] -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1 :, k] -= 2 * (v @ a[k + 1 :, k]) * v
    return a.diagonal().copy(), a.diagonal(-1).copy(), reflections


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, largest first, each by bisection."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    above = np.arange(1, k + 1)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below, q = np.zeros(k, dtype=int), np.ones(k)
        for d, e in zip(diagonal, np.insert(off, 0, 0), strict=True):
            q = d - middle - e * e / q
            q = np.where(np.abs(q) < 1e-30, -1e-30, q)
            below += q < 0
        enough = len(diagonal) - below >= above  # so many eigenvalues are at least ``middle``
        low, high = np.where(enough, middle, low), np.where(enough, high, middle)


def _solver(diagonal: np.ndarray, off: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Solves equations with a tridiagonal matrix, by elimination with row exchanges."""
    n, rows, steps = len(diagonal), [], []
    d, e, f = float(diagonal[0]), float(off[0]) if n > 1 else 0.0, 0.0
    for k in range(n - 1):
        below = (float(off[k]), float(diagonal[k + 1]), float(off[k + 1]) if k + 2 < n else 0.0)
        swap = abs(below[0]) > abs(d)
        if swap:
            (d, e, f), below = below, (d, e, f)
        d = d or TINY
        times = below[0] / d
        rows.append((d, e, f))
        steps.append((swap, times))
        d, e, f = below[1] - times * e, below[2] - times * f, 0.0
    rows.append((d or TINY, 0.0, 0.0))

    def solve(right: np.ndarray) -> np.ndarray:
        x = [*right.tolist(), 0.0, 0.0]
        for k, (swap, times) in enumerate(steps):
            if swap:
                x[k], x[k + 1] = x[k + 1], x[k]
            x[k + 1] -= times * x[k]
        for k in range(n - 1, -1, -1):
            d, e, f = rows[k]
            x[k] = (x[k] - e * x[k + 1] - f * x[k + 2]) / d
            if abs(x[k]) > 1e150:
                x = [value * 1e-150 for value in x]
        return np.array(x[:n])

    return solve


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, largest first, and their unit vectors as columns."""
    scale = np.abs(covariance).max(initial=0) or 1.0
    diagonal, off, reflections = tridiagonal(covariance / scale)
    values = largest_eigenvalues(diagonal, off, min(k, len(diagonal)))
    rng, vectors, cluster = np.random.default_rng(0), [], 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLOSE:
            cluster = i
        solve, x = _solver(diagonal - value, off), rng.standard_normal(len(diagonal))
        for _ in range(5):
            x = solve(x / np.linalg.norm(x))
            x /= np.abs(x).max()
            for _ in range(2):
                for other in vectors[cluster:]:
                    x -= (other @ x) * other
        vectors.append(x / np.linalg.norm(x))
    found = np.array(vectors).T
    for j, v in reversed(list(enumerate(reflections, start=1))):
        found[j:] -= 2 * np.outer(v, v @ found[j:])
    return values * scale, found


def _on_grid(column: pa.Array, size: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.floor(SCALE * values).astype(np.int64) + SHIFT


def _sum_of(a: np.ndarray, b: np.ndarray | None = None, axis: int = 1) -> list[int]:
    """Exact sums of whole numbers, or of their products, along an axis."""
    most = float(np.abs(a).max(initial=0)) * (1.0 if b is None else float(np.abs(b).max(initial=0))) * max(a.shape[axis], 1)
    a = a if most < 2**62 else a.astype(object)
    return (a if b is None else a * b).sum(axis=axis).tolist()


def _products(rows: DataFrame, column: str, size: int, centred: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The sum over all rows of each centred vector's products with itself."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            vectors = centred(batch[column])
            total += vectors.T @ vectors
        yield pa.record_batch({"i": pa.array(range(size), pa.int32()), "row": pa.array(total.tolist(), pa.list_(pa.float64()))})

    def add(part: pa.Table) -> pa.Table:
        rows = part["row"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        return pa.table({"i": part["i"][:1], "row": pa.array([rows.sum(axis=0).tolist()], pa.list_(pa.float64()))})

    schema = "i int, row array<double>"
    # Groups have one row per task; the result has one per dimension.
    summed = rows.select(column).mapInArrow(products, schema).groupBy("i").applyInArrow(add, schema).collect()
    total = np.zeros((size, size))
    for row in summed:
        total[row.i] = row.row
    return total


def placed(vector: Column, size: int) -> Column:
    """True for vectors of ``size`` components that all have a place on the grid."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return F.coalesce((F.size(vector) == size) & fits, F.lit(False))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project every row of ``vectors`` (``id``, ``vector``) on the leading components of them all.

    Returns per row ``id``, ``n`` (all rows that take part), ``deviation`` and
    ``whitened``, the row's value on each component; further, the same in
    every row, ``explained``, the components' shares of the variance, and
    ``identity_error``, the largest difference between the covariance of all
    whitened rows and the identity.  With x for the vector on the grid and S for
    the sum of all, ``deviation`` is the exact sum of (n x - S)^2 over the
    dimensions, or null if a long cannot hold it.

    Null vectors and those with null, non-finite or huge components take no
    part, nor do those of a length other than the most frequent.  Zero vectors do, and
    repeated rows count each time.  There are fewer components where the vectors span
    fewer directions, none if all are equal.  An empty table gives an empty result.
    ``vectors`` is read three times, so store it first if it is costly to make.
    """
    spark = vectors.sparkSession
    rows = vectors.select("id", F.col("vector").cast("array<double>").alias("vector"))
    schema = "id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    usual = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    size = usual["size"]
    rows = rows.where(placed(F.col("vector"), size)).select(F.col("id").cast("long").alias("id"), "vector")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, [0] * size
        for batch in batches:
            n += batch.num_rows
            total = [a + b for a, b in zip(total, _sum_of(_on_grid(batch["vector"], size), axis=0), strict=True)]
        yield pa.record_batch({"i": pa.array(range(size), pa.int32()), "n": pa.array([n] * size), "total": pa.array(map(str, total), pa.string())})

    parts = rows.select("vector").mapInArrow(sums, "i int, n long, total string").groupBy("i")
    found = parts.agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("i").collect()
    n, total = (found[0].n if found else 0), [int(row.total) for row in found]
    if not n:
        return spark.createDataFrame([], schema)

    # Vectors are centred at the whole number below the mean, where products are exact; the rest of the mean is below 1.
    floor, rest = np.array([s // n for s in total]), [s % n for s in total]
    rests, part = np.array(rest), np.array([r / n for r in rest])
    covariance = _products(rows, "vector", size, lambda column: (_on_grid(column, size) - floor).astype(float)) / n - np.outer(part, part)
    values, directions = leading_components(covariance, components)
    variance = float(np.trace(covariance))
    kept = values > LEAST_SHARE * variance
    sent = spark.sparkContext.broadcast(directions[:, kept] / np.sqrt(values[kept]))
    squares = sum(r * r for r in rest)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _on_grid(batch["vector"], size) - floor
            pairs = zip(_sum_of(centred, centred), _sum_of(centred, rests), strict=True)
            exact = [n * n * a - 2 * n * b + squares for a, b in pairs]  # whole numbers of any length
            whitened = (centred - part) @ sent.value
            yield pa.record_batch({
                "id": batch["id"],
                "deviation": pa.array([x if x < 2**63 else None for x in exact], pa.int64()),
                "whitened": pa.array(whitened.tolist(), pa.list_(pa.float64())),
            })

    result = stored(rows.mapInArrow(project, "id long, deviation long, whitened array<double>"), "whitened")
    k = int(kept.sum())
    error = None
    if k:
        unit = _products(result, "whitened", k, lambda column: column.flatten().to_numpy().reshape(-1, k)) / n
        error = float(np.abs(unit - np.eye(k)).max())
    shares = F.array(*[F.lit(float(v) / variance) for v in values[kept]]).cast("array<double>")
    return result.select("id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).cast("double").alias("identity_error"))
