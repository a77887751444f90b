"""Whitening of embeddings: decorrelated components of unit variance.

Entries are quantised to integers.  The covariance is taken over the distinct
quantised vectors, so copies carry no weight.  Its leading eigenvalues come from
spectrum slicing: the signs of the pivots of a shifted LDL^T factorisation count the
eigenvalues above the shift, bisection on these counts isolates one eigenvalue,
Rayleigh quotient iteration refines it with its vector, and the counts on both sides
certify its number.  The driver only sees sums and matrices of the vectors' length.

Rows whose vector is null, empty or holds null, NaN or infinite entries are dropped,
as are vectors of another length than most.  Entries beyond 2**34 count as that.
Rows with equal ids each get their result.  Components without variance are left out,
so an empty table, or one with a single distinct vector, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS_PER_UNIT, OFFSET = 64, 1_000_000
LARGEST = 2.0 ** 40
COMPONENTS = 16
ADDING_TASKS = 16
ROWS_PER_CALL = 4096
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``n`` distinct vectors with their ``sums``, and one column of
    ``vectors`` and one of ``values`` for each component, strongest first."""
    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, levels: np.ndarray) -> np.ndarray:
        """``levels`` minus the mean, whose whole part is subtracted exactly."""
        return centred(levels, self.n, self.sums)

    def whitened(self, levels: np.ndarray) -> np.ndarray:
        return self.centred(levels) @ (self.vectors / np.sqrt(self.values))


def centred(levels: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (levels - sums // n) - (sums % n) / n


def quantised(vector: str) -> Column:
    """A vector's entries as integers; null if any is missing or not finite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    step = lambda c: F.floor(F.greatest(F.least(c * STEPS_PER_UNIT, F.lit(LARGEST)), F.lit(-LARGEST))) + OFFSET
    return F.when(finite & (F.size(vector) > 0), F.transform(entries, step))


def matrix_of(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def add_up(vectors: DataFrame, length: int, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``compute`` over all vectors: first in each task, then in a few, then here."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_CALL):
                yield compute(matrix_of(batch.column(0).slice(start, ROWS_PER_CALL), length))

    def saved(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield from (np.frombuffer(part, kind) for part in batch.column(0).to_pylist())

    def adding(read: Callable) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for part in read(batches):
                total = part.ravel().astype(kind) if total is None else total + part.ravel()
            if total is not None:
                yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["part"])
        return run

    first = vectors.mapInArrow(adding(parts), "part binary").repartition(ADDING_TASKS)
    return sum(np.frombuffer(r.part, kind) for r in first.mapInArrow(adding(saved), "part binary").collect())


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        length = np.copysign(np.linalg.norm(mirror), mirror[0])
        if length == 0:
            continue
        mirror[0] += length
        mirror /= np.linalg.norm(mirror)
        rest = a[k + 1:, k + 1:]
        moved = rest @ mirror
        moved -= (mirror @ moved) * mirror
        rest -= 2 * (np.outer(mirror, moved) + np.outer(moved, mirror))
        a[k + 1, k] = -length
    return np.diagonal(a).copy(), np.diagonal(a, -1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: the positive pivots of the shifted LDL^T factorisation."""
    above, pivot = 0, 1.0
    for entry, square in zip((diagonal - shift).tolist(), [0.0, *squares.tolist()], strict=True):
        pivot = entry - square / pivot or -EPS * EPS
        above += pivot > 0
    return above


def refine(matrix: np.ndarray, value: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration near ``value``, at right angles to the vectors ``found``."""
    vector, size = start, np.abs(matrix).sum(axis=1).max()
    for step in range(12):
        try:
            solved = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            solved = np.linalg.solve(matrix - (value + EPS * size) * np.eye(len(matrix)), vector)
        for _ in range(2):
            solved = solved - found @ (found.T @ solved)
        vector = solved / np.linalg.norm(solved)
        before, quotient = value, vector @ matrix @ vector
        value = quotient if step else value  # twice from the same shift: the start may point elsewhere
        if step > 1 and abs(value - before) <= 2 * EPS * size:
            break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues that are above zero, falling, and their unit vectors as columns."""
    diagonal, squares = tridiagonal(matrix)
    size = np.abs(matrix).sum(axis=1).max(initial=0.0)
    slack = 4 * len(matrix) * EPS * size
    above = lambda shift: count_above(diagonal, squares, shift)
    values, vectors = [], np.zeros((len(matrix), 0))
    starts = np.random.default_rng(0).standard_normal((len(matrix), len(matrix)))
    for number in range(min(count, above(slack))):
        low, high = slack, size + slack
        most, least = above(low), above(high)
        while True:
            while (most > number + 1 or least < number) and high - low > slack:
                middle = (low + high) / 2
                reached = above(middle)
                low, high, most, least = (middle, high, reached, least) if reached > number else (low, middle, most, reached)
            value, vector = refine(matrix, (low + high) / 2, vectors, starts[number])
            if above(value + slack) <= number < above(value - slack):
                break
            if high - low <= slack:
                raise ArithmeticError(f"eigenvalue {number + 1} could not be told from its neighbours")
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) > number else (low, middle)
            most, least = above(low), above(high)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def fit_whitening(df: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fit the transform on each distinct quantised vector once."""
    distinct = (df.select(quantised(vector_col).alias("levels")).where("levels IS NOT NULL").distinct()
                  .checkpoint())  # read four times below
    lengths = distinct.groupBy(F.size("levels").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    length, n = lengths
    vectors = distinct.where(F.size("levels") == length)
    sums = add_up(vectors, length, lambda x: x.sum(axis=0), "<i8")

    def product(x: np.ndarray) -> np.ndarray:
        c = centred(x, n, sums)
        return c.T @ c

    covariance = add_up(vectors, length, product, "<f8").reshape(length, length) / n
    values, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
    model = Whitening(n, sums, values, directions, float(np.trace(covariance)), 0.0)
    if not len(values):
        return model

    def white_product(x: np.ndarray) -> np.ndarray:
        z = model.whitened(x)
        return z.T @ z

    identity = add_up(vectors, length, white_product, "<f8").reshape(len(values), -1) / n
    return replace(model, identity_error=float(np.abs(identity - np.eye(len(values))).max()))


def whiten(df: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: its ``whitened`` value, and the vector's ``deviation``.

    The deviation is the exact sum over dimensions of ``(n * x - sums) ** 2``; null if a long can't hold it.
    """
    kind = df.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, component int, deviation long, whitened double"
    if not len(model.values):
        return df.sparkSession.createDataFrame([], schema)
    rows = df.select(id_col, quantised(vector_col).alias("levels")).where(F.size("levels") == len(model.sums))
    count = len(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_CALL):
                part = batch.slice(start, ROWS_PER_CALL)
                x = matrix_of(part.column(1), len(model.sums))
                gaps = model.n * x - model.sums  # modulo 2**64, and so right whenever the sum fits
                fits = ((model.centred(x) * model.n) ** 2).sum(axis=1) < 2.0 ** 63
                repeated = np.repeat(np.arange(len(x)), count)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(repeated)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array((gaps * gaps).sum(axis=1)[repeated], mask=~fits[repeated]),
                    pa.array(model.whitened(x).ravel())], names=[id_col, "component", "deviation", "whitened"])

    return rows.mapInArrow(run, schema)
