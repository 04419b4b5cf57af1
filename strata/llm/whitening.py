"""Whitened embeddings from exact variances of dimensions and of their pair sums.

Vectors become whole numbers, and each distinct one counts once. For every
dimension i and every pair sum i + j the jobs add up the squares of centred values,
exactly. Differences of those variances give all covariances,

    2 cov(i, j) = var(i + j) - var(i) - var(j),

so no product of two dimensions is ever summed. The covariance matrix holds one number
per pair of dimensions, whatever the table's size; its eigenvectors are found on
the driver and project every vector inside Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.vectors import finite_vectors, lists, matrix, whole_numbers
from strata.session import stored

Terms = Callable[[np.ndarray], np.ndarray]


def _exact(values: np.ndarray, rows: int) -> np.ndarray:
    """``values`` in a type whose sums of ``rows`` squared pair sums cannot overflow."""
    peak = int(np.abs(values).max(initial=0))
    return values if 4 * peak * peak * max(rows, 1) * max(values.shape[1], 1) < 1 << 62 else values.astype(object)


def _totals(fit: DataFrame, terms: Terms, kind: str) -> list:
    """The sums of ``terms`` over all batches of vectors, added up per task, then by Spark."""
    arrow = pa.float64() if kind == "double" else pa.decimal128(38)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = terms(matrix(batch.column(0)).astype(np.int64)).astype(object)
            total = part if total is None else total + part
        if total is not None:
            places = pa.array(range(len(total)), pa.int32())
            yield pa.RecordBatch.from_arrays([places, pa.array(total.tolist(), arrow)], names=["place", "total"])

    sums = fit.mapInArrow(run, f"place int, total {kind}").groupBy("place").agg(F.sum("total").cast(kind).alias("total"))
    return [row["total"] if kind == "double" else int(row["total"]) for row in sums.orderBy("place").collect()]


def _sizes_and_sums(x: np.ndarray) -> np.ndarray:
    return np.r_[len(x), x.sum(axis=0)]


def _squares(centre: np.ndarray) -> Terms:
    """Sums of centred values, of their squares, and of the squares of their pair sums."""

    def terms(x: np.ndarray) -> np.ndarray:
        y = _exact(x - centre, len(x))
        pairs = [((y[:, i + 1 :] + y[:, i : i + 1]) ** 2).sum(axis=0) for i in range(y.shape[1])]
        return np.concatenate([y.sum(axis=0), (y * y).sum(axis=0), *pairs])

    return terms


def covariances(n: int, sums: list[int], squares: list[int], pair_squares: list[int]) -> np.ndarray:
    """The covariance matrix (divisor ``n``) of whole numbers from exact sums, each entry
    rounded once. ``pair_squares`` lists (i, j) with i < j in order."""
    size = len(sums)
    single = [n * q - s * s for q, s in zip(squares, sums, strict=True)]
    found = np.diag([v / (n * n) for v in single]) if size else np.zeros((0, 0))
    pairs = iter(pair_squares)
    for i in range(size):
        for j in range(i + 1, size):
            both = n * next(pairs) - (sums[i] + sums[j]) ** 2
            found[i, j] = found[j, i] = (both - single[i] - single[j]) / (2 * n * n)
    return found


def _principal(spread: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and their eigenvectors as columns, without those of no variance."""
    if not len(spread):
        return np.zeros(0), np.zeros((0, 0))
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    some = values > len(spread) * np.finfo(float).eps * max(values[0], 0)
    return values[some], vectors[:, some]


def whiten(
    table: DataFrame,
    components: int = 16,
    scale: int = 64,
    offset: int = 1_000_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(id, n, deviation, whitened, explained, identity_error), one row per vector.

    Entries become ``floor(scale * entry) + offset``. ``n`` is the number of distinct
    vectors, over which means and covariances run. ``deviation`` is the exact squared
    distance from their sum after multiplying by ``n``, as decimal(38,0). ``whitened``
    holds the vector's place on each principal component at unit variance, greatest
    variance first; ``explained`` the components' shares of all variance;
    ``identity_error`` how far the covariance of the whitened values is from the identity.

    Vectors that are null or hold a null, NaN or infinity have no row. A repeated row
    has one row each time. Components without variance are left out, so a table of one
    distinct vector gives empty lists. Vectors of different lengths raise an error.
    Other columns are ignored, whatever their names. An empty table gives an empty result."""
    rows = finite_vectors(table, id_col, vector_col)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([lists(whole_numbers(batch.column(0), scale) + offset, pa.int32())], names=["x"])

    fit = stored(rows.select("vector").mapInArrow(numbered, "x array<int>").distinct())
    n, *sums = _totals(fit, _sizes_and_sums, "decimal(38,0)") or [0]
    size = len(sums)
    # Whole numbers next to the means; what they miss is exact too.
    centre = np.array([s // n for s in sums], np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre, strict=True)], np.int64)
    squares = _totals(fit, _squares(centre), "decimal(38,0)") if size else []
    spread = covariances(n, squares[:size], squares[size : 2 * size], squares[2 * size :])
    values, vectors = _principal(spread, components)
    project = vectors / np.sqrt(values)

    def place(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest / n) @ project

    def products(x: np.ndarray) -> np.ndarray:
        return (place(x).T @ place(x)).ravel()

    found = np.array(_totals(fit, products, "double") if len(values) else []).reshape(len(values), len(values))
    error = float(np.abs(found / max(n, 1) - np.eye(len(values))).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch.column(1), scale) + offset
            y = _exact(x - centre, n)
            apart = n * n * (y * y).sum(axis=1).astype(object) - 2 * n * (y * rest).sum(axis=1).astype(object)
            apart = apart + sum(int(r) ** 2 for r in rest)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(apart.tolist(), pa.decimal128(38)), lists(place(x), pa.float64())],
                names=["id", "deviation", "whitened"],
            )

    explained = (values / np.trace(spread)).tolist() if len(values) else []
    return rows.mapInArrow(run, "id long, deviation decimal(38,0), whitened array<double>").select(
        "id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
