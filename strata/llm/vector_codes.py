"""Vectors compressed to a few bytes: one codebook entry for each of their parts.

Each part of a vector is coded by the nearest entry of that part's codebook, and
codebooks are refined by a fixed number of rounds. Parts are whole numbers, so sums
and distances are exact and the result never depends on the order of the rows.

Parts are stored once in blocks, sorted along a Hilbert curve so that a block holds
neighbours. A block keeps the box that encloses its parts, and their sum. In every
round the distances from box to entries leave a shortlist: an entry whose nearest point
of the box is further away than another entry's furthest point can win no part of the
block. Only listed entries are compared with the parts, and where one entry is left,
the block's sum goes to it as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.vectors import finite_vectors, lists, matrix, whole_numbers
from strata.session import stored

#: Numbers in a block. Blocks are rows of a table, thousands of which share a batch.
BLOCK_NUMBERS = 2048
BOXES_AT_ONCE = 128
BLOCKS = "part int, ids array<long>, parts array<int>, low array<int>, high array<int>, total array<long>"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point on the Hilbert curve; coordinates are below 2^bits and
    all bits of a point must fit 63."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            inside = (axis >> bit & 1).astype(bool)
            swapped = np.where(inside, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(inside, below, swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros(len(points), np.int64)
    for bit in range(1, bits):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis ^ turned) >> bit & 1
    return keys


def _cuts(size: int, parts: int) -> list[int]:
    """Where the consecutive parts of a vector begin and end."""
    return [size * i // parts for i in range(parts + 1)]


def _curve_place(part: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Curve keys of parts; ``low`` and ``high`` bound the usual range of each coordinate."""
    axes = min(part.shape[1], 21)
    bits = min(63 // max(axes, 1), 8)
    span = np.maximum(high - low, 1)[:axes]
    cells = (part[:, :axes] - low[:axes]) * (1 << bits) // span
    return hilbert_keys(np.clip(cells, 0, (1 << bits) - 1), bits) if axes else np.zeros(len(part), np.int64)


def _blocks(rows: DataFrame, scale: int, books: list[np.ndarray]) -> DataFrame:
    """The parts of all vectors in Hilbert-sorted blocks."""
    cuts = np.cumsum([0, *(book.shape[1] for book in books)])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch.column(1), scale)
            for part, book in enumerate(books):
                own = x[:, cuts[part] : cuts[part + 1]]
                keys = _curve_place(own, book.min(axis=0), book.max(axis=0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), part, np.int32)), pa.array(keys), batch.column(0), lists(own, pa.int32())],
                    names=["part", "place", "id", "numbers"],
                )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).to_numpy()
            for part in np.unique(parts).tolist():
                start, end = np.searchsorted(parts, [part, part + 1]).tolist()
                own = matrix(batch.column(2).slice(start, end - start)).astype(np.int64)
                ids = batch.column(1).slice(start, end - start).to_numpy()
                step = max(1, BLOCK_NUMBERS // max(1, own.shape[1]))
                starts = np.arange(0, len(own), step)
                ends = np.r_[starts, len(own)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(starts), part, np.int32)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                        pa.ListArray.from_arrays(pa.array(ends * own.shape[1], pa.int32()), pa.array(own.ravel(), pa.int32())),
                        lists(np.minimum.reduceat(own, starts), pa.int32()),
                        lists(np.maximum.reduceat(own, starts), pa.int32()),
                        lists(np.add.reduceat(own, starts), pa.int64()),
                    ],
                    names=["part", "ids", "parts", "low", "high", "total"],
                )

    pieces = rows.mapInArrow(split, "part int, place long, id long, numbers array<int>")
    # The id is part of the range, so that many equal vectors spread over tasks.
    ranged = pieces.repartitionByRange("part", "place", "id").sortWithinPartitions("part", "place", "id")
    return stored(ranged.select("part", "id", "numbers").mapInArrow(gather, BLOCKS))


def _exact(*values: np.ndarray) -> list[np.ndarray]:
    """``values`` in a type that holds all squared distances between their rows exactly:
    doubles where 53 bits do, else Python's integers."""
    peak = max(int(abs(v).max(initial=0)) for v in values)
    kind = np.float64 if 4 * values[0].shape[1] * peak * peak < 1 << 53 else object
    return [v.astype(kind) for v in values]


def shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each box, which entries may be the nearest one of some point in it."""
    low, high = low[:, None], high[:, None]
    near = (np.maximum(np.maximum(low - book, book - high), 0) ** 2).sum(axis=2)
    far = (np.maximum(abs(book - low), abs(high - book)) ** 2).sum(axis=2)
    return near <= far.min(axis=1)[:, None]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each part and its squared distance."""
    apart = (parts * parts).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries * entries).sum(axis=1)
    best = apart.argmin(axis=1)
    return best, apart[np.arange(len(parts)), best]


def _opened(batch: pa.RecordBatch, books: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(row, part, shortlist, numbers) of every block of a batch."""
    column = batch.column("parts")
    numbers, ends = column.flatten().to_numpy().astype(np.int64), column.offsets.to_numpy()
    ends = ends - ends[0]
    parts = batch.column("part").to_numpy()
    for part, book in enumerate(books):
        rows = np.flatnonzero(parts == part)
        for at in range(0, len(rows), BOXES_AT_ONCE):
            some = rows[at : at + BOXES_AT_ONCE]
            boxes = (matrix(batch.column(name).take(pa.array(some))).astype(np.int64) for name in ("low", "high"))
            for row, listed in zip(some.tolist(), shortlists(*_exact(*boxes, book)), strict=True):
                yield row, part, np.flatnonzero(listed), numbers[ends[row] : ends[row + 1]].reshape(-1, book.shape[1])


def _refined(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks whose used entries moved to the mean of their parts, rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last number of an entry's row counts its parts.
        sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
        for batch in batches:
            totals = batch.column("total")
            for row, part, listed, own in _opened(batch, books):
                if len(listed) == 1:
                    sums[part][listed[0]] += np.r_[totals[row].values.to_numpy(), len(own)]
                    continue
                best = nearest(*_exact(own, books[part][listed]))[0]
                order = np.argsort(best)
                used, starts = np.unique(best[order], return_index=True)
                counted = np.c_[own, np.ones(len(own), np.int64)]
                sums[part][listed[used]] += np.add.reduceat(counted[order], starts)
        for part, found in enumerate(sums):
            entry, place = np.nonzero(found)
            columns = [np.full(len(entry), part), entry, place]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int32()) for c in columns), pa.array(found[entry, place])], names=["part", "entry", "place", "total"]
            )

    sums = blocks.mapInArrow(run, "part int, entry int, place int, total long")
    found = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
    for part, entry, place, total in sums.groupBy("part", "entry", "place").agg(F.sum("total")).collect():
        found[part][entry, place] = total
    return [np.where(new[:, -1:] > 0, new[:, :-1] // np.maximum(new[:, -1:], 1), book) for new, book in zip(found, books, strict=True)]


def _coded(blocks: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """(id, part, code, error) of every part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            for row, part, listed, own in _opened(batch, books):
                best, apart = nearest(*_exact(own, books[part][listed]))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids[row].values,
                        pa.array(np.full(len(own), part, np.int32)),
                        pa.array(listed[best], pa.int32()),
                        pa.array(apart.astype(np.int64)),
                    ],
                    names=["id", "part", "code", "error"],
                )

    return blocks.mapInArrow(run, "id long, part int, code int, error long")


def compress(
    table: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, list[np.ndarray]]:
    """(id, codes, error) per vector, and the codebooks, one matrix per part.

    Entries become ``floor(scale * entry)``, and vectors are cut into ``parts``
    consecutive parts, equal where their length allows. A codebook starts as that part of
    the ``entries`` vectors with the smallest ids. In every round each part goes to its
    nearest entry (ties: the first), then each used entry moves to the mean of its parts,
    rounded down. ``codes`` are the final entries in order of parts, ``error`` the sum of
    their squared distances.

    Vectors that are null or hold a null, NaN or infinity have no row. Ids must be unique;
    a row repeated in full weighs as often as it occurs and has one result row. Vectors
    of different lengths raise an error. Other columns are ignored, whatever their names. An
    empty table gives an empty result and no codebooks."""
    rows = finite_vectors(table, id_col, vector_col)
    first = rows.orderBy("id", "vector").limit(entries).select("vector").toArrow()["vector"]
    if not len(first):
        return rows.select("id", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), []
    start = whole_numbers(first.combine_chunks(), scale)
    cuts = _cuts(start.shape[1], parts)
    books = [start[:, a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    blocks = _blocks(rows, scale, books)
    for _ in range(rounds):
        books = _refined(blocks, books)
    found = _coded(blocks, books).groupBy("id").agg(F.sort_array(F.collect_set(F.struct("part", "code", "error"))).alias("found"))
    error = F.aggregate("found.error", F.lit(0).cast("long"), lambda total, e: total + e)
    return found.select("id", F.col("found.code").alias("codes"), error.alias("error")), books
