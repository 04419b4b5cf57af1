"""Near duplicates among embeddings by an epsilon grid order join.

Two unit vectors with cosine c lie sqrt(2 - 2c) apart, so a least cosine is a
greatest distance, epsilon. Vectors are sorted by label and then by their grid
cells, of width epsilon, along the leading principal directions. The sorted
sequence is cut into blocks, each with the box that its vectors span in those
directions.

The join recurses over sequence intervals: a pair of intervals is skipped when
their boxes lie more than epsilon apart, else it is replaced by the pairs of
their parts, down to pairs of blocks. Those are compared as matrix products in
double precision. The principal directions come from a bounded sample; they
decide how much is skipped, never what is found.

A block pair gives one link count per vector and the links of a spanning forest
rather than every linked pair, and equal vectors are compared once, so dense
groups stay cheap.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.operators.joins import broadcast_if_bounded
from strata.session import checkpointed

LEAST_COSINE = 0.93
DIRECTIONS = 8
ORDERED_BY = 4
SAMPLED_ROWS = 4096
BLOCK_ROWS = 256
FAN_OUT = 8


def _unit(values: pa.Scalar) -> np.ndarray | None:
    """The vector at length 1; None when null, zero or not finite throughout."""
    if not values.is_valid or not len(values.values) or values.values.null_count:
        return None
    vector = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    vector = vector / largest
    return vector / math.sqrt(float(vector @ vector))


def units(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, digest, unit) per row; digest and unit (bytes of doubles) are
    null for vectors that can link with nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_unit(v) if label.is_valid else None for label, v in zip(batch.column(1), batch.column(2), strict=True)]
            data = [None if v is None else v.tobytes() for v in found]
            digests = [None if d is None else hashlib.blake2b(d, digest_size=16).digest() for d in data]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(data, pa.binary())],
                names=["id", "label", "digest", "unit"],
            )

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    return rows.mapInArrow(run, f"id long, label {rows.schema['label'].dataType.simpleString()}, digest binary, unit binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _principal_directions(classes: DataFrame, size: int) -> np.ndarray:
    """Leading principal directions of vectors with ``size`` components, from a sample."""
    sample = classes.filter(F.col("size") == size).select("unit", F.xxhash64("node").alias("mixed")).orderBy("mixed").limit(SAMPLED_ROWS)
    rows = np.frombuffer(b"".join(bytes(r["unit"]) for r in sample.collect()), np.float64).reshape(-1, size)
    _, axes = np.linalg.eigh(np.cov(rows.T).reshape(size, size) if len(rows) > 1 else np.eye(size))
    return axes[:, ::-1][:, :DIRECTIONS]


def _placed(classes: DataFrame, axes: dict[int, np.ndarray], epsilon: float) -> DataFrame:
    """``classes`` with their place along the principal directions, and grid cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.zeros((batch.num_rows, DIRECTIONS))
            sizes = batch.column("size").to_numpy()
            for size, directions in axes.items():
                rows = np.flatnonzero(sizes == size)
                if len(rows):
                    places[rows, : directions.shape[1]] = _matrix(batch.column("unit").take(pa.array(rows))) @ directions
            cells = np.floor(places[:, :ORDERED_BY] / epsilon).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(places), pa.list_(pa.float64())), pa.array(list(cells), pa.list_(pa.int32()))],
                names=[*batch.schema.names, "place", "cells"],
            )

    return classes.mapInArrow(run, f"{_ddl(classes)}, place array<double>, cells array<int>")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def _blocks(placed: DataFrame) -> DataFrame:
    """The sorted sequence cut into blocks of one label: (part, number, label, size,
    low, high, nodes, copies, units)."""

    label = placed.schema["label"].dataType.simpleString()
    corners = "low array<double>, high array<double>"
    schema = f"part int, number long, label {label}, size int, {corners}, nodes array<long>, copies array<long>, units binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            keys = list(zip(batch.column("label").to_pylist(), batch.column("size").to_pylist(), strict=True))
            start = 0
            for end in range(1, len(keys) + 1):
                if end < len(keys) and keys[end] == keys[start] and end - start < BLOCK_ROWS:
                    continue
                rows = batch.slice(start, end - start)
                places = np.array(rows.column("place").to_pylist())
                block = {
                    "part": rows.column("part").slice(0, 1),
                    "number": pa.array([number]),
                    "label": rows.column("label").slice(0, 1),
                    "size": rows.column("size").slice(0, 1),
                    "low": pa.array([places.min(axis=0).tolist()]),
                    "high": pa.array([places.max(axis=0).tolist()]),
                    "nodes": pa.array([rows.column("node").to_pylist()]),
                    "copies": pa.array([rows.column("copies").to_pylist()]),
                    "units": pa.array([b"".join(rows.column("unit").to_pylist())]),
                }
                yield pa.RecordBatch.from_arrays(list(block.values()), names=list(block))
                number, start = number + 1, end

    order = ["label", "size", *(F.col("cells")[i] for i in range(ORDERED_BY)), "node"]
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn("part", F.spark_partition_id()).mapInArrow(run, schema)


def _apart(epsilon: float) -> Column:
    """Do the boxes of intervals a and b lie more than ``epsilon`` apart?"""
    gaps = F.transform(
        F.arrays_zip(F.col("a.low").alias("al"), F.col("a.high").alias("ah"), F.col("b.low").alias("bl"), F.col("b.high").alias("bh")),
        lambda x: F.greatest(x["al"] - x["bh"], x["bl"] - x["ah"], F.lit(0.0)),
    )
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap) > epsilon * epsilon + 1e-9


def _close_intervals(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (a, b), a <= b, of block places whose vectors may be within ``epsilon``."""
    n = blocks.count()
    corner = [F.array(*(f(F.col(side)[i]) for i in range(DIRECTIONS))).alias(side) for f, side in ((F.min, "low"), (F.max, "high"))]
    levels = [blocks.select("place", F.col("label").alias("first"), F.col("label").alias("last"), "low", "high")]
    while n > FAN_OUT:
        n = math.ceil(n / FAN_OUT)
        parent = F.floor(F.col("place") / FAN_OUT).alias("place")
        levels.append(checkpointed(levels[-1].groupBy(parent).agg(F.min("first").alias("first"), F.max("last").alias("last"), *corner)))
    parts = F.array(*map(F.lit, range(FAN_OUT)))
    pairs = blocks.sparkSession.range(1).select(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j"))
    for level in reversed(levels):
        pairs = (
            pairs.select((F.col("i") * FAN_OUT).alias("i"), (F.col("j") * FAN_OUT).alias("j"), F.explode(parts).alias("p"))
            .select((F.col("i") + F.col("p")).alias("i"), "j", F.explode(parts).alias("p"))
            .select("i", (F.col("j") + F.col("p")).alias("j"))
            .filter("i <= j")
        )
        a, b = level.alias("a"), level.alias("b")
        pairs = pairs.join(a, F.col("i") == F.col("a.place")).join(b, F.col("j") == F.col("b.place"))
        pairs = pairs.filter((F.col("a.first") <= F.col("b.last")) & (F.col("b.first") <= F.col("a.last")) & ~_apart(epsilon))
        pairs = checkpointed(pairs.select("i", "j"))
    return pairs


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of n points, the first point it is connected to over links (i, j)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(pairs: DataFrame, least_cosine: float) -> DataFrame:
    """(node, links, other): how many vectors of the other block each vector links
    to, and one node that it is connected to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                nodes, copies, matrix = [], [], []
                for side in "ab":
                    nodes.append(batch.column(f"{side}_nodes")[r].values.to_numpy())
                    copies.append(batch.column(f"{side}_copies")[r].values.to_numpy())
                    matrix.append(np.frombuffer(batch.column(f"{side}_units")[r].as_py(), np.float64).reshape(len(nodes[-1]), -1))
                same = batch.column("i")[r] == batch.column("j")[r]
                linked = matrix[0] @ matrix[1].T >= least_cosine
                if same:
                    np.fill_diagonal(linked, False)
                i, j = np.nonzero(linked)
                if not len(i):
                    continue
                links = linked @ copies[1]
                if same:
                    every = nodes[0]
                else:
                    every, links, j = np.concatenate(nodes), np.concatenate([links, linked.T @ copies[0]]), j + len(nodes[0])
                other = every[_forest(i, j, len(every))]
                hit = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(every[hit]), pa.array(links[hit]), pa.array(other[hit])], names=["node", "links", "other"])

    return pairs.mapInArrow(run, "node long, links long, other long")


def near_vectors(
    vectors: DataFrame, least_cosine: float = LEAST_COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """(id, n_links, component_id), one row per row of ``vectors``.

    Vectors of the same label and number of components link when their cosine is
    ``least_cosine`` or more; ``n_links`` counts the others each links to and
    ``component_id`` is the smallest id reachable. A null label, and a vector that
    is null, empty, zero or holds a null or non-finite component, links with
    nothing. ``id_col`` must be unique; other columns are ignored, whatever their
    names. An empty table gives an empty result."""
    epsilon = math.sqrt(2 - 2 * least_cosine)
    every = checkpointed(units(vectors, id_col, vector_col, label_col))
    classes = every.filter("unit is not null").groupBy("label", "digest")
    classes = classes.agg(F.min(F.struct("id", "unit")).alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = checkpointed(
        classes.select("label", "digest", "copies", F.col("first.id").alias("node"), F.col("first.unit").alias("unit"))
        .withColumn("size", (F.octet_length("unit") / 8).cast("int"))
    )
    sizes = [r["size"] for r in classes.select("size").distinct().collect()]
    axes = {size: _principal_directions(classes, size) for size in sizes}
    blocks = checkpointed(_blocks(_placed(classes.select("label", "size", "node", "copies", "unit"), axes, epsilon)))
    before, total = {}, 0
    for r in sorted(blocks.groupBy("part").count().collect()):
        before[r["part"]], total = total, total + r["count"]
    offset = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[F.col("part")] if before else F.lit(0)
    blocks = blocks.withColumn("place", (offset + F.col("number")).cast("long"))
    close = _close_intervals(blocks, epsilon)
    a, b = (blocks.select(F.col("place").alias(k), F.col("label").alias(f"{s}_label"), F.col("size").alias(f"{s}_size"), *(F.col(c).alias(f"{s}_{c}") for c in ("nodes", "copies", "units"))) for k, s in (("i", "a"), ("j", "b")))
    pairs = close.join(a, "i").join(b, "j").filter("a_label = b_label and a_size = b_size")
    found = checkpointed(_compare(pairs.drop("a_label", "b_label", "a_size", "b_size"), least_cosine))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = connected_components(found, "node", "other")
    result = (
        classes.select("label", "digest", "node", "copies")
        .join(links, "node", "left")
        .join(reached, "node", "left")
        .select("label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    return every.join(broadcast_if_bounded(checkpointed(result)), ["label", "digest"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
