"""Exact duplicates by composable polynomial fingerprints.

A text counts as its UTF-8 bytes without ASCII white space. Those bytes are cut
into chunks, and each chunk is hashed on its own as a polynomial modulo 2^64:

    H(c) = sum of (byte + 1) * BASE^(bytes after it)

Chunk hashes combine by length-shifted arithmetic, ``H(xy) = H(x) * BASE^|y| +
H(y)``, so a huge document costs one chunk of working memory and its chunks may
be hashed in any order. Only documents whose fingerprint and length coincide are
read again: their texts are compared chunk by chunk, as the smallest and largest
chunk at each position of a group, which Spark combines before it shuffles. A
group of any size therefore never meets in one task. Where a fingerprint turns
out to cover different texts, its documents are told apart by their SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_bounded
from strata.session import checkpointed

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 16
_MASK = (1 << 64) - 1


def _powers(n: int) -> np.ndarray:
    """BASE^(n-1) ... BASE^0 modulo 2^64."""
    steps = np.full(n, BASE, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)[::-1].copy()


def chunk_hash(chunk: bytes, powers: np.ndarray) -> int:
    values = np.frombuffer(chunk, np.uint8).astype(np.uint64) + np.uint64(1)
    return int(np.dot(values, powers[len(powers) - len(values) :]))


def combine(left: int, right: int, right_bytes: int) -> int:
    """The hash of two adjoining pieces from their own hashes."""
    return (left * pow(BASE, right_bytes, 1 << 64) + right) & _MASK


def polynomial_hash(data: bytes, chunk_bytes: int = CHUNK_BYTES, powers: np.ndarray | None = None) -> int:
    powers = _powers(chunk_bytes) if powers is None else powers
    total = 0
    for at in range(0, len(data), chunk_bytes):
        chunk = data[at : at + chunk_bytes]
        total = combine(total, chunk_hash(chunk, powers), len(chunk))
    return total


def fingerprints(docs: DataFrame, id_col: str, text_col: str, bits: int = 64) -> DataFrame:
    """(id, n_chars, n_bytes, fingerprint, sha256) per document; ``bits`` below
    64 keeps only that many bits of the fingerprint."""
    keep = (1 << bits) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _powers(CHUNK_BYTES)
        for batch in batches:
            sizes, prints, shas = [], [], []
            for text in batch.column(1):
                data = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(None, WHITE_SPACE)
                sizes.append(len(data))
                prints.append((polynomial_hash(data, powers=powers) & keep) - (1 << 63))
                shas.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(shas)],
                names=["id", "n_chars", "n_bytes", "fingerprint", "sha256"],
            )

    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.char_length(text_col), F.lit(0)).cast("long").alias("n_chars"),
    )
    return rows.mapInArrow(run, "id long, n_chars long, n_bytes long, fingerprint long, sha256 string")


def _chunks(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    """One row per chunk of (fingerprint, n_bytes, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(2)[row]
                data = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(None, WHITE_SPACE)
                pieces = [data[at : at + chunk_bytes] for at in range(0, len(data), chunk_bytes)]
                one = batch.slice(row, 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(one.column(0).to_pylist() * len(pieces), pa.int64()),
                        pa.array(one.column(1).to_pylist() * len(pieces), pa.int64()),
                        pa.array(range(len(pieces)), pa.int64()),
                        pa.array(pieces, pa.binary()),
                    ],
                    names=["fingerprint", "n_bytes", "position", "chunk"],
                )

    return rows.mapInArrow(run, "fingerprint long, n_bytes long, position long, chunk binary")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = 64, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """(id, keep_id, group_size, kept, sha256), one row per row of ``docs``.

    Texts are equal when they differ in ASCII white space only; a null text is
    empty, and all empty texts are equal. Of a group, the row with the most
    characters stays, then the one with the smallest id. ``id_col`` must be
    unique; other columns are ignored, whatever their names. An empty table
    gives an empty result."""
    prints = checkpointed(fingerprints(docs, id_col, text_col, bits))
    key = ["fingerprint", "n_bytes"]
    shared = checkpointed(prints.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    again = broadcast_if_bounded(prints.join(broadcast_if_bounded(shared), key).select("id", *key))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(again, "id")
    mixed = (
        _chunks(texts.select(*key, "text"), chunk_bytes)
        .groupBy(*key, "position")
        .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        .filter("low <> high")
        .select(*key, F.lit(True).alias("mixed"))
        .distinct()
    )
    mixed = checkpointed(shared.join(mixed, key, "left"))
    members = prints.join(broadcast_if_bounded(mixed), key).withColumn(
        "variant", F.when(F.col("mixed"), F.col("sha256")).otherwise("")
    )
    groups = checkpointed(
        members.groupBy(*key, "variant").agg(
            F.count(F.lit(1)).alias("group_size"), F.max(F.struct("n_chars", -F.col("id"))).alias("best")
        )
    )
    best = groups.select(*key, "variant", "group_size", (-F.col("best.col2")).alias("keep_id"))
    grouped = members.join(broadcast_if_bounded(best), [*key, "variant"]).select("id", "keep_id", "group_size", "sha256")
    alone = prints.join(broadcast_if_bounded(shared), key, "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha256"
    )
    return alone.union(grouped).select(
        "id", "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "sha256"
    )
