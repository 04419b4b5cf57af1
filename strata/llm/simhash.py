"""Near duplicates by SimHash, linked through pigeonring chains.

A document's 64-bit fingerprint takes the majority of each bit over the XXH64
values of its word shingles. Two fingerprints are linked when at most two bits
differ. To find them, the bits are seen as a ring of three segments. If two
fingerprints differ in two bits at most, some start on the ring has no
difference in its first segment and at most one in its first two (a chain whose
running sum stays within its share of the budget at every step). A fingerprint
that shares no such chain prefix with another is pruned at once.

Those that remain are linked without listing pairs: two fingerprints are within
two bits exactly when both are within one bit of a common centre. Each emits its
65 centres, and since fingerprints are distinct here, no centre gathers more
than 65 of them, however dense a group of near copies is. The full Hamming check
closes the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.operators.joins import broadcast_if_bounded
from strata.session import checkpointed

SEED = 42
MAX_BITS = 2
#: (first bit, bits) of each ring segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))


def simhash(text: bytes, words: int) -> int:
    """The fingerprint of a UTF-8 text: A-Z lower-cased, words split at ASCII
    white space, shingles of ``words`` words. Fewer words make one shingle; no
    word gives 0."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False)) if n > 1 else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 15):
        block = hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, fingerprint) per document, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(x.as_buffer().to_pybytes() if x.is_valid else b"", words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], names=["id", "fingerprint"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _bits(value: Column, first: int, n: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND((1 << n) - 1)


def _chain_prefixes(value: Column) -> Column:
    """Signatures of the chains that start at each segment: the first segment
    unchanged, and one half of the second unchanged (which holds at least once
    when the second differs in one bit at most)."""
    signatures = []
    for start, (first, n) in enumerate(SEGMENTS):
        then, m = SEGMENTS[(start + 1) % len(SEGMENTS)]
        for half, (at, size) in enumerate(((then, m // 2), (then + m // 2, m - m // 2))):
            signatures.append(
                F.shiftleft(F.lit(start * 2 + half).cast("long"), 40)
                .bitwiseOR(F.shiftleft(_bits(value, first, n), 11))
                .bitwiseOR(_bits(value, at, size))
            )
    return F.array(*signatures)


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (node, fingerprint), whose
    fingerprints are distinct, that are within two bits of each other."""
    chains = prints.select("node", "fingerprint", F.explode(_chain_prefixes(F.col("fingerprint"))).alias("chain"))
    shared = checkpointed(chains.groupBy("chain").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("chain"))
    near = chains.join(broadcast_if_bounded(shared), "chain", "left_semi").select("node", "fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    centres = near.select(
        "node", "fingerprint", F.explode(F.transform(flips, lambda bit: F.col("fingerprint").bitwiseXOR(bit))).alias("centre")
    )
    first = F.min(F.struct("node", "fingerprint")).over(Window.partitionBy("centre"))
    return (
        centres.withColumn("first", first)
        .filter(F.col("node") != F.col("first.node"))
        .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("first.fingerprint"))) <= MAX_BITS)
        .select(F.col("node").alias("a"), F.col("first.node").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """(id, fingerprint, component_id), one row per row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most two
    differing bits. A null text is empty; texts without a word have fingerprint
    0 and link like any other. ``id_col`` must be unique; other columns are
    ignored, whatever their names. An empty table gives an empty result."""
    prints = checkpointed(fingerprints(docs, id_col, text_col, words))
    distinct = checkpointed(
        prints.groupBy("fingerprint").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("n"))
    )
    reached = connected_components(links(distinct.select("node", "fingerprint")))
    classes = checkpointed(
        distinct.join(reached, "node", "left")
        .filter("n > 1 or component is not null")
        .select("fingerprint", F.coalesce("component", "node").alias("component"))
    )
    return prints.join(broadcast_if_bounded(classes), "fingerprint", "left").select(
        "id", "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
