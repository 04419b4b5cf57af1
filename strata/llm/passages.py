"""Passages that occur more than once, byte-exact, over a whole corpus.

A byte is removed when a string of ``length`` bytes that covers it also starts
anywhere else. A suffix array over the corpus would answer this from neighbours'
common prefixes; here such tuples (names of a common and of a whole string, place)
are carried through Spark's external sort and aggregation by recursive induction:

1. Every window of ``length`` bytes chooses one sampled place inside it, the
   smallest hash of the bytes there. Equal windows choose equal places. The
   windows that share a place form a run.
2. A run is named by the string that all its windows hold and by the string that
   they cover together. If no other run shares the first name, none of its windows
   repeats. If another shares both, all of them do, which settles exact copies of
   any number at once.
3. Where runs share the first name only, as at the edge of a repeated passage, one
   run of each different text is cut into shorter runs, counted from the sampled
   place, and goes through step 2 again, down to single windows.

Counts combine before every shuffle, so a passage found in a third of all
documents is a count, never a group that one task must hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stored

LENGTH = 200
#: Windows that may share one sampled place.
REACH = 128
#: Windows of a run at each further step of the recursion.
STEPS = (8, 1)
BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 18


class Hasher:
    """Hashes of substrings from running sums: each byte's value times a power of
    an odd base, modulo 2^64."""

    def __init__(self, length: int):
        self.length, self.gram = length, length - REACH + 1
        n = CHUNK + length
        self.values = np.array([int.from_bytes(hashlib.blake2b(bytes([b]), digest_size=8).digest()) for b in range(256)], np.uint64)
        self.powers, self.inverses = (self._powers(base, n + 1) for base in (BASE, pow(BASE, -1, 1 << 64)))

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[data] * self.powers[: len(data)])])

    def hashes(self, sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        h = (sums[ends] - sums[starts]) * self.inverses[: len(sums)][starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))

    def runs(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """(core, whole, first, more, place) of each run of windows that choose one
        place: the hashes of the string all hold, which starts at that place, and
        of the string they cover, the first window, how many follow it and the
        place, counted from the first window. ``data`` holds at least one window."""
        sums = self.sums(data)
        n = len(data) - self.gram + 1
        grams = self.hashes(sums, slice(0, n), slice(self.gram, self.gram + n))
        # The place in the low bits settles ties: the first of equal grams wins.
        ranked = (grams & ~np.uint64((1 << 19) - 1)) | np.arange(n, dtype=np.uint64)
        blocks = np.full(-(-n // REACH) * REACH, np.uint64(2**64 - 1))
        blocks[:n] = ranked
        blocks = blocks.reshape(-1, REACH)
        so_far = np.minimum.accumulate(blocks, axis=1).ravel()
        to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(data) - self.length + 1
        places = np.minimum(to_come[:windows], so_far[REACH - 1 : REACH - 1 + windows]) & np.uint64((1 << 19) - 1)
        first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
        last = np.r_[first[1:], windows] - 1
        place = places[first].astype(np.int64)
        return grams[place], self.hashes(sums, first, last + self.length), first, last - first, place - first

    def parts(self, data: np.ndarray, first: np.ndarray, more: np.ndarray, place: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
        """Runs cut into runs of ``width`` windows at most, as ``runs`` gives them
        and with the run each is from. Cuts lie at multiples of ``width`` before
        the place, so equal windows fall into equal parts."""
        sums = self.sums(data)
        lowest = (place - more) // width
        sizes = place // width - lowest + 1
        of = np.repeat(np.arange(len(first)), sizes)
        part = lowest[of] + np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = first[of] + place[of]
        start = np.maximum(first[of], at - part * width - width + 1)
        last = np.minimum(first[of] + more[of], at - part * width)
        core = self.hashes(sums, at - part * width, at - part * width - width + 1 + self.length)
        return core, self.hashes(sums, start, last + self.length), start, last - start, at - start, of


def _chunks(text: pa.Scalar, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a text that together hold each of its windows once."""
    if text.is_valid:
        data = np.frombuffer(text.as_buffer(), np.uint8)
        for at in range(0, len(data) - length + 1, CHUNK):
            yield at, data[at : at + CHUNK + length - 1]


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """(core, whole, id, first, more, place) of every run of windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(length)
        for batch in batches:
            found = []
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for at, data in _chunks(text, length):
                    core, whole, first, more, place = hasher.runs(data)
                    found.append((core.view(np.int64), whole.view(np.int64), np.full(len(core), i), first + at, more.astype(np.int32), place.astype(np.int32)))
            if found:
                columns = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["core", "whole", "id", "first", "more", "place"])

    return texts.mapInArrow(run, "core long, whole long, id long, first long, more int, place int")


def _covered_text(edges: DataFrame) -> DataFrame:
    """(id, origin, text, runs) of every run of (id, text, runs), with only the
    bytes that its windows cover; ``origin`` is where they start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = [], []
            for i, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                data = text.as_buffer().to_pybytes()
                first, end = (runs.values.field(k).to_pylist() for k in ("first", "end"))
                ids += [i] * len(first)
                texts += [data[a:b] for a, b in zip(first, end, strict=True)]
            runs = batch.column(2).flatten()
            columns = [pa.array(ids, pa.int64()), pa.array(texts, pa.binary()), *(runs.field(k) for k in ("first", "more", "place", "alone"))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text", "first", "more", "place", "alone"])

    rows = edges.mapInArrow(run, "id long, text binary, first long, more int, place int, alone boolean")
    return rows.select("id", F.col("first").alias("origin"), "text", F.array(F.struct("first", "more", "place", "alone")).alias("runs"))


def _parts(runs: DataFrame, length: int, width: int) -> DataFrame:
    """(core, whole, id, origin, first, more, place, alone) from (id, origin, text, runs)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(length)
        rows_at_once = CHUNK // (length + REACH)
        for batch in batches:
            for rows in (batch.slice(at, rows_at_once) for at in range(0, batch.num_rows, rows_at_once)):
                ids, origins, texts, lists = rows.columns
                data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
                sizes = pc.binary_length(texts).to_numpy()
                row = np.repeat(np.arange(len(sizes)), pc.list_value_length(lists).to_numpy())
                first, more, place, alone = (lists.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("first", "more", "place", "alone"))
                moved = (np.cumsum(sizes) - sizes - origins.to_numpy())[row]
                core, whole, start, rest, offset, of = hasher.parts(data, first + moved, more.astype(np.int64), place.astype(np.int64), width)
                columns = {
                    "core": core.view(np.int64),
                    "whole": whole.view(np.int64),
                    "id": ids.to_numpy()[row][of],
                    "origin": origins.to_numpy()[row][of],
                    "first": start - moved[of],
                    "more": rest.astype(np.int32),
                    "place": offset.astype(np.int32),
                    "alone": alone[of],
                }
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))

    return runs.mapInArrow(run, "core long, whole long, id long, origin long, first long, more int, place int, alone boolean")


def _repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """(id, first, more) of runs whose windows all start elsewhere too; together
    they hold every such window."""
    runs = _runs(texts, length)
    shared = runs.groupBy("core").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("core")
    runs = stored(runs.join(shared, "core").select("*", F.lit(0).cast("long").alias("origin"), F.lit(True).alias("alone")))
    repeated = []
    for width in (*STEPS, None):
        run = F.struct("id", "origin", "first", "more", "place")
        groups = stored(runs.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(run).alias("run"), F.bool_or("alone").alias("alone")))
        copies = groups.filter("n > 1 and alone").select("core", "whole")
        repeated.append(runs.filter("alone").join(copies, ["core", "whole"]).select("id", "first", "more"))
        if width is None:
            break
        groups = groups.select("core", "run", (F.col("alone") & (F.col("n") == 1)).alias("alone"))
        differing = groups.groupBy("core").agg(F.count(F.lit(1)).alias("texts"), F.bool_or("alone").alias("open")).filter("texts > 1 and open")
        end = (F.col("run.first") + F.col("run.more") + length).alias("end")
        edges = groups.join(differing.select("core"), "core").groupBy("run.id", "run.origin")
        edges = edges.agg(F.collect_list(F.struct("run.first", "run.more", "run.place", "alone", end)).alias("runs"))
        if width == STEPS[0]:
            covered = stored(_covered_text(texts.join(edges, "id").select("id", "text", "runs")))
            edges = covered
        else:
            edges = covered.select("id", "origin", "text").join(edges, ["id", "origin"])
        runs = stored(_parts(edges, length, width))
    return reduce(DataFrame.union, repeated)


def _covered(marks: DataFrame, length: int) -> DataFrame:
    """(id, spans) with each document's repeated windows as byte ranges."""
    return marks.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", (F.col("first") + F.col("more") + length).alias("end")))).alias("spans"))


def _cut(texts: DataFrame) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) from (id, text, spans)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, at, removed, runs = [], 0, 0, 0
                if spans.is_valid:
                    first, end = (spans.values.field(k).to_numpy() for k in range(2))
                    reached = np.maximum.accumulate(end)
                    new = np.flatnonzero(np.r_[True, first[1:] > reached[:-1]])
                    for start, stop in zip(first[new].tolist(), reached[np.r_[new[1:], len(first)] - 1].tolist(), strict=True):
                        kept.append(data[at:start])
                        at, removed, runs = stop, removed + stop - start, runs + 1
                rows.append((len(data), removed, runs, b"".join([*kept, data[at:]])))
            columns = zip(*rows, strict=True)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.mapInArrow(run, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept), one row per row of ``docs``.

    Texts count as UTF-8 bytes. ``kept`` holds the bytes that no repeated string
    of ``length`` bytes covers, joined; ``n_spans`` counts the removed stretches.
    Strings may overlap and repeat within one document, but never span two. All
    copies go, the first one too. A null text is empty; a text shorter than
    ``length`` is kept whole. ``length`` is above 128. ``id_col`` must be unique;
    other columns are ignored, whatever their names. An empty table gives an
    empty result."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    covered = _covered(_repeated_runs(texts, length), length)
    return _cut(texts.join(covered, "id", "left").select("id", "text", "spans"))
