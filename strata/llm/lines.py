"""Fuzzy line deduplication over a whole corpus.

Lines count in lower case with single spaces. Equal lines are counted first. Two
different lines are near duplicates when their edit similarity,
1 - distance / longer length, reaches a threshold. Of every connected group of
lines the first occurrence stays: the one in the document with the smallest id,
highest up in it.

Edits leave stretches of a line as they were. So every different line is signed
with those of its character windows whose hashes are smallest, and near duplicates
meet under a window they share; short lines have shorter windows. Long lines that
meet by chance are told apart by a 64-bit SimHash of their windows, with a limit
wide enough for lines at the threshold. A signature shared by very many lines is
split into chunks, and pairs of chunks are compared in different tasks. Only lines
that have a partner fetch their text for the edit check, and a group yields the
links of a spanning forest, not all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.operators.joins import broadcast_if_bounded
from strata.session import stored

LEAST_SIMILARITY = 0.8
#: (characters of a window, least and greatest length of the lines it signs). Lengths
#: overlap, so lines of LEAST_SIMILARITY always have a kind of window in common.
WINDOWS = ((3, 1, 15), (6, 12, 49), (12, 40, 1 << 40))
SIGNATURES = 16
#: Lines signed with the longest windows are compared up to so many differing bits.
MAX_BITS = 28
CHUNK_ROWS = 4096
#: Each byte as eight counters of one byte.
COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def normal_lines(text: str) -> list[list[str]]:
    """The words of each line, in lower case."""
    return [line.split() for line in text.lower().split("\n")]


def _mixed(values: np.ndarray) -> np.ndarray:
    """A well-mixed hash of each 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _rolled(codes: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of every ``size`` codes in a row; long ones join two halves."""
    half = size // 2
    if size % 2 == 0:
        parts = _rolled(codes, half)
        return parts[:-half] * np.uint64(pow(0x9E3779B97F4A7C15, half, 1 << 64)) + parts[half:]
    return codes if size == 1 else _rolled(codes, size - 1)[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :]


def _windows(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` characters, and how many each text has. A
    shorter text is one window."""
    lengths = np.array([max(size, len(t)) for t in texts])
    codes = np.frombuffer("".join(t.ljust(size, "\n") for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    hashes = _rolled(codes, size)
    ends = np.cumsum(lengths)
    inside = np.ones(len(codes), bool)
    for k in range(1, size):
        inside[ends - k] = False
    return _mixed(hashes[inside[: len(hashes)]]), lengths - size + 1


def _smallest(hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The SIGNATURES smallest different hashes of each text."""
    ends = np.cumsum(counts)
    found = []
    for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        own = hashes[start:end]
        if len(own) > 8 * SIGNATURES:
            few = own[own < np.uint64(4 * SIGNATURES * (1 << 64) // len(own))]
            few = np.unique(few)
            own = few if len(few) >= SIGNATURES else own
        found.append(np.unique(own)[:SIGNATURES])
    return found


def _simhashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The SimHash of each text: a bit is 1 when more than half of its windows' hashes have it."""
    starts = np.cumsum(counts) - counts
    # A counter of one byte holds 255 windows.
    parts = np.union1d(starts, np.arange(0, len(hashes), 255))
    sums = np.stack([np.add.reduceat(COUNTERS[column], parts) for column in hashes.view(np.uint8).reshape(-1, 8).T], axis=1)
    ones = np.add.reduceat(sums.view(np.uint8), np.searchsorted(parts, starts), axis=0, dtype=np.int64)
    return np.packbits(ones * 2 > counts[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def signed(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The signatures of each normalised line, and its SimHash if it is long, else 0.
    The lowest two bits of a signature name its kind of window."""
    signatures: list[list[np.ndarray]] = [[] for _ in texts]
    prints = np.zeros(len(texts), np.uint64)
    for kind, (size, least, greatest) in enumerate(WINDOWS):
        which = [i for i, t in enumerate(texts) if least <= len(t) <= greatest]
        if not which:
            continue
        chosen = [texts[i] for i in which]
        for i, own in zip(which, _smallest(*_windows(chosen, size)), strict=True):
            signatures[i].append(own & ~np.uint64(3) | np.uint64(kind))
        if kind == len(WINDOWS) - 1:
            prints[which] = _simhashes(*_windows(chosen, WINDOWS[1][0]))
    return [np.concatenate(s) for s in signatures], prints


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance; each column of the table is one pair of large integers."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    every, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = every, 0, len(a)
    for c in b:
        same = places.get(c, 0)
        vertical = same | down
        across = (((same & up) + up) ^ up) | same
        more, less = (down | ~(across | up)) & every, up & across
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~(vertical | more)) & every, more & vertical & every
    return distance


def similar(a: str, b: str, least: float) -> bool:
    longer = max(len(a), len(b))
    return longer - min(len(a), len(b)) <= (1 - least) * longer and edit_distance(a, b) <= (1 - least) * longer + 1e-9


def _pair_counts(texts: list[str]) -> np.ndarray:
    """How often each text has character pairs of each of 128 kinds."""
    hashes, counts = _windows(texts, 2)
    cells = np.repeat(np.arange(len(texts)) * 128, counts) + (hashes & np.uint64(127)).astype(np.int64)
    return np.minimum(np.bincount(cells, minlength=len(texts) * 128), 1 << 14).astype(np.int16).reshape(-1, 128)


def _lines(docs: DataFrame) -> DataFrame:
    """(id, line, hash, length, fingerprint, signatures) of every line that holds a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, places, lines = [], [], []
                for i, text in zip(batch.column(0).slice(at, 256).to_pylist(), batch.column(1).slice(at, 256).to_pylist(), strict=True):
                    for place, words in enumerate(normal_lines(text or "")):
                        if words:
                            ids.append(i)
                            places.append(place)
                            lines.append(" ".join(words))
                if lines:
                    hashes = np.fromiter(map(xxhash.xxh64_intdigest, lines), np.uint64, len(lines))
                    signatures, prints = signed(lines)
                    ends = np.cumsum([0, *map(len, signatures)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids, pa.int64()),
                            pa.array(places, pa.int32()),
                            pa.array(hashes.view(np.int64)),
                            pa.array([len(t) for t in lines], pa.int32()),
                            pa.array(prints.view(np.int64)),
                            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(signatures).view(np.int64))),
                        ],
                        names=["id", "line", "hash", "length", "fingerprint", "signatures"],
                    )

    return docs.mapInArrow(run, "id long, line int, hash long, length int, fingerprint long, signatures array<long>")


def _in_chunks(rows: DataFrame) -> DataFrame:
    """``rows`` (signature, hash, ...) sorted by group; a signature with more than
    CHUNK_ROWS rows is dealt over chunks, and each pair of chunks is a group.
    ``side`` tells the two chunks of a pair apart."""
    sizes = rows.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CHUNK_ROWS)
    sizes = stored(sizes.select("signature", F.ceil(F.col("n") / CHUNK_ROWS).cast("int").alias("chunks")))
    dealt = rows.join(broadcast_if_bounded(sizes), "signature", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("hash"), "chunks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    dealt = dealt.withColumn("side", F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2))
    group = ["signature", "low", "high"]
    return dealt.drop("chunks", "own", "other").repartition(*group).sortWithinPartitions(*group)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of sorted batches again, with no group cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in ("signature", "low", "high")])
        changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
        if held:
            before = [held[-1].column(k)[-1].as_py() for k in ("signature", "low", "high")]
            if before != keys[:, 0].tolist():
                yield pa.concat_batches(held)
                held = []
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.concat_batches(held)


def _near_pairs(
    rows: pa.RecordBatch, least: float, skip: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of rows of one group whose lengths and SimHashes allow that the
    lines are near duplicates, unless ``skip`` says so."""
    keys = [rows.column(k).to_numpy() for k in ("signature", "low", "high")]
    prints = rows.column("fingerprint").to_numpy().view(np.uint64)
    length = rows.column("length").to_numpy()
    side = rows.column("side").to_numpy()
    long = keys[0] & 3 == len(WINDOWS) - 1
    new = np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)]
    ends = np.r_[np.flatnonzero(new)[1:], len(new)][np.cumsum(new) - 1]
    i, step = np.arange(len(new)), 1
    while len(i := i[i + step < ends[i]]):
        j = i + step
        near = np.minimum(length[i], length[j]) >= least * np.maximum(length[i], length[j]) - 1e-9
        near &= (side[i] == 0) | (side[i] != side[j])
        near &= ~long[i] | (np.bitwise_count(prints[i] ^ prints[j]) <= MAX_BITS)
        a, b = i[near], j[near]
        if skip is not None and len(a):
            new_pairs = ~skip(a, b)
            a, b = a[new_pairs], b[new_pairs]
        if len(a):
            yield a, b
        step += 1


def _with_partner(rows: DataFrame, least: float) -> DataFrame:
    """(signature, hash, length, fingerprint) of lines that may have a near duplicate there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            hit = np.zeros(rows.num_rows, bool)
            for i, j in _near_pairs(rows, least):
                hit[i] = hit[j] = True
            yield rows.select(["signature", "hash", "length", "fingerprint"]).filter(pa.array(hit))

    return _in_chunks(rows).mapInArrow(run, "signature long, hash long, length int, fingerprint long").distinct()


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(hash, id, line, text) of the normalised ``wanted`` lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, text, lines in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                words = normal_lines(text)
                found += [(x["hash"], i, x["line"], " ".join(words[x["line"]])) for x in lines]
            types = (pa.int64(), pa.int64(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=["hash", "id", "line", "text"])

    lines = stored(wanted.groupBy("id").agg(F.collect_list(F.struct("line", "hash")).alias("lines")))
    return docs.join(broadcast_if_bounded(lines), "id").select("id", "text", "lines").mapInArrow(run, "hash long, id long, line int, text string")


def _links(rows: DataFrame, least: float) -> DataFrame:
    """(a, b), both (id, line): links that connect all near duplicates of a group."""
    place = "struct<id:bigint,line:int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            texts = rows.column("text").to_pylist()
            label = np.arange(rows.num_rows)
            pairs, length = _pair_counts(texts), rows.column("length").to_numpy()

            def settled(a: np.ndarray, b: np.ndarray, label=label, pairs=pairs, length=length) -> np.ndarray:
                """Linked already, or too different: an edit changes two character pairs of either line at most."""
                out = label[a] == label[b]
                rest = np.flatnonzero(~out)
                differ = np.abs(pairs[a[rest]] - pairs[b[rest]]).sum(axis=1, dtype=np.int32)
                out[rest] = differ > 4 * (1 - least) * np.maximum(length[a[rest]], length[b[rest]]) + 1e-6
                return out

            ends: tuple[list[int], list[int]] = ([], [])
            for a, b in _near_pairs(rows, least, settled):
                for i, j in zip(a.tolist(), b.tolist(), strict=True):
                    if label[i] != label[j] and similar(texts[i], texts[j], least):
                        label[label == label[j]] = label[i]
                        ends[0].append(i)
                        ends[1].append(j)
            places = pa.StructArray.from_arrays([rows.column("id"), rows.column("line")], ["id", "line"])
            yield pa.RecordBatch.from_arrays([places.take(pa.array(e, pa.int64())) for e in ends], names=["a", "b"])

    return _in_chunks(rows).mapInArrow(run, f"a {place}, b {place}")


def _without(docs: DataFrame) -> DataFrame:
    """(id, n_lines, n_removed, text) from (id, text, removed)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removals = [], [], []
            for text, removed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                lines: list[str | None] = (text or "").split("\n")
                for line in removed or ():
                    lines[line] = None
                counts.append(len(lines))
                removals.append(len(removed or ()))
                texts.append("\n".join(line for line in lines if line is not None))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removals, pa.int64()), pa.array(texts, pa.string())],
                names=["id", "n_lines", "n_removed", "text"],
            )

    return docs.mapInArrow(run, "id long, n_lines long, n_removed long, text string")


def remove_repeated_lines(docs: DataFrame, least_similarity: float = LEAST_SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_lines, n_removed, text), one row per row of ``docs``: its text without
    the lines that occur, or nearly occur, earlier in the corpus.

    Lines end at a line feed. Lines without a word stay. A null text is empty.
    ``least_similarity`` is LEAST_SIMILARITY or more: windows are chosen for that.
    ``id_col`` must be unique; other columns are ignored, whatever their names.
    An empty table gives an empty result."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    lines = stored(_lines(texts))
    place = F.struct("id", "line")
    classes = stored(
        lines.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("length", "fingerprint", "signatures")))
    )
    signed_lines = classes.select("hash", "length", "fingerprint", F.explode("signatures").alias("signature"))
    partnered = stored(_with_partner(signed_lines, least_similarity))
    wanted = classes.join(broadcast_if_bounded(partnered.select("hash").distinct()), "hash", "left_semi")
    found = stored(_texts(texts, wanted.select("hash", "first.id", "first.line")))
    reached = connected_components(stored(_links(partnered.join(found, "hash"), least_similarity)))
    keep = classes.join(broadcast_if_bounded(reached), classes["first"] == reached["node"], "left")
    keep = keep.withColumn("keep", F.coalesce("component", "first")).filter("n > 1 or keep <> first").select("hash", "keep")
    again = lines.join(broadcast_if_bounded(stored(keep)), "hash").filter(place != F.col("keep"))
    removed = stored(again.groupBy("id").agg(F.collect_list("line").alias("removed")))
    return _without(texts.join(broadcast_if_bounded(removed), "id", "left").select("id", "text", "removed"))
