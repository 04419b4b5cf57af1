"""Duplicate finders against brute force over small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from strata.llm import embedding_join, exact_dedup, lines, passages, simhash
from strata.llm.components import connected_components


class Groups:
    """Union-find whose roots are the smallest members."""

    def __init__(self, members):
        self.parent = {m: m for m in members}

    def find(self, x):
        while self.parent[x] != x:
            x = self.parent[x]
        return x

    def link(self, a, b):
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = [*chain, *((5, i) for i in range(10, 30)), (50, 51), (51, 52), (52, 50), (50, 51), (7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    groups = Groups({x for link in links for x in link if x is not None})
    for a, b in links:
        if a is not None:
            groups.link(a, b)
    assert found == {x: groups.find(x) for x in groups.parent if x not in (7, 3)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def expected_copies(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}


@pytest.mark.parametrize("bits", [64, 1])
def test_exact_duplicates(odd_docs, odd_rows, bits):
    """One-bit fingerprints make nearly every group hold different texts."""
    found = exact_dedup.exact_duplicates(odd_docs, bits=bits, chunk_bytes=64).collect()
    assert {r["id"]: tuple(r)[1:] for r in found} == expected_copies(odd_rows) and len(found) == len(odd_rows)


def test_hashes_of_pieces_combine():
    data = bytes(range(256)) * 3
    whole = exact_dedup.polynomial_hash(data, len(data))
    assert all(exact_dedup.polynomial_hash(data, n) == whole for n in (1, 7, 256, 1000))


def plain_simhash(text: str | None, words: int) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(odd_docs, odd_rows):
    prints = {i: plain_simhash(text, 3) for i, text in odd_rows}
    groups = Groups(prints)
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                groups.link(a, b)
    found = {r["id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(odd_docs).collect()}
    assert found == {i: (prints[i], groups.find(i)) for i in prints}


def test_simhash_links_join_all_close_fingerprints(spark):
    """Fingerprints in dense and loose groups, up to three bits from their neighbours."""
    chosen = np.random.default_rng(5)
    prints = set()
    for centre in chosen.integers(0, 2**63, 12).tolist():
        for _ in range(40):
            prints.add(centre)
            for bit in chosen.integers(0, 64, chosen.integers(1, 4)).tolist():
                centre ^= 1 << bit
    rows = [(i, p - (p >> 63 << 64)) for i, p in enumerate(sorted(prints))]
    found = dict(connected_components(simhash.links(spark.createDataFrame(rows, "node long, fingerprint long"))).collect())
    groups, values = Groups(range(len(rows))), np.array([p for _, p in rows])
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count((values ^ values[i]).view(np.uint64)) <= 2).tolist():
            groups.link(i, j)
    assert {i: found.get(i, i) for i in range(len(rows))} == {i: groups.find(i) for i in range(len(rows))}


def expected_cuts(rows, length):
    seen, found = Counter(), {}
    data = {i: (text or "").encode() for i, text in rows}
    for text in data.values():
        seen.update(text[s : s + length] for s in range(len(text) - length + 1))
    for i, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for s in range(len(text) - length + 1):
            if seen[text[s : s + length]] > 1:
                gone[s : s + length] = True
        spans = int((gone[:-1] & ~np.r_[False, gone[:-2]]).sum()) if text else 0
        found[i] = (len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone, strict=False) if not g))
    return found


@pytest.mark.parametrize("length", [140, 200])
def test_repeated_passages(odd_docs, odd_rows, length, monkeypatch):
    monkeypatch.setattr(passages, "CHUNK", 5000)
    found = {r["id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in passages.remove_repeated(odd_docs, length).collect()}
    assert found == expected_cuts(odd_rows, length)


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance():
    chosen = np.random.default_rng(3)
    for _ in range(500):
        a, b = ("".join(chosen.choice(list("ab漢"), chosen.integers(0, 12))) for _ in range(2))
        assert lines.edit_distance(a, b) == plain_distance(a, b)


def expected_lines(rows):
    places, texts = defaultdict(list), {i: (text or "").split("\n") for i, text in rows}
    for i, text in texts.items():
        for place, line in enumerate(text):
            if words := line.lower().split():
                places[" ".join(words)].append((i, place))
    every = list(places)
    groups = Groups(min(p) for p in places.values())
    for a, text in enumerate(every):
        for other in every[:a]:
            if lines.similar(text, other, lines.LEAST_SIMILARITY):
                groups.link(min(places[text]), min(places[other]))
    gone = {p for found in places.values() for p in found if p != groups.find(min(found))}
    kept = {i: [line for place, line in enumerate(text) if (i, place) not in gone] for i, text in texts.items()}
    return {i: (len(text), len(text) - len(kept[i]), "\n".join(kept[i])) for i, text in texts.items()}


@pytest.mark.parametrize("chunk", [4096, 3])
def test_repeated_lines(spark, odd_docs, odd_rows, chunk, monkeypatch):
    monkeypatch.setattr(lines, "CHUNK_ROWS", chunk)
    long = " ".join(f"word{i}" for i in range(80))
    variants = [(1000 + i, long.replace(f"word{i} ", f"ward{i} ") + "\nshort line") for i in range(30)]
    table = odd_docs.select("doc_id", "text").union(spark.createDataFrame(variants, "doc_id long, text string"))
    found = {r["id"]: tuple(r)[1:] for r in lines.remove_repeated_lines(table).collect()}
    expected = expected_lines([*odd_rows, *variants])
    assert found == expected
    assert sum(expected[i][1] for i, _ in variants) > 35


def test_lines_with_a_changed_word_or_letter_meet(spark):
    """Made-up lines of 3 to 80 words, each followed by a copy with one change."""
    rng = random.Random(8)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8))) for _ in range((3, 10, 20, 80)[i % 4])]
        changed, at = list(words), rng.randrange(len(words))
        changed[at] = "other" if i % 8 > 3 and len(words) > 3 else "x" + changed[at][1:]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    near = {b for (_, x), (b, y) in zip(rows[::2], rows[1::2], strict=True) if lines.similar(x, y, lines.LEAST_SIMILARITY)}
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).filter("n_removed > 0").collect()
    assert len(near) > 390 and {r["id"] for r in found} == near


def expected_links(rows, least):
    units = {}
    for i, vector, label in rows:
        v = np.array([np.nan if x is None else x for x in vector or []], np.float64)
        if label is not None and len(v) and np.isfinite(v).all() and v.any():
            units[i] = (label, v / np.linalg.norm(v))
    groups, links = Groups(i for i, _, _ in rows), Counter()
    for a, (label, x) in units.items():
        for b, (other, y) in units.items():
            if a != b and label == other and len(x) == len(y) and x @ y >= least:
                links[a] += 1
                groups.link(a, b)
    return {i: (links[i], groups.find(i)) for i in groups.parent}


def vector_rows():
    chosen = np.random.default_rng(11)
    rows = [(0, None, 1), (1, [], 1), (2, [0.0] * 6, 1), (3, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (4, [float("nan")] * 6, 1), (5, [float("inf")] + [1.0] * 5, 1)]
    rows += [(6, [1.0] * 6, None), (7, [1.0] * 5, 1), (8, [1.0] * 5, 1), (9, [3e38] * 6, 1), (10, [1e-38] * 6, 1)]
    for k in range(40):
        centre = chosen.normal(size=6)
        for _ in range(12):
            rows.append((len(rows), (centre + chosen.normal(size=6) * 0.2).tolist(), k % 3))
        rows.append((len(rows), rows[-1][1], k % 3))
    return rows


@pytest.mark.parametrize("block", [256, 8])
def test_near_vectors(spark, block, monkeypatch):
    monkeypatch.setattr(embedding_join, "BLOCK_ROWS", block)
    rows = vector_rows()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, unit string, size int")
    stored = [tuple(r)[:3] for r in table.collect()]
    found = {r["id"]: tuple(r)[1:] for r in embedding_join.near_vectors(table, 0.93).collect()}
    assert found == expected_links(stored, 0.93)


def test_far_blocks_are_skipped(spark, monkeypatch):
    """Well separated clusters compare far fewer block pairs than there are."""
    monkeypatch.setattr(embedding_join, "BLOCK_ROWS", 16)
    compared = []
    close = embedding_join._close_intervals
    monkeypatch.setattr(embedding_join, "_close_intervals", lambda blocks, epsilon: compared.append((blocks.count(), close(blocks, epsilon))) or compared[-1][1])
    rows = [(i, (np.eye(8)[i % 8] + 0.01 * np.random.default_rng(i).normal(size=8)).tolist(), 1) for i in range(640)]
    embedding_join.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    blocks, pairs = compared[0]
    assert pairs.count() < 0.3 * blocks * (blocks + 1) / 2


def test_empty_tables(spark, no_docs):
    for find in (exact_dedup.exact_duplicates, simhash.near_duplicates, passages.remove_repeated, lines.remove_repeated_lines):
        assert find(no_docs).count() == 0
    assert embedding_join.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_shared_tables_in_full(spark, odd_dir):
    """The small odd tables, every row of them."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert {r["id"]: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs).collect()} == expected_copies(rows)
    vectors = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    found = {r["id"]: tuple(r)[1:] for r in embedding_join.near_vectors(vectors).collect()}
    assert found == expected_links([(r["vec_id"], r["embedding"], r["label"]) for r in vectors.collect()], 0.93)
