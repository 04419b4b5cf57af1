"""Quality measures against plain Python, and thresholds that follow their group."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from strata.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, id string, features int"
WORDS = [a + b + c for a in ("ri", "sto", "gar", "win") for b in ("ver", "ne", "den", "dow") for c in ("s", "ly", "en", "er")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    many = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_measures(spark, odd_rows):
    texts = [*(text for _, text in odd_rows), "a b c d e f g h " * 3, "a " * 9, "x y\nx y\n \n \nx y \n", " ".join("abcdefghabcdefghijabcdefgh"), "#a|b <　>&"]
    rows = spark.createDataFrame([(i, t, None, None, "z", "w", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r["id"]: r for r in quality.measure(rows).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_measures(text), text


def group(lang, source, first: int, rows: int, symbol_share: float):
    """Texts made up for the test in which a given share of the words ends in a symbol."""
    r = random.Random(first)
    words = [[w + "#" * (r.random() < symbol_share) for w in prose(first + i, 60).split()] for i in range(rows)]
    return [(first + i, " ".join(w), lang, source, "z", "w", 1) for i, w in enumerate(words)]


def test_thresholds_follow_each_language_and_source(spark, monkeypatch):
    monkeypatch.setattr(quality, "LEAST_TEXTS", 30)
    marked = " ".join(w + "#" for w in prose(9, 60).split())  # a sixth of its characters are symbols
    rows = group("en", "news", 0, 60, 0.0) + group("en", "tables", 100, 60, 1.0) + group(None, None, 200, 40, 0.0)
    rows += [(900, marked, "en", "news", "z", "w", 1), (901, marked, "en", "tables", "z", "w", 1), (902, marked, None, None, "z", "w", 1)]
    rows += [(903, prose(10, 60), "xx", "rare", "z", "w", 1), (904, None, "en", "news", "z", "w", 1), (903, prose(10, 60), "xx", "rare", "z", "w", 1)]
    found = quality.judge(spark.createDataFrame(rows, SCHEMA))
    kept = {r["id"]: r["kept"] for r in found.collect()}
    assert found.count() == len(rows)
    assert {i for i, ok in kept.items() if not ok} == {900, 902, 904}
    assert quality.judge(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sketches_of_two_runs_merge(spark, monkeypatch):
    monkeypatch.setattr(quality, "LEAST_TEXTS", 30)
    first = spark.createDataFrame(group("en", "news", 0, 25, 0.0), SCHEMA)
    later = spark.createDataFrame(group("en", "news", 50, 25, 0.0), SCHEMA)
    sketches = [quality.sketches(quality.measure(t)) for t in (first, later, first.union(later))]
    apart, together = (quality.fences(s).filter("level = 2").drop("level").collect() for s in (sketches[0].union(sketches[1]), sketches[2]))
    assert apart == together and apart[0]["texts"] == 50
    judged = quality.judge(later, earlier=sketches[0])
    assert judged.filter(F.col("kept")).count() == 25
