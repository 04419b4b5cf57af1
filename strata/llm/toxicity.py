"""Toxicity scores for texts that may be disguised.

A noisy channel turns what an author meant into what they typed: letters become
look-alike digits and signs, are repeated, or are set apart by dots and spaces.
Each word's possible origins form a lattice of characters; the Viterbi path under
a character trigram model, counted over the whole corpus, restores the word.
In a run of single characters a blank may have been put in or may end a word, so
the same search also finds the words of the run.
Words with a single path skip the search.

Words are scored by their spelling and their first letters, as typed and as restored, each
with a smoothed share of toxic documents among the labelled ones that hold it.
A document's score is a logistic model of how many distinct words reach each of
several levels of that share, and how densely. Shares seen while the logistic
model is fitted leave the document itself out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_bounded

#: What a typed sign may stand for.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = ".-_*~'`·,"
#: Costs, as negative logarithms, of a replaced, an inserted and a repeated character.
REPLACED, INSERTED, REPEATED = 1.5, 1.0, 1.0
#: A word with more than one origin: it has a look-alike, a separator or a repeated letter.
DISGUISED = re.compile(rf"[{re.escape(''.join(LOOK_ALIKES) + SEPARATORS)}]|(.)\1", re.DOTALL)
MARKS = re.compile(r"^[\W_]+|[\W_]+$")
#: Marks around a word. Look-alikes stay, as they may be its first or last letters.
EDGES = re.compile(rf"^(?:(?![{re.escape(''.join(LOOK_ALIKES))}])[\W_])+|(?:(?![{re.escape(''.join(LOOK_ALIKES))}])[\W_])+$")
#: Look-alikes that may as well be marks after a word.
CLOSING = "!|+*"
#: Single characters set apart by blanks, or by blanks and other separators.
SPACED = re.compile(r"(?<!\S)\S(?:(?:\s+|[.*_-])\S)+(?!\S)")

SYMBOLS = 28  # word edge, a to z, any other letter
PREFIXES = range(3, 8)
PRIOR_WEIGHT = 4.0
LEVELS = (0.3, 0.45, 0.6, 0.75, 0.9)
MAX_LABELLED = 20_000
LEAST_TOXIC_DOCS = 3
CACHED_WORDS = 300_000


def _symbol_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for i in range(26):
        table[65 + i] = table[97 + i] = 1 + i
    table[128:] = 27
    return table


def character_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Counts of character trigrams over every whole text: a table of fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = _symbol_table(), np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    s = table[np.frombuffer(b" " + text.as_buffer().to_pybytes() + b" ", np.uint8)]
                    counts += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["code", "n"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "code long, n long")
    counts = np.zeros(SYMBOLS**3)
    for row in rows.groupBy("code").agg(F.sum("n").alias("n")).collect():
        counts[row["code"]] = row["n"]
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


class Restorer:
    """Finds the most likely intended spelling of a disguised word."""

    def __init__(self, counts: np.ndarray):
        smoothed = counts + 0.1
        self.cost = (-np.log(smoothed / smoothed.sum(axis=2, keepdims=True))).tolist()
        self.cache: dict[str, str] = {}

    @staticmethod
    def _symbol(letter: str) -> int:
        return 0 if letter == " " else ord(letter) - 96 if "a" <= letter <= "z" else 27

    def restore(self, word: str) -> str:
        """``word`` in lower case without marks at its ends, restored if disguised."""
        core = EDGES.sub("", word)
        if not any(map(str.isalnum, core)):
            return ""
        if " " not in core and not DISGUISED.search(core):
            return core
        found = self.cache.get(core)
        if found is None:
            if len(self.cache) > CACHED_WORDS:
                self.cache.clear()
            found = self.cache[core] = self._search(core)
        return found

    def _search(self, core: str) -> str:
        """The most likely origin of typed characters."""
        closing = len(core.rstrip(CLOSING))
        before = ""
        paths: dict = {(0, 0): (0.0, None)}  # by the last two symbols: cost, and (letter, path before it)
        for i, typed in enumerate(core):
            origins = [(letter, REPLACED) for letter in LOOK_ALIKES.get(typed, "")]
            if typed.isalpha():
                origins.append((typed, 0.0))
            if typed == " ":
                origins = [(" ", 0.0), ("", 0.0)]
            elif typed in SEPARATORS or i >= closing:
                origins.append(("", INSERTED))
            elif typed == before:
                origins.append(("", REPEATED))
            before = before if typed == " " else typed
            best: dict = {}
            for (a, b), (cost, path) in paths.items():
                for letter, extra in origins or [("", 2 * INSERTED)]:
                    if letter:
                        c = self._symbol(letter)
                        state, total, then = (b, c), cost + extra + self.cost[a][b][c], (letter, path)
                    else:
                        state, total, then = (a, b), cost + extra, path
                    if state not in best or total < best[state][0]:
                        best[state] = (total, then)
            paths = best
        path = min(((cost + self.cost[a][b][0], path) for (a, b), (cost, path) in paths.items()), key=lambda end: end[0])[1]
        letters = []
        while path:
            letters.append(path[0])
            path = path[1]
        return "".join(reversed(letters))

    def spellings(self, word: str) -> set[str]:
        """``word`` as typed, without marks at its ends, and as restored; of a run of
        single characters, the words found in it."""
        if " " in word:
            return set(self.restore(word).split())
        return {MARKS.sub("", word), self.restore(word)}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cache": {}}


def _features(words: set[str]) -> set[str]:
    return {f for word in words for f in (*(word[:n] for n in PREFIXES if n < len(word)), word + "$")}


def _words(text: str) -> set[str]:
    """Distinct typed words, and runs of single characters with one blank between them."""
    text = text.lower()
    return set(text.split()).union(run for m in SPACED.finditer(text) if " " in (run := " ".join(m[0].split())))


def _feature_rows(labelled: DataFrame, restorer: Restorer, wanted: frozenset[str] | None) -> DataFrame:
    """(feature, n): in how many of the documents each (wanted) feature occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                found = {f for word in _words(text or "") for f in _features(restorer.spellings(word))}
                counts.update(found if wanted is None else found & wanted)
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["feature", "n"])

    return labelled.select("text").mapInArrow(run, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))


class Model:
    """Shares of toxic documents by feature, and the weights that combine them."""

    def __init__(self, restorer: Restorer, toxic: dict[str, int], clean: dict[str, int], base: float):
        self.restorer, self.base, self.weights = restorer, base, None
        self.shares = []
        # For a new document, a clean one and a toxic one among those counted.
        for less_clean, less_toxic in ((0, 0), (1, 0), (0, 1)):
            shares = {}
            for feature, n in toxic.items():
                t, c = n - less_toxic, max(0, clean.get(feature, 0) - less_clean)
                share = (t + PRIOR_WEIGHT * base) / (t + c + PRIOR_WEIGHT)
                if share >= LEVELS[0]:
                    shares[feature] = share
            self.shares.append(shares)
        self.cache: list[dict[str, float]] = [{}, {}, {}]

    def describe(self, text: str, seen_as: int = 0) -> list[float]:
        """What the logistic model sees of a text; ``seen_as``: 0 new, 1 counted as clean, 2 as toxic."""
        cache, shares = self.cache[seen_as], self.shares[seen_as]
        if len(cache) > CACHED_WORDS:
            cache.clear()
        words, high = _words(text), []
        for word in words:
            share = cache.get(word)
            if share is None:
                share = cache[word] = max((shares.get(f, 0.0) for f in _features(self.restorer.spellings(word))), default=0.0)
            if share:
                high.append(share)
        counts = [sum(s >= level for s in high) for level in LEVELS]
        size = len(words) + 10
        return [1.0, math.log(size) - 5, *(math.log1p(n) for n in counts), *(math.log1p(100 * n / size) for n in counts)]

    def score(self, text: str) -> float:
        z = float(np.dot(self.describe(text), self.weights))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cache": [{}, {}, {}]}


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Newton's method for penalised logistic regression."""
    weights = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1]) * penalty
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return weights


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit the model on ``labels`` (id_col, toxic). At most about ``max_labelled``
    labelled documents are used, chosen by a hash of their id; the character
    model covers all of ``docs``. Labels that are null or repeat are ignored
    beyond the first. Without labels of both kinds, every score is the base rate."""
    restorer = Restorer(character_counts(docs, text_col))
    marked = labels.filter(F.col("toxic").isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_labelled / max(1, marked.count()))
    marked = marked.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = texts.join(broadcast_if_bounded(marked), "id").select("text", "toxic").persist()
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    n_toxic, n = sizes.get(1, 0), sum(sizes.values())
    rows = _feature_rows(known.filter("toxic = 1"), restorer, None).filter(F.col("n") >= LEAST_TOXIC_DOCS)
    toxic = {r["feature"]: r["n"] for r in rows.collect()}
    rows = _feature_rows(known.filter("toxic = 0"), restorer, frozenset(toxic))
    clean = {r["feature"]: r["n"] for r in rows.collect()}
    model = Model(restorer, toxic, clean, (n_toxic + 0.5) / (n + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(1).to_pylist()
            seen = [model.describe(t or "", 1 + (y == 1)) for t, y in zip(batch.column(0).to_pylist(), marks, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.list_(pa.float64())), pa.array([float(y == 1) for y in marks])], names=["x", "y"])

    seen = known.mapInArrow(run, "x array<double>, y double").collect()
    known.unpersist()
    if 0 < n_toxic < n:
        model.weights = _logistic(np.array([r["x"] for r in seen]), np.array([r["y"] for r in seen]))
    else:
        model.weights = np.zeros(2 + 2 * len(LEVELS))
        model.weights[0] = math.log(model.base / (1 - model.base))
    return model


def scorer(model: Model) -> Callable[[Column | str], Column]:
    """A column function that scores texts; a null text counts as empty."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t or "") for t in texts], dtype="float64")

    return scores


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score), one row per row of ``docs``; higher is likelier toxic. A null
    text is empty and gets a score too. Other columns are ignored, whatever
    their names."""
    return docs.select(F.col(id_col).cast("long").alias("id"), scorer(model)(F.col(text_col)).alias("score"))
