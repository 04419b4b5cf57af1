"""Byte-level BPE encoding by speculation, and decoding.

Text is split into words as the tokenizer file's byte-level rule does. For every
distinct word of a batch:

1. greedy longest match proposes tokens;
2. one vectorised check tests every adjacent pair of proposed tokens: the pair is
   compatible when merging their joined bytes gives the same two tokens back. A
   word all of whose pairs are compatible is encoded as proposed;
3. only the words that fail are merged exactly, lowest rank first.

Merges run in rank order, and a merge always ranks after those that made its
parts. So a token's outermost parts exist for a known span of ranks, and a pair
is compatible when no merge rule joins a right-hand part of the first with a
left-hand part of the second while both exist.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level rule splits text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same rule for texts of ASCII characters alone, which the standard library splits faster.
ASCII_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^A-Za-z0-9\x20\x09-\x0D]+|[\x20\x09-\x0D]+(?![^\x20\x09-\x0D])|[\x20\x09-\x0D]+"
#: The same rule with the characters of each kind filled in.
LISTED_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
NEVER = 1 << 40
#: Stands between words in the matcher's text. No UTF-8 text holds this byte.
BETWEEN = b"\xff"
#: Words an encoder remembers: fewer where their ids are also sent on and decoded.
CACHED_WORDS = 200_000
COUNTED_WORDS = 500_000
CHARS_AT_ONCE = 2_500_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the tokenizer file: itself when
    printable, else the next free one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _listed_words() -> re.Pattern[str]:
    """The word rule for texts whose characters all have two-byte code points. The standard
    library knows no letter or number classes but is much faster, so they are listed."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    kinds = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
    runs = {name: regex.findall(f"{kind}+", characters) for name, kind in kinds.items()}
    return re.compile(LISTED_WORDS.format(**{name: "".join(f"{run[0]}-{run[-1]}" for run in found) for name, found in runs.items()}))


class Vocabulary:
    """Tokens and merge rules of a byte-level BPE tokenizer file (its JSON text)."""

    def __init__(self, tokenizer: str):
        model = json.loads(tokenizer)
        letters = _byte_letters()
        ids = model["model"]["vocab"]
        self.ids = {bytes(letters[c] for c in token): i for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.bytes = {i: b for b, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}


class Encoder:
    def __init__(self, vocabulary: Vocabulary, cached_words: int = CACHED_WORDS):
        self.vocabulary = vocabulary
        self.cached_words = cached_words
        self.words = regex.compile(WORDS)
        self.ascii_words = re.compile(ASCII_WORDS)
        self.listed_words = _listed_words()
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.cache: dict[str, bytes] = {}
        self.size = max(vocabulary.bytes) + 1
        rules = sorted((a * self.size + b, rank) for (a, b), (rank, _) in vocabulary.merges.items())
        self.rule_keys, self.rule_ranks = (np.array(x, np.int64) for x in zip(*rules, strict=True))
        self.made = np.array([new for _, new in sorted(vocabulary.merges.values())])
        self.of_byte = np.array([vocabulary.ids[bytes([b])] for b in range(256)])
        self._find_parts()
        self._find_usable()

    def _find_parts(self) -> None:
        """For each token, its right-hand and left-hand outermost parts, the token
        itself first, each with the rank at which it is merged away."""
        made = {new: (a, b, rank) for (a, b), (rank, new) in self.vocabulary.merges.items()}
        tables = []
        for side in (1, 0):
            parts = []
            for token in range(self.size):
                row, until = [], NEVER
                while token is not None:
                    row.append((token, until))
                    rule = made.get(token)
                    token, until = (rule[side], rule[2]) if rule else (None, 0)
                parts.append(row)
            depth = max(map(len, parts))
            table = np.full((2, self.size, depth), -1, np.int64)
            for token, row in enumerate(parts):
                table[:, token, : len(row)] = np.array(row).T
            tables.append(table)
        self.right, self.left = tables

    def first_merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the first merge across the border of each pair (a, b), or NEVER."""
        first = np.full(len(a), NEVER)
        for i in range(self.right.shape[2]):
            rows = np.flatnonzero(self.right[0, a, i] >= 0)
            if not len(rows):
                break
            for j in range(self.left.shape[2]):
                rows = rows[self.left[0, b[rows], j] >= 0]
                if not len(rows):
                    break
                keys = self.right[0, a[rows], i] * self.size + self.left[0, b[rows], j]
                at = np.minimum(np.searchsorted(self.rule_keys, keys), len(self.rule_keys) - 1)
                rank = self.rule_ranks[at]
                # Equal ranks are the same rule twice in a row; the one further left goes first.
                met = (self.rule_keys[at] == keys) & (rank < self.right[1, a[rows], i]) & (rank <= self.left[1, b[rows], j])
                hit = rows[met]
                first[hit] = np.minimum(first[hit], rank[met])
        return first

    def _find_usable(self) -> None:
        """Tokens that merging their own bytes gives back; only these are proposed."""
        rules = [(a, b, rank, new) for (a, b), (rank, new) in self.vocabulary.merges.items()]
        a, b, rank, _ = np.array(rules).T
        whole = self.first_merge(a, b) == rank
        usable = {i for i in self.vocabulary.ids.values()} - {new for _, _, _, new in rules}
        for (left, right, _, new), ok in zip(rules, whole, strict=True):
            if ok and left in usable and right in usable:
                usable.add(new)
        self.matcher = ahocorasick.Automaton()
        for token, i in self.vocabulary.ids.items():
            if i in usable and BETWEEN not in token:
                self.matcher.add_word(token.decode("latin-1"), i)
        self.matcher.make_automaton()

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest-match tokens of all words, and the word each belongs to."""
        text = BETWEEN.join(words).decode("latin-1")
        found = np.fromiter(chain.from_iterable(self.matcher.iter_long(text)), np.int64).reshape(-1, 2)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        return found[:, 1], np.searchsorted(ends, found[:, 0], side="right")

    def rules(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the rule that merges each pair (a, b), or NEVER."""
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.rule_keys, keys), len(self.rule_keys) - 1)
        return np.where(self.rule_keys[at] == keys, self.rule_ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of all words at once: in every round each word merges all
        places of its lowest-ranked pair, left to right. Returns as ``propose``."""
        tokens = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks = np.full(len(tokens), NEVER)  # of each token with the next one of its word
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self.rules(tokens[inner], tokens[inner + 1])
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(tokens)]))
            if (over := lowest == NEVER).any():
                done.append((tokens[over], owner[over]))
                tokens, owner, ranks, lowest = (x[~over] for x in (tokens, owner, ranks, lowest))
                if not len(tokens):
                    break
            hits = np.flatnonzero(ranks == lowest)
            # In a run such as "aaaa" the pairs overlap: take every other one.
            run = np.flatnonzero(np.r_[True, np.diff(hits) > 1])
            within = np.arange(len(hits)) - np.repeat(run, np.diff(np.r_[run, len(hits)]))
            hits = hits[within % 2 == 0]
            tokens[hits] = self.made[ranks[hits]]
            keep = np.ones(len(tokens), bool)
            keep[hits + 1] = False
            moved = np.cumsum(keep)[hits] - 1
            tokens, owner = tokens[keep], owner[keep]
            ranks = ranks[keep]
            near = np.zeros(len(tokens), bool)
            near[moved] = near[moved[moved > 0] - 1] = True
            changed = np.flatnonzero(near)
            ranks[changed] = NEVER
            changed = changed[changed + 1 < len(tokens)]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed] = self.rules(tokens[changed], tokens[changed + 1])
        tokens, owner = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def learn(self, words: list[str]) -> None:
        """Encode distinct words into the cache."""
        raw = list(map(str.encode, words))
        tokens, owner = self.propose(raw)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(tokens[inner] * self.size + tokens[inner + 1], return_inverse=True)
        fits = self.first_merge(pairs // self.size, pairs % self.size) == NEVER
        failed = np.zeros(len(words), bool)
        failed[owner[inner[~fits[which]]]] = True
        self._keep(words, tokens[~failed[owner]], owner[~failed[owner]])
        if failed.any():
            again = np.flatnonzero(failed).tolist()
            self._keep([words[i] for i in again], *self.merge([raw[i] for i in again]))

    def _keep(self, words: list[str], tokens: np.ndarray, owner: np.ndarray) -> None:
        if not len(owner):
            return
        data = tokens.astype(np.int32).tobytes()
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        ends = (np.r_[starts[1:], len(owner)] * 4).tolist()
        for word, start, end in zip(owner[starts].tolist(), (starts * 4).tolist(), ends, strict=True):
            self.cache[words[word]] = data[start:end]

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens stand as words of their own."""
        if text.isascii():
            findall = self.ascii_words.findall
        elif len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text):
            findall = self.listed_words.findall
        else:
            findall = self.words.findall
        if self.special is None or not (found := list(self.special.finditer(text))):
            return findall(text)
        words, at = [], 0
        for m in found:
            words += findall(text[at : m.start()])
            words.append(m[0])
            at = m.end()
        return words + findall(text[at:])

    def encoded(self, texts: list[str]) -> Iterator[bytes]:
        """The token ids of each text, four bytes an id."""
        split = [self.split(t) for t in texts]
        words = set().union(*split)
        if len(self.cache) > self.cached_words:
            self.cache = {w: self.cache[w] for w in words & self.cache.keys()}
        for token, i in self.vocabulary.special.items():
            self.cache[token] = np.array([i], np.int32).tobytes()
        if new := list(words - self.cache.keys()):
            self.learn(new)
        get = self.cache.__getitem__
        return (b"".join(map(get, words)) for words in split)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        return [np.frombuffer(ids, np.int32) for ids in self.encoded(texts)]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, cached_words: int) -> Encoder:
    """One encoder a process: its tables take longer to make than many texts to encode."""
    return Encoder(Vocabulary(tokenizer), cached_words)


@lru_cache(maxsize=1)
def _token_bytes(tokenizer: str) -> pa.Array:
    """The bytes of each token, at the place of its id."""
    known = Vocabulary(tokenizer).bytes
    return pa.array([known.get(i) for i in range(max(known) + 1)], pa.large_binary())


def _in_pieces(texts: list[str]) -> Iterator[list[str]]:
    piece, chars = [], 0
    for text in texts:
        piece.append(text)
        chars += len(text)
        if chars > CHARS_AT_ONCE:
            yield piece
            piece, chars = [], 0
    if piece:
        yield piece


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tokens), one row per row of ``docs``: the ids of its whole text, special
    tokens included where their strings occur. ``tokenizer`` is the path of a
    byte-level BPE tokenizer file that this process can read; its content travels
    with the job. A null or empty text gives an empty list. Other columns are
    ignored, whatever their names."""
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content, CACHED_WORDS)
        for batch in batches:
            at = 0
            for texts in _in_pieces([t or "" for t in batch.column(1).to_pylist()]):
                tokens = encoder.encode(texts)
                ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), column], names=["id", "tokens"])
                at += len(texts)
        encoder.cache = {}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, tokens array<int>")


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens), one row per row of ``docs``: how many ids ``encode`` gives."""
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content, COUNTED_WORDS)
        for batch in batches:
            pieces = _in_pieces([t or "" for t in batch.column(1).to_pylist()])
            counts = [len(ids) // 4 for texts in pieces for ids in encoder.encoded(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["id", "n_tokens"])
        encoder.cache = {}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, n_tokens long")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(id, tokens, text) from (id, tokens). Bytes that are no UTF-8 are replaced."""
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _token_bytes(content)
        for batch in batches:
            # The taken pieces lie one after another, so a text is one stretch of their bytes.
            taken = pieces.take(batch.column(1).flatten())
            places = np.frombuffer(taken.buffers()[1], np.int64)
            ends = places[np.cumsum([0, *batch.column(1).value_lengths().to_pylist()])].tolist()
            data = memoryview(taken.buffers()[2] or b"")
            texts = [str(data[start:end], "utf-8", "replace") for start, end in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "tokens", "text"])

    return encoded.select("id", "tokens").mapInArrow(run, "id long, tokens array<int>, text string")
