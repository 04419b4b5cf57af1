"""Quality rules whose thresholds adapt to each language and source.

Every text is measured once: how large a share of it are symbols, other marks, capitals,
repeated phrases and repeated lines, and how long its words are. A fixed cutoff on such
a share fits one kind of text only, so each language and source gets fences of its own
from quantile sketches of its texts. Sketches merge: those of small groups fall back
on their whole language's, then on all texts', and sketches kept from earlier runs can be
added. The fences are then joined to the measured texts. Only SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_bounded
from strata.session import stored

BLANKS = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of a text's words

#: Feature: how far beyond its group's quartiles a text may always lie, so that a feature
#: that hardly varies in a group does not reject ordinary texts.
SLACK = {"symbols": 0.05, "marks": 0.1, "capitals": 0.2, "repeats": 0.25, "dup_lines": 0.34, "word_length": 2.0}
#: A text is rejected beyond this many interquartile ranges.
RANGES = 3.0
#: Groups with fewer texts use the fences of the next larger group.
LEAST_TEXTS = 200
SKETCH_SIZE = 400


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _covered(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""

    def starts(found: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            before, after = F.get(found, i - 1)["hash"], F.get(found, i + 1)["hash"]
            return F.when((x["hash"] == before) | (x["hash"] == after), x["start"])

        return F.sort_array(F.array_compact(F.transform(found, repeated)))

    def words(at: Column) -> Column:
        added = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(x - F.get(at, i - 1), F.lit(WINDOW))))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
    return _let(_let(F.sort_array(placed), starts), words)


def repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in an array of words."""

    def of_hashes(hashes: Column) -> Column:
        full = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))
        windows = F.transform(full, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))))
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(0))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes).cast("long")


def _without(text: Column, pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text, pattern, "")).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(id, lang, source, counts...), one row per row of ``docs``."""
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(lang_col).alias("lang"),
        F.col(source_col).alias("source"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    text = F.col("text")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, BLANKS + "+", -1), "")
    counts = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    dup_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    return rows.select(
        "id",
        "lang",
        "source",
        counts.alias("words"),
        dup_lines.alias("lines"),
        _without(text, BLANKS + "+").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _without(text, r"[\p{L}\p{M}\p{N}\s]+").alias("n_marks"),
        _without(text, r"[^\p{Lu}]+").alias("n_capitals"),
    ).select(
        "id", "lang", "source", "words.*", "word_chars", "n_symbols", "n_marks", "n_capitals",
        F.col("lines.n_lines").cast("long").alias("n_lines"), F.col("lines.n_dup_lines").cast("long").alias("n_dup_lines"),
    )


def base_failed() -> Column:
    """Too few words, or too many of them in repeated phrases."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def features() -> dict[str, Column]:
    """The measured features as shares, so that long and short texts compare; null for an empty text."""
    chars, words = F.nullif("word_chars", F.lit(0)), F.nullif("n_words", F.lit(0))
    return {
        "symbols": F.col("n_symbols") / chars,
        "marks": F.col("n_marks") / chars,
        "capitals": F.col("n_capitals") / chars,
        "repeats": F.col("n_repeat_words") / words,
        "dup_lines": F.col("n_dup_lines") / F.nullif("n_lines", F.lit(0)),
        "word_length": F.col("word_chars") / words,
    }


def sketches(measured: DataFrame) -> DataFrame:
    """(lang, source, texts, one sketch per feature) of the texts that pass the base rules.
    Tables of different runs can be united: ``fences`` merges them."""
    made = [F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias(name) for name, value in features().items()]
    return measured.filter(~base_failed()).groupBy("lang", "source").agg(F.count(F.lit(1)).alias("texts"), *made)


def fences(found: DataFrame) -> DataFrame:
    """(level, lang, source, texts, low and high bound per feature) for every language and source
    (level 2), every language (1) and all texts (0)."""
    levels = []
    for level in (2, 1, 0):
        names = [F.col(c) if i < level else F.lit(None).cast("string").alias(c) for i, c in enumerate(["lang", "source"])]
        merged = found.groupBy(*names).agg(F.sum("texts").alias("texts"), *(F.kll_merge_agg_double(name).alias(name) for name in SLACK))
        levels.append(merged.select(F.lit(level).alias("level"), "*"))
    bounds = []
    for name, slack in SLACK.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        reach = RANGES * (high - low) + slack
        bounds.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(name))
    return reduce(DataFrame.unionByName, levels).select("level", "lang", "source", "texts", *bounds)


def judge(docs: DataFrame, earlier: DataFrame | None = None, **columns: str) -> DataFrame:
    """``measure``'s columns with base_failed, failed (the features out of bounds) and kept,
    one row per row of ``docs``.

    ``earlier`` holds sketches of earlier runs, which count like this run's. ``columns``
    names the id, text, language and source columns as ``measure`` takes them. A null text
    is empty and fails the base rules. Texts without a language or source form groups of
    their own. Repeated rows are judged each; other columns are ignored, whatever their
    names. An empty table gives an empty result."""
    measured = stored(measure(docs, **columns))
    own = sketches(measured)
    bounds = stored(fences(own if earlier is None else own.unionByName(earlier)))
    exact = bounds.filter((F.col("level") == 2) & (F.col("texts") >= LEAST_TEXTS))
    of_lang = bounds.filter((F.col("level") == 1) & (F.col("texts") >= LEAST_TEXTS))
    rows = measured.withColumn("features", F.struct(*(value.alias(name) for name, value in features().items())))
    for side, on in ((exact, ["lang", "source"]), (of_lang, ["lang"]), (bounds.filter("level = 0"), [])):
        name = f"bounds_{len(on)}"
        side = broadcast_if_bounded(side.select(*(F.col(c).alias(f"_{c}") for c in on), F.struct(*SLACK).alias(name)))
        match = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on), F.lit(True))
        rows = rows.join(side, match, "left").drop(*(f"_{c}" for c in on))
    bound = F.coalesce("bounds_2", "bounds_1", "bounds_0")
    outside = [F.when(~F.col(f"features.{n}").between(bound[n]["low"], bound[n]["high"]), F.lit(n)) for n in SLACK]
    return rows.select(
        *measured.columns, base_failed().alias("base_failed"), F.array_compact(F.array(*outside)).alias("failed")
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
