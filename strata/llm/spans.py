"""Positions of regular-expression matches, by SQL functions alone.

A text is cut at every match (``split``) and the matches themselves are listed
(``regexp_extract_all``); both walk the text the same way, so gap i stands just
before match i and running sums of their lengths give each match's position.
The sums run as a window over the few matches of a document, not over its text,
which keeps a document with very many matches linear.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARS = 32


def _matches(text: Column, kind: str, pattern: str) -> Column:
    gaps = F.split(text, pattern, -1)
    zipped = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.transform(
        zipped,
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("place"),
            F.char_length(x["gap"]).cast("long").alias("gap"),
            x["match"].alias("match"),
            F.right(x["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
        ),
    )


def find_spans(texts: DataFrame, patterns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """(id, kind, start, end, match, before) for every leftmost non-overlapping
    match of each kind in ``texts`` (id, text). Positions are code points, ``end``
    is exclusive, ``before`` holds the characters just before the match (none
    from an earlier match). ``patterns`` maps a kind to its pattern and to a cheap
    pattern that any text with a match also matches. A null text has no match;
    patterns must not match the empty string. Rows of one id must hold one text;
    however many they are, each of its matches is listed once."""
    found = []
    for kind, (pattern, hint) in patterns.items():
        text = F.when(F.col("text").rlike(hint), F.col("text")).otherwise("")
        found.append(_matches(text, kind, pattern))
    rows = texts.select("id", F.explode(F.concat(*found)).alias("m")).filter("m.match is not null").select("id", "m.*")
    in_order = Window.partitionBy("id", "kind").orderBy("place")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.char_length("match").cast("long")
    # Repeated rows list a match again at the same place: only the first one counts.
    rows = rows.withColumn("again", F.coalesce(F.lag("place").over(in_order) == F.col("place"), F.lit(False)))
    end = F.sum(F.when(~F.col("again"), F.col("gap") + length)).over(so_far)
    rows = rows.withColumn("end", end).filter("not again")
    return rows.select("id", "kind", (F.col("end") - length).alias("start"), "end", "match", "before")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each element, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
