"""Validation rules, one verdict per row, and the valid / quarantine split.

Rules are checked in priority order and a rejected row is labelled with the
first rule that is FALSE. Comparisons with NULL are neither true nor false:
a row that breaks no rule but has a rule it cannot decide (a date that did not
parse) is rejected as ``unknown`` rather than silently dropped, so every row
lands on exactly one side of the split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "rejection_reason"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Rule:
    """A named condition a valid row satisfies; ``reason`` labels rows that fail it."""

    reason: str
    passes: Column


def order_line_rules() -> list[Rule]:
    """The silver rules for order lines, in priority order. The reason texts
    are part of the quarantine table's contract."""
    sales, qty = F.col("sales"), F.col("quantity")
    return [
        Rule("sales is null", sales.isNotNull()),
        Rule("quantity is null", qty.isNotNull()),
        Rule("sales < 0", sales >= 0),
        Rule("quantity <= 0", qty > 0),
        Rule("ship_date < order_date", F.col("ship_date") >= F.col("order_date")),
    ]


def rejection_reason(rules: Sequence[Rule]) -> Column:
    """The first rule that is FALSE; ``unknown`` if none is FALSE but one is
    NULL; NULL when the row passes every rule."""
    verdict = None
    for rule in rules:
        failed = F.coalesce(~rule.passes, F.lit(False))
        verdict = F.when(failed, rule.reason) if verdict is None else verdict.when(failed, rule.reason)
    undecided = F.lit(False)
    for rule in rules:
        undecided = undecided | rule.passes.isNull()
    return verdict.when(undecided, UNKNOWN)


def classify(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``rejection_reason``: NULL for valid rows, else the reason."""
    return df.withColumn(REASON, rejection_reason(rules or order_line_rules()))


def is_valid() -> Column:
    return F.col(REASON).isNull()


def split_valid_rejected(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (without the reason column) and rejected rows (with it)."""
    valid = classified.filter(is_valid()).drop(REASON)
    rejected = classified.filter(~is_valid())
    return valid, rejected
