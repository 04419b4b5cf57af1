"""Secret scanning with an incremental blob ledger.

Every version of every file is addressed by the SHA-256 of its content. The
ledger, a stored table, records which (blob, rule version) pairs were scanned
and what was found. A scan reads only blobs that the ledger lacks for the current
rules, once each however many paths hold them, appends them to the ledger, and
joins findings back to all paths. Only SQL functions touch the texts.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.spans import find_spans
from strata.operators.joins import broadcast_if_bounded
from strata.session import run_folder

#: Kind: (pattern, a cheap pattern that any text with a match also matches).
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        r"(?i)passw|secret|token|api_?key",
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", "AKIA"),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}", "[0-9a-f]{16}"),
    "private_key": (r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+", "PRIVATE KEY-----"),
    "web_token": (r"\beyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+", "eyJ"),
    "code_host": (r"\bgh[pousr]_[A-Za-z0-9]{36,}+", "gh[pousr]_"),
}
BASE_KINDS = ("assign", "access", "hex")
ASSIGNED = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
LEAST_ASSIGNED = 12


def rule_version() -> str:
    """A digest of the rules, so that every blob is scanned again once they change."""
    return hashlib.sha256(repr((RULES, ASSIGNED, LEAST_ASSIGNED)).encode()).hexdigest()[:16]


def _findings(texts: DataFrame) -> DataFrame:
    """(id, spans), spans in order of start, then of kind as in RULES."""
    value = F.regexp_replace("match", ASSIGNED, "")
    spans = find_spans(texts, RULES).filter((F.col("kind") != "assign") | (F.char_length(value) >= LEAST_ASSIGNED))
    order = F.array_position(F.array(*map(F.lit, RULES)), F.col("kind"))
    found = spans.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", order.alias("rank"), "kind", "end"))).alias("spans"))
    return found.select("id", F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"))


def _scanned(spark, ledger: str) -> DataFrame | None:
    try:
        return spark.read.parquet(ledger).filter(F.col("rules") == rule_version())
    except AnalysisException:  # no scan has written it yet
        return None


def scan_secrets(docs: DataFrame, ledger: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, blob, spans), one row per row of ``docs``; spans is an array of (kind,
    start, end) in code points, end exclusive, empty when nothing was found.

    ``ledger`` is the folder of the ledger table, created by the first scan; with
    none given, one is kept for this call under the shared folder. A null text is
    empty. Rows may share an id; each gets the spans of its own text. Other columns
    are ignored, whatever their names. An empty table gives an empty result. Scans
    that run at the same time may both record a blob; its findings count once."""
    spark = docs.sparkSession
    ledger = ledger or run_folder(spark, "secret-ledger")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    paths = texts.select("id", "blob")
    unseen = paths.groupBy("blob").agg(F.min("id").alias("id"))
    if (scanned := _scanned(spark, ledger)) is not None:
        unseen = unseen.join(scanned.select("blob"), "blob", "left_anti")
    new = run_folder(spark, "new-blobs")
    unseen.write.parquet(new)
    unseen = spark.read.schema("blob string, id long").parquet(new)
    found = _findings(texts.join(broadcast_if_bounded(unseen), ["id", "blob"], "left_semi").select(F.col("blob").alias("id"), "text"))
    unseen.join(found.withColumnRenamed("id", "blob"), "blob", "left").select("blob", F.lit(rule_version()).alias("rules"), "spans").write.mode("append").parquet(ledger)
    hits = _scanned(spark, ledger).filter("spans is not null").groupBy("blob").agg(F.first("spans").alias("spans"))
    return paths.join(broadcast_if_bounded(hits, 20_000), "blob", "left").select(
        "id", "blob", F.coalesce("spans", F.array().cast(hits.schema["spans"].dataType)).alias("spans")
    )


def masked(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of each span; spans that overlap share one."""

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"].cast("int") + 1, (s["start"] - done["at"]).cast("int"))
        longer = F.concat(done["text"], before, F.lit(mark))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] < done["at"], done["text"]).otherwise(longer).alias("text"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    return F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"].cast("int") + 1, F.length(text))))
