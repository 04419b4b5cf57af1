"""The operators of this package applied to a folder of tables.

Each function takes a session and the folder and returns one DataFrame over the
whole table: ``documents`` (doc_id, text, ...), ``embeddings`` (vec_id,
embedding, label) or ``labels`` (doc_id, toxic, ...), stored as
``<name>.parquet``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, embedding_join, exact_dedup, lines, packing, passages, pii, quality, secrets, simhash, toxicity, vector_codes, whitening
from strata.llm.spans import joined
from strata.operators.joins import broadcast_if_bounded
from strata.session import stored

#: Documents that score this much count as toxic.
TOXIC = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    out = exact_dedup.exact_duplicates(_table(spark, folder, "documents"))
    return out.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    out = simhash.near_duplicates(_table(spark, folder, "documents"), words=3)
    return out.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _span_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """(id, spans) as counts of ``kinds``, a digest of their positions, and all positions."""
    return found.select(
        F.col("id").alias("doc_id"),
        *(F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(joined(_of_kinds(*kinds)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: counts, digest and positions."""
    out = secrets.scan_secrets(_table(spark, folder, "documents"))
    return _span_digests(out, secrets.BASE_KINDS)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts, digest and positions."""
    return _span_digests(pii.find_personal_data(_table(spark, folder, "documents")), pii.BASE_KINDS)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """``byte_bpe_50k.json`` in ``tokenizer_dir``; by default the environment variable
    TOKENIZER_DIR names the folder."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to byte-level BPE tokens and decoded again."""
    tokenizer = tokenizer_file(tokenizer_dir)
    out = bpe.decode(bpe.encode(_table(spark, folder, "documents"), tokenizer), tokenizer)
    return out.select(
        F.col("id").alias("doc_id"),
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The BPE tokens of every document in length buckets and token-budget batches.
    Packing reads the counts twice, so they are stored."""
    counts = bpe.count_tokens(docs, tokenizer_file(tokenizer_dir))
    return packing.pack(stored(counts)).withColumnRenamed("id", "doc_id")


def padded_batches(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in length buckets and token-budget batches."""
    return packed(_table(spark, folder, "documents"), tokenizer_dir)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels").filter(~held_out(F.col("doc_id"))))
    return toxicity.score(docs, model).select(
        F.col("id").alias("doc_id"),
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, within its label."""
    out = embedding_join.near_vectors(_table(spark, folder, "embeddings"))
    return out.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def fuzzy_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that occur, or nearly occur, earlier in the table."""
    out = lines.remove_repeated_lines(_table(spark, folder, "documents"))
    return out.select(F.col("id").alias("doc_id"), "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 200-byte strings that also start elsewhere."""
    out = passages.remove_repeated(_table(spark, folder, "documents"))
    return out.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on up to 16 principal components at unit variance, one row each."""
    out = whitening.whiten(_table(spark, folder, "embeddings"))
    places = F.posexplode(F.arrays_zip("whitened", "explained"))
    return out.select("id", "n", "deviation", "identity_error", places).select(
        F.col("id").alias("vec_id"),
        (F.col("pos") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "col.whitened",
        "col.explained",
        "identity_error",
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, with its own error and that of all its label."""
    table = _table(spark, folder, "embeddings")
    codes, books = vector_codes.compress(table)
    labels = table.select(F.col("vec_id").alias("id"), "label").distinct()
    coded = stored(codes.join(labels, "id"))
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return coded.join(broadcast_if_bounded(errors), F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"),
        F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the rules of its language and source."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    out = quality.judge(_table(spark, folder, "documents"))
    return out.select(F.col("id").alias("doc_id"), *counts, "base_failed", "kept", "failed")
