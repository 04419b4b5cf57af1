"""A document table prepared for training, stage by stage.

Each stage takes (spark, docs, folder), where ``docs`` holds what the stage
before kept, and returns the documents it keeps with their columns unchanged.
The last one places every document's tokens in padded batches; the environment
variable TOKENIZER_DIR names the folder of the tokenizer file. ``run`` writes each
stage's output as Parquet under the session's shared folder and reads it again
for the next, so a lost executor costs one stage at most.

Every stage takes documents with any further columns, whatever their names, and
empty tables. A null text counts as an empty one and stays null. Rows that share a
``doc_id`` stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import exact_dedup, secrets, simhash, toxicity
from strata.llm.queries import TOXIC, held_out, packed
from strata.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(F.col("doc_id")))
    score = toxicity.scorer(toxicity.train(docs, labels))
    return docs.filter(score("text") < TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of equal texts."""
    copies = exact_dedup.exact_duplicates(docs).filter("not kept").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of every SimHash group."""
    groups = simhash.near_duplicates(docs, words=3)
    copies = groups.filter("id <> component_id").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with a mark in place of each secret. ``n_chars``, if there is
    such a column, is the new length of a masked text."""
    found = secrets.scan_secrets(docs).filter(F.size("spans") > 0)
    found = found.groupBy(F.col("blob").alias("_blob")).agg(F.first("spans").alias("_found"))
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    rows = docs.join(found, blob == F.col("_blob"), "left")
    hit = F.col("_found").isNotNull()
    rows = rows.withColumn("text", F.when(hit, secrets.masked(F.col("text"), F.col("_found"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(hit, length).otherwise(F.col("n_chars")))
    return rows.select(*docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Length bucket and batch of every piece of every document."""
    return packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
