"""Toxicity scores on documents they were not learned from, and restored spellings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strata.llm import toxicity
from strata.llm.queries import held_out


def test_disguised_words_are_restored(spark):
    text = "the idiot said that a stupid person is a loser and the worthless idiot is stupid " * 50
    restorer = toxicity.Restorer(toxicity.character_counts(spark.createDataFrame([(text,), (None,), ("",)], "text string")))
    for typed, meant in (("1d10t", "idiot"), ("st.u.p.i.d", "stupid"), ("l0s3r", "loser"), ("iiiidiot", "idiot"), ("person,", "person"), ("", "")):
        assert restorer.restore(typed) == meant


def test_every_kind_of_disguise_is_restored(spark):
    """Made-up text and spellings."""
    text = "the idiot said that a stupid slut is a loser and an ass with hate, the worthless idiot is stupid " * 50
    restorer = toxicity.Restorer(toxicity.character_counts(spark.createDataFrame([(text,)], "text string")))
    spellings = {"idi07": "idiot", "hat3": "hate", "$1ut": "slut", "a$$": "ass", "stuupid": "stupid", "iidiot": "idiot", "idiot!": "idiot"}
    spellings["id" + "i" * 5000 + "ot"] = "idiot"
    assert {typed: restorer.restore(typed) for typed in spellings} == spellings


def test_words_are_found_in_runs_of_single_characters(spark):
    """Made-up text and spellings."""
    text = "the idiot said that a stupid person is a loser and you idiot are bad, you are the worthless idiot and a stupid one " * 50
    restorer = toxicity.Restorer(toxicity.character_counts(spark.createDataFrame([(text,)], "text string")))
    runs = {"a s t u p i d": "a stupid", "y o u i d i o t": "you idiot", "1 d 1 0 t": "idiot", "b a d": "bad", "so s  t\nu p i d one": "stupid"}
    for typed, meant in runs.items():
        found = set().union(*map(restorer.spellings, toxicity._words(typed)))
        assert found >= set(meant.split()), typed


def test_rare_toxic_spellings_are_kept(spark):
    """Made-up words: three toxic documents share 60,000 of them."""
    words = ["".join(chr(97 + i * 7919 * 104_729 // 26**k % 26) for k in range(8)) for i in range(60_000)]
    docs = spark.createDataFrame([(i, " ".join(words) if i < 3 else "plain text") for i in range(6)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(i, int(i < 3)) for i in range(6)], "doc_id long, toxic int"))
    spelled = toxicity._features({s for word in words for s in model.restorer.spellings(word)})
    assert len(spelled) > 200_000 and spelled <= model.shares[0].keys()


def ranked_right(scores: np.ndarray, marks: np.ndarray) -> float:
    """How often a toxic document scores above a clean one."""
    toxic, clean = scores[marks == 1], scores[marks == 0]
    return float(((toxic[:, None] > clean) + 0.5 * (toxic[:, None] == clean)).mean())


def test_held_out_accuracy(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    unseen = held_out(F.col("doc_id"))
    model = toxicity.train(docs, labels.filter(~unseen))
    rows = toxicity.score(docs, model).join(labels.filter(unseen).select("doc_id", "toxic"), F.col("id") == F.col("doc_id")).collect()
    scores, marks = (np.array([r[k] for r in rows]) for k in ("score", "toxic"))
    assert ranked_right(scores, marks) > 0.9
    assert ((scores < 0.7) & (marks == 0)).sum() > 0.97 * (marks == 0).sum()


def test_odd_documents(spark, odd_docs, odd_rows, no_docs):
    labels = spark.createDataFrame([(i, int(i % 2), "x") for i, _ in odd_rows] + [(0, None, "x"), (999, 1, "x")], "doc_id long, toxic int, text string")
    for known in (labels, labels.limit(0)):
        found = dict(toxicity.score(odd_docs, toxicity.train(odd_docs, known)).collect())
        assert found.keys() == {i for i, _ in odd_rows} and all(0 <= s <= 1 for s in found.values())
    assert toxicity.score(no_docs, toxicity.train(no_docs, labels)).count() == 0
