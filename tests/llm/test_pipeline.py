"""Each pipeline stage on small tables made up for the tests."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from llm.conftest import prose

# "spans", "id" and "score" are names that operators use themselves. The credential is made up.
SCHEMA = "doc_id long, text string, spans string, id string, score double"
SECRET = "the key is token=abcdefghijkl0123 here"
TEXTS = [None, "", SECRET, SECRET, prose(8, 7), prose(9, 5000)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels that tell insults from prose; the documents they belong to are in ``taught``."""
    root = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100, 300)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def rows(spark, texts, start=0):
    return spark.createDataFrame([(start + i, t, "s", "i", 0.5) for i, t in enumerate(texts)], SCHEMA)


def kept(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return {r["doc_id"]: r["text"] for r in out.collect()}


def test_toxic_documents_go(spark, folder):
    # Both kinds hold short and long texts, so that length alone tells nothing.
    taught = [prose(i, 2 + (i // 2) ** 2) + " you stupid idiot" * ((i % 5 == 0) * (1 + i // 20)) for i in range(200)]
    docs = rows(spark, TEXTS).union(rows(spark, taught, 100))
    assert set(kept(corpus_pipeline.drop_toxic, spark, docs, folder)) == {*range(len(TEXTS)), *(i for i in range(100, 300) if i % 5)}


def test_one_of_equal_and_of_near_texts_stays(spark, folder):
    words = TEXTS[-1].split()
    docs = rows(spark, [*TEXTS, " ".join([*words[:2500], "other", *words[2501:]])])
    exact = kept(corpus_pipeline.drop_exact_copies, spark, docs, folder)
    assert set(exact) in ({0, 2, 4, 5, 6}, {1, 2, 4, 5, 6})
    near = kept(corpus_pipeline.drop_near_copies, spark, docs, folder)
    assert {0, 2, 4, 5} <= set(near) and not {1, 3} & set(near)


def test_secrets_are_masked_in_place(spark, folder):
    docs = rows(spark, TEXTS)
    found = corpus_pipeline.mask_secrets(spark, docs.union(docs), folder).collect()
    assert len(found) == 2 * len(TEXTS)
    masked = "the key is [secret] here"
    assert {r["doc_id"]: r["text"] for r in found} == dict(enumerate([None, "", masked, masked, *TEXTS[4:]]))
    assert {tuple(r)[2:] for r in found} == {("s", "i", 0.5)}


def test_masked_texts_have_their_new_length(spark, folder):
    docs = spark.createDataFrame([(1, SECRET, len(SECRET)), (2, "ab", 7)], "doc_id long, text string, n_chars int")
    found = {r["doc_id"]: r["n_chars"] for r in corpus_pipeline.mask_secrets(spark, docs, folder).collect()}
    assert found == {1: len("the key is [secret] here"), 2: 7}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of the tokenizer file")
def test_every_document_is_packed(spark, folder):
    packed = corpus_pipeline.pack_batches(spark, rows(spark, TEXTS), folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} >= {2, 3, 4, 5}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_no_documents(spark, folder, name, stage):
    if name == "packing" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the folder of the tokenizer file")
    assert stage(spark, rows(spark, []), folder).count() == 0


def test_all_stages(spark, tiny_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the folder of the tokenizer file")
    assert corpus_pipeline.run(spark, tiny_dir).count() > 100
