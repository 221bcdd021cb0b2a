"""The corpus pipeline from documents to token ids, on rows made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

RNG = random.Random(23)
WORDS = ["".join(RNG.choices("aeioulmnrst", k=6)) for _ in range(2000)]


def _prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


@pytest.fixture
def folder(spark, tmp_path):
    """Writes the tables of a corpus and returns their folder."""

    def write(rows, labels, items):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int, label string, ids int")
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def _row(doc_id, text):
    return doc_id, text, None, len(text or ""), "kept", 7


def test_documents_that_reach_training(spark, vocabulary, folder):
    good = {i: _prose(80) for i in range(200)}
    poor = {i: "!! ".join(_prose(80).upper().split()) for i in range(200, 300)}
    item = _prose(12)
    special = {400: good[7], 401: good[8] + " more", 402: f"{_prose(40)} {item} {_prose(40)}", 403: f"{_prose(80)} write to jo@example.org"}
    rows = [_row(*x) for x in [*good.items(), *poor.items(), *special.items()]] + [_row(None, _prose(60))] * 2
    labels = [(i, int(i < 200)) for i in [*good, *poor]]
    out = corpus_pipeline.run(spark, folder(rows, labels, [(1, item), (2, None)]))
    kept = {r.doc_id: r for r in out.collect()}
    assert set(kept) == {*good, 403, None} and out.count() == 202
    assert kept[5].text == good[5] and kept[5].label == "kept" and len(kept[5].token_ids) > 80
    assert kept[403].text.endswith("write to <email>") and kept[403].n_chars == len(kept[403].text)


def test_odd_and_missing_rows(spark, vocabulary, folder, odd_docs):
    rows = [_row(r.doc_id, r.text) for r in odd_docs.collect()]
    path = folder(rows, [(1, None), (None, 1)], [(None, None)])
    out = corpus_pipeline.run(spark, path)
    assert out.count() == len(rows) - 1  # one text repeats; without labels every document is kept
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), path).count() == 0
    assert docs.where(F.col("text").isNull()).count() == 1
