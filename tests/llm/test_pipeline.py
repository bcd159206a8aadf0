"""The corpus pipeline on small tables with odd rows and clashing columns."""

from __future__ import annotations

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

CLASHING = ("score", "lang_pred", "ticket", "slice", "size", "target", "fingerprint", "component_id", "repeats")


@pytest.fixture(autouse=True)
def needs_vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of the public vocabulary")


def saved(spark, documents, folder, rows):
    docs = documents(rows)
    for name in CLASHING:
        docs = docs.selectExpr("*", f"concat('{name} of ', doc_id) as {name}")
    docs.write.parquet(f"{folder}/documents.parquet")
    item = "which of these seven old bridges over the wide river was the first to be built of stone"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, item


def test_documents_come_out_as_they_went_in(spark, documents, scratch_dir):
    topics = "bread stone river apple music winter garden letter harbour candle".split()
    rows = [(k, " ".join(topics[(k * 7 + n * (k % 9 + 1)) % 10] + str(k * n % 13 or "") for n in range(30)), "en", "ab"[k % 2]) for k in range(60)]
    item = "which of these seven old bridges over the wide river was the first to be built of stone"
    rows += [(100, rows[3][1], "en", "a"), (101, None, "en", "a"), (102, "", None, None), (103, "1 2 3", "en", None), (5, *rows[5][1:]),
             (104, f"before it {item} and after it", "en", "b"), (105, "a text without a source that stands alone", None, None)]
    docs, _ = saved(spark, documents, scratch_dir, rows)
    mix = corpus_pipeline.run(spark, scratch_dir)
    assert mix.columns == [*docs.columns, "virtual_finish"]
    assert mix.drop("virtual_finish").exceptAll(docs.union(docs).union(docs)).isEmpty()  # no row changed or sent too often
    left = {r["doc_id"] for r in mix.collect()}
    assert not left & {100, 101, 102, 103, 104} and len(left) > 30


def test_no_documents(spark, documents, scratch_dir):
    saved(spark, documents, scratch_dir, [])
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
