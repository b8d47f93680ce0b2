"""The whole chain of cleaning stages, on documents made up for the test and with columns that clash."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

#: Names that the stages' helper columns have or once had.
CLASHING = ["n_words", "n_removed", "_doc", "_spans", "_kept", "part", "s", "b", "whole", "_block", "_key", "key", "rating", "matches", "own", "plan", "epoch"]


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    item, passage = prose(30), prose(60)
    rows = [(i, prose(80)) for i in range(40)] + [(100 + i, "bad awful " * 20 + prose(9)) for i in range(20)]
    rows += [(200, rows[3][1]), (201, f"{item} {prose(20)}"), (202, f"{prose(50)} {passage}"), (203, f"{passage} {prose(50)}"), (None, prose(50)), (204, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.lit(c) for c in CLASHING}).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i in range(30)] + [(100 + i, 0, 0) for i in range(15)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch)
    assert set(found.columns) == {*docs.columns, *CLASHING, "place"}
    first = {r.doc_id: r for r in found.where("epoch = 0").collect()}
    assert first.keys() - {204} == {*range(40), 202, 203, None}
    assert all(r[c] == c for r in first.values() for c in CLASHING if c != "epoch")
    assert passage in first[202].text and passage not in first[203].text and len(first[203].text.split()) == 50
