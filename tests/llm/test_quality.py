"""Grades of held-out texts, on labelled texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from eddy.llm.quality import GradeModel, fit, graded, label_grades, one_epoch


def made_up(rng, grade):
    words = [rng.choice(["river", "stone", "light", "house", "winter", "bread"]) + rng.choice("abcdef") for _ in range(60)]
    if grade == 0:
        words[rng.randrange(60)] = rng.choice(["vile", "vilest"])  # stands for toxic language
    if grade == 1:
        words = [w.upper() + "!!" for w in words[:4]] * 15
    return " ".join(words)


def test_held_out_grades(spark, documents):
    rng = random.Random(1)
    grades = {i: i % 3 for i in range(900)}
    docs = documents([(i, made_up(rng, g)) for i, g in grades.items()])
    labels = spark.createDataFrame([(i, g) for i, g in grades.items() if i < 600] + [(None, 1), (5, None)], "doc_id long, grade int")
    rows = graded(docs.where("doc_id >= 600"), fit(docs, labels, 3)).collect()
    right = sum(round(r.rating.expected_grade) == grades[r.doc_id] for r in rows)
    assert right / len(rows) > 0.9
    assert all(1 >= r.rating.tails[0] >= r.rating.tails[1] >= 0 for r in rows)


def test_a_step_raises_the_likelihood():
    model = GradeModel(np.zeros(8), np.array([-1.0, 1.0]))
    found = np.array([1, 3], np.int32)
    likely = lambda m, g: -np.diff(np.concatenate([[1], m.tails(found), [0]]))[g]
    for grade in range(3):
        assert likely(one_epoch(model, [(found, grade)], 0.1, 0.0), grade) > likely(model, grade)


def test_odd_rows(spark, documents):
    docs = documents(["", None, "\x00 é" * 50_000]).withColumn("grade", F.lit("x")).withColumn("rating", F.lit(1))
    labels = spark.createDataFrame([(0, 1, 0), (1, 0, 1), (2, None, 0), (9, 1, 1)], "doc_id long, quality int, toxic int")
    assert sorted((r.doc_id, r.grade) for r in label_grades(labels).collect()) == [(0, 2), (1, 0), (9, 0)]
    rows = graded(docs, fit(docs, label_grades(labels), 3), result="own").collect()
    assert len(rows) == 3 and all(r.own.expected_grade is not None and r.rating == 1 for r in rows)
    assert graded(docs.limit(0), fit(docs.limit(0), label_grades(labels), 3)).collect() == []
