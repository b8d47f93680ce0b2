"""Corpus cleaning as a chain of stages, each reading what the one before wrote.

``run`` takes the ``documents`` table of a folder through all stages. All but the last
keep the table's columns; the last adds ``epoch`` and ``place`` (see ``eddy.llm.mixing``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.columns import unused
from eddy.llm.decontamination import clean_documents
from eddy.llm.jobs import read
from eddy.llm.mixing import mixed
from eddy.llm.near_duplicates import one_per_group
from eddy.llm.quality import fit, graded, label_grades
from eddy.llm.repeated_passages import without_repeats
from eddy.llm.staging import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely good than poor or toxic, by a model of the labelled ones."""
    model = fit(docs, label_grades(read(spark, tables_dir, "labels")), n_grades=3)
    rating = unused("rating", docs)
    return graded(docs, model, result=rating).where(F.col(rating)["tails"][1] >= 0.5).drop(rating)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_group(docs, shingle=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages of 50 words or more that an earlier document holds; n_chars follows the text."""
    before, gone = unused("words_before", docs), unused("words_gone", docs)
    kept = without_repeats(docs, window=50, counts=(before, gone))
    return kept.withColumn("n_chars", F.when(F.col(gone) > 0, F.length("text")).otherwise(F.col("n_chars"))).drop(before, gone)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    return clean_documents(docs, read(spark, tables_dir, "benchmark"), window=13, limit_percent=5)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more; none is lost."""
    return mixed(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents; every result is written before the next stage reads it."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
