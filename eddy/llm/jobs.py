"""Named jobs ``(spark, tables_dir) -> DataFrame`` over whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.decontamination import contamination
from eddy.llm.inner_products import top_inner_products
from eddy.llm.markov import scored
from eddy.llm.mixing import mixed
from eddy.llm.near_duplicates import near_duplicates
from eddy.llm.page_text import page_text
from eddy.llm.quality import fit, graded, label_grades
from eddy.llm.repeated_passages import without_repeats
from eddy.llm.shards import clustered
from eddy.llm.url_trust import Rule, judged
from eddy.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint over 3-word shingles and the smallest doc_id linked by steps of 2 bits."""
    return near_duplicates(read(spark, tables_dir, "documents"), shingle=3, max_bits=2)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many stand in 50-word runs of an earlier document, and a digest of the others."""
    kept = without_repeats(read(spark, tables_dir, "documents"), window=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words shared with benchmark items in runs of 13, the items, and whether they make up a twentieth."""
    found = contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), window=13, limit_percent=5)
    items = F.sha2(F.array_join("benchmark.items", ","), 256)
    return found.select(
        "doc_id",
        "benchmark.n_words",
        "benchmark.n_hit",
        F.size("benchmark.items").cast("long").alias("n_items"),
        items.alias("items_sha256"),
        "benchmark.contaminated",
    )


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: expected grade (0 toxic, 1 poor, 2 good), probability of being good, and whether to keep it."""
    docs = read(spark, tables_dir, "documents")
    model = fit(docs, label_grades(read(spark, tables_dir, "labels")), n_grades=3)
    good = F.col("rating.tails")[1]
    rated = graded(docs.select("doc_id", "text"), model)
    return rated.select("doc_id", "rating.expected_grade", good.alias("p_good"), (good >= 0.5).alias("keep"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated until their sources have the target weights: doc_id, source, epoch and place in the order."""
    docs = read(spark, tables_dir, "documents")
    return mixed(docs).select("doc_id", "source", "epoch", "place")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: log10 probability under a hidden Markov model that has not seen a tenth of the documents."""
    return scored(read(spark, tables_dir, "documents"), held_out="crc32(cast(doc_id as string)) % 10 = 0")


def nearest_by_inner_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows with the largest integer inner product for every fiftieth vector."""
    return top_inner_products(read(spark, tables_dir, "embeddings"), "vec_id % 50 = 0", k=5, scale=256)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page: its url and visible text."""
    return read(spark, tables_dir, "pages").select("page_id", "url", page_text("html").alias("text"))


#: What is written down about the web; all other pages are judged by their host's links.
URL_POLICY = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page: host and path of its url, the rule that decides, and whether it is allowed or blocked."""
    return judged(read(spark, tables_dir, "pages"), URL_POLICY).select("page_id", "host", "path", "rule", "verdict")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector of 64 components: its cluster among 16 after three rounds, its squared distance, and the clusters' inertia."""
    return clustered(read(spark, tables_dir, "embeddings"), size=64, clusters=16, rounds=3, scale=64, seed=1)
