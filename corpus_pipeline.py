"""Prepares a document corpus for training: clean, deduplicate, decontaminate, pack.

    import corpus_pipeline
    sequences = corpus_pipeline.run(spark, "/data/corpus")

The folder holds the Parquet tables `documents` (doc_id, text, lang, source,
n_chars) and `benchmark` (item_id, text). Every stage takes the documents that
the stage before kept and is written to the shared folder before the next one
starts, so a failed run repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm import decontamination, jaccard_join, line_dedup, packing, quality_rules
from impressa.session import fresh_dir, written

TOKENIZER = "byte_bpe_50k.json"


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents whose doc_id carries all their other columns as well, doc_id first.

    Operators that change texts hand the key through, so that no join is
    needed to get the columns back, and repeated rows stay apart.
    """
    others = ["doc_id", *[c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]]
    return docs.select(F.struct(*others).alias("doc_id"), "text")


def _unkeyed(changed: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The columns of the documents again, with their new text and its length."""
    return (changed.select("doc_id.*", F.col(text).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(*columns))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose doc_id isn't among those dropped.

    These are written first, so that Spark knows their size: while they are few
    it broadcasts them and no text is shuffled, otherwise both sides are.
    """
    return docs.join(written(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti")


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that don't read like prose, and documents that are mostly such lines."""
    judged = quality_rules.apply_quality_rules(_keyed(docs))
    return _unkeyed(judged.where("kept"), "clean_text", docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop passages of lines that an earlier document holds, and documents left empty."""
    left = line_dedup.remove_repeated_lines(_keyed(docs))
    return _unkeyed(left.where(F.trim("text") != ""), "text", docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Rows without a doc_id can't be told apart and all stay, as do rows that
    repeat a doc_id that is kept.
    """
    groups = jaccard_join.jaccard_components(docs, percent=80, words=5)
    return _without(docs, groups.where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, leaks)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, documents of similar vocabulary together."""
    return packing.pack_along_curve(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality_rules", clean),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
