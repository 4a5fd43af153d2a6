"""The operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm import (
    decontamination,
    jaccard_join,
    lexical_ranking,
    license_scan,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    repetition_runs,
    sharding,
    url_filter,
)

SHARDS = 8

URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text figures of every document and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(_table(spark, data_dir, "documents")).drop("clean_text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard if one more were added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = sharding.shard_records(rows, "doc_id", [1.0] * SHARDS, [1.0] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                         "shard", "slot", "grown_shard")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    classifier = url_filter.fit_url_classifier(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES, classifier)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    model = quality_classifier.fit_quality_classifier(docs, labels.where(third != 1), "quality")
    scores = quality_classifier.score_quality(docs, model)
    return scores.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one holds."""
    return line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens."""
    pieces = packing.pack_along_curve(
        _table(spark, data_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, by the Jaccard similarity of three-word shingles."""
    return jaccard_join.jaccard_components(_table(spark, data_dir, "documents"), 90, 3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that stand in documents, with the places."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"),
                                      _table(spark, data_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages of earlier ones."""
    left = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", _sha256("kept").alias("kept_sha256"))


def word_repetitions(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeated words: their number, the longest, and checksums.

    Of equally long runs the first counts, then the one with the shorter period.
    """
    runs = repetition_runs.collapse_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period, r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (runs.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"),
                        F.array_max(ranked).getField("run").alias("run"),
                        F.sha2(listed, 256).alias("runs_sha256"), _sha256("collapsed").alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "run.start", "run.length", "run.period",
                    F.expr("1000 * run.length div run.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))


def best_documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_ranking.rank_documents(_table(spark, data_dir, "documents"),
                                          _table(spark, data_dir, "benchmark"))


def _sha256(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
