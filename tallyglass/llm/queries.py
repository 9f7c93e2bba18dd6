"""Queries that run each corpus operator on a data directory, as functions of `(spark, data_dir)`.

The input tables are `documents (doc_id, text, ...)`, `labels (doc_id, quality, toxic)` for a subset
of the documents, and `benchmark (item_id, text)`. Where an operator rewrites texts, the query
returns their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, unhex

from tallyglass.llm.decontamination import find_contamination
from tallyglass.llm.jaccard_join import similarity_classes
from tallyglass.llm.line_dedup import dedup_lines
from tallyglass.llm.quality_classifier import QualityModel, train_quality_model
from tallyglass.llm.quality_rules import learn_quality_rules
from tallyglass.llm.sentence_pieces import PieceModel
from tallyglass.llm.sharding import assign_shards
from tallyglass.llm.substrings.dedup import remove_repeats
from tallyglass.llm.substrings.spans import text_bytes
from tallyglass.llm.toxicity import train_toxicity_model
from tallyglass.sources.parquet import read_table

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7
NUM_SHARDS = 24
ROW_OVERHEAD_BYTES = 8


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to benchmark items if they contain 80% of the item's 5-word shingles."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts together."""
    doc_metadata = _read_documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        unhex(sha2(text_bytes(), 256)).alias("digest"),
    )
    assigned = assign_shards(doc_metadata, NUM_SHARDS, group="digest")
    shard_columns = "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return assigned.selectExpr("doc_id", "size", "text_crc32", *shard_columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels from training."""
    docs = _read_documents(spark, data_dir)
    return _select_predictions(
        quality_model(docs, data_dir).score(docs), _is_quality_holdout(), MIN_QUALITY
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing duplicate substrings of at least 100 bytes."""
    docs = _read_documents(spark, data_dir).withColumn(
        "n_bytes", length(text_bytes()).cast("long")
    )
    return remove_repeats(docs, min_bytes=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a third of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(model.score(docs), held_out, MIN_TOXICITY)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.9 on 3-word shingles."""
    return similarity_classes(
        _read_documents(spark, data_dir), min_jaccard=0.9, shingle_words=3
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    return PieceModel().encode(_read_documents(spark, data_dir)).drop("text")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for deduplicating lines of 40+ characters in 5+ documents."""
    return dedup_lines(
        _read_documents(spark, data_dir), min_chars=40, min_docs=5
    ).select(
        "doc_id", "n_lines", "n_dropped", sha2(text_bytes(), 256).alias("kept_sha256")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the rule that rejects it, if any."""
    docs = _read_documents(spark, data_dir)
    rules = learn_quality_rules(docs, _read_quality_training_labels(spark, data_dir))
    return rules.judge(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier on `docs` with the labels in `data_dir`, excluding the holdout."""
    return train_quality_model(
        docs, _read_quality_training_labels(docs.sparkSession, data_dir)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_quality_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())


def _is_quality_holdout() -> Column:
    return _is_in_fold(0, of=5)


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
