"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm.decontamination import find_contamination
from leadsmith.llm.exact_dedup import find_exact_duplicates
from leadsmith.llm.html_extraction import extract_main_text
from leadsmith.llm.language_id import fit_language_model
from leadsmith.llm.licences import scan_licences
from leadsmith.llm.packing import pack_sequences, tokenize_and_split
from leadsmith.llm.quality import ACCEPTANCE_THRESHOLD, QualityModel, fit_quality_model
from leadsmith.llm.simhash import find_near_duplicates
from leadsmith.llm.substring_dedup import remove_repeated_words
from leadsmith.llm.suffix_dedup import remove_repeated_bytes
from leadsmith.plans.catalog import table

# DuckDB SQL equivalent of `exact_duplicate_groups`.
EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(tidy) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS tidy FROM documents)
WINDOW copies AS (PARTITION BY tidy)
"""


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the evaluation fold. Rows with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model with documents labelled good as positives, excluding the held-out quarter."""
    return fit_quality_model(
        documents, labels.where((F.col("quality") == 1) & ~_is_held_out(4, 2))
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each document chunk to a packed sequence, replacing its token ids with a checksum."""
    return pack_sequences(
        tokenize_and_split(documents)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 13-word windows that occur in an earlier document."""
    cleaned = remove_repeated_words(table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 400-byte substrings that occur more than once."""
    cleaned = remove_repeated_bytes(table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def declared_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and all the licences it mentions."""
    return scan_licences(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "licence",
        "dice",
        "bigint(size(matches)) AS n_matches",
        "array_join(sort_array(array_distinct(matches.licence)), ',') AS licences",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = table(spark, data_dir, "documents")
    predictions = fit_language_model(documents.where(~_is_held_out(3, 1))).predict(
        documents
    )
    return predictions.select(
        "doc_id", _is_held_out(3, 1), "lang_pred", "score", "ambiguous"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    grouped = find_near_duplicates(table(spark, data_dir, "documents"))
    return grouped.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's overlap with the benchmark and the items it matches."""
    contamination = find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return build_packing_plan(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained on the documents labelled good and the unlabelled corpus."""
    documents = table(spark, data_dir, "documents")
    scored = train_quality_model(documents, table(spark, data_dir, "labels")).score(
        documents
    )
    predicted = (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(4, 2), "score", predicted)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same text after whitespace normalisation."""
    return find_exact_duplicates(table(spark, data_dir, "documents")).drop("row_key")
