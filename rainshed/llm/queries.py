"""Queries that run each corpus operator on a directory of tables with production settings."""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from rainshed.llm.corpus import read_corpus
from rainshed.llm.embedding_dedup import find_near_duplicate_vectors
from rainshed.llm.exact_dedup import mark_exact_copies
from rainshed.llm.jaccard import find_near_duplicate_groups
from rainshed.llm.language import fit_language_model, identify_language
from rainshed.llm.mixing import MixConfig, plan_mix
from rainshed.llm.packing import pack_documents
from rainshed.llm.pii import BASE_KINDS, fit_personal_data_model, find_personal_data
from rainshed.llm.quality import THRESHOLD, fit_quality_model, quality_score
from rainshed.llm.secrets import fit_secret_model, scan_secrets
from rainshed.llm.sharding import write_shards
from rainshed.llm.spans import format_spans
from rainshed.llm.text import or_empty
from rainshed.storage.scratch import scratch_location

UNSHARDED_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
SHARDED_MIX = replace(UNSHARDED_MIX, shards=8)
SHARDS = range(64)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        quality_score(spark, model, "text").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Train on labelled findings and report secrets per document, using ``source`` as the path."""
    return scan_secrets(docs, fit_secret_model(findings), path="source").select(
        "doc_id",
        size("candidates").cast("bigint").alias("n_candidates"),
        size("secrets").cast("bigint").alias("n_secrets"),
        format_spans(col("secrets")).alias("spans"),
        sha2(or_empty("redacted"), 256).alias("redacted_sha256"),
    )


def personal_data_report(docs: DataFrame, annotated: DataFrame) -> DataFrame:
    """Train on annotated texts and report each document's PII spans and base span counts."""
    scanned = find_personal_data(docs, fit_personal_data_model(annotated))
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    return scanned.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2(or_empty("redacted"), 256).alias("redacted_sha256"),
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over 5-word shingles."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label at a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    prediction = identify_language(
        spark, fit_language_model(docs.filter(~held_out)), "text"
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.family"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return mark_exact_copies(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and target shards in the training mix."""
    plan = plan_mix(read_corpus(spark, data_dir), SHARDED_MIX)
    shards = array_join(col("spans.shard").cast("array<string>"), ",").alias("shards")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", shards
    )


def document_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards and return each stored document's shard, size and checksum.

    If ``folder`` is omitted, the shards go to scratch storage that lasts until the application ends.
    """
    folder = folder or scratch_location(spark, "shards").uri
    stored = write_shards(read_corpus(spark, data_dir), folder, SHARDS)
    text = or_empty("text").cast("binary")
    return stored.select(
        "doc_id",
        "shard",
        length(text).cast("bigint").alias("text_bytes"),
        crc32(text).alias("text_crc32"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in the packed 4096-token sequences."""
    return pack_for_training(read_corpus(spark, data_dir)).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed chunks with token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` is ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
