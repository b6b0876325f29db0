"""Predefined jobs that run each operator on the corpus tables in a directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text). Tokenizer files are read from ``tokenizer_dir``, which defaults
to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from marginloom.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    language_id,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    source_divergence,
    spelling_variants,
    toxicity,
)
from marginloom.llm.labelled import in_fold
from marginloom.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from marginloom.llm.vocabulary import Vocabulary
from marginloom.llm.warc_archive import (
    PAGE_ID_FIELD,
    REFERS_TO_PAGE_FIELD,
    archive_pages,
    read_archive,
)
from marginloom.llm.warc_format import get_header_field, sha1_base32
from marginloom.operators.staging import new_scratch_path, stage

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Toxicity labels are binary, so flagged documents are graded by abusive word count: mild below 4, moderate from 4 and
# severe from 12.
SEVERITY_STEPS = (4, 12)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train the four-grade toxicity severity model on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return toxicity.fit_severity_model(docs, labels, escalate_at=SEVERITY_STEPS)


def load_training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used to encode training sequences."""
    return Vocabulary.from_tokenizer_json(
        _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the documents are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    held_out = in_fold("doc_id", 3, 1)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.fit_quality_model(
        docs, labels, metadata_cols=["n_chars"]
    )
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's weighted MinHash fingerprint, for use with ``fingerprints.estimate_similarity``."""
    return fingerprints.fingerprint_texts(read_table(spark, data_dir, "documents"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document as toxic or not, and grade its severity from 0 (harmless) to 3 (severe)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, train_severity_model(spark, data_dir))
    return scored.select(
        "doc_id", "toxic", "toxic_probability", "expected_severity", "grade"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the base and calibrated per-language cutoffs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    metrics = stage(quality_rules.add_quality_metrics(docs).drop("text"), "measured")
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics, read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = quality_rules.apply_cutoffs(metrics, cutoffs)
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's primary language and list all its languages. A quarter are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = language_id.fit_language_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs.select("doc_id", "text"), model)
    languages = array_join("languages.lang", ",").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"),
        load_training_vocabulary(tokenizer_dir),
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    path = new_scratch_path(spark, "archive")
    archive_pages(pages, path)
    record = col("record")
    id_type = pages.schema["page_id"].dataType
    return read_archive(spark, path).select(
        get_header_field(record, PAGE_ID_FIELD).cast(id_type).alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(col("payload")).alias("payload_digest"),
        get_header_field(record, "WARC-Type").alias("record_type"),
        get_header_field(record, REFERS_TO_PAGE_FIELD).cast(id_type).alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using ``URL_RULES`` or the character models trained from them."""
    results = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return results.select("page_id", "host", "path", "rule", "verdict", "url_score")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, and return digests of both results."""
    vocabulary = Vocabulary.from_ranks(
        _tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode_texts(docs, vocabulary, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over four-word shingles and assign it to a near-duplicate group.

    Groups are connected components of documents within Hamming distance 4, identified by their smallest id.
    """
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", simhash.fingerprint_to_hex(col("fingerprint"))
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's divergence from every other source in its language, and its 200 most overused terms."""
    return source_divergence.audit_sources(read_table(spark, data_dir, "documents"))


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with at least five letters and three occurrences to the more frequent word it may misspell."""
    return spelling_variants.group_spelling_variants(
        read_table(spark, data_dir, "documents")
    )


def decontaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its leaked spans, the matching benchmark items and its decontaminated text."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.decontaminate(docs, items)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leaked words and benchmark items in each document, and include a digest of the item ids."""
    return decontaminated_documents(spark, data_dir).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark item with the number of documents that leak it and their minimum id."""
    items = read_table(spark, data_dir, "benchmark")
    return decontamination.summarize_leaks_by_item(
        decontaminated_documents(spark, data_dir), items
    )


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
