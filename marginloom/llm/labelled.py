"""Helpers for selecting and sampling labelled rows to train classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from marginloom.llm.columns import column, unique_column_name

# Bitmap size in 64-bit words. The false positive rate is about 1% with 100,000 labels and 11% with a million.
BITMAP_WORDS = 1 << 17


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id, cast to string, equals ``fold`` modulo ``num_folds``. False for null ids."""
    return coalesce(
        crc32(column(id_col).cast("string")) % num_folds == fold, lit(False)
    )


def deduplicate_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one (id, label) row per id, dropping nulls and keeping the highest label."""
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    ).dropna()
    return valid_labels.groupBy("id").agg(F.max("label").alias("label"))


def prefilter_labelled(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    words: int = BITMAP_WORDS,
) -> DataFrame:
    """Prefilter to labelled documents without shuffling them. False positives remain, so an exact join must follow.

    Label ids are hashed into a bitmap of at most ``words`` 64-bit words, and only the bitmap is broadcast. Adding more
    labels only raises the false positive rate.
    """

    def get_bitmap_position(doc_id: Column) -> tuple[Column, Column]:
        bit_index = pmod(xxhash64(doc_id), 64 * words)
        return shiftright(bit_index, 6), call_function(
            "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
        )

    word_col = unique_column_name(docs, "word")
    bits_col = unique_column_name(docs, "bits")
    word_index, bit_mask = get_bitmap_position(
        column(id_col).try_cast(docs.select(column(id_col)).schema[0].dataType)
    )
    bitmap = labels.groupBy(word_index).agg(bit_or(bit_mask)).toDF(word_col, bits_col)
    word_index, bit_mask = get_bitmap_position(column(id_col))
    is_set = (word_index == col(word_col)) & (bit_mask.bitwiseAND(col(bits_col)) != 0)
    return docs.join(broadcast(bitmap), is_set, "left_semi")


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    inputs: Column,
    id_col: str,
    label_col: str,
    max_rows: int,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as (inputs, draw, label), deduplicated by id and by inputs.

    The ids with the smallest hashes are selected, so the sample is independent of partitioning, and ``draw`` gives a
    deterministic pseudorandom order. Only the sampled ids are broadcast, and only their texts are shuffled.
    """
    doc_inputs = docs.select(column(id_col).alias("id"), inputs.alias("inputs"))
    candidate_ids = (
        prefilter_labelled(docs.select(column(id_col)), labels, id_col)
        .toDF("id")
        .distinct()
    )
    matched_labels = deduplicate_labels(labels, id_col, label_col).join(
        candidate_ids, "id", "left_semi"
    )
    sampled_labels = (
        matched_labels.withColumn("draw", xxhash64("id"))
        .orderBy("draw", "id")
        .limit(max_rows)
    )
    deduped_by_id = (
        doc_inputs.join(broadcast(sampled_labels), "id")
        .groupBy("draw", "label")
        .agg(F.max("inputs").alias("inputs"))
    )
    return deduped_by_id.groupBy("inputs").agg(
        F.min("draw").alias("draw"), F.max("label").alias("label")
    )
