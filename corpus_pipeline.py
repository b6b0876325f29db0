"""Pipeline from raw documents to packed training sequences: quality filter, toxicity filter, deduplication, packing.

Each stage takes a Spark session, the output of the previous stage, and the directory of the corpus tables. The three
filter stages preserve the input schema and values, regardless of column names. Every stage returns an empty DataFrame
for empty input.

    python corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, struct

from marginloom.llm import jobs, packing, quality_rules, simhash, toxicity
from marginloom.llm.labelled import prefilter_labelled
from marginloom.llm.resume import StoredResult, compute_file_signature, load_or_compute
from marginloom.operators.staging import stage
from marginloom.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and calibrated per-language cutoffs. Null and empty texts are dropped."""
    wrapped_docs = docs.select(struct("*").alias("row"), "doc_id", "text", "lang")
    labels = jobs.read_table(spark, sf_dir, "labels")
    cutoffs = quality_rules.calibrate_cutoffs(
        quality_rules.add_quality_metrics(prefilter_labelled(wrapped_docs, labels)),
        labels,
    )
    return (
        quality_rules.apply_cutoffs(
            quality_rules.add_quality_metrics(wrapped_docs), cutoffs
        )
        .filter("kept")
        .select("row.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Null and empty texts are kept."""
    wrapped_docs = docs.select(struct("*").alias("row"), "text")
    return (
        toxicity.score_toxicity(wrapped_docs, jobs.train_severity_model(spark, sf_dir))
        .filter("NOT toxic")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the row with the smallest id in each group.

    Null, empty and blank texts count as duplicates of each other, so one of them is kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence of at most 2,048 tokens.

    A null or empty text produces a single chunk containing only the end-of-text token.
    """
    chunks = packing.tokenize_and_split(docs, jobs.load_training_vocabulary())
    packed = packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("token_ids")))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, out_dir: str
) -> dict[str, StoredResult]:
    """Like ``run``, but checkpoint each stage under ``out_dir`` and resume after the last completed stage.

    Checkpoints are reused only while the ``documents`` and ``labels`` files are unchanged. Use a new ``out_dir`` after
    changing the stages or the tokenizer.
    """
    docs, labels = (
        jobs.read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    checkpoint_dir = f"{out_dir}/input-{compute_file_signature(docs, labels)}"
    results = {}
    for stage_number, (name, stage_fn) in enumerate(STAGES, 1):
        results[name] = load_or_compute(
            spark,
            f"{checkpoint_dir}/{stage_number}-{name}",
            partial(stage_fn, spark, docs, sf_dir),
        )
        docs = spark.read.parquet(results[name].path)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's name, row count and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus, or resume a stopped run."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a folder that all executors can reach")
    args = parser.parse_args(argv)
    for name, result in run_with_checkpoints(
        build_session(), args.data_dir, args.out_dir
    ).items():
        print(name, result.rows, result.path, sep="\t")


if __name__ == "__main__":
    main()
