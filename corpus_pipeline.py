"""Prepare training batches from raw documents: filter, deduplicate, mask PII and pack.

Each stage takes a session, the previous stage's output and the source table directory. All stages but the last
preserve their input columns, including any extra ones. The first stage drops null and empty texts, and the third
drops duplicate rows. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py SOURCE_FOLDER NEW_OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cupel.llm import near_duplicates, pii, quality_classifier, quality_rules, queries
from cupel.session import build_session, materialize


def drop_unlikely_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no words or with high perplexity under a language model trained on trusted documents."""
    classifier = quality_classifier.fit(
        queries.filter_trusted_documents(spark, docs, sf_dir)
    )
    return quality_classifier.filter_by_perplexity(docs, classifier)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive or noisy to pass the quality rules."""
    return quality_rules.filter_by_quality_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the document with the lowest ID."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and recompute `n_chars`. No rows are dropped, and null texts stay null."""
    return pii.redact(docs).withColumn("n_chars", length("text").cast("long"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a batch. A text without tokens gets a row but no batch."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_unlikely_texts),
    ("quality_rules", drop_rule_breakers),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    source_folder, output_folder = sys.argv[1:]
    run(build_session(), source_folder).write.parquet(output_folder)
