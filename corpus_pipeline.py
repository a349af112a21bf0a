"""Prepare a corpus for training: the stages in order, each on all that the one before kept.

A stage takes (spark, docs, folder) and returns the documents it keeps, with their columns; the
last returns token ids. ``folder`` holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import bpe, decontaminate, pii, quality, simhash
from flightlake.sources import tables


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels table, rejects."""
    model = quality.fit(tables.read_table(spark, folder, "documents"), tables.read_table(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) >= quality.KEEP_FROM)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group linked by SimHash fingerprints."""
    return simhash.first_of_groups(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark table."""
    return decontaminate.without_leaks(docs, tables.read_table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by placeholders; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", pii.mask(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, packed, with their number and the digest of the text they decode to."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    encoded = docs.select("doc_id", "lang", "source", bpe.round_trip(F.col("text"), ranks).alias("tokens"))
    return encoded.select(
        "doc_id", "lang", "source",
        F.col("tokens.ids").alias("token_ids"),
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", mask_personal_data),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in the shared work folder."""
    docs = tables.read_table(spark, folder, "documents")
    root = tables.shared_work_dir(spark)
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(root, f"stage_{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
