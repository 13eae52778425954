"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir); its result is written as
Parquet and read back as the next stage's documents. All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptrace.llm.decontamination import drop_leaks
from hoptrace.llm.encoding import BYTE_VOCABULARY, vocabulary_path
from hoptrace.llm.near_duplicates import keep_one_of_each_group
from hoptrace.llm.packing import pack_documents
from hoptrace.llm.quality import keep_good_documents
from hoptrace.llm.secrets import labelled_samples, mask_secrets, train_ratio
from hoptrace.llm.tables import written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return mask_secrets(docs, train_ratio(labelled_samples(docs)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, vocabulary_path(BYTE_VOCABULARY))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_found_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
