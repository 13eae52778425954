"""Uniform shuffling of a corpus into shards of equal row counts, in two passes.

The first pass scatters the rows into buckets by a seeded hash; there are as
many buckets as it takes for each to fit a task's memory. The second shuffles
each bucket (Fisher-Yates) and writes it. Buckets laid end to end are one
uniform permutation of the corpus, which is then cut into shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoptrace.llm.tables import documents, written


def shuffle_rows(docs: DataFrame, seed: int = 0, bucket_bytes: int = 32 << 20) -> DataFrame:
    """All rows of ``docs`` (doc_id, text) with ``bucket`` and ``place`` (from 0 in the bucket), written in shuffled order.

    A bucket takes about ``bucket_bytes`` of text. Rows are scattered one by
    one, so neither a frequent doc_id nor a frequent text fills a bucket.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    n_buckets = size // bucket_bytes + 1
    scattered = docs.select("doc_id", "text").withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", F.monotonically_increasing_id()))

    def shuffle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        bucket = TaskContext.get().partitionId()
        rows = pa.Table.from_batches(held)
        # Rows arrive in any order; sorted by their draw first, the same seed gives the same shuffle.
        rows = rows.take(pc.sort_indices(rows["draw"]))
        order = np.random.default_rng([seed, bucket]).permutation(len(rows))
        place = np.arange(len(rows))
        for at in range(0, len(rows), 5000):
            part = rows.take(pa.array(order[at:at + 5000])).combine_chunks()
            columns = [part["doc_id"], part["text"], pa.array(np.full(len(part), bucket), pa.int32()), pa.array(place[at:at + 5000])]
            yield from pa.table(columns, names=["doc_id", "text", "bucket", "place"]).combine_chunks().to_batches()

    buckets = scattered.repartition(n_buckets, "draw")
    return written(buckets.mapInArrow(shuffle, "doc_id long, text string, bucket int, place long"), "buckets")


def shard_documents(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Deal all ``docs`` (doc_id, text) at random into ``n_shards`` shards whose row counts differ by one at most.

    Returns doc_id, text, shard (from 0) and slot (the row's place in its
    shard, from 0 without gaps). Null and repeated values are rows like any
    other; other columns are not read; an empty table gives an empty table.
    """
    rows = shuffle_rows(docs, seed)
    counts = rows.groupBy("bucket").agg(F.count("*").alias("n"))
    # One row per bucket: the running sum over all buckets stays small.
    before = F.coalesce(F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("n").over(Window.partitionBy())
    placed = rows.join(counts.select("bucket", before.alias("before"), total.alias("total")), "bucket")
    at, low, more = F.col("before") + F.col("place"), F.expr(f"total div {n_shards}"), F.expr(f"total % {n_shards}")
    # The first `more` shards hold one row more than the rest.
    large = more * (low + 1)
    shard = F.when(at < large, F.floor(at / (low + 1))).otherwise(more + F.floor((at - large) / F.greatest(low, F.lit(1))))
    slot = F.when(at < large, at % (low + 1)).otherwise((at - large) % F.greatest(low, F.lit(1)))
    return placed.select("doc_id", "text", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def write_shards(shards: DataFrame, folder: str) -> None:
    """Write each shard to its own subfolder of ``folder``, rows in the order of their slots."""
    shards.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 40 shards: size and checksum of the text, shard and slot."""
    return shard_documents(documents(spark, data_dir), 40).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
