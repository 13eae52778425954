"""Near duplicates among embeddings by cross-polytope hashing.

A vector is rotated pseudo-randomly (three times: random signs, then a fast
Hadamard transform) and hashed to the axis that it lies nearest to. Vectors at
a small angle mostly share that axis; with the second nearest one as a further
probe they nearly always do. Vectors that meet in a bucket are compared
exactly, block by block inside the tasks, which pass on one edge per vector and
block rather than all pairs. Links are then counted inside the groups found.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptrace.llm.components import connected_components, local_roots
from hoptrace.llm.hashing import mix
from hoptrace.llm.tables import arrow_rows, runs, written

TABLES = 8
ROTATIONS = 3
BLOCK = 2000  # vectors of a bucket or group that are compared at a time
COMPARED = "id long, root long, links long"


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random signs and a Hadamard transform, once per row of ``signs``; the width is a power of two."""
    n, width = vectors.shape
    for sign in signs:
        vectors = vectors * sign
        half = 1
        while half < width:
            pairs = vectors.reshape(n, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
    return vectors


def bucket_keys(vectors: np.ndarray, hashes: int) -> np.ndarray:
    """Buckets of each unit vector, a row each: in each table all choices of the nearest or second nearest axis of ``hashes`` rotations."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    draw = np.random.default_rng(width)
    every = np.arange(len(vectors))
    keys = []
    for table in range(TABLES):
        axes = []
        for _ in range(hashes):
            turned = rotate(padded, draw.choice([-1.0, 1.0], (ROTATIONS, width)))
            size = np.abs(turned)
            first = size.argmax(axis=1)
            size[every, first] = -1.0
            axes.append([axis * 2 + (turned[every, axis] > 0) for axis in (first, size.argmax(axis=1))])
        for choice in product(*axes):
            key = np.full(len(vectors), table + 1, np.uint64)
            for axis in choice:
                key = mix(key + axis.astype(np.uint64) + np.uint64(1))
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a column of equally long lists, in double precision."""
    found = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaled by the largest component first, so that squares neither overflow nor vanish.
    found = found / np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def hash_vectors(classes: DataFrame, hashes: int) -> DataFrame:
    """``id`` and ``bucket`` for every bucket of each row of ``classes`` (id, label, vector)."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector")])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                found = bucket_keys(matrix(part.column("vector")), hashes)
                label = part.column("label").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                found = mix(found.view(np.uint64) + mix(label + np.uint64(size))[:, None]).view(np.int64)
                ids = part.column("id").to_numpy().repeat(found.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found.reshape(-1))], ["id", "bucket"])

    return classes.select("id", "label", "vector").mapInArrow(keys, "id long, bucket long").distinct()


def compare_groups(members: DataFrame, least_cosine: float) -> DataFrame:
    """Compare all vectors of each ``grp`` of ``members`` (grp, id, label, vector, n).

    Returns, per vector and pair of blocks, ``root`` (a vector of the group
    that it is linked to by a chain of links) and ``links``: the sum of ``n``
    of the others linked to it. Large groups are cut into blocks, and each
    pair of blocks is compared in a task of its own.
    """
    blocks = members.groupBy("grp").agg(F.expr(f"(count(*) - 1) div {BLOCK} + 1").alias("blocks"))
    placed = members.join(blocks, "grp").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = placed.select("grp", "id", "label", "vector", "n", "block", other).select(
        "grp", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "id", "label", "vector", "n", "block")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(group: pa.Table) -> Iterator[tuple]:
            if len(group) < 2:
                return
            ids, n, block = (group.column(c).to_numpy() for c in ("id", "n", "block"))
            label = group.column("label").to_numpy()
            sizes = np.array([len(v) for v in group.column("vector")])
            if len(set(sizes.tolist())) > 1 or len(np.unique(label)) > 1:
                raise ValueError("vectors of a group differ in label or size")
            unit = matrix(group.column("vector").combine_chunks())
            linked = unit @ unit.T >= least_cosine
            np.fill_diagonal(linked, False)
            roots = local_roots(linked)
            if block.min() != block.max():
                linked &= block[:, None] != block[None, :]  # inside a block, links count where it meets itself
            links = linked @ n
            yield from zip(ids.tolist(), ids[roots].tolist(), links.tolist(), strict=True)

        return arrow_rows((row for group in runs(batches, ("grp", "x", "y")) for row in one(group)),
                          pa.schema([("id", pa.int64()), ("root", pa.int64()), ("links", pa.int64())]))

    keys = ["grp", "x", "y"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, COMPARED)


def group_near_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Group ``vectors`` (vec_id, embedding, label) of equal label whose cosine is at least ``least_cosine``.

    Returns one row per row: vec_id, n_links (other rows linked directly) and
    component_id (the smallest vec_id reachable by links). A null, empty or
    zero vector, one with a null or non-finite component, and one without a
    label link with nothing, nor do vectors of different length. A row without vec_id is
    returned without a group. Equal vectors are compared once, however many.
    """
    usable = F.expr("""vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)""")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("long").alias("label"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = written(rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"))
                      .select(F.monotonically_increasing_id().alias("id"), "label", F.col("embedding").alias("vector"), "first_id", "n"), "vectors")
    count, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    # Several buckets for each vector, so that unlike vectors seldom meet whatever their number.
    hashes = max(1, math.ceil(math.log(4 * max(count, 1)) / math.log(2 * max(width or 2, 2))))
    members = written(hash_vectors(classes, hashes), "vector-buckets")
    shared = members.groupBy("bucket").agg(F.count("*").alias("m")).where("m > 1").select("bucket")
    met = members.join(shared, "bucket").select(F.col("bucket").alias("grp"), "id").join(classes.select("id", "label", "vector", "n"), "id")
    groups = connected_components(compare_groups(met, least_cosine).where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = written(groups.select(F.col("node").alias("id"), F.col("root").alias("grp")).unionAll(groups.select(F.col("root").alias("id"), F.col("root").alias("grp")).distinct()), "vector-groups")
    links = compare_groups(groups.join(classes.select("id", "label", "vector", "n"), "id"), least_cosine).groupBy("id").agg(F.sum("links").alias("links"))
    least = groups.join(classes.select("id", "first_id"), "id").groupBy("grp").agg(F.min("first_id").alias("component_id"))
    found = classes.join(links, "id", "left").join(groups, "id", "left").join(least, "grp", "left").select(
        "label", F.col("vector").alias("embedding"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    linked = rows.where("usable").join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.unionAll(rows.where("NOT usable").select("vec_id", F.lit(0).cast("long"), F.col("vec_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and number of links of every embedding at a cosine of 0.98, and whether it is the one to keep."""
    groups = group_near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
