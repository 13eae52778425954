"""Near duplicates by b-bit MinHash.

Each document's set of word shingles gets 64 minima. Groups of four minima are
bucket keys; of every minimum only the low four bits are kept, packed into four
longs. Documents that share a bucket are compared with its most central
document: first by counting equal low bits, corrected for chance, then on the
full shingle sets. Confirmed links are joined into groups. What is left in a
bucket outside its main group is then compared with all the rest of it on full
sets, so that no link is missed for want of a common centre. That happens block
by block inside the tasks, which pass on one edge per document, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptrace.llm.components import connected_components, local_roots
from hoptrace.llm.hashing import KNOWN_WORDS, WORD, chain_hash, mix
from hoptrace.llm.tables import arrow_rows, documents, runs, texts, written

N_MINIMA, BAND, BITS = 64, 4, 4
FACTORS = np.random.default_rng(64).integers(0, 2**31, N_MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLOCK = 500  # documents of a bucket that are compared at a time
BROADCAST_IDS = 2_000_000  # at most 16 MB of document ids are sent to every executor
SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("buckets", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of all words if there are fewer."""
    words = WORD.findall(text.translate(LOWER))
    return np.unique(chain_hash(KNOWN_WORDS.of(words), min(size, len(words)))) if words else np.zeros(0, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the 64 hash functions."""
    low = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    parts = [np.multiply.outer(FACTORS, low[at:at + 4096]).min(axis=1) for at in range(0, len(low), 4096)]
    return np.minimum.reduce(parts)


def bucket_keys(least: np.ndarray) -> np.ndarray:
    bands = least.reshape(-1, BAND).astype(np.uint64)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def packed_bits(least: np.ndarray) -> np.ndarray:
    """Low bits of all minima, sixteen to a long."""
    lanes = (least & np.uint32(2**BITS - 1)).astype(np.uint64).reshape(-1, 64 // BITS)
    return (lanes << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1, dtype=np.uint64).view(np.int64)


def sign_documents(docs: DataFrame, shingle: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, set_id (equal for equal sets), buckets and bits."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for doc_id, text in texts(batches):
                found = shingle_set(text, shingle)
                if not found.size:
                    yield doc_id, 0, None, None, None
                    continue
                least = minima(found)
                set_id = np.array([found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)]).tobytes()
                yield doc_id, found.size, set_id, bucket_keys(least), packed_bits(least)

        return arrow_rows(rows(), SIGNED)

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_id binary, buckets array<long>, bits array<long>")


def bucket_members(signed: DataFrame) -> DataFrame:
    """The documents of every shared bucket: doc_id, bucket and n, the bucket's size."""
    members = signed.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    return written(members.join(shared, "bucket").select("doc_id", "bucket", "n"), "buckets")


def central_pairs(members: DataFrame) -> DataFrame:
    """Each document of a shared bucket with the bucket's most central one: a, b.

    Central is the document whose buckets are largest: the text that the others
    are variants of. A bucket of n documents gives n - 1 pairs.
    """
    ranked = members.join(members.groupBy("doc_id").agg(F.sum("n").alias("central")), "doc_id")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("central", "doc_id")).alias("centre"))
    pairs = members.join(centres, "bucket").select(F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b"))
    return pairs.filter("a != b").distinct()


def looks_similar(least_similarity: float) -> Column:
    """Whether the similarity of ``bits_a`` and ``bits_b``, estimated from equal low bits, reaches ``least_similarity``.

    Two different minima agree in their low bits by chance once in 2^4 cases;
    the estimate takes that out.
    """
    # A lane of four bits differs if any of its bits does; ones are gathered in its lowest bit and counted.
    lowest = int("0001" * 16, 2)
    differing = F.lit(0)
    for i in range(N_MINIMA * BITS // 64):
        x = F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differing += F.bit_count(x.bitwiseAND(F.lit(lowest)))
    chance = 2.0**-BITS
    return ((1 - differing / N_MINIMA) - chance) / (1 - chance) >= least_similarity


def likely_pairs(pairs: DataFrame, signed: DataFrame, least_similarity: float) -> DataFrame:
    """The pairs that look similar enough by their low bits."""
    bits = signed.select("doc_id", "bits")
    both = pairs.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
    return both.filter(looks_similar(least_similarity)).select("a", "b")


def open_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents of the buckets that hold several groups: bucket, doc_id and ``outside``, whether it is outside the main group.

    Buckets of the same documents count once.
    """
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    known = groups.join(sizes, "root")
    known = known.select(F.col("node").alias("doc_id"), "root", "size").unionAll(sizes.select(F.col("root").alias("doc_id"), "root", "size"))
    grouped = (members.filter("n > 2").join(known, "doc_id", "left")
               .select("doc_id", "bucket", F.coalesce("root", "doc_id").alias("root"), F.coalesce("size", F.lit(0)).alias("size")))
    mixed = (grouped.groupBy("bucket").agg(F.max(F.struct("size", "root")).alias("main"), F.min("root").alias("low"), F.max("root").alias("high"),
                                           F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("x"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("y"))
             .filter("low != high").groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket"), F.first("main.root").alias("main")))
    return grouped.join(mixed.select("bucket", "main"), "bucket").select("bucket", "doc_id", (F.col("root") != F.col("main")).alias("outside"))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each sorted set of ``left`` shares with each one of ``right``."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    shared = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(common), 4096):
        part = common[at:at + 4096]
        has = [np.stack([np.isin(part, x, assume_unique=True) for x in side]).astype(np.float32) for side in (left, right)]
        shared += has[0] @ has[1].T
    return shared


def remaining_links(members: DataFrame, groups: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between the groups of a bucket: a, b.

    Only documents outside a bucket's main group are compared with the others,
    on full shingle sets, so a large group of variants costs little here. Large
    buckets are compared in blocks; each block gives at most one link per
    document, enough to join what belongs together.
    """
    found = written(open_members(members, groups), "open-buckets")
    blocks = found.groupBy("bucket").agg(F.expr(f"count(*) div {BLOCK} + 1").alias("all_blocks"), F.expr(f"count_if(outside) div {BLOCK} + 1").alias("outside_blocks"))
    placed = found.join(blocks, "bucket").withColumn("hash", F.xxhash64("doc_id"))

    def dealt(rows: DataFrame, own: str, others: str, outer: bool) -> DataFrame:
        own_block, every = F.pmod("hash", own).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias("other")
        x, y = ("own", "other") if outer else ("other", "own")
        return rows.select("bucket", "doc_id", own_block, every).select("bucket", F.col(x).alias("x"), F.col(y).alias("y"), "doc_id", F.lit(outer).alias("outer"))

    both = dealt(placed.where("outside"), "outside_blocks", "all_blocks", True).unionAll(dealt(placed, "all_blocks", "outside_blocks", False))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(group: pa.Table) -> Iterator[tuple]:
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
            ids, outer = group.column("doc_id").to_numpy(), np.array(group.column("outer").to_pylist())
            left, right = np.flatnonzero(outer), np.flatnonzero(~outer)
            if not left.size or not right.size:
                return
            shared = shared_counts([sets[i] for i in left], [sets[i] for i in right]).astype(np.int64)
            sizes = np.array([x.size for x in sets])
            near = 100 * shared >= percent * (sizes[left][:, None] + sizes[right] - shared)
            linked = np.zeros((len(sets), len(sets)), bool)
            linked[np.ix_(left, right)] = near
            for a, b in zip(ids.tolist(), ids[local_roots(linked | linked.T)].tolist(), strict=True):
                if a != b:
                    yield min(a, b), max(a, b)

        return arrow_rows((row for group in runs(batches, ("bucket", "x", "y")) for row in one(group)), pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    keys = ["bucket", "x", "y"]
    compared = both.join(shingle_sets(docs, found.select("doc_id").distinct(), shingle), "doc_id")
    return compared.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long").distinct()


def shingle_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """The full shingle sets of the ``wanted`` documents: doc_id and shingles, 8 bytes each."""
    wanted = written(wanted, "wanted")
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted

    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return arrow_rows(((doc_id, shingle_set(text, shingle).tobytes()) for doc_id, text in texts(batches)),
                          pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())]))

    return written(docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(shingles, "doc_id long, shingles binary"), "shingles")


def confirm_pairs(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` of their union."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = np.intersect1d(x, y, assume_unique=True).size
                linked.append(100 * shared >= percent * (x.size + y.size - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    sets = shingle_sets(docs, wanted, shingle)
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose sets of ``shingle``-word runs overlap by at least ``percent`` of their union.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the
    group. Letters A-Z count as a-z. Texts without words, null ones included,
    have no shingles and are groups of their own. Documents of equal sets are
    linked without comparison, however many there are. doc_id is to be unique;
    rows without one are returned without a group.
    """
    signed = written(sign_documents(docs, shingle), "signatures")
    filled = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = written(filled.groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("first_id")), "sets")
    distinct = signed.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    # Five standard errors of the estimate are allowed for.
    margin = 5 * (percent / 100 * (1 - percent / 100) / N_MINIMA) ** 0.5
    members = bucket_members(distinct)
    pairs = written(likely_pairs(central_pairs(members), distinct, percent / 100 - margin), "pairs")
    groups = connected_components(confirm_pairs(pairs, docs, shingle, percent))
    more = written(remaining_links(members, groups, docs, shingle, percent), "more-links")
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionAll(more))
    roots = sets.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select("set_id", "n_shingles", F.coalesce("root", "first_id").alias("root"))
    return signed.join(roots, ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of smallest doc_id of each group; rows without doc_id stay."""
    copies = group_near_duplicates(docs, shingle, percent).filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by three-word shingles at a similarity of 0.85, and whether it is the one to keep."""
    groups = group_near_duplicates(documents(spark, data_dir), 3, 85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
