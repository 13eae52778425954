"""Shared beginnings of conversations as a weighted prefix trie.

Conversations that start with the same turns can be trained on in one packed
tree, each shared turn once. The trie is built from whole sequences: identical
conversations collapse into one weighted sequence first, so a conversation that
occurs a million times costs as much as one that occurs once. Sequences that
are proper prefixes of others drop out by an anti-join, which leaves the
leaves; the prefixes of the weighted sequences are then summed into nodes.

A prefix is named by 128 bits: the exclusive-or of one hash per turn and place.
Texts themselves are never shuffled here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptrace.llm.tables import arrow_rows, written

NAME = ["name_a", "name_b"]
PARENT = ["parent_a", "parent_b"]
WORD = r"[^\x20\x09-\x0D]+"
LIST_SHIFT = 8  # an end list is kept in pieces of up to 2^8 neighbouring conversation ids
NO_ENDS = hashlib.sha256(b"").hexdigest()


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation: conv_id, depth, its name, its parent's name, and the words of its last turn.

    ``turns`` has conv_id, turn, role and text; turns count in order of
    ``turn``, null first, and rows that share one in an order fixed by their
    content. A null role or text is empty. ``conversations`` (conv_id) adds
    conversations without turns. Rows without conv_id belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = said.withColumn("depth", F.row_number().over(in_order).cast("long")).select(
        "conv_id", "depth", "words", F.xxhash64("a", "b", "depth").alias("a"), F.xxhash64("depth", "b", "a").alias("b"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    named = placed.select("conv_id", "depth", "words", "a", "b", F.bit_xor("a").over(so_far).alias("name_a"), F.bit_xor("b").over(so_far).alias("name_b"))
    steps = named.select("conv_id", "depth", *NAME, F.col("name_a").bitwiseXOR(F.col("a")).alias("parent_a"),
                         F.col("name_b").bitwiseXOR(F.col("b")).alias("parent_b"), "words")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionAll(conversations.select("conv_id"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = ids.where("conv_id IS NOT NULL").distinct().select("conv_id", zero, zero, zero, none, none, zero)
    return steps.unionAll(roots)


def end_lists(whole: DataFrame) -> DataFrame:
    """Conversations that end at each node, in ascending pieces: the node's name, ``piece`` and ``conv_ids``."""
    return whole.groupBy(*NAME, F.shiftright("conv_id", LIST_SHIFT).alias("piece")).agg(F.array_sort(F.collect_list("conv_id")).alias("conv_ids"))


def end_digests(lists: DataFrame) -> DataFrame:
    """SHA-256 of each node's end list, ids comma-joined: the node's name and ``ends_sha256``.

    A digest needs its input in order, so the pieces of one list stream through
    one task, which holds one batch at a time.
    """
    schema = pa.schema([("name_a", pa.int64()), ("name_b", pa.int64()), ("ends_sha256", pa.string())])

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            current, ends = None, None
            for a, b, ids in chain.from_iterable(zip(*(batch.column(c).to_pylist() for c in (*NAME, "conv_ids")), strict=True) for batch in batches):
                if (a, b) != current:
                    if current:
                        yield *current, ends.hexdigest()
                    current, ends = (a, b), hashlib.sha256()
                else:
                    ends.update(b",")
                ends.update(",".join(map(str, ids)).encode())
            if current:
                yield *current, ends.hexdigest()

        return arrow_rows(rows(), schema)

    return lists.repartition(*NAME).sortWithinPartitions(*NAME, "piece").mapInArrow(digest, "name_a long, name_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations (see ``prefixes`` for the input).

    Returns conv_id (the smallest that starts with the prefix), depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and
    ends_sha256. ``saved_tokens`` are the words that need not be repeated in
    the node's subtree if each shared turn is kept once. The root has depth 0.
    No conversations give no rows.
    """
    steps = written(prefixes(turns, conversations), "prefixes")
    whole = written(steps.groupBy("conv_id").agg(F.max(F.struct("depth", *NAME)).alias("end")).select("conv_id", "end.*"), "conversation-ends")
    sequences = written(whole.groupBy(*NAME).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.max("depth").alias("length")), "sequences")
    weighted = written(steps.join(sequences.select("conv_id", "n", "length"), "conv_id"), "weighted-prefixes")

    inner = weighted.where("depth < length").select(*NAME).distinct()
    leaves = sequences.join(inner, NAME, "left_anti").select("conv_id", F.lit(1).cast("long").alias("leaf"))
    nodes = written(weighted.join(leaves, "conv_id", "left").groupBy(*NAME).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"),
        F.max("words").alias("words"), F.sum("n").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves")), "nodes")

    # Each node's own saving is booked on the sequence that holds its smallest conversation, so it counts once however many sequences pass it.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("own"))
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    saved = weighted.join(own, ["conv_id", "depth"], "left").select(*NAME, F.sum(F.coalesce("own", F.lit(0))).over(below).alias("saved"))
    saved = saved.groupBy(*NAME).agg(F.sum("saved").alias("saved_tokens"))
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("name_a"), F.col("parent_b").alias("name_b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("name_a").alias("parent_a"), F.col("name_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))

    def or_none(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("long").alias(column)

    found = nodes.join(parents, PARENT, "left").join(children, NAME, "left").join(saved, NAME, "left").join(end_digests(end_lists(whole)), NAME, "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", or_none("n_children"), or_none("n_leaves"), or_none("saved_tokens"),
                        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
