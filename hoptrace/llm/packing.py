"""Packing of encoded documents into sequences of fixed length by cutting-stock patterns.

Documents are cut into full sequences and one shorter rest each. The rests are
counted in length classes, a table whose size depends on the sequence length
alone. A linear program over that histogram chooses how often each pattern (a
mix of classes that fits one sequence) is used: a knapsack recursion prices the
classes and proposes the next pattern until none saves sequences. Patterns are
rounded down, the few rests left over are packed first-fit, and ranked
documents take the places of their class.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoptrace.llm.encoding import BYTE_VOCABULARY, encoder, vocabulary_path
from hoptrace.llm.tables import arrow_rows, documents, texts, written

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, "
          "size_class int, task int, task_rank long")
PIECES_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                          ("doc_tokens", pa.int64()), ("ids", pa.binary()), ("size_class", pa.int32()), ("task", pa.int32()),
                          ("task_rank", pa.int64())])
PLACED = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable mix of classes that fits ``room``, by dynamic programming over the room used."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    n_fitting = np.searchsorted(sizes, np.arange(room + 1), side="right").tolist()
    for used in range(1, room + 1):
        best[used] = best[used - 1]
        if fits := n_fitting[used]:
            options = best[used - sizes[:fits]] + values[:fits]
            k = int(options.argmax())
            if options[k] > best[used]:
                best[used], taken[used] = options[k], k
    counts, used = np.zeros(len(sizes), dtype=np.int64), room
    while used > 0:
        if taken[used] < 0:
            used -= 1
        else:
            counts[taken[used]] += 1
            used -= sizes[taken[used]]
    return float(best[room]), counts


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, room: int, gap: float = 0.001) -> list[tuple[int, np.ndarray]]:
    """Patterns (times used, count per class) that place all of ``demand``; ``sizes`` ascend and are at most ``room``.

    Column generation with the simplex method. The best new pattern's value v
    bounds the saving still possible: no solution needs less than 1 / v of the
    present sequences. The search ends once v is below 1 + ``gap``.
    """
    patterns = np.diag(room // sizes)
    inverse = np.diag(1.0 / (room // sizes))
    used = inverse @ demand
    while True:
        value, pattern = best_pattern(inverse.sum(axis=0), sizes, room)
        if value <= 1 + gap:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        step, row = ratios[out], inverse[out] / change[out]
        used -= step * change
        used[out] = step
        inverse -= np.outer(change, row)
        inverse[out] = row
        patterns[:, out] = pattern
    result, left = [], demand.astype(np.int64).copy()
    for times, pattern in zip(np.floor(np.maximum(used, 0) + 1e-6).astype(np.int64), patterns.T, strict=True):
        wanted = pattern > 0
        if times := int(min([times, *(left[wanted] // pattern[wanted])])):
            result.append((times, pattern.copy()))
            left -= times * pattern
    while left.any():
        pattern, free = np.zeros_like(left), room
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], free // sizes[k])
            free -= int(pattern[k] * sizes[k])
        wanted = pattern > 0
        times = int((left[wanted] // pattern[wanted]).min())
        result.append((times, pattern))
        left -= times * pattern
    return result


def places(histogram: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Where the ranked pieces of each class go: (size_class, from_rank, to_rank, first_sequence, per_sequence)."""
    sizes = np.array(sorted(histogram), dtype=np.int64)
    demand = np.array([histogram[k] for k in sizes], dtype=np.int64)
    given, rows, sequence = np.zeros_like(demand), [], 0
    for times, pattern in solve_patterns(sizes, demand, room) if len(sizes) else []:
        for k in np.flatnonzero(pattern):
            taken = times * int(pattern[k])
            rows.append((int(sizes[k]), int(given[k]), int(given[k]) + taken, sequence, int(pattern[k])))
            given[k] += taken
        sequence += times
    return rows


def encode_pieces(docs: DataFrame, vocabulary: str, end_id: int, length: int, grain: int) -> DataFrame:
    """Each document's ids with ``end_id``, cut into pieces of at most ``length``; pieces are ranked by class within their task."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end, task = encoder(vocabulary), struct.pack("<I", end_id), TaskContext.get().partitionId()
        ranks = [0] * (length // grain + 2)

        def rows() -> Iterator[tuple]:
            for doc_id, text in texts(batches):
                ids = tokens.encode_bytes(text) + end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at:at + 4 * length]
                    size = -(-len(piece) // (4 * grain))
                    yield doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece, size, task, ranks[size]
                    ranks[size] += 1

        return arrow_rows(rows(), PIECES_ARROW)

    return docs.select("doc_id", "text").mapInArrow(encode, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, length: int = 2048, grain: int = 16, with_ids: bool = True) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``length`` ids.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids_crc32, doc_tokens (ids of the document with ``end_id``),
    sequence_id, offset (its place in the sequence, from 0 without gaps) and
    ids (little-endian unsigned 32-bit integers; only ``with_ids``). ``grain`` is the width of a
    length class, a divisor of ``length``. A null text is empty and takes one
    id; repeated rows are packed each; other columns are not read; an empty
    table gives an empty table.
    """
    if length % grain:
        raise ValueError("grain must divide length")
    pieces = written(encode_pieces(docs, vocabulary, end_id, length, grain), "pieces")
    # Places are found on rows without ids, so the ids are shuffled only once.
    placed, key = place_pieces(pieces.drop("ids"), length, grain), ["size_class", "task", "task_rank"]
    return placed.join(pieces.select(*key, "ids"), key).select(*PLACED, "ids") if with_ids else placed.select(*PLACED)


def place_pieces(pieces: DataFrame, length: int, grain: int) -> DataFrame:
    """Add sequence_id and offset to the ``pieces`` (size_class, task, task_rank, length)."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("size_class", "task").agg(F.count("*").alias("n"))
    histogram = {r["size_class"]: r["n"] for r in counts.groupBy("size_class").agg(F.sum("n").alias("n")).collect()}
    # At most length / grain classes and about twice as many patterns, however many documents there are.
    slots = spark.createDataFrame(places(histogram, length // grain),
                                  "slot_class int, from_rank long, to_rank long, first_sequence long, per_sequence long")
    before = F.coalesce(F.sum("n").over(Window.partitionBy("size_class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = (pieces.join(counts.select("size_class", "task", before.alias("before")), ["size_class", "task"])
              .withColumn("rank", F.col("before") + F.col("task_rank")))
    placed = ranked.join(F.broadcast(slots), (F.col("size_class") == F.col("slot_class")) & (F.col("rank") >= F.col("from_rank"))
                         & (F.col("rank") < F.col("to_rank")))
    sequence = F.col("first_sequence") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("per_sequence"))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("size_class"), "rank").rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("sequence_id", sequence)
            .withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))))


def packed_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    return pack_documents(documents(spark, data_dir), vocabulary_path(BYTE_VOCABULARY), with_ids=False)
