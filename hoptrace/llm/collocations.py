"""Phrases whose words occur together far more often than apart.

Texts become a weighted de Bruijn graph: nodes are runs of three words, and each
run of four words is an edge between the two nodes that overlap in it. Only
these longest runs are counted in the texts, one for each word; where a piece
of text ends, the run that starts there is shorter. The count of a shorter
phrase is then the flow through it: the edges that begin with it, plus the
pieces that end in it. Chains of frequent edges without branches are compacted
into fixed passages, such as licence lines.

Most runs in a corpus occur once. A first pass therefore counts pairs of words
by their hashes, and texts are also cut where a pair is too rare to lie in a
frequent phrase. That changes no count of a frequent phrase, and leaves few
distinct runs to shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoptrace.llm.hashing import mix
from hoptrace.llm.tables import arrow_rows, documents, written

LONGEST = 4
TOKEN = re.compile(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]")
PIECE_ENDS = (b".", b",", b";", b":", b"!", b"?", b"\n", b"\v", b"\f", b"\r")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
KEY = ["lang", "phrase"]
MARKS = 2**27  # frequent pairs are marked in a table of 2^27 bits (16 MB), whatever their number
MARKS_A_ROW = 2**16
WORDS_AT_ONCE = 1_000_000


def numbered_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Whole texts of about a million words at a time: their lang, distinct words, and the words' numbers in order.

    Number 0 ends each piece of text.
    """
    held: dict[str, tuple[dict[bytes, int], list[int]]] = {}
    n_words = 0

    def finished() -> Iterator[tuple[str, list[bytes], np.ndarray]]:
        for lang, (known, numbers) in held.items():
            yield lang, [b"", *list(known)[len(PIECE_ENDS):]], np.array(numbers, np.int64)

    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang"), strict=True):
            known, numbers = held.setdefault(lang.as_py(), (dict.fromkeys(PIECE_ENDS, 0), []))
            tokens = TOKEN.findall((text.as_py() or "").encode().translate(LOWER))
            numbers.extend([known.setdefault(token, len(known) - len(PIECE_ENDS) + 1) for token in tokens])
            numbers.append(0)
            n_words += len(tokens)
            if n_words >= WORDS_AT_ONCE:
                yield from finished()
                held, n_words = {}, 0
    yield from finished()


def pair_hashes(lang: str, words: list[bytes], numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word with the next one, and whether both are in the same piece of text."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[numbers]
    return mix(hashes[:-1] + mix(hashes[1:] + np.uint64(xxhash.xxh3_64_intdigest(lang)))), (numbers[:-1] > 0) & (numbers[1:] > 0)


def mark_frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A table of bits in which every pair of words that occurs ``least`` times or more is marked at its hash.

    A rare pair may be marked too if it falls on the same bit.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in numbered_words(batches):
            pairs, inside = pair_hashes(*found)
            pairs, n = np.unique(pairs[inside], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for row, places in zip(batch.column("row").to_pylist(), batch.column("places"), strict=True):
                    marks = np.zeros(MARKS_A_ROW, bool)
                    marks[places.values.to_numpy()] = True
                    yield row, np.packbits(marks).tobytes()

        return arrow_rows(rows(), pa.schema([("row", pa.int64()), ("marks", pa.binary())]))

    frequent = docs.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.col("pair").bitwiseAND(F.lit(MARKS - 1))
    rows = frequent.groupBy(F.floor(place / MARKS_A_ROW).alias("row")).agg(F.collect_set((place % MARKS_A_ROW).cast("int")).alias("places"))
    table = np.zeros((MARKS // MARKS_A_ROW, MARKS_A_ROW // 8), np.uint8)
    for row in rows.select("row", "places").mapInArrow(pack, "row long, marks binary").toLocalIterator():
        table[row.row] = np.frombuffer(row.marks, np.uint8)
    return table.reshape(-1)


def longest_runs(docs: DataFrame, least: int) -> DataFrame:
    """How often each run of four words, or of fewer at the end of a piece, occurs per lang: lang, phrase, size and f.

    Every word of ``docs`` (text, lang) starts exactly one run. A piece also
    ends between two words that occur together fewer than ``least`` times.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    marks = docs.sparkSession.sparkContext.broadcast(mark_frequent_pairs(docs, least))

    def runs(lang: str, words: list[bytes], numbers: np.ndarray) -> Iterator[tuple]:
        pairs, inside = pair_hashes(lang, words, numbers)
        place = (pairs & np.uint64(MARKS - 1)).astype(np.int64)
        goes_on = np.pad(inside & (marks.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool), (0, LONGEST))
        run = np.zeros((LONGEST, len(numbers)), np.int64)
        run[0] = numbers
        reached = numbers > 0
        for i in range(1, LONGEST):
            reached = reached & goes_on[i - 1:i - 1 + len(numbers)]
            run[i, :len(numbers) - i] = np.where(reached[:len(numbers) - i], numbers[i:], 0)
        run = run[:, numbers > 0]
        # Runs are told apart by their words' numbers, two and two in one integer.
        _, x = np.unique(run[0] << 32 | run[1], return_inverse=True)
        second, y = np.unique(run[2] << 32 | run[3], return_inverse=True)
        _, at, f = np.unique(x * len(second) + y, return_index=True, return_counts=True)
        for found, n in zip(run[:, at].T.tolist(), f.tolist(), strict=True):
            found = [words[number] for number in found if number]
            yield lang, b" ".join(found).decode(), len(found), n

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return arrow_rows((row for found in numbered_words(batches) for row in runs(*found)),
                          pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("f", pa.int64())]))

    return docs.mapInArrow(count, "lang string, phrase string, size int, f long").groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))


def phrase_counts(runs: DataFrame, least: int) -> DataFrame:
    """All phrases of up to four words that occur at least ``least`` times: lang, phrase, size and f.

    Level by level, the longer phrases' counts flow to what they begin with and
    meet those of the pieces that end there.
    """
    frequent, longer = None, None
    for size in range(LONGEST, 0, -1):
        level = runs.where(F.col("size") == size).select(*KEY, "f")
        if longer is not None:
            flow = longer.select("lang", F.substring_index("phrase", " ", size).alias("phrase"), "f")
            level = written(flow.unionAll(level).groupBy(*KEY).agg(F.sum("f").alias("f")), "phrase-counts")
        longer = level
        kept = level.where(F.col("f") >= least).select(*KEY, F.lit(size).alias("size"), "f")
        frequent = kept if frequent is None else frequent.unionAll(kept)
    return written(frequent, "frequent-phrases")


def part(start: int | Column, length: int | Column) -> Column:
    """``length`` words of the phrase from word ``start`` (from 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def fixed_passages(frequent: DataFrame) -> DataFrame:
    """Compact chains of edges that always follow each other: lang, phrase (of four words) and ``passage_words``.

    An edge continues in the next one if both occur exactly as often as the
    three words between them, so nothing branches off, joins or ends there.
    Each round doubles the length of the known chains. An edge outside of any
    chain is a passage of four words.
    """
    edges = frequent.where(F.col("size") == LONGEST).select("lang", "phrase", "f", part(1, LONGEST - 1).alias("tail"), part(2, LONGEST - 1).alias("head"))
    nodes = frequent.where(F.col("size") == LONGEST - 1).select("lang", F.col("phrase").alias("head"), "f")
    follows = edges.select("lang", F.col("tail").alias("head"), "f", F.col("phrase").alias("next"))
    jumps = written(edges.select(*KEY, "head", "f").join(nodes, ["lang", "head", "f"]).join(follows, ["lang", "head", "f"])
                    .select(*KEY, "next", F.lit(1).cast("long").alias("steps")), "chains")
    before = None
    while before != (before := jumps.agg(F.sum("steps")).first()[0]):
        onward = jumps.select("lang", F.col("phrase").alias("next"), F.col("next").alias("after"), F.col("steps").alias("more"))
        jumps = written(jumps.join(onward, ["lang", "next"], "left").select(
            *KEY, F.coalesce("after", "next").alias("next"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), "chains")
    lengths = jumps.groupBy("lang", "next").agg((F.max("steps") + LONGEST).alias("passage_words"))
    chained = jumps.join(lengths, ["lang", "next"]).select(*KEY, "passage_words")
    return chained.unionAll(lengths.select("lang", F.col("next").alias("phrase"), "passage_words"))


def collocations(docs: DataFrame, least: int = 30, inside_percent: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two to four words of each lang of ``docs`` (text, lang).

    Letters A-Z count as a-z; phrases don't cross punctuation or line ends. A
    phrase with count ``a`` of at least ``least`` scores 2,000,000 a / (l + r)
    for the counts l and r of its two parts, at the weakest cut. It is left out
    if ``inside_percent`` of its occurrences or more lie in one longer phrase.
    Returns lang, rank, phrase, a, l, r, n (words of the lang), score and
    passage_words, the length of the fixed passage that a phrase of four words
    belongs to. A null text is empty, a null lang is ``und``.
    """
    runs = written(longest_runs(docs, least), "word-runs")
    totals = runs.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = phrase_counts(runs, least)
    candidates = frequent.where("size > 1")

    inner = [F.struct(part(start, size).alias("phrase"), F.lit(size).alias("part_size")) for size in range(2, LONGEST) for start in range(1, LONGEST - size + 2)]
    inside = candidates.where("size > 2").select("lang", "f", "size", F.explode(F.array(*inner)).alias("p"))
    inside = inside.where("p.part_size < size AND size(split(p.phrase, ' ')) = p.part_size").groupBy("lang", "p.phrase").agg(F.max("f").alias("longer"))
    free = candidates.join(inside, KEY, "left").where(f"longer IS NULL OR 100 * longer < {inside_percent} * f")

    cuts = free.select(*KEY, F.col("f").alias("a"), "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        *KEY, "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    counts = frequent.select("lang", "phrase", "f")
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    # Exact beyond 64 bits: the product is a decimal of 38 digits, and div floors it.
    cuts = cuts.withColumn("score", F.expr("(CAST(2000000 AS DECIMAL(8, 0)) * CAST(a AS DECIMAL(20, 0))) div CAST(l + r AS DECIMAL(20, 0))"))
    scored = cuts.groupBy(*KEY, "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(*KEY, "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").join(fixed_passages(frequent), KEY, "left").select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "passage_words")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(documents(spark, data_dir))
