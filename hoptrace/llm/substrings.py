"""Removal of long passages that occur more than once, by recompression.

Texts are sequences of word hashes. Rounds of recompression name runs of equal
symbols, then pairs of neighbours, by hashes of what they stand for. Names need
no shared dictionary that way: equal passages get equal names everywhere, save
for a few symbols at their ends. Every window of consecutive words takes the
highest symbol that its own words determine as its anchor. Windows are brought
together by anchor and compared there, so each anchor's windows travel as one
row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptrace.llm.hashing import KNOWN_WORDS, WORD, mix
from hoptrace.llm.tables import arrow_rows, documents, written

ROUNDS = 8
CHECK_BYTES = 6  # kept of a window's hash beside the 64 bits of its anchor's name
KNOWN = np.uint64(1 << 47)  # marks a window that was found twice before it was sent
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    result = np.full(n, base)
    result[:1] = 1
    return np.multiply.accumulate(result)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` consecutive words, from differences of a running sum."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE, len(words)), dtype=np.uint64)])
    n = len(words) - length + 1
    return mix((sums[length:] - sums[:n]) * powers(INVERSE, n))


def name_runs(symbols: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Name each run of equal symbols; returns the names and the run of each symbol. ``opens``: a text begins here."""
    begins = opens.copy()
    begins[1:] |= symbols[1:] != symbols[:-1]
    first = np.flatnonzero(begins)
    lengths = np.diff(np.append(first, len(symbols))).astype(np.uint64)
    return np.where(lengths > 1, mix(symbols[first] + lengths), symbols[first]), np.cumsum(begins) - 1


def anchors(words: np.ndarray, opens: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Name and place of the anchor of every window of ``length`` words.

    ``low`` and ``high`` bound the symbols that a window's own words determine,
    whatever stands around it; each round may cost one symbol at either end.
    The anchor is the first symbol of the last round that leaves one.
    """
    n = len(words) - length + 1
    names, at = mix(words[:n]), np.arange(n)
    symbols, of = name_runs(words, opens)
    starts = np.flatnonzero(np.diff(of, prepend=-1))
    low, high = of[:n] + 1, of[length - 1:]
    opens = opens[starts]
    for level in range(ROUNDS + 1):
        found = low < high
        chosen = low[found]
        names[found] = mix(symbols[chosen] + np.uint64(level + 1))
        at[found] = starts[chosen]
        # Symbols are split into two halves at random; a left one and a right one after it make a pair.
        left = (mix(symbols ^ np.uint64(level + 101)) & np.uint64(1)).astype(bool)
        second = np.zeros(len(symbols), bool)
        second[1:] = left[:-1] & ~left[1:] & ~opens[1:]
        of = np.append(np.cumsum(~second) - 1, len(symbols) - second.sum())
        last = np.maximum(high - 1, 0)
        inside = np.minimum(low, len(symbols) - 1)
        low, high = np.where(left[inside], of[inside], of[inside + 1]), np.where(left[last], of[last], of[last] + 1)
        low[~found], high[~found] = 0, 0
        first = np.flatnonzero(~second)
        paired = np.append(second[1:], False)[first]
        following = symbols[np.minimum(first + 1, len(symbols) - 1)]
        symbols = np.where(paired, mix(symbols[first] * BASE + following), symbols[first])
        starts, opens = starts[first], opens[first]
    return names, at


def ranges(marked: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each stretch of marked places; ``breaks``: a stretch can't reach here from before."""
    first = marked & np.append(True, ~marked[:-1] | breaks[1:])
    last = marked & np.append(~marked[1:] | breaks[1:], True)
    return np.flatnonzero(first), np.flatnonzero(last)


ROWS = "name long, key long, at int, until int, checks binary"
RANGES = pa.schema([("key", pa.int64()), ("at", pa.int32()), ("until", pa.int32())])


def anchored_windows(keys: list[int], texts: list[list[str]], length: int) -> Iterator[pa.RecordBatch]:
    """Rows of the windows of some texts, each text at least ``length`` words long.

    A row holds the windows (``at`` to ``until``) of one anchor with their
    checks. Windows that repeat among these texts are settled here: rows
    without checks say where they are, and only the first of them is sent on.
    """
    words = KNOWN_WORDS.of(list(chain.from_iterable(texts)))
    sizes = np.array([len(t) for t in texts])
    first = np.cumsum(sizes) - sizes
    opens = np.zeros(len(words), bool)
    opens[first] = True
    text = np.repeat(np.arange(len(texts)), sizes)
    hashes = window_hashes(words, length)
    names, at = anchors(words, opens, length)
    n = len(hashes)
    valid = text[:n] == text[length - 1:]
    place = np.arange(n) - first[text[:n]]
    key = np.array(keys, np.int64)[text[:n]]
    hashes, names, at, place, key = hashes[valid], names[valid], at[valid], place[valid], key[valid]
    _, leader, same, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    repeated = counts[same] > 1
    new_text = np.append(True, place[1:] != place[:-1] + 1)
    a, b = ranges(repeated, new_text)
    yield pa.RecordBatch.from_arrays([pa.array(mix(key[a].view(np.uint64)).view(np.int64)), pa.array(key[a]), pa.array(place[a], pa.int32()),
                                      pa.array(place[b], pa.int32()), pa.nulls(len(a), pa.binary())], names=["name", "key", "at", "until", "checks"])
    sent = np.zeros(len(hashes), bool)
    sent[leader] = True
    a, b = ranges(sent, new_text | np.append(True, (at[1:] != at[:-1]) | (names[1:] != names[:-1])))
    checks = np.where(repeated, hashes | KNOWN, hashes & ~KNOWN)[sent]
    data = np.ascontiguousarray(checks.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CHECK_BYTES])
    offsets = np.append(0, np.cumsum(b - a + 1)).astype(np.int32) * CHECK_BYTES
    blobs = pa.Array.from_buffers(pa.binary(), len(a), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    yield pa.RecordBatch.from_arrays([pa.array(names[a].view(np.int64)), pa.array(key[a]), pa.array(place[a], pa.int32()),
                                      pa.array(place[b], pa.int32()), blobs], names=["name", "key", "at", "until", "checks"])


def repeated_ranges(rows: pa.Table) -> pa.RecordBatch:
    """Where the windows of ``rows`` repeat; all rows of an anchor must be there."""
    settled = rows.filter(rows["checks"].is_null())
    rows = rows.filter(rows["checks"].is_valid()).combine_chunks()
    name, key, at, until = (rows[c].to_numpy() for c in ("name", "key", "at", "until"))
    data = np.frombuffer(b"".join(rows["checks"].to_pylist()), np.uint8).reshape(-1, CHECK_BYTES)
    checks = np.zeros((len(data), 8), np.uint8)
    checks[:, :CHECK_BYTES] = data
    checks = checks.view("<u8").ravel()
    sizes = until - at + 1
    row = np.repeat(np.arange(len(at)), sizes)
    known = (checks & KNOWN) > 0
    _, same, counts = np.unique(mix(name.view(np.uint64))[row] + (checks & ~KNOWN), return_inverse=True, return_counts=True)
    repeated = (counts > 1)[same] | known
    place = at[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    a, b = ranges(repeated, np.append(True, row[1:] != row[:-1])) if len(row) else (row, row)
    columns = [np.concatenate([x, settled[c].to_numpy()]) for x, c in ((key[row[a]], "key"), (place[a], "at"), (place[b], "until"))]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RANGES, strict=True)], schema=RANGES)


def find_repeats(keyed: DataFrame, length: int, chars: int = 3_000_000, rows_held: int = 100_000) -> DataFrame:
    """Stretches of window starts that repeat: key, at, until. ``keyed`` has key and text."""

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column("key"), batch.column("text"), strict=True):
                words = WORD.findall(text.as_py() or "")
                if len(words) >= length:
                    keys.append(key.as_py())
                    held.append(words)
                    size += len(text.as_py())
                if size >= chars:
                    yield from anchored_windows(keys, held, length)
                    keys, held, size = [], [], 0
        if held:
            yield from anchored_windows(keys, held, length)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            names = batch.column("name").to_numpy()
            if sum(map(len, held)) >= rows_held and names[0] != names[-1]:
                ready = int(np.searchsorted(names, names[-1]))  # the last anchor may go on in the next batch
                held[-1] = batch.slice(0, ready)
                yield repeated_ranges(pa.Table.from_batches(held))
                held = [batch.slice(ready)]
        if held:
            yield repeated_ranges(pa.Table.from_batches(held))

    anchored = keyed.mapInArrow(name, ROWS).repartition("name").sortWithinPartitions("name")
    return anchored.mapInArrow(compare, "key long, at int, until int")


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove each word of ``docs`` (doc_id, text) that a repeated window of ``length`` words covers.

    A window repeats if its words, unchanged, also start anywhere else, in the
    same text or another; all are judged on the input. Returns doc_id, n_words,
    n_removed and kept_text (the words left, joined by one space). Null texts
    have no words. Repeated rows are copies of each other like any other texts.
    """
    keyed = docs.select("doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))
    repeats = written(find_repeats(keyed.select("key", "text"), length), "repeats")
    # Rows of one key are one text: its stretches number at most as many as its words.
    by_text = repeats.distinct().groupBy("key").agg(F.sort_array(F.collect_list(F.struct("at", "until"))).alias("stretches"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text, stretches in zip(*(batch.column(c) for c in ("doc_id", "text", "stretches")), strict=True):
                    words, kept, done = WORD.findall(text.as_py() or ""), [], 0
                    for s in stretches.as_py() or []:
                        kept += words[done:s["at"]]
                        done = max(done, s["until"] + length)
                    kept += words[done:]
                    yield doc_id.as_py(), len(words), len(words) - len(kept), " ".join(kept)

        schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])
        return arrow_rows(rows(), schema)

    joined = keyed.join(by_text, "key", "left").select("doc_id", "text", "stretches")
    return joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats in windows of 35 words, and a digest of what is left."""
    return remove_repeats(documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
