"""Search for secrets in texts: known shapes, and strings that look random.

Known shapes are found by patterns. Other strings are judged by two character
Markov models, one of random strings and one of ordinary words and
identifiers: a string whose log-likelihood ratio favours random is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptrace.llm.tables import arrow_rows, documents, texts

# Kinds in the order in which spans of equal start are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")
LETTER = re.compile("[A-Za-z]")
UUID = re.compile("[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# Words, numbers and versions, joined by signs; letters and digits in turn, as in random keys, don't fit.
IDENTIFIER = "^[+/_-]*([A-Za-z]+[0-9]{0,4}|[0-9]{1,8}[a-z]{0,2})([+/_-]+([A-Za-z]+[0-9]{0,4}|[0-9]{1,8}[a-z]{0,2}))*[+/_-]*$"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
CODE = np.full(128, -1)
CODE[[ord(c) for c in ALPHABET]] = range(len(ALPHABET))

Span = tuple[int, int, str]


def labelled_samples(docs: DataFrame, n_docs: int = 20_000) -> DataFrame:
    """Strings for training (sample, random) from about ``n_docs`` documents, or all if there are fewer, chosen by hash.

    Ordinary strings are the documents' words and identifiers outside the known
    shapes of secrets. Since a corpus may hold few paths, dates or versioned
    names, some of its words are also joined to such. Random strings are digests
    of the documents in the usual encodings, random by construction.
    """
    # The id is hashed too, so that a large group of copies isn't chosen as a whole.
    share = min(1.0, n_docs / max(docs.count(), 1))
    chosen = docs.filter("text IS NOT NULL").filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**30)) < int(share * 2**30)).select("text")
    shapes = f"(?i:{ASSIGN.pattern})|{ACCESS.pattern}|{HEX.pattern}"
    found = chosen.select(F.split(F.regexp_replace("text", shapes, " "), r"[^A-Za-z0-9+/_-]+").alias("words")).selectExpr(
        "inline(transform(words, (w, i) -> struct(w AS sample, get(words, i + 1) AS next)))")
    named = found.filter(F.length("sample") >= 4).filter(F.col("sample").rlike(IDENTIFIER))
    words = named.select("sample")
    # One word in eight, with a date, a version and a number of its own.
    drawn = "xxhash64(sample, 'joined')"
    day = f"date_add(DATE'1990-01-01', int(pmod({drawn}, 16000)))"
    names = f"""transform(array('/', '_', '-', '+'), sign -> concat_ws(sign, sample, sample, concat('v', pmod({drawn}, 30)),
        concat(sample, pmod({drawn}, 100)), date_format({day}, 'yyyyMMdd'), translate(string({day}), '-', sign), sample))"""
    alone = named.filter("sample RLIKE '^[A-Za-z]+$'")
    joined = alone.filter("pmod(xxhash64(sample), 8) = 0").select(F.explode(F.expr(names)).alias("sample"))
    # Names of classes, functions and constants, from words that follow each other.
    cased = """array(concat(lower(sample), initcap(next), initcap(sample)), concat(initcap(next), upper(left(sample, 3)), initcap(next)),
        concat_ws('_', upper(sample), upper(next), upper(sample)))"""
    in_code = alone.filter("next RLIKE '^[A-Za-z]+$' AND pmod(xxhash64(sample, next), 8) = 0").select(F.explode(F.expr(cased)).alias("sample"))
    digest = F.sha2("text", 256)
    encoded = F.array(digest, F.upper(F.md5("text")), F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(F.sha1("text"))), "+/=", "-_"))
    return words.unionAll(joined).unionAll(in_code).withColumn("random", F.lit(False)).unionAll(chosen.select(F.explode(encoded).alias("sample"), F.lit(True).alias("random")))


def train_ratio(samples: DataFrame, lean: float = 0.03) -> np.ndarray:
    """Per pair of characters, log P(second | first) under random minus ordinary.

    P leans on how common the second character is by itself: by the share
    ``lean``, so that a pair missing in the samples doesn't decide alone, and
    further after a first character seldom seen. The counts that reach the driver are bounded by the alphabet,
    not by the samples. Characters outside the alphabet are ignored; without
    samples the ratio is 0 everywhere.
    """
    pair = F.expr("explode(transform(sequence(1, greatest(length(sample) - 1, 1)), i -> substring(sample, i, 2)))")
    # Equal strings are counted first, since most words recur.
    strings = samples.groupBy("random", "sample").agg(F.count("*").alias("n"))
    counts = strings.select("random", "n", pair.alias("pair")).groupBy("random", "pair").agg(F.sum("n").alias("count"))
    seen = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    for row in counts.filter("pair RLIKE '^[A-Za-z0-9+/_-]{2}$'").collect():
        seen[int(row["random"]), ALPHABET.index(row["pair"][0]), ALPHABET.index(row["pair"][1])] += row["count"]
    common = seen.sum(axis=1, keepdims=True) + 1
    common /= common.sum(axis=2, keepdims=True)
    seen += len(ALPHABET) * common
    chance = np.log((1 - lean) * seen / seen.sum(axis=2, keepdims=True) + lean * common)
    return chance[1] - chance[0]


def score(string: str, ratio: np.ndarray) -> float:
    """Log-likelihood ratio of a string over the alphabet: above 0 it looks random."""
    codes = CODE[np.frombuffer(string.encode("ascii"), np.uint8)]
    return float(ratio[codes[:-1], codes[1:]].sum())


def find_spans(text: str, ratio: np.ndarray | None = None, least_score: float = 12.0) -> list[Span]:
    """Secrets of a text as (start, end, kind), ordered by start, then kind; places are code points, the end is exclusive.

    Spans of known shapes may overlap. Strings that only look random are added
    where no known shape is; ``least_score`` 12 asks for odds of e^12 to 1.
    """
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if ratio is not None:
        known = sorted(spans)
        for m in CANDIDATE.finditer(text):
            # Long numbers (cards, phones) and UUIDs are no secrets of this kind.
            if LETTER.search(m[0]) and not UUID.fullmatch(m[0]) and score(m[0], ratio) >= least_score and not any(s < m.end() and m.start() < e for s, e, _ in known):
                spans.append((m.start(), m.end(), "random"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_documents(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``spans``, an array of (start, end, kind); null texts have none."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((doc_id, [dict(zip(("start", "end", "kind"), s, strict=True)) for s in find_spans(text, ratio)]) for doc_id, text in texts(batches))
        return arrow_rows(found, pa.schema([("doc_id", pa.int64()), ("spans", kind)]))

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def mask_text(text: str, spans: list[Span], mask: str) -> str:
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, ratio: np.ndarray, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask`` and, where there is one, ``n_chars`` counted again.

    All rows and columns stay; null texts stay null.
    """

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [t and mask_text(t, find_spans(t, ratio), mask) for t in batch.column("text").to_pylist()]
            new = {"text": pa.array(clean, pa.string())}
            if "n_chars" in batch.schema.names:
                new["n_chars"] = pa.array([t if t is None else len(t) for t in clean], pa.int64())
            yield pa.RecordBatch.from_arrays([new.get(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True)], names=batch.schema.names)

    return docs.mapInArrow(replace, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known shapes, a digest of their places, and all spans."""
    docs = documents(spark, data_dir)
    found = scan_documents(docs, train_ratio(labelled_samples(docs)))

    def listed(condition: str) -> Column:
        chosen = f"transform(filter(spans, s -> {condition}), s -> concat_ws(':', s.kind, s.start, s.end))"
        return F.array_join(F.expr(chosen), ",")

    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed("s.kind != 'random'"), 256).alias("base_sha256"), listed("true").alias("spans"))
