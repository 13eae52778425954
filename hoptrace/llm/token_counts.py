"""Token counts of whole texts, without keeping the ids.

An Arrow function counts batch by batch. Long texts are split at places that
no token crosses, and the pieces are dealt into batches of about equal size,
so that a batch's memory does not depend on how long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptrace.llm.encoding import BYTE_VOCABULARY, encoder, safe_pieces, vocabulary_path
from hoptrace.llm.tables import arrow_rows, documents, texts

COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


def piece_batches(rows: Iterable[tuple[int | None, str]], most_chars: int) -> Iterator[list[tuple[int | None, str, bool]]]:
    """Lists of (doc_id, piece, whether it ends its text) holding about ``most_chars`` characters each."""
    batch: list[tuple[int | None, str, bool]] = []
    chars = 0
    for doc_id, text in rows:
        pieces = list(safe_pieces(text, most_chars))
        for i, piece in enumerate(pieces, 1):
            batch.append((doc_id, piece, i == len(pieces)))
            chars += len(piece)
            if chars >= most_chars:
                yield batch
                batch, chars = [], 0
    yield batch


def count_tokens(docs: DataFrame, vocabulary: str, batch_chars: int = 500_000) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes (UTF-8) and n_tokens.

    ``vocabulary`` is the path of a ``tokenizers`` file. No special tokens are
    added; their strings inside a text count as the file defines. A null text
    is empty and has no tokens. Repeated rows are counted each; other columns
    are not read. An empty table gives an empty table.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary)

        def rows() -> Iterator[tuple]:
            n_bytes = n_tokens = 0
            for batch in piece_batches(texts(batches), batch_chars):
                counts = tokens.count_batch([piece for _, piece, _ in batch])
                for (doc_id, piece, last), n in zip(batch, counts, strict=True):
                    n_bytes += len(piece.encode())
                    n_tokens += n
                    if last:
                        yield doc_id, n_bytes, n_tokens
                        n_bytes = n_tokens = 0

        return arrow_rows(rows(), COUNTS)

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = count_tokens(documents(spark, data_dir), vocabulary_path(BYTE_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
