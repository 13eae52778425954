"""Written intermediate tables and Arrow output shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hoptrace.session import work_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's shared checkpoint folder and continue from that copy.

    What comes before runs once, and the copy outlives lost executors.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(batches: Iterable[pa.RecordBatch], key: str = "doc_id", text: str = "text") -> Iterator[tuple[int | None, str]]:
    """Key and text of every row, one at a time; a null text is empty."""
    for batch in batches:
        for k, t in zip(batch.column(key), batch.column(text), strict=True):
            yield k.as_py(), t.as_py() or ""


def arrow_rows(rows: Iterable[tuple], schema: pa.Schema, most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Record batches of the rows, cut once their strings and bytes reach ``most_bytes`` (or 20,000 rows)."""
    held: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, (str, bytes)))
        if size >= most_bytes or len(held) == 20_000:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def runs(batches: Iterable[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Consecutive rows of equal ``keys``, a table each; a run may span batches."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        for start, end in zip([0, *changes.tolist()], [*changes.tolist(), len(batch)], strict=True):
            key = tuple(int(c[start]) for c in columns)
            if held and key != current:
                yield pa.Table.from_batches(held)
                held = []
            current = key
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
