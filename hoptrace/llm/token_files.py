r"""Token ids as length-delimited binary records, with an index of their places.

A record is framed as

    length    8 bytes   of the body, little-endian unsigned
    checksum  4 bytes   masked CRC-32 of the length's bytes
    body                serialized sequence
    checksum  4 bytes   masked CRC-32 of the body
    \n        1 byte    end of record, set by Spark's text writer

and a body holds one byte of flags (1: it has a doc_id; 2: ids take four bytes
instead of two), the doc_id (8 bytes, signed) and the ids, all little-endian.
A checksum is masked by a rotation and an offset, since checksums of data that
contain checksums are weak. The files are written through Spark, so they land
on any storage that it reaches, and a lost task is simply written again.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoptrace.llm.encoding import WORD_VOCABULARY, encoder, vocabulary_path
from hoptrace.llm.tables import arrow_rows, documents, texts, written
from hoptrace.session import work_folder

HAS_ID, WIDE = 1, 2
HEADER, BODY, CHECK = struct.Struct("<QI"), struct.Struct("<Bq"), struct.Struct("<I")
INDEX = "file int, offset long, bytes long, doc_id long, file_start long, n_tokens long, ids_crc32 long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record, without its closing line feed."""
    wide = ids.size > 0 and int(ids.max()) > 0xFFFF
    flags = (doc_id is not None) * HAS_ID | wide * WIDE
    body = BODY.pack(flags, doc_id or 0) + ids.astype("<u4" if wide else "<u2").tobytes()
    length = struct.pack("<Q", len(body))
    return length + CHECK.pack(masked_checksum(length)) + body + CHECK.pack(masked_checksum(body))


def records(data: bytes) -> Iterator[tuple[int, int, int | None, np.ndarray]]:
    """Offset, size with frame, doc_id and ids of each record of a file; a damaged record raises ValueError."""
    at = 0
    while at < len(data):
        length, check = HEADER.unpack_from(data, at)
        if check != masked_checksum(data[at:at + 8]):
            raise ValueError(f"damaged length at byte {at}")
        body = data[at + HEADER.size:at + HEADER.size + length]
        end = at + HEADER.size + length + CHECK.size + 1
        if end > len(data) or CHECK.unpack_from(data, end - CHECK.size - 1)[0] != masked_checksum(body):
            raise ValueError(f"damaged record at byte {at}")
        flags, doc_id = BODY.unpack_from(body)
        yield at, end - at, doc_id if flags & HAS_ID else None, np.frombuffer(body, "<u4" if flags & WIDE else "<u2", offset=BODY.size)
        at = end


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str, file_bytes: int = 32 << 20) -> None:
    """Encode ``docs`` (doc_id, text), append ``end_id`` to each, and write the records to ``folder`` by ascending doc_id.

    Files take about ``file_bytes`` of text each and are in order by their
    number. A null text gives just the end id; rows without doc_id come first;
    rows that share a doc_id are all kept, next to each other.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = encoder(vocabulary), struct.pack("<I", end_id)
        framed = ((frame(doc_id, np.frombuffer(tokens.encode_bytes(text) + end, "<u4")),) for doc_id, text in texts(batches))
        return arrow_rows(framed, pa.schema([("record", pa.binary())]))

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The row number splits a doc_id that many rows share over several files.
    order = [F.col("doc_id").asc_nulls_first(), F.col("row")]
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    dealt = rows.repartitionByRange(size // file_bytes + 1, *order).sortWithinPartitions(*order)
    framed = dealt.select("doc_id", "text").mapInArrow(encode, "record binary")
    framed.select(F.col("record").cast("string")).write.text(folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all token files, check every record and list them.

    Per record: file (number), offset and bytes (its place there, for reads in
    any order), doc_id, file_start (ids before it in the file), n_tokens and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers).
    """
    schema = pa.schema([("file", pa.int32()), *((n, pa.int64()) for n in ("offset", "bytes", "doc_id", "file_start", "n_tokens", "ids_crc32"))])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for number, content in zip(batch.column("file"), batch.column("content"), strict=True):
                    start = 0
                    for at, size, doc_id, ids in records(content.as_buffer().to_pybytes()):
                        yield number.as_py(), at, size, doc_id, start, ids.size, zlib.crc32(ids.astype("<u4").tobytes())
                        start += ids.size

        return arrow_rows(rows(), schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int")
    return files.select(number.alias("file"), "content").mapInArrow(read, INDEX)


def with_global_start(index: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all records before; the running sum goes over files, not over records."""
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    before = F.coalesce(F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return index.join(files.select("file", before.alias("before")), "file").withColumn("start", F.col("before") + F.col("file_start"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files with an index, and report every document as the files hold it."""
    folder = work_folder(spark, "token-files")
    write_token_files(documents(spark, data_dir), vocabulary_path(WORD_VOCABULARY), 1, f"{folder}/data")
    index = written(read_index(spark, f"{folder}/data"), "token-index")
    return with_global_start(index).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "bytes")
