"""Capture files (classic pcap) to the frame table.

Files are read with Spark's ``binaryFile`` source, one row per file, so files
spread over tasks; a capture file cannot be split because records are
variable-length and must be walked from the start. Each file is cut into
frames by a small walker inside ``mapInArrow`` and becomes rows of the frame
table: probe, capture_file, frame_no (from 1 per file), ts_us, link_type,
orig_len, frame (the captured bytes).

Both byte orders and both time resolutions (microsecond and nanosecond
magic numbers) are accepted; a truncated last record is dropped; a file that
is not a capture yields no rows.
"""

from __future__ import annotations

import os
import struct
import sys

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_SCHEMA = ("probe string, capture_file string, frame_no bigint, ts_us bigint, link_type int, "
                "orig_len int, frame binary")

# pcap magic numbers as read little-endian: (byte order, nanosecond resolution).
_MAGIC = {
    0xA1B2C3D4: ("<", False), 0xD4C3B2A1: (">", False),
    0xA1B23C4D: ("<", True), 0x4D3CB2A1: (">", True),
}
PROBE_PATTERN = r"^([A-Za-z0-9]+)-"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def cut_frames(content: bytes):
    """(frame_no, ts_us, link_type, orig_len, bytes) for every complete record of one capture file."""
    if len(content) < 24:
        return
    magic = struct.unpack_from("<I", content, 0)[0]
    if magic not in _MAGIC:
        return
    order, nanos = _MAGIC[magic]
    link_type = struct.unpack_from(order + "I", content, 20)[0] & 0xFFFF
    pos, n = 24, 0
    header = struct.Struct(order + "IIII")
    while pos + 16 <= len(content):
        sec, frac, incl, orig = header.unpack_from(content, pos)
        start, pos = pos + 16, pos + 16 + incl
        if pos > len(content):
            return
        n += 1
        yield n, sec * 1_000_000 + (frac // 1000 if nanos else frac), link_type, orig, content[start:pos]


def _cut_batches(batches):
    for batch in batches:
        out = {k: [] for k in ("probe", "capture_file", "frame_no", "ts_us", "link_type", "orig_len", "frame")}
        for probe, name, content in zip(batch.column("probe").to_pylist(), batch.column("capture_file").to_pylist(),
                                        batch.column("content").to_pylist()):
            for n, ts, lt, orig, data in cut_frames(content or b""):
                for k, v in zip(out, (probe, name, n, ts, lt, orig, data)):
                    out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("probe", pa.string()), ("capture_file", pa.string()), ("frame_no", pa.int64()), ("ts_us", pa.int64()),
            ("link_type", pa.int32()), ("orig_len", pa.int32()), ("frame", pa.binary()),
        ]))


def _ship_by_value() -> None:
    """Send this module's code with the task, so Python workers need not have hoptrace installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def frames_from_files(files: DataFrame, probe_pattern: str = PROBE_PATTERN) -> DataFrame:
    """Frame rows of a ``binaryFile`` DataFrame (batch or stream); the probe comes from the file name."""
    _ship_by_value()
    name = F.element_at(F.split("path", "/"), -1)
    named = files.select(
        F.regexp_extract(name, probe_pattern, 1).alias("probe"), name.alias("capture_file"), "content"
    )
    return named.mapInArrow(_cut_batches, FRAME_SCHEMA)


def read_captures(spark: SparkSession, path: str, glob: str = "*.pcap", probe_pattern: str = PROBE_PATTERN) -> DataFrame:
    """Frames of every capture file below ``path`` matching ``glob``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return frames_from_files(files, probe_pattern)


def stream_captures(spark: SparkSession, path: str, glob: str = "*.pcap", probe_pattern: str = PROBE_PATTERN,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Frames of capture files as they appear in ``path`` (each file once, when it is complete)."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return frames_from_files(reader.load(path), probe_pattern)


def write_pcap(path: str, frames: list[tuple[int, bytes, int]], link_type: int = 1) -> None:
    """Write a classic little-endian microsecond pcap file of (ts_us, bytes, orig_len) records."""
    os.makedirs(os.path.dirname(path) or ".", exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, link_type))
        for ts_us, data, orig in frames:
            fh.write(struct.pack("<IIII", ts_us // 1_000_000, ts_us % 1_000_000, len(data), orig))
            fh.write(data)
