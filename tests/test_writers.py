"""Writing jobs: idempotent re-runs, partitioning and quarantine of bad input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import builders as b
from pyspark.sql.readwriter import DataFrameWriter

from hoptrace.plans import storage
from hoptrace.sources import storage as tables


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="hoptrace-out-", dir="/tmp"), name)


def test_retention_writes_a_new_location_and_keeps_the_source(spark):
    old = b.trace(b.BASE_US)
    folder = b.write_tables(spark, old)
    out = _fresh("retained")
    kept = storage.apply_retention(spark, folder, as_of="2023-04-01", out_dir=out)
    assert kept.count() == 8 and os.path.isdir(out)
    assert storage.apply_retention(spark, folder, as_of="2023-05-01", out_dir=_fresh("r2")).count() == 0
    assert spark.read.parquet(os.path.join(folder, "probe_records.parquet")).count() == 8


def test_capture_files_are_cut_into_frames(spark):
    from hoptrace.sources import pcap

    folder = tempfile.mkdtemp(prefix="hoptrace-pcap-", dir="/tmp")
    # Made-up frame bytes; only the record framing matters here.
    frames = [(1677766459000000, b"\x01" * 60, 60), (1677766459000123, b"\x02" * 96, 1500)]
    pcap.write_pcap(os.path.join(folder, "magma-p00-h000.pcap"), frames)
    pcap.write_pcap(os.path.join(folder, "ue-p00-h000.pcap"), frames[:1], link_type=113)
    with open(os.path.join(folder, "ue-p00-h000.pcap"), "ab") as fh:
        fh.write(b"\x00" * 10)  # a cut-off record at the end is dropped
    with open(os.path.join(folder, "notes.pcap"), "wb") as fh:
        fh.write(b"not a capture file")
    rows = sorted(pcap.read_captures(spark, folder).collect(), key=lambda r: (r["capture_file"], r["frame_no"]))
    got = [(r["probe"], r["capture_file"], r["frame_no"], r["ts_us"], r["link_type"], r["orig_len"], bytes(r["frame"]))
           for r in rows]
    assert got == [
        ("magma", "magma-p00-h000.pcap", 1, 1677766459000000, 1, 60, b"\x01" * 60),
        ("magma", "magma-p00-h000.pcap", 2, 1677766459000123, 1, 1500, b"\x02" * 96),
        ("ue", "ue-p00-h000.pcap", 1, 1677766459000000, 113, 60, b"\x01" * 60),
    ]
    stream = pcap.stream_captures(spark, folder)
    q = stream.writeStream.format("memory").queryName("cut_frames").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("cut_frames").count() == 3


def test_exports_have_a_folder_per_measurement_and_snapshots_keep_types(spark):
    folder = b.write_tables(spark, b.trace(b.BASE_US))
    out, copies = _fresh("export"), _fresh("snapshot")
    counts = {r["measurement"]: r["rows"] for r in storage.export_measurements_csv(spark, folder, out, "2023-03-02").collect()}
    assert counts == {"records_ue": 2, "records_magma": 4, "records_cloudlet": 2}
    assert set(os.listdir(f"{out}/2023-03-02")) == set(counts)
    assert spark.read.option("header", True).csv(f"{out}/2023-03-02/records_magma").count() == 4
    assert {r["rows"] for r in storage.snapshot_tables(spark, folder, copies, "2023-03-02").collect()} == {0, 1, 5, 8}
    source, copy = (spark.read.parquet(f"{p}") for p in (f"{folder}/probe_records.parquet", f"{copies}/2023-03-02/probe_records"))
    assert source.schema == copy.schema and copy.exceptAll(source).isEmpty()


def test_a_task_reads_a_bounded_part_of_a_stored_table(spark):
    from hoptrace.sources.tables import SCAN_BYTES, read_table

    folder = b.write_tables(spark, b.trace(b.BASE_US))
    key, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for given, kept in (("128m", str(SCAN_BYTES)), ("1m", "1m")):
            spark.conf.set(key, given)
            read_table(spark, folder, "probe_records")
            assert spark.conf.get(key).removesuffix("b") == kept
    finally:
        spark.conf.set(key, before)


def test_partitions_are_written_without_sorting_what_a_task_read(spark, monkeypatch, tmp_path):
    setting, during = "spark.sql.maxConcurrentOutputFileWriters", []
    before, parquet = spark.conf.get(setting), DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (during.append(int(spark.conf.get(setting))), parquet(self, path))[1])
    rows = spark.range(300, numPartitions=1).selectExpr("id", "id % 150 AS day")  # more days than a task keeps open
    tables.write_partitioned(rows, str(tmp_path / "t"), ["day"])
    assert during == [tables.MOST_OPEN_FILES] and spark.conf.get(setting) == before
    assert sorted((r.id, r.day) for r in spark.read.parquet(str(tmp_path / "t")).collect()) == [(i, i % 150) for i in range(300)]
