"""Small made-up tables for tests, written as a data folder the jobs can read."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hoptrace.sources.tables import SCHEMAS

# Made-up addresses of one path (device, radio base station, core sides, edge server).
UE, ENB, S1, SG1, EPC, CLOUDLET = "10.0.0.2", "10.0.1.1", "10.0.1.2", "10.0.2.1", "10.0.2.2", "10.0.3.1"

PATH = [
    ("ue", "UE", "CLOUDLET", 0, "uplink", "start", "start", 0),
    ("magma", "ENB", "S1", 1, "uplink", "ue_xran", "ue_xran", -1),
    ("magma", "SG1", "CLOUDLET", 2, "uplink", "xran_epc", "xran_epc", 0),
    ("cloudlet", "EPC", "CLOUDLET", 3, "uplink", "epc_cloudlet", "epc_cloudlet", 0),
    ("cloudlet", "CLOUDLET", "EPC", 4, "downlink", "cloudlet_proc", "cloudlet_proc", 0),
    ("magma", "CLOUDLET", "SG1", 5, "downlink", "cloudlet_epc", "epc_cloudlet", 0),
    ("magma", "S1", "ENB", 6, "downlink", "epc_xran", "xran_epc", 0),
    ("ue", "CLOUDLET", "UE", 7, "downlink", "xran_ue", "ue_xran", 1),
]
LINKS = {0: (UE, CLOUDLET), 1: (ENB, S1), 2: (SG1, CLOUDLET), 3: (EPC, CLOUDLET), 4: (CLOUDLET, EPC),
         5: (CLOUDLET, SG1), 6: (S1, ENB), 7: (CLOUDLET, UE)}
PROBE_OF = {s[3]: s[0] for s in PATH}
# Capture times (µs after the trace start) of the hand-computed trace.
GOLDEN_OFFSETS_US = [0, 20000, 20500, 20800, 20900, 21300, 21900, 33000]
BASE_US = 1677766459000000


def record(step: int, t_us: int, flow: int = 7, seq: int = 725) -> tuple:
    src, dst = LINKS[step]
    swapped = (seq % 256) * 256 + seq // 256
    return (PROBE_OF[step], src, dst, "0", t_us / 1e6, swapped, f"{seq}/{swapped}", "", None, None, flow,
            dt.datetime(2023, 3, 2, 14, 20, 0))


def trace(start_us: int, flow: int = 7, seq: int = 725, skip: tuple = (), extra: list | None = None) -> list:
    rows = [record(k, start_us + off, flow, seq) for k, off in enumerate(GOLDEN_OFFSETS_US) if k not in skip]
    return rows + (extra or [])


def write_tables(spark, records: list, clock_lines: list | None = None, host: str = "ue-test.invalid",
                 more_devices: tuple = (), frames: list | None = None) -> str:
    """A data folder with the given rows and the fixed path, endpoints and first device."""
    folder = tempfile.mkdtemp(prefix="hoptrace-test-", dir="/tmp")
    endpoints = [(ENB, "ENB", "n"), (S1, "S1", "n"), (SG1, "SG1", "n"), (EPC, "EPC", "n"), (CLOUDLET, "CLOUDLET", "n")]
    devices = [(1, "001", host, UE, "LINUX", "lab", None, dt.datetime(2023, 1, 1)), *more_devices]
    tables = {
        "probe_records": records,
        "path_steps": PATH,
        "endpoints": endpoints,
        "devices": devices,
        "clock_lines": clock_lines or [],
        "frames": frames or [],
        "probe_rtts": [],
        "ping_lines": [],
    }
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def chrony_line(ts_text: str, offset: str) -> str:
    """A Linux time-daemon line (made up for the test) with ``offset`` as token 7."""
    return f"{ts_text} ntp.invalid 12 7 713 +0.001 0.050 {offset} 25us ^* ntp.invalid 2 6 377 33 +12us[ +15us] +/- 30ms"
