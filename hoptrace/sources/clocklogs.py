"""Clock-tool logs to a typed offset series.

Two log dialects are read, one line per row:

* Linux time-daemon lines: an ISO time with zone, source statistics and the
  source line; token 7 is the offset, the bracketed value the adjusted offset
  and the last token the error bound. Values carry ns/us/ms/s suffixes.
* Windows time-service lines: ``HH:MM:SS, d:<delay>s o:<offset>s`` in local
  time; the date comes from the log file.

Offsets are server time minus local time, in microseconds. Malformed lines are
skipped, never fatal. When one host reports the same second twice, the line
received last (then the later line) wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptrace.functions.units import duration_us

WINDOWS_ZONE = "America/New_York"
LINUX_MIN_TOKENS = 11
OFFSET_COLUMNS = ["host", "ts", "ostype", "ntpserver", "offset_us", "offset2_us", "error_us"]


def _linux(line: Column) -> dict[str, Column]:
    tokens = F.split(F.trim(line), r"\s+")
    ts = F.try_to_timestamp(F.get(tokens, 0), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    ok = (F.size(tokens) >= LINUX_MIN_TOKENS) & ts.isNotNull()
    bracket = F.trim(F.regexp_extract(line, r"\[([^\]]*)\]", 1))
    return {
        "ts": F.when(ok, ts),
        "offset_us": duration_us(F.get(tokens, 7)),
        "offset2_us": duration_us(bracket),
        "error_us": duration_us(F.element_at(tokens, -1)),
    }


def _windows(line: Column, log_date: Column, zone: str) -> dict[str, Column]:
    clock = F.trim(F.substring_index(line, ",", 1))
    local = F.try_to_timestamp(F.concat_ws(" ", log_date.cast("string"), clock), F.lit("yyyy-MM-dd HH:mm:ss"))
    offset_s = F.trim(F.regexp_extract(line, r"o:([^s]*)s", 1)).try_cast("double")
    ok = ~line.contains("error") & clock.rlike(r"^\d{2}:\d{2}:\d{2}$") & local.isNotNull() & offset_s.isNotNull()
    return {
        "ts": F.when(ok, F.to_utc_timestamp(local, zone)),
        "offset_us": offset_s * F.lit(1_000_000.0),
        "offset2_us": F.lit(None).cast("double"),
        "error_us": F.lit(None).cast("double"),
    }


def parse_clock_lines(lines: DataFrame, windows_zone: str = WINDOWS_ZONE) -> DataFrame:
    """Every parsable line as a sample (no per-second resolution yet), with received_at and line_no.

    The two dialects are parsed in separate branches of one union, so each
    line only evaluates its own dialect's expressions.
    """
    base = lines.select("host", "ostype", "ntpserver", "received_at", "line_no", "line", "log_date")
    is_win = F.upper(F.col("ostype")) == "WINDOWS"
    out_cols = ["host", "ts", "ostype", "ntpserver", "offset_us", "offset2_us", "error_us", "received_at", "line_no"]
    parts = []
    for rows, cols in (
        (base.where(~is_win | F.col("ostype").isNull()), _linux(F.col("line"))),
        (base.where(is_win), _windows(F.col("line"), F.col("log_date"), windows_zone)),
    ):
        parts.append(rows.withColumns(cols).where(F.col("ts").isNotNull() & F.col("host").isNotNull()).select(*out_cols))
    return parts[0].unionByName(parts[1])


def latest_per_second(samples: DataFrame) -> DataFrame:
    """One sample per (host, ts): the one received last, then the later line."""
    payload = F.struct("ostype", "ntpserver", "offset_us", "offset2_us", "error_us")
    order = F.struct("received_at", "line_no")
    return (
        samples.groupBy("host", "ts")
        .agg(F.max_by(payload, order).alias("_w"))
        .select("host", "ts", "_w.*")
    )


def parse_clock_offsets(lines: DataFrame, windows_zone: str = WINDOWS_ZONE) -> DataFrame:
    """Typed offset series, one row per host and second."""
    return latest_per_second(parse_clock_lines(lines, windows_zone)).select(*OFFSET_COLUMNS)
